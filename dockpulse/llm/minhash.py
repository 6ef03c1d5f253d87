"""Near-duplicate groups by MinHash with tensored table keys, every link confirmed on full sets.

A document's set holds its distinct word shingles.  Two documents are linked when
their sets' intersection is at least 80 % of their union.

Search.  Table keys are not hashed one by one: two small collections of partial keys,
each made of a few minhashes, are combined pair by pair, so ``PARTS`` partial keys on
either side give ``PARTS ** 2`` tables.  Two sets meet in a table when they share a
partial key of both collections.  Sets as like as a link asks for miss each other with
a probability below 0.0002; those that meet and have alike sketches form families.

Verification.  The texts of a family are read again and their full sets compared; equal
sets are one member, however many documents have them.  Neither step lists pairs:
members that reach each other hang on one of them.  A key or family with very many
members is cut into blocks, and each two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import table, text_function, whole_groups, written
from dockpulse.llm.graph import connected_components
from dockpulse.llm.simhash import _join_groups as join_groups
from dockpulse.session import ship_package

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
PARTS = 14  # partial keys of a collection
PART_HASHES = 3  # minhashes in a partial key
HASHES = 2 * PARTS * PART_HASHES
ALIKE = 3 * HASHES // 5  # equal minhashes that two sets of a family have at least; linked ones have 0.8 of all, give or take 0.05
BLOCK_SETS = 4_096  # sets of one partial key that are compared in one task, times two
BLOCK_SHINGLES = 1 << 18  # likewise for the shingles of a family

_SEEDS = np.random.default_rng(12).integers(1, 1 << 63, (2, HASHES, 1), dtype=np.uint64)
_FACTORS, _OFFSETS = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]

SET = "struct<digest: binary, n_shingles: long, left: array<long>, right: binary, sketch: binary>"


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; empty for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    digest, join = xxhash.xxh3_64_intdigest, b" ".join
    return np.unique(np.fromiter((digest(join(s)) for s in zip(*runs)), dtype=np.uint64, count=len(runs[-1])))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``HASHES`` hash functions."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2_048):
        block = shingles[start : start + 2_048] * _FACTORS
        block += _OFFSETS
        np.minimum(least, block.min(axis=1), out=least)
    return least


def describe(text: str | None, shingle_words: int = SHINGLE_WORDS) -> dict:
    """A set's digest and size, its partial keys of both collections, and a byte of each minhash."""
    shingles = shingle_set(text, shingle_words)
    if not len(shingles):
        return {"digest": None, "n_shingles": 0}
    least = minhashes(shingles)
    parts = least.reshape(2 * PARTS, PART_HASHES)
    keys = [xxhash.xxh3_64_intdigest(part.tobytes(), place % PARTS) for place, part in enumerate(parts)]
    return {
        "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
        "n_shingles": len(shingles),
        "left": np.array(keys[:PARTS], dtype=np.uint64).view(np.int64).tolist(),
        "right": np.array(keys[PARTS:], dtype=np.uint64).astype(np.uint32).tobytes(),
        "sketch": (least >> np.uint64(40)).astype(np.uint8).tobytes(),
    }


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _links(digests: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """Each member that has joined another one, with the one it hangs on."""
    hung = np.nonzero(group != np.arange(len(group)))[0]
    return pa.RecordBatch.from_arrays(
        [pa.array([x.tobytes() for x in digests[hung]], pa.binary()), pa.array([x.tobytes() for x in digests[group[hung]]], pa.binary())],
        names=["a", "b"],
    )


def alike_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a partial key of both collections and have alike sketches."""
    for part in whole_groups(batches):
        keys = part["key"].to_numpy()
        right, sketch = _matrix(part["right"], "u4"), _matrix(part["sketch"], "u1")
        group = np.arange(len(keys))
        at, step = np.arange(len(keys) - 1), 1
        while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
            a = at[group[at] != group[at + step]]
            a = a[(right[a] == right[a + step]).any(axis=1)]
            a = a[(sketch[a] == sketch[a + step]).sum(axis=1) >= ALIKE]
            join_groups(group, a, a + step)
            step += 1
        yield _links(_matrix(part["digest"], "u1"), group)


def linked(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each set the position of the one it hangs on; linked sets reach the same one."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    names, inverse = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    group, marked = np.arange(len(sets)), np.zeros(len(names), dtype=bool)
    for i in range(len(sets) - 1):
        # Larger sets in which this one can still be 80 % of the union.
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        if last <= i + 1 or (group[i + 1 : last] == group[i]).all():
            continue
        own = inverse[ends[i] - sizes[i] : ends[i]]
        marked[own] = True
        common = np.add.reduceat(marked[inverse[ends[i] : ends[last - 1]]], ends[i : last - 1] - ends[i], dtype=np.int64)
        marked[own] = False
        near = i + 1 + np.nonzero((100 + percent) * common >= percent * (sizes[i] + sizes[i + 1 : last]))[0]
        join_groups(group, np.full(len(near), i), near)
    hangs = np.empty(len(sets), dtype=np.int64)
    hangs[order] = order[group]
    return hangs


def in_blocks(rows: DataFrame, key: str, member: str, weight: Column, most: int) -> DataFrame:
    """``rows`` with ``key`` made a number, and keys heavier than ``most`` cut into blocks of about that weight.

    A row of a cut key comes once for each other block, so every two members still meet.
    """
    heavy = rows.groupBy(key).agg(F.ceil(F.sum(weight) / most).cast("int").alias("_blocks")).filter("_blocks > 1")
    dealt = rows.join(heavy, key, "left")
    own = F.pmod(F.xxhash64(member), "_blocks").cast("int")
    others = F.transform(F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), own), lambda b: F.xxhash64(key, F.least(own, b), F.greatest(own, b)))
    shards = F.coalesce(others, F.array(F.xxhash64(key)))
    return dealt.select(F.explode(shards).alias("key"), *[c for c in rows.columns if c != key])


def candidate_families(sets: DataFrame) -> DataFrame:
    """``(digest, family)`` of the sets that may have a link; both ends of each link are in one family."""
    rows = sets.select(F.explode("left").alias("part"), "digest", "right", "sketch")
    rows = in_blocks(rows, "part", "digest", F.lit(1), BLOCK_SETS)
    pairs = rows.repartition("key").sortWithinPartitions("key").mapInArrow(alike_sets, "a binary, b binary")
    hung = connected_components(pairs)
    return hung.select(F.col("node").alias("digest"), F.col("component").alias("family")).union(hung.select("component", "component").distinct())


def confirmed_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the linked sets of each family.

    ``members`` has ``family``, ``digest``, ``n_shingles`` and ``first``, which tells the
    document of ``docs`` (``id``, ``text``) whose text stands for the set.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            keys = part["key"].to_numpy()
            sets = [shingle_set(text.as_py(), shingle_words) for text in part["text"]]
            edges = [0, *(np.nonzero(np.diff(keys))[0] + 1).tolist(), len(keys)]
            group = np.concatenate([begin + linked(sets[begin:end], percent) for begin, end in zip(edges, edges[1:])])
            yield _links(_matrix(part["digest"], "u1"), group)

    dealt = in_blocks(members, "family", "digest", F.col("n_shingles"), BLOCK_SHINGLES)
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.xxhash64("text") == F.col("first.text_hash"))
    rows = docs.join(dealt, same).select("key", "digest", "text")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a binary, b binary")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """One row per document: its id, the size of its set, the smallest id its group reaches, and whether it is that one.

    A null text or one without words has an empty set, is linked with nothing and names
    itself.  Rows that repeat an id stay separate rows.  A null id never names a group
    unless all ids of the group are null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = own.select("id", F.xxhash64("text").alias("text_hash"), text_function(spark, SET, lambda: lambda text: describe(text, shingle_words))("text").alias("set"))
    prints = written(prints.select("id", "text_hash", "set.*"), "minhash")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    shape = ("n_shingles", "left", "right", "sketch")
    sets = prints.filter("n_shingles > 0").groupBy("digest").agg(F.min(place).alias("first"), *[F.first(c).alias(c) for c in shape])
    sets = written(sets, "minhash-sets")

    members = candidate_families(sets).join(sets.select("digest", "n_shingles", "first"), "digest")
    roots = connected_components(confirmed_links(own, members, shingle_words, percent))
    rooted = sets.select("digest", "first").join(roots.withColumnsRenamed({"node": "digest", "component": "root"}), "digest", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "digest"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("least"))
    named = written(rooted.join(groups, "root").select("digest", F.struct("least.id").alias("least")), "minhash-groups")
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("least.id"))
    out = prints.join(named, "digest", "left").withColumn("component_id", component)
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return near_duplicate_groups(table(spark, folder, "documents"))
