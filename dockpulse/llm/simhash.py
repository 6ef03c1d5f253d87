"""Near-duplicate groups by SimHash, found exactly with vantage-point trees.

A text's fingerprint has 64 bits; two texts are linked when their fingerprints
differ in at most three.  Links are searched between distinct fingerprints only,
so a group of equal texts costs one row however large it is.

Search.  Two fingerprints within distance 3 are within distance 1 on their lower
or on their upper 32 bits.  For each half a vantage-point tree cuts the
fingerprints into shards: a node splits its members by their Hamming distance to a
vantage point, and by the triangle inequality two fingerprints within the radius
have distances that differ by no more than the radius.  Members in the boundary
shell go to both sides, so every linked pair meets in at least one shard.  The
trees are fitted on a bounded sample; all fingerprints are routed through them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import keyed, table, text_function, written
from dockpulse.llm.graph import connected_components
from dockpulse.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TREE_SAMPLE = 50_000  # distinct fingerprints a tree is fitted on, at most (in expectation)
SHARD_ROWS = 2_048  # fingerprints a shard is meant to hold
HALVES = ((np.uint64(0xFFFFFFFF), "low"), (np.uint64(0xFFFFFFFF00000000), "high"))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    count = len(runs[-1])
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), HASH_SEED) for s in zip(*runs)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 1 << 15):
        block = hashes[start : start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


@dataclass
class Split:
    """Members nearer than ``near`` go to ``inner``, those at ``far`` or beyond to ``outer``."""

    vantage: np.uint64
    near: int
    far: int
    inner: Split | int
    outer: Split | int


def _best_split(points: np.ndarray, mask: np.uint64, radius: int) -> tuple[np.uint64, int] | None:
    """The vantage point and cut, of a few tried, that leave the least pairs to compare."""
    best, best_cost = None, 0.8 * len(points) ** 2
    for vantage in points[:: max(1, len(points) // 6)][:6]:
        sizes = np.bincount(np.bitwise_count((points ^ vantage) & mask), minlength=66 + radius).astype(float)
        below = np.concatenate([[0.0], np.cumsum(sizes)])
        cuts = np.arange(1, 65)
        cost = below[np.minimum(cuts + radius, len(sizes))] ** 2 + (len(points) - below[cuts]) ** 2
        at = int(np.argmin(cost))
        if cost[at] < best_cost:
            best, best_cost = (vantage, int(cuts[at])), cost[at]
    return best


def fit_tree(sample: np.ndarray, mask: np.uint64, radius: int, leaf_rows: int) -> Split | int:
    """A vantage-point tree whose leaves hold at most about ``leaf_rows`` of the sample."""
    shards = iter(range(1 << 31))

    def grow(points: np.ndarray) -> Split | int:
        cut = _best_split(points, mask, radius) if len(points) > max(leaf_rows, 2) else None
        if cut is None:
            return next(shards)
        vantage, at = cut
        distance = np.bitwise_count((points ^ vantage) & mask)
        return Split(vantage, at + radius, at, grow(points[distance < at + radius]), grow(points[distance >= at]))

    return grow(sample)


def route(node: Split | int, points: np.ndarray, mask: np.uint64) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the points that belong to it or to its boundary."""
    if not len(points):
        return
    if isinstance(node, int):
        yield node, points
        return
    distance = np.bitwise_count((points ^ node.vantage) & mask)
    yield from route(node.inner, points[distance < node.near], mask)
    yield from route(node.outer, points[distance >= node.far], mask)


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions ``a[i]`` and ``b[i]`` one common (smallest) group number, in place."""
    while True:
        left, right = group[a], group[b]
        if np.array_equal(left, right):
            return
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(group, group[group]):
            group[:] = group[group]


def link_shard(points: np.ndarray, mask: np.uint64, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Members linked within a shard, each with the smallest member it reaches there.

    A shard larger than planned is cut further by the same kind of tree; what
    remains is compared in blocks of bounded memory.
    """
    points = np.unique(points)
    group = np.arange(len(points))

    def compare(at: np.ndarray) -> None:
        cut = _best_split(points[at], mask, max_distance // 2) if len(at) > 2 * SHARD_ROWS else None
        if cut:
            distance = np.bitwise_count((points[at] ^ cut[0]) & mask)
            compare(at[distance < cut[1] + max_distance // 2])
            compare(at[distance >= cut[1]])
            return
        rows = max(1, (1 << 21) // max(1, len(at)))
        for start in range(0, len(at), rows):
            block = at[start : start + rows]
            near = np.bitwise_count(points[block][:, None] ^ points[at[start:]][None, :]) <= max_distance
            a, b = np.nonzero(near)
            _join_groups(group, block[a], at[start:][b])

    compare(group.copy())
    linked = np.nonzero(group != np.arange(len(points)))[0]
    return points[linked], points[group[linked]]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that connect every two distinct fingerprints within ``max_distance``.

    ``prints`` has distinct values in ``fingerprint``.  Not every pair is listed:
    members of a shard that reach each other hang on their smallest one.
    """
    total = prints.count()
    keep = int(min(1.0, TREE_SAMPLE / max(total, 1)) * (1 << 30))
    sample = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < keep).toPandas()["fingerprint"]
    sample = np.sort(sample.to_numpy(dtype=np.int64)).view(np.uint64)
    sample = np.random.default_rng(0).permutation(sample)
    leaf_rows = max(1, SHARD_ROWS * len(sample) // max(total, 1))
    trees = [(name, mask, fit_tree(sample, mask, max_distance // 2, leaf_rows)) for mask, name in HALVES]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for half, (_, mask, tree) in enumerate(trees):
                for shard, members in route(tree, points, mask):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(members), 2 * shard + half, dtype=np.int64)),
                            pa.array(members.view(np.int64)),
                        ],
                        names=["shard", "fingerprint"],
                    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        mask = HALVES[int(group["shard"].iloc[0]) % 2][0]
        a, b = link_shard(group["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64), mask, max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.select("fingerprint").mapInArrow(shards, "shard long, fingerprint long")
    return routed.groupBy("shard").applyInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, fingerprint and the smallest id its group reaches.

    Null and empty texts have fingerprint 0 and are linked like any other.  Rows
    that repeat an id stay separate rows; a null id never names a group unless all
    ids of the group are null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    fingerprint = text_function(spark, "long", lambda: lambda text: simhash(text, shingle_words))
    prints = written(docs.select(F.col(id_column).alias("doc_id"), fingerprint(text_column).alias("fingerprint")), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_distance))
    rooted = firsts.join(roots.withColumnsRenamed({"node": "fingerprint", "component": "root"}), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(rooted.join(groups, "root").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(named, "fingerprint").select(
        F.col("doc_id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id; all columns stay.

    Of rows that repeat the smallest id one stays; a row without an id stays only when
    its whole group has none.
    """
    rows, key = keyed(docs, "near-duplicates")
    place = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(key).alias("key"))
    groups = near_duplicate_groups(rows.select(place.alias("place"), F.col(text_column).alias("text")), "place", "text")
    dropped = groups.filter(F.col("place") != F.col("component_id")).select(F.col("place.key").alias(key))
    return rows.join(dropped, key, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return near_duplicate_groups(table(spark, folder, "documents"))
