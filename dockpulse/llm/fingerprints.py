"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted list of the ``SIZE`` smallest 64-bit hashes of the distinct
five-word shingles.  Sketches of the parts of a document merge into the sketch of
the whole, and two sketches estimate how much their texts share.  A text with fewer
shingles is sketched completely, and then all figures are exact.

Everything is a built-in column expression.  A null text counts as empty, and an
empty text has an empty sketch; a text of fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, though lambdas inside refer to it again and again."""
    return F.transform(F.array(value), use)[0]


def sketch(text: str | Column, size: int = SIZE) -> Column:
    """Column ``array<long>``: the sketch of a text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")

    def smallest(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)]))
        return F.when(F.size(words) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)).otherwise(F.array().cast("array<long>"))

    return _once(words, smallest)


def fingerprint(sketch: str | Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def _covered(of: Column, a: Column, b: Column, size: int) -> Column:
    """How many hashes of ``of`` lie in the range that both sketches cover completely."""
    end = lambda s: F.when(F.size(s) >= size, F.element_at(s, -1))
    return _once(F.least(end(a), end(b)), lambda limit: F.size(F.filter(of, lambda h: limit.isNull() | (h <= limit))))


def resemblance(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the distinct shingles of both texts that they have in common."""
    a, b = (F.col(s) if isinstance(s, str) else s for s in (a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / _covered(F.array_union(a, b), a, b, size)
    )


def containment(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too."""
    a, b = (F.col(s) if isinstance(s, str) else s for s in (a, b))
    covered = _covered(a, a, b, size)
    return F.when(F.size(a) == 0, 1.0).when(covered == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(covered, F.lit(1)))


def distinct_shingles(sketch: str | Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def merge_sketches(parts: DataFrame, key: str, sketch: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch per key from the sketches of its parts.

    The hashes of a key are first reduced in slices by hash, so a key with very many
    parts is spread over the cluster.  Empty and null sketches add nothing; a key
    without any hash gets an empty sketch.
    """
    hashes = parts.select(F.col(key).alias("key"), F.explode_outer(sketch).alias("hash")).distinct()
    hashes = hashes.withColumn("slice", F.pmod(F.xxhash64("hash"), F.lit(64)))
    for by in (["key", "slice"], ["key"]):
        order = Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last())
        hashes = hashes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    merged = hashes.groupBy("key").agg(F.sort_array(F.collect_list("hash")).alias(sketch))
    return merged.withColumnRenamed("key", key)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    ``docs`` has ``doc_id``, ``text``, ``edited``, the ``sketch`` of the text and
    ``next_sketch``, that of another document to compare with.
    """
    texts = docs.select("doc_id", "sketch", "next_sketch", F.length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), sketch("edited").alias("edited_sketch"))
    return texts.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint("sketch").alias("fingerprint"), fingerprint("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"), resemblance("sketch", "next_sketch").alias("near_next"),
        containment("sketch", "edited_sketch").alias("kept_in_edited"), distinct_shingles("sketch").alias("distinct_shingles"),
    )
