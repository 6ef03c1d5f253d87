"""Stupid-backoff language-model scores from n-gram counts of the whole corpus.

A word is scored by how often it follows the words before it; a sequence seen nowhere
else falls back to the next shorter one, times ``BACKOFF``, down to the word's own
frequency.  The scored occurrence itself is left out of all counts.

Documents are dealt into blocks and n-grams into slices of their hashes.  A block sends
each slice its grams as one sorted array with their counts.  A slice is one part of the
count table: it adds up the counts of all blocks and joins them back to the blocks'
grams.  What a block gets are totals in the order of its grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import shuffles_released, table, written
from dockpulse.session import ship_package

BACKOFF = 0.4
ORDER = 2  # words of the longest n-gram
BLOCK_BYTES = 4 << 20  # text of a block, about
SLICE_BYTES = 12 << 20  # text whose grams a slice gets, about
ALL_WORDS = 0  # stands for every word, so its count is the corpus size
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


class _Hashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def text_grams(text: str | None, order: int, hashes: _Hashes) -> list[np.ndarray]:
    """For each length up to ``order`` the hashes of a text's n-grams, in the order of their last words."""
    words = (text or "").lower().split()
    single = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    grams = [single]
    for length in range(2, order + 1):
        before = grams[-1][:-1]
        grams.append(((before ^ (before >> np.uint64(29))) * _MIX[0] + single[length - 1 :]) * _MIX[1])
    return grams


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def block_counts(order: int, slices: int):
    """Sorted n-grams of a block of texts with their counts, a row for each slice."""

    def count(block: pa.Table) -> pa.Table:
        hashes = _Hashes()
        texts = [text_grams(text.as_py(), order, hashes) for text in block["text"]]
        grams, n = np.unique(np.concatenate([g for text in texts for g in text]), return_counts=True)
        grams, n = np.append(np.uint64(ALL_WORDS), grams), np.append(sum(len(text[0]) for text in texts), n)
        numbers = ((grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
        begins = np.nonzero(np.diff(numbers, prepend=-1))[0]
        return pa.table({
            "slice": numbers[begins], "block": np.full(len(begins), block["block"][0].as_py()),
            "grams": _binary(np.split(grams, begins[1:])), "n": _binary(np.split(n.astype(np.uint32), begins[1:])),
        })

    return count


def slice_counts(part: pa.Table) -> pa.Table:
    """The counts of a slice's grams over all blocks, given back to each block in the order of its grams."""
    grams, own = _joined(part["grams"], np.uint64), _joined(part["n"], np.uint32)
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    begins = np.nonzero(np.append(True, ordered[1:] != ordered[:-1]))[0]
    totals = np.empty(len(grams), dtype=np.int64)
    totals[order] = np.repeat(np.add.reduceat(own[order].astype(np.int64), begins), np.diff(np.append(begins, len(grams))))
    ends = np.cumsum([len(g.as_py()) // 8 for g in part["grams"]])[:-1]
    return pa.table({"block": part["block"], "slice": part["slice"], "totals": _binary(np.split(totals, ends))})


def text_scores(grams: list[np.ndarray], others: list[np.ndarray], words: int) -> np.ndarray:
    """The score of every word, given how often each gram occurs elsewhere."""
    score = np.maximum(others[0], 0.5) / max(words, 1)
    for length in range(2, len(grams) + 1):
        longer = np.zeros(len(score))
        longer[length - 1 :] = others[length - 1] / np.maximum(others[length - 2][: len(others[length - 1])], 1)
        score = np.where(longer > 0, longer, BACKOFF * score)
    return score


def block_scores(order: int):
    """Number of words and sum of their scores' logarithms for each text of a block."""

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        hashes = _Hashes()
        texts = [text_grams(text.as_py(), order, hashes) for text in block["text"]]
        _, at = np.unique(np.concatenate([g for text in texts for g in text]), return_inverse=True)
        totals = _joined(counts.sort_by("slice")["totals"], np.int64)
        words, others = int(totals[0]), totals[1:][at] - 1
        ends = np.cumsum([len(g) for text in texts for g in text])[:-1]
        parts = np.split(others, ends)
        scores = [text_scores(text, parts[i * order : (i + 1) * order], words) for i, text in enumerate(texts)]
        sums = [float(np.log(s).sum()) for s in scores]
        return pa.table({"doc_id": block["doc_id"], "log": pa.array(sums, pa.float64()), "n": pa.array([len(t[0]) for t in texts], pa.int64())})

    return score


def backoff_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER) -> DataFrame:
    """One row per document: id, words, and the mean natural logarithm of their scores.

    Words end at white space and are compared in lower case.  Texts without words, null
    ones too, have no score.  Rows that repeat an id count as one document; documents
    without an id are scored together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = own.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(size // BLOCK_BYTES + 1)))
    kind = own.schema["doc_id"].dataType.simpleString()
    with shuffles_released(spark):
        grams = blocks.groupBy("block").applyInArrow(block_counts(order, size // SLICE_BYTES + 1), "slice long, block long, grams binary, n binary")
        counts = written(grams.groupBy("slice").applyInArrow(slice_counts, "block long, slice long, totals binary"), "gram-counts")
        scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(block_scores(order), f"doc_id {kind}, log double, n long")
        scored = written(scored, "scores")
    sums = scored.groupBy("doc_id").agg(F.sum("log").alias("log"), F.sum("n").alias("n"))
    return sums.select(F.col("doc_id").alias(id_column), F.col("n").alias("n_words"), F.when(F.col("n") > 0, F.col("log") / F.col("n")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document of a folder under the folder's own text."""
    return backoff_scores(table(spark, folder, "documents"))
