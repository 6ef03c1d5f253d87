"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

A text is a vector of terms: its words and their beginnings.  A term weighs its
frequency in the text times its rarity in the whole corpus times its relevance, which
grows with how much more often toxic examples hold it than others; few examples count
for little.  Words without relevance weigh together as one background term, so that a
single harsh word in a long text weighs less than a text full of them.  The nearest
examples vote for their labels, nearer ones more; the share of toxic votes is the
score, and the examples themselves are the evidence for it.

The examples are a bounded sample of the labelled documents (``EXAMPLES``); every term
of theirs that has relevance is kept.  They are held as an inverted index whose
postings are cut into blocks with the largest weight of each term: a block whose bound
stays below the worst neighbour found so far is skipped, which leaves the result exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import table, text_function, written

EXAMPLES = 8_000
PRIOR_EXAMPLES = 40  # average examples that every term is taken to occur in besides its own
LEAST_RATIO = 1.5  # terms that toxic examples hold less than this much more often have no relevance
NEIGHBOURS = 40
EVIDENCE = 3
BACKGROUND = 0.03  # weight of a word
BLOCK = 64
FIRST_BLOCKS = 4  # blocks looked at before others are skipped
TOXIC_SCORE = 0.3
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
KNOWN_WORDS = 500_000  # words whose terms a task remembers at a time


def word_terms(word: str) -> list[str]:
    """A word and its beginnings (marked ``*``)."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def text_terms(text: str | None) -> list[str]:
    """Distinct terms of a text."""
    return list({term for word in set(WORD.findall((text or "").lower())) for term in word_terms(word)})


class TermCounter:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[str]):
        self.position = {term: i for i, term in enumerate(terms)}
        self.known: dict[str, list[int]] = {}

    def __call__(self, text: str | None) -> tuple[dict[int, int], int]:
        """Occurrences by term position, and the number of words."""
        words, counts = Counter(WORD.findall((text or "").lower())), {}
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word, n in words.items():
            at = self.known.get(word)
            if at is None:
                at = self.known[word] = [self.position[t] for t in word_terms(word) if t in self.position]
            for i in at:
                counts[i] = counts.get(i, 0) + n
        return counts, words.total()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end, one range after another."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Labelled term vectors, searched exactly for the nearest ones of a text.

    ``examples`` are tuples of id, term counts, number of words and label.  Examples
    with the same vector share one entry, which is named by the smallest id.
    """

    def __init__(self, terms: list[str], term_weights: np.ndarray, examples: list[tuple]):
        self.terms, self.term_weights = terms, term_weights
        merged: dict[tuple, list] = {}
        for example, counts, words, toxic in examples:
            at, weights, background = self.vector(counts, words)
            vector = (*zip(at.tolist(), np.round(weights, 6).tolist()), (len(terms), round(background, 6)))
            entry = merged.setdefault(vector, [example, 0, 0])
            entry[0] = min(entry[0], example)
            entry[1] += 1
            entry[2] += toxic
        # Sorting puts like vectors into the same block, which keeps its bounds tight.
        order = sorted(merged)
        self.examples = [merged[x][0] for x in order]
        self.copies = np.array([merged[x][1] for x in order], dtype=float)
        self.toxic = np.array([merged[x][2] for x in order], dtype=float)
        self.background = np.array([x[-1][1] for x in order])
        blocks = np.arange(0, len(order), BLOCK)
        self.background_max = np.maximum.reduceat(self.background, blocks) if order else self.background
        # Postings by term and entry; a run is the part of a term's postings that lies in one block.
        postings = sorted((at, entry, weight) for entry, x in enumerate(order) for at, weight in x[:-1])
        term, self.entry, self.weight = (np.array(c, dtype=t) for c, t in zip(zip(*postings) if postings else ([], [], []), (int, int, float)))
        block = self.entry // BLOCK
        begins = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.run_start, self.run_block = np.append(begins, len(term)), block[begins]
        self.run_max = np.maximum.reduceat(self.weight, begins) if postings else self.weight
        self.term_runs = np.searchsorted(term[begins], np.arange(len(terms) + 1))
        # Texts without any relevant term share one direction, and so one result.
        self.plain = self._vote(*self.vector({}, 1))

    def vector(self, counts: dict[int, int], words: int) -> tuple[np.ndarray, np.ndarray, float]:
        """Term positions, their weights and the background's weight in a text's unit vector."""
        at = np.array(sorted(counts), dtype=int)
        weights = np.array([counts[i] for i in at.tolist()], dtype=float) * self.term_weights[at]
        background = BACKGROUND * words + 0.01
        length = math.sqrt(weights @ weights + background**2)
        return at, weights / length, background / length

    def score(self, counts: dict[int, int], words: int) -> tuple[float, list[tuple]]:
        """Share of toxic votes among the nearest examples (0 without examples), and the nearest of them.

        Each comes with its cosine and the share of toxic labels on its vector.
        """
        return self._vote(*self.vector(counts, words)) if counts else self.plain

    def nearest(self, at: np.ndarray, weights: np.ndarray, background: float) -> tuple[np.ndarray, np.ndarray]:
        """Entries that hold the nearest ``NEIGHBOURS`` examples, nearest first, and their cosines."""
        first, last = self.term_runs[at], self.term_runs[at + 1]
        runs, run_weight = ranges(first, last), np.repeat(weights, last - first)
        run_block = self.run_block[runs]
        bounds = background * self.background_max + np.bincount(run_block, run_weight * self.run_max[runs], len(self.background_max))
        promising = bounds >= np.partition(bounds, -FIRST_BLOCKS)[-FIRST_BLOCKS] if len(bounds) > FIRST_BLOCKS else bounds >= 0
        cosines = self._cosines(promising, runs, run_block, run_weight, background)
        if not promising.all():  # then at least NEIGHBOURS entries have been looked at
            # Blocks that can hold a nearer example than the worst one found.
            needed = bounds >= np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] - 1e-9
            cosines = np.maximum(cosines, self._cosines(needed & ~promising, runs, run_block, run_weight, background))
        if len(cosines) > NEIGHBOURS:
            best = np.flatnonzero(cosines >= np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS])
        else:
            best = np.arange(len(cosines))
        best = best[np.argsort(-cosines[best], kind="stable")]
        best = best[: int(np.searchsorted(np.cumsum(self.copies[best]), NEIGHBOURS)) + 1]
        return best, cosines[best]

    def _cosines(self, chosen: np.ndarray, runs: np.ndarray, run_block: np.ndarray, run_weight: np.ndarray, background: float) -> np.ndarray:
        """Cosines with all entries of the chosen blocks; -1 for the other entries."""
        here = np.flatnonzero(chosen[run_block])
        starts, ends = self.run_start[runs[here]], self.run_start[runs[here] + 1]
        postings = ranges(starts, ends)
        shared = np.bincount(self.entry[postings], np.repeat(run_weight[here], ends - starts) * self.weight[postings], len(self.copies))
        return np.where(np.repeat(chosen, BLOCK)[: len(shared)], background * self.background + shared, -1.0)

    def _vote(self, at: np.ndarray, weights: np.ndarray, background: float) -> tuple[float, list[tuple]]:
        if not len(self.copies):
            return 0.0, []
        near, cosines = self.nearest(at, weights, background)
        copies, share = self.copies[near], self.toxic[near] / self.copies[near]
        copies[-1] -= max(0.0, copies.sum() - NEIGHBOURS)
        votes = copies / (np.sqrt(np.maximum(0, 2 - 2 * cosines)) + 0.02)
        score = min(1.0, max(0.0, float(votes @ share / votes.sum())))
        return score, [(self.examples[i], float(c), float(s)) for i, c, s in zip(near[:EVIDENCE], cosines, share)]


def relevant_terms(sample: DataFrame) -> dict[str, float]:
    """Relevance, above 0 and up to 1, of the terms that toxic examples hold more often than others."""
    size = sample.agg(F.count("*"), F.sum("toxic")).first()
    toxic, clean = (size[1] or 0), size[0] - (size[1] or 0)
    usual = (toxic + 1) / (size[0] + 2)
    more_toxic, more_clean = PRIOR_EXAMPLES * usual, PRIOR_EXAMPLES * (1 - usual)
    in_toxic = (F.sum("toxic") + more_toxic) / (toxic + more_toxic)
    in_clean = (F.count("*") - F.sum("toxic") + more_clean) / (clean + more_clean)
    terms_of = text_function(sample.sparkSession, "array<string>", lambda: text_terms)
    ratios = sample.select(F.explode(terms_of("text")).alias("term"), "toxic").groupBy("term").agg((in_toxic / in_clean).alias("ratio"))
    found = {row["term"]: math.log(row["ratio"]) ** 2 for row in ratios.filter(F.col("ratio") >= LEAST_RATIO).orderBy("term").collect()}
    most = max(found.values(), default=1.0)
    return {term: value / most for term, value in found.items()}


def fit_examples(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> ExampleIndex:
    """Take examples from the labelled rows, and weigh their terms over all ``docs``.

    Rows without a label or without a document are ignored; a repeated label row
    counts again.
    """
    spark = docs.sparkSession
    known = labels.filter(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    share = min(1.0, EXAMPLES / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("id", F.lit("examples")), F.lit(1 << 30)) < int(share * (1 << 30))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample has about EXAMPLES ids whatever the corpus holds, so it can go to every task.
    sample = written(texts.join(F.broadcast(known.filter(draw)), "id").select("id", "text", "toxic"), "toxicity-examples")
    relevance = relevant_terms(sample)
    terms = list(relevance)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, held = TermCounter(terms), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(count(text)[0].keys())
        yield pa.RecordBatch.from_pydict({"at": pa.array(held.keys(), pa.int32()), "texts": pa.array(held.values(), pa.int64())})

    held = docs.select(text_column).mapInArrow(present, "at int, texts long").groupBy("at").agg(F.sum("texts"))
    documents, frequency = docs.count(), dict(held.collect())
    weights = np.array([(math.log((1 + documents) / (1 + frequency.get(i, 0))) + 1) * relevance[term] for i, term in enumerate(terms)])
    counted = text_function(spark, "counts map<int,int>, words int", lambda: TermCounter(terms))
    vectors = sample.select("id", counted("text").alias("v"), "toxic").collect()
    return ExampleIndex(terms, weights, [(row["id"], row["v"]["counts"], row["v"]["words"], row["toxic"]) for row in vectors])


def toxicity(spark: SparkSession, index: ExampleIndex, text: str | Column, id_type: str = "long") -> Column:
    """Column with the score of a text, from 0 to 1, and its evidence; null texts count as empty.

    The evidence is the nearest examples, each with its cosine and the share of toxic
    labels among the examples that are the same to the index.
    """
    index = spark.sparkContext.broadcast(index)

    def scorer():
        count, examples = TermCounter(index.value.terms), index.value
        names = ("example", "likeness", "toxic")

        def score(text: str | None) -> dict:
            value, evidence = examples.score(*count(text))
            return {"score": value, "evidence": [dict(zip(names, e)) for e in evidence]}

        return score

    return text_function(spark, f"score double, evidence array<struct<example:{id_type},likeness:double,toxic:double>>", scorer)(text)


def held_out(id_column: str) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: id, whether its label was held out, score, prediction, evidence.

    Three quarters of the labels, chosen by id, teach; the rest measures quality.
    """
    index = fit_examples(docs, labels.filter(~held_out("doc_id")), "doc_id", "text", "toxic")
    found = toxicity(docs.sparkSession, index, "text", docs.schema["doc_id"].dataType.simpleString())
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "found.evidence")


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored as toxic; all columns stay."""
    index = fit_examples(docs, labels.filter(~held_out("doc_id")), "doc_id", "text", "toxic")
    found = toxicity(docs.sparkSession, index, "text", docs.schema["doc_id"].dataType.simpleString())
    scored = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return scored.filter(F.col("found.score") < TOXIC_SCORE).select("doc.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder, learned from the folder's labels."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
