"""Language identification in two steps: the language family, then the language within it.

Features are hashed letter n-grams of the whole text.  Linear support vector
machines, one per family against the rest, choose the family; within it, one
machine for each pair of languages votes.  The machines are trained on a bounded
sample of labelled documents (``SAMPLE_PER_LANGUAGE``).
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import table, text_function

# ISO 639-1 codes of closely related languages; a language listed nowhere is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
SAMPLE_PER_LANGUAGE = 400
BUCKETS = 4096
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
MIN_SCORE = 0.5


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed 1- to 3-letter sequences of a text; ``None`` without letters."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):  # fractions and raised digits are no letters
        return None
    codes = np.frombuffer(f"  {words}  ".encode("utf-32-le"), dtype=np.uint32)
    two = codes[1:] * np.uint32(0x9E3779B1) + codes[:-1] * np.uint32(0x85EBCA6B)
    three = two[1:] * np.uint32(0xC2B2AE35) + codes[:-2]
    counts = np.zeros(BUCKETS)
    for grams in (codes * np.uint32(0x27D4EB2F), two, three):
        counts += np.bincount(grams >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_machine(rows: np.ndarray, positive: np.ndarray, passes: int = 30, cost: float = 10.0) -> np.ndarray:
    """Weights (the last one is the bias) of a linear SVM, by dual coordinate descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1), dtype=rows.dtype)])
    sign = np.where(positive, 1.0, -1.0)
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    diagonal = (rows**2).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (rows[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - slope / diagonal[i], 0.0)
            weights += (new - alpha[i]) * sign[i] * rows[i]
            alpha[i] = new
    return weights


class LanguageModel:
    """Predicts ``(language, score)`` for a text; ``und`` with score 0 if it has no letter."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        known, families = np.array(languages), np.array([family_of(x) for x in languages])
        self.members = {f: sorted({x for x in languages if family_of(x) == f}) for f in sorted(set(families))}
        self.family = {f: fit_machine(rows, families == f) for f in self.members} if len(self.members) > 1 else {}
        self.pair = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                own = (known == a) | (known == b)
                self.pair[a, b] = fit_machine(rows[own], known[own] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = letter_profile(text)
        if profile is None or not self.members:
            return UNDETERMINED, 0.0
        margin = lambda weights: float(profile @ weights[:-1] + weights[-1])
        margins = {f: margin(w) for f, w in self.family.items()}
        family = max(margins, key=margins.get) if margins else next(iter(self.members))
        sure, members = [margins[family]] if margins else [], self.members[family]
        votes = {x: [0, 0.0] for x in members}
        for a, b in combinations(members, 2):
            lead = margin(self.pair[a, b])
            votes[a if lead >= 0 else b][0] += 1
            votes[a][1] += lead
            votes[b][1] -= lead
        best = max(members, key=lambda x: votes[x])
        if len(members) > 1:
            sure.append(votes[best][1] / (len(members) - 1))
        return best, 1 / (1 + float(np.exp(-3 * min(sure)))) if sure else 1.0


def fit_language_model(labelled: DataFrame, id_column: str, text_column: str, language_column: str) -> LanguageModel:
    """Train on at most about ``SAMPLE_PER_LANGUAGE`` documents of each language.

    Rows without a language or without letters teach nothing; no rows at all give a
    model that answers ``und``.
    """
    rows = labelled.filter(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    counts = dict(rows.groupBy(language_column).count().collect())
    if not counts:
        return LanguageModel(np.zeros((0, BUCKETS), dtype=np.float32), [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64(id_column, F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    profile = text_function(labelled.sparkSession, "binary", lambda: lambda text: None if (p := letter_profile(text)) is None else p.tobytes())
    sample = rows.filter(draw < share[F.col(language_column)]).select(F.col(language_column).alias("language"), profile(text_column).alias("profile"))
    sample = sorted(((lang, bytes(p)) for lang, p in sample.collect() if p is not None))
    if not sample:
        return LanguageModel(np.zeros((0, BUCKETS), dtype=np.float32), [])
    return LanguageModel(np.stack([np.frombuffer(p, dtype=np.float32) for _, p in sample]), [lang for lang, _ in sample])


def language(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """Column ``struct<lang_pred, score>`` of a text."""
    return text_function(spark, "lang_pred string, score double", lambda: model.predict)(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """Two thirds of the documents, chosen by id; the rest measures accuracy."""
    return docs.filter(~held_out("doc_id"))


def held_out(id_column: str) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(3)) == 1, F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document: id, whether it was held out of training, language, score."""
    model = fit_language_model(training_rows(labelled), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language(docs.sparkSession, model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told: no letters, or a score below ``MIN_SCORE``."""
    model = fit_language_model(training_rows(labelled), "doc_id", "text", "lang")
    marked = docs.select(F.struct(*docs.columns).alias("doc"), language(docs.sparkSession, model, "text").alias("found"))
    return marked.filter((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= MIN_SCORE)).select("doc.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder, learned from its labelled ones."""
    docs = table(spark, folder, "documents")
    return identify_languages(docs, docs)
