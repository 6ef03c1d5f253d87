"""Licence texts in documents, by an exact set-similarity join with templates.

A block of a document is as many consecutive words as a template has.  It matches
when it holds at least the template's ``share`` of the template's words.  Words are
ordered by how often they occur in all documents.  A block that misses no more than
the allowed words must hold one of the template's rarest words (its prefix), so only
blocks around those are looked at; a block cut short by the end of the text must be
long enough, and a block whose words left to see cannot reach the share is given up.
A template that names its licence matches only blocks that name it as well, because
notices of different licences often differ in nothing else.

Names of licences are templates too; their words must all be there, in order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import table, text_function
from dockpulse.session import ship_package

# Labels with the names that stand for them.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Labels with opening sentences of the licences themselves.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
]
NOTICE_SHARE = 0.8
# Words that tell a label's licence from others with like notices; one of them must be there.
NAMING = {
    "mit": ["mit", "associated documentation"],
    "apache": ["apache"],
    "gpl": ["gnu", "gpl", "general public"],
    "cc-by-nc": ["nc", "noncommercial", "non commercial"],
}

# ASCII letters in lower case, digits and all bytes of other characters make words; the rest parts them.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def names_license(label: str, words: list[bytes]) -> bool:
    text = b" %b " % b" ".join(words)
    return any(b" %b " % name.encode() in text for name in NAMING.get(label, []))


@dataclass
class Template:
    label: str
    words: list[bytes]
    share: float
    ordered: bool

    def prepare(self, frequency: dict[bytes, int]) -> None:
        """Fix the word order, and with it the prefix, from the words' frequencies."""
        self.least = math.ceil(self.share * len(self.words) - 1e-9)
        rare_first = sorted(self.words, key=lambda w: (frequency.get(w, 0), w))
        self.prefix = set(rare_first[: len(self.words) - self.least + 1])
        self.counts = Counter(self.words)
        self.naming = names_license(self.label, self.words)

    def overlap(self, block: list[bytes]) -> int:
        """Template words in the block, or 0 when they cannot reach the least number."""
        if len(block) < self.least:
            return 0
        left, found = dict(self.counts), 0
        for seen, word in enumerate(block):
            if left.get(word):
                left[word] -= 1
                found += 1
            elif found + len(block) - seen - 1 < self.least:
                return 0
        return found if found >= self.least else 0

    def matches(self, words: list[bytes], places: list[int]) -> Iterator[tuple[int, float]]:
        """Start and share of every matching block that holds a prefix word at one of ``places``."""
        size, done = len(self.words), 0
        for place in places:
            for start in range(max(done, place - size + 1, 0), place + 1):
                block = words[start : start + size]
                found = self.overlap(block)
                if found and (block == self.words if self.ordered else not self.naming or names_license(self.label, block)):
                    yield start, found / size
            done = place + 1


def templates() -> list[Template]:
    names = [Template(label, name.encode().split(), 1.0, True) for label, name in NAMES.items()]
    return names + [Template(label, notice.encode().split(), NOTICE_SHARE, False) for label, notice in NOTICES]


def word_frequencies(docs: DataFrame, text_column: str, wanted: set[bytes]) -> dict[bytes, int]:
    """Occurrences of the wanted words in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w for text in batch.column(0).to_pylist() for w in words_of(text) if w in wanted)
            yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(text_column).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counts.collect()}


class Scanner:
    """Finds all templates in a text."""

    def __init__(self, prepared: list[Template]):
        self.templates = prepared
        self.prefixes = set().union(*(t.prefix for t in prepared))

    def __call__(self, text: str | None) -> tuple:
        words = words_of(text)
        if self.prefixes.isdisjoint(words):
            return len(words), 0, None, None, "", "", 0.0
        rare = [(i, w) for i, w in enumerate(words) if w in self.prefixes]
        named, noted, starts, score = set(), set(), [], 0.0
        for template in self.templates:
            for start, share in template.matches(words, [i for i, w in rare if w in template.prefix]):
                score = max(score, share)
                noted.add(template.label)
                if template.ordered:
                    named.add(template.label)
                    starts.append(start)
        join = lambda labels: ",".join(sorted(labels))
        return len(words), len(starts), min(starts, default=None), max(starts, default=None), join(named), join(noted), score


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: words, places of licence names, labels and the best share.

    ``base_labels`` come from names only, ``labels`` from names and notices.  Null and
    empty texts have no words and no labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    prepared = templates()
    frequency = word_frequencies(docs, text_column, {w for t in prepared for w in t.words})
    for template in prepared:
        template.prepare(frequency)
    found = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    scan = text_function(spark, found, lambda: Scanner(prepared))
    return docs.select(id_column, scan(text_column).alias("found")).select(id_column, "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document of a folder."""
    return scan_licenses(table(spark, folder, "documents"))
