"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a text.
Dynamic programming over the positions keeps the best score and the number of its
pieces.  Of two segmentations with equal scores the one whose last piece starts
earlier wins, as in the tokenizer library.  A character that no piece holds costs
ten less than the worst piece and counts as its UTF-8 bytes.

Pieces and scores come from a SentencePiece model file.  Scores are added exactly;
the library adds them in single precision, which can round in very long texts.
"""

from __future__ import annotations

import functools
import os
import re

import ahocorasick
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession

from dockpulse.llm.common import table, text_function

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_COST = 10.0
KNOWN_WORDS = 1_000_000  # words whose counts a worker remembers
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class UnigramCounter:
    """Counts tokens with the pieces of one model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.unknown = min(self.scores.values()) - UNKNOWN_COST
        self.pieces = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        # No piece runs on into the next word, so words are counted one by one.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        self.known: dict[str, int] = {}

    def best(self, part: str) -> tuple[float, int]:
        """Score and piece count of the best segmentation."""
        scores, counts = [0.0] + [None] * len(part), [0] * (len(part) + 1)
        matches = self.pieces.iter(part)
        end, piece = next(matches, (-1, None))
        for i, char in enumerate(part):
            best, count = None, 0
            while end == i:  # longest piece first, that is, earliest start first
                start = i + 1 - piece[0]
                if best is None or scores[start] + piece[1] > best:
                    best, count = scores[start] + piece[1], counts[start] + 1
                end, piece = next(matches, (-1, None))
            if char not in self.scores and (best is None or scores[i] + self.unknown > best):
                best, count = scores[i] + self.unknown, counts[i] + len(char.encode())
            scores[i + 1], counts[i + 1] = best, count
        return scores[-1], counts[-1]

    def __call__(self, text: str | None) -> int:
        """Tokens of a text; none for null and empty texts."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best(marked)[1]
        words = WORDS.findall(marked) if SPACE * 2 in marked or marked[-1] == SPACE else marked[1:].split(SPACE)
        known, total = self.known, 0
        for word in words:
            count = known.get(word)
            if count is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                count = known[word] = self.best(word if word[0] == SPACE else SPACE + word)[1]
            total += count
        return total


@functools.cache
def load(path: str) -> UnigramCounter:
    """The counter of a model file, once per Python worker."""
    return UnigramCounter(path)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def token_count(spark: SparkSession, path: str, text: str | Column) -> Column:
    """Column with the number of tokens of a text."""
    return text_function(spark, "long", lambda: load(path))(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document of a folder."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", token_count(spark, model_path(), "text").alias("n_tokens"))
