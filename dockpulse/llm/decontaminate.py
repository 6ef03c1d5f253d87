"""Find documents that hold passages of a benchmark, also when slightly edited.

Benchmark texts are cut into passages of about ``PASSAGE_CHARS`` characters, once end
to end and once overlapping, a new one every ``PASSAGE_STEP`` characters.  So a quote
of ``PASSAGE_CHARS + PASSAGE_STEP`` characters holds a whole passage wherever it
starts.  A passage may differ from a document by one edit for every
``CHARS_PER_EDIT`` of its characters.  By the pigeonhole principle, a passage cut into
one piece more than its edits has at least one piece that occurs unchanged; an
Aho-Corasick automaton finds every such piece in one pass over a document, and Myers'
bit-parallel edit distance checks the text around it.

Case and white space never count as edits.  An item shorter than a passage must match
whole words, so that "no" is not found in "nothing".  The benchmark is the query set: it is
taken in blocks of bounded size, each searched in all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from dockpulse.llm.common import keyed, table
from dockpulse.session import ship_package

PASSAGE_CHARS = 80
PASSAGE_STEP = 40
CHARS_PER_EDIT = 12
BLOCK_CHARS = 1_500_000  # benchmark text searched for in one pass over the documents


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class Passage:
    """A benchmark passage with its edit budget and the bit masks of its characters."""

    def __init__(self, item, text: str, whole_words: bool = False):
        self.item, self.text, self.whole_words = item, text, whole_words
        self.budget = len(text) // CHARS_PER_EDIT
        self.masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            self.masks[c] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget + 1`` pieces that cover the passage, each with its offset."""
        n, size = self.budget + 1, len(self.text)
        for i in range(n):
            start = size * i // n
            yield start, self.text[start : size * (i + 1) // n]

    def window(self, text: str, start: int) -> str:
        """The part of ``text`` that the passage can cover if it begins at about ``start``."""
        begin, end = max(0, start - self.budget), min(len(text), start + len(self.text) + self.budget)
        if self.whole_words:
            while 0 < begin < end and text[begin - 1].isalnum() and text[begin].isalnum():
                begin += 1
            while begin < end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
                end -= 1
        return text[begin:end]

    def edits_in(self, window: str, limit: int | None = None) -> int:
        """Least edit distance between the passage and any part of ``window`` (Myers).

        With a ``limit``, the search ends when the distance cannot fall to it any more;
        the result is then some number above the limit.
        """
        size = len(self.text)
        top, full, masks = 1 << (size - 1), (1 << size) - 1, self.masks
        plus, minus, distance = full, 0, size
        best = size
        # The distance falls by one with each character at most.
        reach = len(window) + (size if limit is None else limit)
        for c in window:
            equal = masks.get(c, 0)
            vertical = equal | minus
            diagonal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
            distance += bool(up & top) - bool(down & top)
            up, down = (up << 1) & full, (down << 1) & full
            plus, minus = down | (full & ~(vertical | up)), up & vertical
            best = min(best, distance)
            reach -= 1
            if distance > reach:
                break
        return best


def passages(items: list[tuple]) -> list[Passage]:
    """Every item cut into equal passages and into overlapping ones; items without text give none."""
    found = []
    for item, text in items:
        text = normalised(text)
        size = len(text)
        n = max(1, size // PASSAGE_CHARS)
        spans = {(size * i // n, size * (i + 1) // n) for i in range(n)}
        spans |= {(start, start + PASSAGE_CHARS) for start in range(0, size - PASSAGE_CHARS + 1, PASSAGE_STEP)}
        found += [Passage(item, text[start:end], size < PASSAGE_CHARS) for start, end in sorted(spans) if end]
    return found


class Searcher:
    """Finds the passages of a block of benchmark items in a text."""

    def __init__(self, items: list[tuple]):
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list] = defaultdict(list)
        for passage in passages(items):
            for offset, piece in passage.pieces():
                places[piece].append((passage, offset))
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict:
        """Per matched item: the number of its passages found and the fewest edits of one."""
        if not len(self.pieces):
            return {}
        text, fewest, edits = normalised(text), {}, {}
        for end, (length, where) in self.pieces.iter(text):
            for passage, offset in where:
                limit = fewest.get(passage, passage.budget + 1) - 1
                if limit < 0:
                    continue
                distance = passage.edits_in(passage.window(text, end + 1 - length - offset), limit)
                if distance <= limit:
                    fewest[passage] = distance
        for passage, distance in fewest.items():
            count, least = edits.get(passage.item, (0, distance))
            edits[passage.item] = (count + 1, min(least, distance))
        return edits


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, text))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: passages found, fewest edits.

    Null and empty texts on either side match nothing.  Repeated documents and
    repeated items are matched one by one; a null id is carried along.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(item_id_column, item_text_column)
    schema = StructType([
        StructField("doc_id", docs.schema[id_column].dataType),
        StructField("item_id", items.schema[0].dataType),
        StructField("passages", IntegerType()),
        StructField("edits", IntegerType()),
    ])
    arrow = to_arrow_schema(schema)

    def search(block: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(block)
            for batch in batches:
                rows = [
                    (doc, item, count, edits)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for item, (count, edits) in searcher.find(text).items()
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)] if rows else [pa.array([], t) for t in arrow.types], schema=arrow)

        return docs.select(id_column, text_column).mapInArrow(run, schema)

    return reduce(DataFrame.union, map(search, _blocks(items))).withColumnRenamed("doc_id", id_column)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, whatever their ids; all columns stay."""
    rows, key = keyed(docs, "decontaminate")
    hit = benchmark_matches(rows, benchmark, key, text_column).select(key).distinct()
    return rows.join(hit, key, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder that holds passages of the folder's benchmark."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
