"""Byte-level BPE encoding and decoding with recursive queries inside each partition.

A text is split by the vocabulary's pattern.  The bytes of every distinct split
become token-position rows in DuckDB; a recursive query joins neighbouring tokens
to the merge table and contracts each split's leftmost pair of least rank until
no pair merges.  Decoding looks ids up in the vocabulary and concatenates their
bytes by an ordered list aggregation.  Spark spreads the texts; a task holds one batch of
texts and a bounded memory of splits it has seen.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections.abc import Iterator, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.common import data_type, table
from dockpulse.session import ship_package

# Split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r" (?!\S)")
VOCABULARY = "byte_bpe_50k.tiktoken"
KNOWN_SPLITS = 500_000  # words and splits whose ids a worker remembers
LONG_SPLIT = 256  # bytes; a recursive step contracts one pair, so longer splits use a queue
BATCH_CHARS = 2_000_000  # text encoded, or tokens decoded, at a time

# ``spot`` numbers the bytes of all splits: the split in the upper bits, the byte's place below.
ENCODE = """
with recursive token(spot, id, step) as (
  select spot, id, 0 from start
  union all
  (with pair as (
     select spot, id, step, lead(id) over w as next, lead(spot) over w as after, lag(spot) over w as before
     from token window w as (order by spot)),
   best as (
     select spot >> 20 as split, min((merged::bigint << 20) | (spot & 1048575)) as best
     from pair join merges on id = first and next = second where after >> 20 = spot >> 20 group by split)
   select spot, case when spot & 1048575 = best & 1048575 then (best >> 20)::int else id end, step + 1
   from pair join best on split = spot >> 20 where before is distinct from ((split << 20) | (best & 1048575)))),
last as (select spot >> 20 as split, max(step) as step from token group by split)
select split, list(id order by spot) as ids
from token join last on split = spot >> 20 and token.step = last.step group by split order by split
"""

DECODE = """
select text, array_to_string(list_transform(ids, lambda id: bytes[id + 1]), '') as bytes from encoded, vocabulary
"""


class ByteBpe:
    """One vocabulary, loaded from a file of base64 tokens with their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks = self.ranks
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}  # ids as packed 32-bit integers
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        columns = dict(zip(("first", "second", "merged"), map(pa.array, zip(*merges))))
        self._load("merges", columns)
        # A byte is held as the character of the same number, so that text functions apply to it.
        tokens = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token.decode("latin-1")
        self._load("vocabulary", {"bytes": pa.array([tokens])})

    def _load(self, name: str, columns: dict) -> None:
        self.database.register("incoming", pa.table(columns))
        self.database.execute(f"create table {name} as select * from incoming")
        self.database.unregister("incoming")

    def _contract_long(self, split: bytes) -> list[int]:
        """The same contraction for a long split, with a queue of its pairs."""
        parts, after = [split[i : i + 1] for i in range(len(split))], list(range(1, len(split) + 1))
        before = list(range(-1, len(split) - 1))
        rank = lambda i: self.ranks.get(parts[i] + parts[after[i]]) if after[i] < len(parts) else None
        queue = [(r, i, 2) for i in range(len(parts)) if (r := rank(i)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i, size = heapq.heappop(queue)
            if not parts[i] or after[i] >= len(parts) or len(parts[i]) + len(parts[after[i]]) != size or rank(i) != r:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = parts[i] + parts[gone], b"", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(queue, (r, j, len(parts[j]) + len(parts[after[j]])))
        return [self.ranks[p] for p in parts if p]

    def _learn(self, splits: list[str]) -> None:
        """Add the ids of new splits to ``known``."""
        rest = []
        for split in splits:
            raw = split.encode()
            if raw in self.ranks:
                self.known[split] = packed([self.ranks[raw]])
            elif len(raw) > LONG_SPLIT:
                self.known[split] = packed(self._contract_long(raw))
            else:
                rest.append((split, raw))
        if not rest:
            return
        sizes = np.array([len(raw) for _, raw in rest])
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.byte_ids[np.frombuffer(b"".join(raw for _, raw in rest), dtype=np.uint8)]
        start = {"spot": (np.repeat(np.arange(len(rest)), sizes) << 20) | place, "id": ids}
        self.database.register("start", pa.table(start))
        found = self.database.sql(ENCODE).to_arrow_table().column("ids").combine_chunks()
        ids, ends = packed(found.values), (4 * found.offsets.to_numpy()).tolist()
        for (split, _), a, b in zip(rest, ends, ends[1:]):
            self.known[split] = ids[a:b]

    def _words(self, text: str | None) -> list[str]:
        """Parts of a text, cut before every space that a visible character follows.

        The pattern never matches across such a place, so each part can be split on
        its own, and a part seen before needs no splitting.
        """
        if not text or "\0" in text or WIDE_SPACE.search(text):
            return self.pattern.findall(text or "")
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of token ids; null and empty texts have none."""
        encoded = [self._encode(batch.to_pylist()) for batch in batches(texts, pc.fill_null(pc.binary_length(texts), 0))]
        return pa.concat_arrays(encoded) if encoded else pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: list[str | None]) -> pa.Array:
        words = [self._words(text) for text in texts]
        used = set().union(*words)
        new = [w for w in used if w not in self.known]
        if len(self.known) + len(new) > KNOWN_SPLITS:
            self.known, new = {}, list(used)
        splits = {w: self.pattern.findall(w) for w in new}
        unseen = list({s for found in splits.values() for s in found if s not in self.known})
        for start in range(0, len(unseen), 20_000):
            self._learn(unseen[start : start + 20_000])
        ids = self.known
        for word, found in splits.items():
            if len(found) != 1:
                ids[word] = b"".join([ids[s] for s in found])
        texts_ids = [b"".join(map(ids.__getitem__, w)) for w in words]
        ends = np.cumsum([0, *(len(x) // 4 for x in texts_ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(texts_ids), dtype=np.int32))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; a null list stands for none."""
        decoded = []
        for batch in batches(encoded, pc.fill_null(pc.list_value_length(encoded), 0)):
            self.database.register("encoded", pa.table({"text": pa.array(range(len(batch))), "ids": batch}))
            joined = dict(self.database.execute(DECODE).fetchall())
            decoded += [(joined[i] or "").encode("latin-1") for i in range(len(batch))]
        return pa.array(decoded, pa.binary())


def packed(ids: pa.Array | list[int]) -> bytes:
    return np.asarray(ids, dtype=np.int32).tobytes()


def batches(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``BATCH_CHARS`` in size; a larger row is a slice of its own."""
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + BATCH_CHARS, side="right")))
        yield rows.slice(start, end - start)
        start = end


@functools.cache
def load(path: str) -> ByteBpe:
    """The vocabulary of a file, once per Python worker."""
    return ByteBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: str | Column, path: str) -> Column:
    """Column ``array<int>`` with the token ids of a text."""

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield load(path).encode(part)

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: str | Column, path: str) -> Column:
    """Column ``binary`` with the bytes of a list of token ids; null ids give no bytes."""

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield load(path).decode(part)

    return F.arrow_udf(run, "binary")(ids)


def round_trip(text: str | Column, path: str) -> Column:
    """Column ``struct<ids, decoded>``: token ids and the bytes decoded from them, in one worker."""
    kind = "ids array<int>, decoded binary"

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            ids = load(path).encode(part)
            yield pa.StructArray.from_arrays([ids, load(path).decode(ids)], names=["ids", "decoded"])

    return F.arrow_udf(run, data_type(kind)).asNondeterministic()(text)


def encode_documents(
    docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Id, the columns to ``keep``, token ids and the bytes decoded from them again, one row per document."""
    ship_package(docs.sparkSession)
    encoded = docs.select(id_column, *keep, round_trip(text_column, path).alias("encoded"))
    return encoded.select(id_column, *keep, "encoded.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: token count, and digests of its ids and of the decoded bytes."""
    encoded = encode_documents(table(spark, folder, "documents"), vocabulary_path())
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
