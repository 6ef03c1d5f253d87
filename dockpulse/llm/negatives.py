"""Hard negatives for contrastive training, found exactly by bounds on segment summaries.

For an anchor vector the most similar rows of its own label are its positives.  A hard
negative of a positive is a row of another label that scores nearly as high, but not
higher: close enough to teach something, not so close that it is likely mislabelled.

Each vector is stored with a summary of its segments: mean and deviation (the length of
what remains without the mean).  Of two vectors' inner product within a segment, the
means give the middle and the product of the deviations the greatest distance from it.
Rows that cannot score high enough by their coarse segments are dropped, the others are
bounded again by finer segments, and only what is left is scored exactly.

Rows are packed into blocks, and each block of anchors is compared with each block of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.common import written
from dockpulse.session import ship_package

SCALE = 256  # components are multiplied by this and rounded down before scoring
SEGMENTS = (16, 4)  # components in a segment, coarse and fine
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
ANCHOR_BLOCK = 2_048  # anchors of a block, about

BLOCK = "ids binary, labels binary, width int, vectors binary, summary binary, targets binary"


def scaled_vectors(rows: DataFrame, anchors: Column, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """Rows that take part: ``id``, ``label``, the scaled ``vector`` and whether the row is an anchor."""
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    good = rows.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
    own = good.select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(
            F.col(label_column).cast("long").alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("anchor"),
        ).alias("row"),
    )
    return own.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros to whole segments."""
    sizes = np.diff(lists.offsets.to_numpy())
    width = -(-max(int(sizes.max(initial=0)), 1) // SEGMENTS[0]) * SEGMENTS[0]
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each length of ``SEGMENTS``: means times the root of the length, and deviations, of all segments."""
    out = []
    for length in SEGMENTS:
        parts = vectors.reshape(len(vectors), -1, length).astype(float)
        means = parts.mean(axis=2)
        out += [means * np.sqrt(length), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))]
    return out


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of ``id``, ``label``, ``vector`` and ``targets`` as one row of binary arrays."""
    for batch in batches:
        if batch.num_rows:
            vectors, targets = _matrix(batch.column(2)), batch.column(3).flatten().to_numpy()
            arrays = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), vectors, np.concatenate(summaries(vectors), axis=1), targets]
            ids, labels, packed, summary, aims = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([vectors.shape[1]], pa.int32()), packed, summary, aims], names=["ids", "labels", "width", "vectors", "summary", "targets"])


class Block:
    """A packed block, read without copying."""

    def __init__(self, row: dict):
        self.ids, self.labels, targets = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "labels", "targets"))
        self.targets = targets.reshape(len(self.ids), -1)
        self.vectors = np.frombuffer(row["vectors"], dtype=np.int64).reshape(len(self.ids), -1)
        ends = np.cumsum([row["width"] // length for length in SEGMENTS for _ in range(2)])[:-1]
        self.summary = np.split(np.frombuffer(row["summary"]).reshape(len(self.ids), -1), ends, axis=1)

    def best(self, at: np.ndarray, of: Block, anchor: int, low: float, high: float, sure_below: float, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, best first, of the rows ``at`` that score within ``low`` and ``high``.

        Rows that at least ``enough`` others below ``sure_below`` beat for certain may be left out.
        """
        for level in range(0, len(self.summary), 2):
            (means, spread), (own_means, own_spread) = self.summary[level : level + 2], of.summary[level : level + 2]
            width = min(means.shape[1], own_means.shape[1])
            middle = means[at, :width] @ own_means[anchor, :width]
            reach = spread[at, :width] @ own_spread[anchor, :width]
            reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding
            least = (middle - reach)[(middle - reach >= low) & (middle + reach <= sure_below)]
            floor = max(low, np.partition(least, -enough)[-enough]) if len(least) >= enough else low
            at = at[(middle + reach >= floor) & (middle - reach <= high)]
        width = min(self.vectors.shape[1], of.vectors.shape[1])
        scores = self.vectors[at, :width] @ of.vectors[anchor, :width]
        kept = (scores >= low) & (scores <= high)
        at, scores = at[kept], scores[kept]
        order = np.lexsort((self.ids[at], -scores))
        return self.ids[at][order], scores[order]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Block]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield Block(row["anchors"]), Block(row["rows"])


def _found(columns: list[str], rows: list[tuple]) -> pa.RecordBatch:
    parts = [np.concatenate(c) if rows else np.empty(0, dtype=np.int64) for c in (zip(*rows) if rows else columns)]
    return pa.RecordBatch.from_arrays([pa.array(p, pa.int64()) for p in parts], names=columns)


def same_label(count: int):
    """The best ``count`` rows of each anchor's label in a block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, rows in _pairs(batches):
            out = []
            for n, (own, label) in enumerate(zip(anchors.ids, anchors.labels)):
                at = np.nonzero((rows.labels == label) & (rows.ids != own))[0]
                ids, scores = rows.best(at, anchors, n, -np.inf, np.inf, np.inf, count)
                out.append((np.full(len(ids[:count]), own), ids[:count], scores[:count]))
            yield _found(["anchor_id", "positive_id", "positive_score"], out)

    return search


def other_labels(count: int, least_percent: int):
    """For each anchor's positives, the best ``count`` rows of other labels that a block has in their range."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, rows in _pairs(batches):
            out = []
            for n, (own, label, targets) in enumerate(zip(anchors.ids, anchors.labels, anchors.targets)):
                positives = targets.reshape(-1, 2)
                positives = positives[positives[:, 1] >= 0]  # no score lies between 80 and 100 % of a negative one
                if not len(positives):
                    continue
                least, most = positives[:, 1].min(), positives[:, 1].max()
                at = np.nonzero(rows.labels != label)[0]
                ids, scores = rows.best(at, anchors, n, -(-least_percent * int(least) // 100), most, least, count)
                for positive, score in positives:
                    fit = np.nonzero((100 * scores >= least_percent * score) & (scores <= score))[0][:count]
                    out.append((np.full(len(fit), own), np.full(len(fit), positive), np.full(len(fit), score), ids[fit], scores[fit]))
            yield _found(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], out)

    return search


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchors: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its positives the best-scoring rows of other labels in the positive's range.

    ``anchors`` tells which rows are anchors.  A row's score is its inner product with
    the anchor, both scaled to integers; equal scores rank by smaller id.  The range is
    ``least_percent`` to 100 % of the positive's score, so a positive with a negative
    score has none.  Rows without an id or label, and those whose vector is null or has a
    null or non-finite component, take no part; of rows that repeat an id one does.
    Shorter vectors count as if filled up with zeros.  Scores must fit in 64 bits.
    """
    ship_package(rows.sparkSession)
    vectors = written(scaled_vectors(rows, anchors, id_column, label_column, vector_column, scale), "vectors")
    own = vectors.filter("anchor").drop("anchor")
    blocks = max(1, -(-own.count() // ANCHOR_BLOCK))
    none = F.array().cast("array<long>").alias("targets")
    packed = written(vectors.select("id", "label", "vector", none).mapInArrow(pack, BLOCK), "vector-blocks")

    def against_all(queries: DataFrame) -> DataFrame:
        queries = written(queries.repartition(blocks).mapInArrow(pack, BLOCK), "anchor-blocks")
        return queries.select(F.struct("*").alias("anchors")).crossJoin(packed.select(F.struct("*").alias("rows")))

    near = against_all(own.select("id", "label", "vector", none)).mapInArrow(same_label(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    slots = [F.max(F.when(F.col("rank") == n + 1, F.col(c))) for n in range(positives) for c in ("positive_id", "positive_score")]
    targets = near.groupBy("anchor_id").agg(F.array(*[F.coalesce(s, F.lit(-1)) for s in slots]).alias("targets"))
    aimed = own.join(targets, own["id"] == targets["anchor_id"]).select("id", "label", "vector", "targets")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = against_all(aimed).mapInArrow(other_labels(negatives, least_percent), schema)
    best = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
