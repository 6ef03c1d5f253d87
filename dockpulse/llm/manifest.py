"""Merkle manifest of a dataset: one hash for all of it, and a short proof for each document.

Every document is a leaf.  The leaves of a source, in the order of their ids, form a
tree: each few consecutive nodes are hashed into their parent until one is left.  The
sources' nodes are hashed into one root the same way.  Whoever holds the root can check
a document with its proof alone, without reading the others; a source can be replaced
without hashing the rest again.

Levels are built by self-joins: a node's siblings stand at the other slots of its run,
so each node is joined with the nodes at those places, and the first of each run then
makes the parent.  Places are numbered by ranges of ids, so no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.common import written

ARITY = 3


def record_hash(*values: str | Column) -> Column:
    """SHA-256 of values, each written with its byte count, so that no two records run into one text; ``-`` is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: str | Column) -> Column:
    """All sibling hashes of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` by ``tree`` with the place (``at``) of each within its tree and the tree's size (``width``).

    ``tree`` may hold nulls; it is replaced by a number that ascends with it.
    """
    keys = ["tree", *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    dealt = written(dealt, "manifest-leaves").withColumn("part", F.shiftright("row", 33))
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("begin"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        F.col("tree").alias("name"), F.col("part").alias("in_part"), (before - F.col("begin")).alias("shift"),
        F.sum("n").over(whole).alias("width"), F.min("begin").over(whole).alias("number"),
    )
    placed = dealt.join(parts, (F.col("part") == F.col("in_part")) & F.col("tree").eqNullSafe(F.col("name")))
    own = [c for c in rows.columns if c != "tree"]
    return placed.select(F.col("number").alias("tree"), (F.col("row") + F.col("shift")).alias("at"), "width", *own)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the hashes ``before`` and ``after`` them in their run."""
    slot = F.pmod("at", F.lit(arity))
    joined, found = nodes, []
    for offset in range(1, arity):
        other = nodes.select(F.col("tree").alias(f"tree_{offset}"), F.col("at").alias(f"at_{offset}"), F.col("hash").alias(f"hash_{offset}"))
        place = F.col("at") - slot + F.pmod(slot + offset, F.lit(arity))
        joined = joined.join(other, (F.col("tree") == F.col(f"tree_{offset}")) & (place == F.col(f"at_{offset}")), "left")
        found.append(F.struct(F.col(f"at_{offset}").alias("at"), F.col(f"hash_{offset}").alias("hash")))
    run = F.array_sort(F.filter(F.array(*found), lambda s: s["at"].isNotNull()))

    def hashes(side) -> Column:
        return F.array_join(F.transform(F.filter(run, side), lambda s: s["hash"]), "")

    return joined.select(*nodes.columns, hashes(lambda s: s["at"] < F.col("at")).alias("before"), hashes(lambda s: s["at"] > F.col("at")).alias("after"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees, leaves first; the last one holds each tree's last node."""
    widest = leaves.agg(F.max("width")).first()[0] or 1
    levels, nodes = [], leaves
    while widest > 1:
        levels.append(written(_with_siblings(nodes, arity), "manifest-level"))
        up = F.when(F.col("width") > 1, F.sha2(F.concat("hash", "after"), 256)).otherwise(F.col("hash"))
        heads = levels[-1].filter(F.pmod("at", F.lit(arity)) == 0)
        nodes = heads.select("tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("width") / arity).alias("width"), up.alias("hash"))
        widest = -(-widest // arity)
    return [*levels, written(nodes, "manifest-level")]


def _proofs(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``proof``: the steps up from each, then those that ``above`` has for its tree.

    ``above`` has ``tree``, ``proof`` and what else is to be told of a tree.
    """
    more = [c for c in above.columns if c not in ("tree", "proof")]
    top = levels[-1].join(above, "tree")
    for level in reversed(levels[:-1]):
        parents = top.select(F.col("tree").alias("in_tree"), F.col("at").alias("up"), F.col("proof").alias("higher"), *more)
        rows = level.join(parents, (F.col("tree") == F.col("in_tree")) & (F.floor(F.col("at") / arity) == F.col("up")))
        steps = F.when(F.col("width") > 1, F.concat(F.array(F.struct("before", "after")), "higher")).otherwise(F.col("higher"))
        top = rows.select(*[c for c in level.columns if c not in ("before", "after")], *more, steps.alias("proof"))
    return top


def manifest(
    docs: DataFrame, columns: list[str], id_column: str = "doc_id", source_column: str = "source",
    keep: dict[str, Column] | None = None, arity: int = ARITY,
) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot`` of its source, ``root`` of all and ``proof``.

    ``columns`` are hashed into the leaf, ``keep`` names further values to carry along.
    Documents without a source form a source of their own, which comes first.  Rows that
    repeat an id are leaves of their own, ordered by their hashes.  A source of one
    document has that leaf as subroot; an empty table has no rows.
    """
    kept = F.struct(F.col(id_column).alias(id_column), *[value.alias(name) for name, value in (keep or {}).items()])
    leaves = docs.select(F.col(source_column).alias("tree"), kept.alias("own"), record_hash(*columns).alias("hash"))
    leaves = written(leaves.withColumn("place", F.col("own")[id_column]), "manifest-hashes")
    levels = _levels(_numbered(leaves, ["place", "hash"]), arity)

    sources = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "hash")
    over = _levels(_numbered(sources, ["source"]), arity)
    root = over[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    subroots = _proofs(over, root, arity).select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    return _proofs(levels, subroots, arity).select("own.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")
