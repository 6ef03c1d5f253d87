"""MinHash groups, hard negatives and the dataset manifest against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockpulse.llm import manifest, minhash, negatives


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def shingles(text: str | None) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def expected_groups(texts: list[tuple]) -> list[int]:
    sets, group = [shingles(t) for _, t in texts], [i for i, _ in texts]
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("block", [None, 20])
def test_minhash_groups_match_brute_force(spark, monkeypatch, block):
    """Families of texts with one to many changed words; with tiny blocks they are compared block by block."""
    if block:
        monkeypatch.setattr(minhash, "BLOCK_SETS", block)
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 60 * block)
    texts = []
    for family in range(4):
        base = words(family, 120)
        for copy in range(30):
            changed = list(base)
            for at in random.Random(copy).sample(range(120), copy % 7):
                changed[at] = f"new{copy}"
            texts.append((100 * family + copy, " ".join(changed)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in minhash.near_duplicate_groups(docs).collect()}
    want = expected_groups(texts)
    assert [found[i].component_id for i, _ in texts] == want
    assert [found[i].n_shingles for i, _ in texts] == [len(shingles(t)) for _, t in texts]
    assert [found[i].kept for i, _ in texts] == [i == g for (i, _), g in zip(texts, want)]
    assert 4 < len(set(want)) < len(texts)


def test_minhash_groups_of_odd_rows(spark):
    long_text = " ".join(words(9, 30_000))
    rows = [(5, long_text), (4, long_text + " end"), (4, "One two"), (6, "one TWO"), (7, None), (8, " \n"), (None, "one two"), (None, "alone here"), (9, "")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_shingles int, digest string")
    found = sorted(map(tuple, minhash.near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted(
        [(5, len(shingles(long_text)), 4, False), (4, len(shingles(long_text)) + 1, 4, True), (4, 1, 4, True), (6, 1, 4, False), (7, 0, 7, True),
         (8, 0, 8, True), (None, 1, 4, False), (None, 1, None, True), (9, 0, 9, True)], key=str)
    assert minhash.near_duplicate_groups(docs.filter("false")).collect() == []


def expected_negatives(rows: list[tuple], every: int) -> set:
    good = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows]
    out = set()
    for i, label, vector in good:
        if i % every:
            continue
        ranked = sorted(((-int(v @ vector), j, m) for j, m, v in good if j != i))
        for positive in [r for r in ranked if r[2] == label][:5]:
            top = -positive[0]
            fit = [(j, -s) for s, j, m in ranked if m != label and 80 * top <= -100 * s <= 100 * top][:5]
            out |= {(i, positive[1], n + 1, j, top, s) for n, (j, s) in enumerate(fit)}
    return out


def test_hard_negatives_match_brute_force(spark):
    """Clustered vectors with ties: the same vector under several ids and labels."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 20))
    rows = [(i, int(rng.integers(3)), np.round(centers[i % 6] + rng.normal(scale=0.3, size=20), 1).tolist()) for i in range(300)]
    rows += [(1000 + i, i % 3, rows[i][2]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert set(map(tuple, found.collect())) == {(a, p, r, n, ps, ns) for a, p, r, n, ps, ns in expected_negatives(rows, 10)}


def test_hard_negatives_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.9, 5.0, 3.0]), (2, 2, [0.9, 5.0, 3.0]), (3, 2, [nan, 1.0]), (4, 2, [inf]), (5, 2, [None, 1.0]),
            (6, 2, None), (7, None, [1.0]), (None, 2, [1.0]), (8, 2, []), (10, 3, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, ids string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 58880)]
    assert negatives.hard_negatives(table.filter("false"), F.col("vec_id") % 10 == 0).collect() == []


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_proofs(leaves: list[str], arity: int) -> tuple[str, list[str]]:
    """The root over ``leaves`` and each leaf's siblings, joined."""
    proofs, held, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for n in run:
                for leaf in held[n]:
                    proofs[leaf] += "".join(nodes[m] for m in run if m != n)
        held = [[leaf for n in run for leaf in held[n]] for run in runs]
        nodes = [sha("".join(nodes[n] for n in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_matches_plain_hashing(spark, arity):
    sizes = {None: 5, "": 1, "a": 28, "Ä": 9, "z": 3}
    rows = [(100 * n + i if i else None, source, None if i == 2 else f"text {i}\né") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, source string, text string, width int, hash string").repartition(4)
    broken = {"now": manifest.record_hash("doc_id", "source", F.replace("text", F.lit("\n"), F.lit("")))}
    out = manifest.manifest(docs, ["doc_id", "source", "text"], keep=broken, arity=arity)
    out = out.withColumn("own", manifest.folded("leaf", "proof")).withColumn("changed", manifest.folded("now", "proof")).withColumn("siblings", manifest.siblings("proof"))
    found = {r.leaf: r for r in out.collect()}

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [record(*r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0]))] for s in sources}
    trees = {s: tree_proofs(leaves[s], arity) for s in sources}
    root, over = tree_proofs([trees[s][0] for s in sources], arity)
    assert len(found) == len(rows)
    for n, s in enumerate(sources):
        for leaf, proof in zip(leaves[s], trees[s][1]):
            r = found[leaf]
            assert (r.subroot, r.root, r.siblings, r.own) == (trees[s][0], root, proof + over[n], root)
            assert (r.changed == root) == (r.now == leaf)


def test_manifest_of_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "t")] * 4, "doc_id long, source string, text string")
    found = manifest.manifest(docs, ["doc_id", "text"]).collect()
    leaf = record(1, "t")
    assert {(r.leaf, r.root) for r in found} == {(leaf, tree_proofs([leaf] * 4, 3)[0])} and len(found) == 4
    assert manifest.manifest(docs.filter("false"), ["doc_id"]).collect() == []
