"""Text operations on small made-up rows: brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from dockpulse.llm import backoff, byte_bpe, chat, decontaminate, fingerprints, graph, language, licenses, simhash, token_counts, toxicity

WORDS = "river stone cloud amber lantern quiet harbor meadow copper thistle walnut ember".split()


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, a null id, and columns named like results."""
    rows = [(1, None), (2, ""), (3, sentence(3, 60)), (4, sentence(3, 60)), (4, sentence(3, 60)), (5, "x" * 50_000), (6, sentence(6, 20_000)), (None, "?!")]
    return spark.createDataFrame([(i, t, "en", 0.5, "f") for i, t in rows], "doc_id long, text string, lang string, score double, fingerprint string")


def test_sketches_estimate_overlap(spark):
    a, b = sentence(1, 900).split(), sentence(2, 300).split()
    texts = {"whole": " ".join(a), "mixed": " ".join(a[:600] + b), "short": "one two", "none": "  "}
    shingles = {k: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} if t.strip() else set() for k, t in texts.items()}
    rows = spark.createDataFrame([(k, m, texts[k], texts[m]) for k in texts for m in texts], "a string, b string, x string, y string")
    rows = rows.select("a", "b", fingerprints.sketch("x").alias("s"), fingerprints.sketch("y").alias("t"))
    found = rows.select("a", "b", fingerprints.resemblance("s", "t").alias("near"), fingerprints.containment("s", "t").alias("inside"), fingerprints.distinct_shingles("s").alias("n")).collect()
    for row in found:
        p, q = shingles[row.a], shingles[row.b]
        assert row.near == pytest.approx(len(p & q) / len(p | q) if p | q else 1, abs=0.15)
        assert row.inside == pytest.approx(len(p & q) / len(p) if p else 1, abs=0.15)
        assert row.n == pytest.approx(len(p), rel=0.25)


def test_merged_sketch_is_the_sketch_of_all_parts(spark):
    parts = spark.createDataFrame([("k", [5, 1, 9]), ("k", [1, 2]), ("k", None), ("e", [])], "k string, sketch array<long>")
    merged = {r.k: r.sketch for r in fingerprints.merge_sketches(parts, "k", size=3).collect()}
    assert merged == {"k": [1, 2, 5], "e": []}


def brute_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for i, j in itertools.combinations(prints, 2):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= distance:
                group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 16)
    texts = {}
    for i in range(120):
        words = sentence(i // 3, 150).split()
        words[i % 3 * 7] = "changed"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == brute_groups({i: simhash.simhash(t) for i, t in texts.items()}, 3)
    assert len(set(found.values())) < 120


def test_rows_are_dropped_one_by_one(spark):
    a, b, item = sentence(11, 60), sentence(12, 60), sentence(13, 30)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, item), (3, item), (3, sentence(14, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_per_group(docs)
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (2, b), (3, item), (3, sentence(14, 60))])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = decontaminate.drop_contaminated(docs, benchmark).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if r.text != item)


def test_tree_shards_hold_every_linked_pair():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 32, 3000).astype(np.uint64)
    mask = simhash.HALVES[0][0]
    tree = simhash.fit_tree(points, mask, 1, 100)
    assert not isinstance(tree, int)
    home = {}
    for shard, members in simhash.route(tree, np.concatenate([points, points ^ flips]), mask):
        for member in members.tolist():
            home.setdefault(member, set()).add(shard)
    assert all(home[a] & home[b] for a, b in zip(points.tolist(), (points ^ flips).tolist()))


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_token_counts_match_the_library():
    import sentencepiece

    # The same pieces and scores, with the model file's type changed from BPE (2) to unigram (1).
    raw = open(token_counts.model_path(), "rb").read()
    at = raw.rindex(b"\x18\x02 \x80\xfa\x01")
    library = sentencepiece.SentencePieceProcessor(model_proto=raw[:at] + b"\x18\x01" + raw[at + 2 :])
    count = token_counts.UnigramCounter(token_counts.model_path())
    for text in [*WORDS, sentence(1, 4), "a  b ", "naïve 🎉", "x\n\ny"]:
        assert count(text) == len(library.nbest_encode_as_ids(text, 1)[0]), text
    assert count(None) == count("") == 0


def edit_distance_inside(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (p != t))
    return min(row)


def test_passage_distance_matches_dynamic_programming():
    rng = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 20), rng.randint(0, 30)))
        passage, distance = decontaminate.Passage(0, pattern), edit_distance_inside(pattern, text)
        assert passage.edits_in(text) == distance
        for limit in range(len(pattern)):
            found = passage.edits_in(text, limit)
            assert found == distance if distance <= limit else found > limit


def test_benchmark_passages_are_found(spark, odd):
    item = sentence(77, 30)
    edited = item.replace("stone", "stane").upper().replace(" ", "\n")
    docs = spark.createDataFrame([(1, f"{sentence(1, 50)} {item} end"), (2, f"start {edited}"), (3, sentence(2, 200)), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [3, 4]
    assert decontaminate.benchmark_matches(odd, benchmark.limit(0)).count() == 0


def test_every_quote_longer_than_a_passage_and_a_step_is_found():
    item = sentence(78, 40)
    find = decontaminate.Searcher([(7, item)]).find
    size = decontaminate.PASSAGE_CHARS + decontaminate.PASSAGE_STEP
    for start in range(len(item) - size + 1):
        assert 7 in find(f"before {item[start : start + size]} after"), start


def test_short_items_match_whole_words():
    find = decontaminate.Searcher([(1, "Paris"), (2, "no"), (3, "the capital of France")]).find
    assert find("a comparison of nothing with notes") == {}
    assert set(find("Is it Paris? No.")) == {1, 2}
    assert find("(the capitol of france)") == {3: (1, 1)}


def test_edits_are_the_fewest_of_all_copies():
    item = sentence(79, 9)[:80]
    find = decontaminate.Searcher([(7, item)]).find
    edited = item[:30] + "~" + item[31:]
    assert [find(text)[7][1] for text in (edited, f"{edited} and {item}", f"{item} and {edited}")] == [1, 0, 0]


def test_search_matches_comparison_with_every_place():
    rng = random.Random(8)
    items = [(i, " ".join("".join(rng.choice("abcd") for _ in range(6)) for _ in range(20))) for i in range(6)]
    find = decontaminate.Searcher(items).find
    for _ in range(60):
        _, item = rng.choice(items)
        quote = list(item[rng.randrange(40) :][: rng.randrange(60, 140)])
        for _ in range(rng.randrange(12)):
            quote[rng.randrange(len(quote))] = rng.choice("abcd")
        text = decontaminate.normalised(f"{sentence(rng.randrange(99), 8)} {''.join(quote)} {sentence(rng.randrange(99), 8)}")
        expected = {}
        for passage in decontaminate.passages(items):
            distance = edit_distance_inside(passage.text, text)
            if distance <= passage.budget:
                count, fewest = expected.get(passage.item, (0, distance))
                expected[passage.item] = (count + 1, min(fewest, distance))
        assert find(text) == expected


def test_license_names_and_notices(spark):
    texts = ["The MIT license, the mit\nLICENSE. license mit", "Released under an MIT license", "permission is granted free of charge to any person obtaining copy of this software and associated documentation files", None, "mit"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (8, 2, 1, 4, "mit"), (5, 1, 3, 3, "mit"), (18, 0, None, None, ""), (0, 0, None, None, ""), (1, 0, None, None, "")]
    assert [r.labels for r in rows] == ["mit", "mit", "mit", "", ""]


@pytest.mark.parametrize("text, labels", [
    ("Released under the Apache License", "apache"),
    ("Licensed under the MIT License, version 2.0", "mit"),
    ("Licensed under CC BY 4.0", ""),
    ("Licensed under CC BY-SA 4.0", ""),
    ("Licensed under a Creative Commons Attribution 4.0 International License", ""),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the Mozilla Public License", ""),
    ("Released under the MIT", "mit"),
    ("You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/", ""),
    ("You may not use this file except in compliance with the License. You can obtain a copy of the license at usr/src/OPENSOLARIS.LICENSE", ""),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", ""),
    ("You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache"),
    ("Licensed under CC BY-NC-SA 4.0", "cc-by-nc"),
    ("Licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License", "cc-by-nc"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GPL", "gpl"),
])
def test_notices_need_the_name_of_their_license(text, labels):
    prepared = licenses.templates()
    for template in prepared:
        template.prepare({})
    assert licenses.Scanner(prepared)(text)[5] == labels


def test_toxicity_on_held_out_labels(spark, mid_dir):
    scored = toxicity.document_toxicity(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    rank = scored.score.rank()
    toxic = scored.toxic == 1
    assert (rank[toxic].mean() - rank[~toxic].mean()) / len(scored) + 0.5 > 0.85
    assert scored.predicted[~toxic].mean() < 0.05


def test_nearest_examples_match_all_comparisons():
    rng = np.random.default_rng(0)
    weights = rng.uniform(0.1, 3, 60)
    examples = [(n, {int(i): int(rng.integers(1, 4)) for i in rng.choice(60, rng.integers(0, 6), replace=False)}, int(rng.integers(1, 400)), int(rng.integers(0, 2))) for n in range(1500)]
    examples += [(n + 1500, *e[1:]) for n, e in enumerate(examples[:100])]  # copies
    index = toxicity.ExampleIndex([f"t{i}" for i in range(60)], weights, examples)
    dense = np.zeros((len(examples), 61))
    for row, (_, counts, words, _) in enumerate(examples):
        at, values, dense[row, 60] = index.vector(counts, words)
        dense[row, at] = values
    for row, (_, counts, words, _) in enumerate(examples[:60]):
        cosines = dense @ dense[row]
        near, found = index.nearest(*index.vector(counts, words))
        assert np.repeat(found, index.copies[near].astype(int))[: toxicity.NEIGHBOURS] == pytest.approx(np.sort(cosines)[::-1][: toxicity.NEIGHBOURS], abs=1e-5)
        score, evidence = index.score(counts, words)
        assert 0 <= score <= 1 and len(evidence) == min(len(near), toxicity.EVIDENCE)
        assert all(likeness == pytest.approx(cosines[example], abs=1e-5) for example, likeness, _ in evidence)


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    nothing = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "½ ²", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify_languages(nothing, docs).collect()} == {"und"}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_match_counts(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 8)
    monkeypatch.setattr(backoff, "SLICE_BYTES", 8)
    texts = {1: "a b A b c", 2: "a b d", 3: None, 4: "e", 5: "x a b  c", 6: "b\nc a b c"}
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    grams = Counter(tuple(w[i : i + n]) for w in words.values() for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words.values()))

    def score(before: tuple, word: str, longest: int) -> float:
        if longest == 1:
            return max(grams[(word,)] - 1, 0.5) / total
        context = before[len(before) - longest + 1 :]
        if len(before) >= longest - 1 and grams[(*context, word)] > 1:
            return (grams[(*context, word)] - 1) / max(grams[context] - 1, 1)
        return backoff.BACKOFF * score(before, word, longest - 1)

    rows = backoff.backoff_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), order=order).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len(w) for i, w in words.items()}
    for r in rows:
        w = words[r.doc_id]
        logs = [np.log(score(tuple(w[:i]), word, order)) for i, word in enumerate(w)]
        assert r.score == (pytest.approx(np.mean(logs)) if logs else None)


def test_chat_examples_round_trip(spark):
    # Invented turns; some hold text that looks like the template's own marks.
    turns = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<\\|x|>"), (1, 2, "user", None), (1, 3, "assistant", "ok\n"), (1, 4, None, "bye"), (2, 0, "us\ner", ""), (2, 0, "us\ner", "")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.turn, r.reply is not None) for r in examples.collect()) == [(1, 2, True), (1, 4, True), (1, 5, False), (2, 2, False)]
    for row in chat.conversation_digests(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_bpe_matches_the_library(spark):
    import tiktoken

    bpe = byte_bpe.load(byte_bpe.vocabulary_path())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["", " ", "a  b \n c\x00 d", "it's <|endoftext|>", "é" * 400, " " * 300 + "x", "".join(rng.choice("thera ningo\n.") for _ in range(5000)), sentence(5, 300)]
    rows = byte_bpe.encode_documents(spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string"), byte_bpe.vocabulary_path()).collect()
    for row in rows:
        text = texts[row.doc_id] if row.doc_id < 99 else ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_odd_rows_and_empty_tables(spark, odd, mid_dir):
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    path = byte_bpe.vocabulary_path()
    for docs, rows in ((odd, 8), (odd.limit(0), 0)):
        assert simhash.near_duplicate_groups(docs).count() == rows
        assert docs.select(fingerprints.sketch("text")).count() == rows
        assert docs.select(token_counts.token_count(spark, token_counts.model_path(), "text")).count() == rows
        assert licenses.scan_licenses(docs).count() == rows
        assert len(toxicity.score_toxicity(docs, labels).collect()) == rows
        assert decontaminate.drop_contaminated(docs, docs.selectExpr("doc_id item_id", "text")).columns == docs.columns
        assert language.identify_languages(docs, docs).count() == rows
        assert backoff.backoff_scores(docs).count() == max(0, rows - 1)
        assert byte_bpe.encode_documents(docs, path).count() == rows
        for kept in (toxicity.keep_civil(docs, labels), language.keep_identified(docs, docs), simhash.keep_one_per_group(docs)):
            assert kept.columns == docs.columns and kept.count() <= rows
