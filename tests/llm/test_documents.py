"""Line dedup, near duplicates, packing, sharding, licences, mixing and quality on small built documents."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipstat.llm import licenses, line_dedup, mixing, packing, quality, sharding, shingle_join

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n", "one", "A" * 70_000, "x\x0b\x0cy\r\n", "é" * 12]


@pytest.mark.parametrize("ansi, least", [("true", 1_000), ("false", 1_000), ("true", 0), ("false", 60)])
def test_lines_equal_brute_force(spark, docs, work, prose, monkeypatch, ansi, least):
    """With ``least`` 0 all lines count as frequent, with 1,000 none, with 60 some."""
    monkeypatch.setattr(line_dedup, "LEAST_FREQUENT", least)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    pick = random.Random(1)
    lines = [prose(k, 3) for k in range(30)] + ["short", "", " padded line here ", "PADDED line HERE\r"]
    texts = ODD + ["\n".join(pick.choices(lines, k=pick.randint(1, 90))) for _ in range(60)]
    first = {}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    table = docs(texts).withColumn("n_lines", F.lit("clash")).withColumn("pos", F.lit(1))
    for r in line_dedup.drop_repeated_lines(table, work).collect():
        before = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in before if len(key(x)) < 10 or first[key(x)] == r.doc_id]
        assert (r.text or "").split("\n") == (kept or [""])
        assert (r.n_lines, r.n_dropped) == (len(before), len(before) - len(kept))
    spark.conf.unset("spark.sql.ansi.enabled")


def test_unrelated_texts_share_no_chunks():
    random, seen, n = np.random.default_rng(2), {}, 0
    for doc in range(12_000):
        shingles = np.unique(random.integers(0, 2**63, 200, dtype=np.uint64))
        keys = shingle_join.chunk_keys(shingles, 80)
        n += len(keys)
        for key in keys.tolist():
            assert seen.setdefault(key, doc) == doc
    assert n > 100_000


def test_other_columns_come_back_unchanged(spark):
    big = 1152921504606846977
    df = spark.createDataFrame([(1, "some text here", big, 3), (2, None, None, 4), (3, "", -big, 5)],
                               "doc_id long, text string, size long, score int")
    model = quality.fit(*quality.passage_features(["a good text", "bad !!!"]), np.array([1.0, 0.0]), epochs=1)
    scored = quality.score_quality(df, model)
    labelled = mixing.label_topics(df, np.eye(2, mixing.FEATURES))
    for found in (scored, labelled):
        assert [r["size"] for r in found.orderBy("doc_id").collect()] == [big, None, -big]
    assert scored.schema["score"].dataType.typeName() == "double"
    assert [r["n_tokens"] for r in labelled.orderBy("doc_id").collect()] == [3, 0, 0]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, work, prose, size, percent):
    texts = ODD + ["two words", "Two  WORDS", "\ttwo words\n"]
    for k in range(12):
        words = prose(k, 20 * (k + 1)).split()
        texts.append(" ".join(words))
        for copy in range(4):
            edited, pick = list(words), random.Random(100 * k + copy)
            for _ in range(copy * len(words) // 60):
                edited[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(edited))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in shingle_join.near_duplicates(docs(texts), work, size, percent).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_short_texts_with_words_added_at_either_end(docs, work, prose, size, percent):
    texts, group = [], []
    for n in range(1, 31):
        for added in (1, 2, 3):
            text, more = prose(10 * n + added, n + size - 1), prose(1_000 + 10 * n + added, added)
            first = len(texts)
            texts += [text, f"{text} {more}", f"{more} {text}"]
            group += [first] * 3 if 100 * n >= percent * (n + added) else [first, first + 1, first + 2]
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs(texts), work, size, percent).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_large_group_is_compared_in_blocks(docs, work, prose, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", 7)
    words = prose(5, 120).split()
    texts = [" ".join([*words[:k], "other", *words[k + 1:]]) for k in range(0, 120, 3)]
    found = shingle_join.near_duplicates(docs(texts), work, 3, 90).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_packing_keeps_every_token(docs, work, prose):
    from tokenizers import Tokenizer
    texts = ODD + [prose(k, 40 * k) + ", İt's. a\x01b" for k in range(30)]
    packed = packing.pack(work.table("pieces", packing.token_pieces(docs(texts), TOKENIZER, 256)), 256).toPandas()
    for i, found in enumerate(Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts],
                                                                          add_special_tokens=False)):
        ids = np.array([*found.ids, 0], "<u4")
        own = packed[packed.doc_id == i].sort_values("piece")
        assert [(r.start, r.length, r.ids_crc32) for r in own.itertuples()] == [
            (a, len(ids[a:a + 256]), zlib.crc32(ids[a:a + 256].tobytes())) for a in range(0, len(ids), 256)]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 256
    assert packed.sequence_id.nunique() <= packed.length.sum() / 256 * 1.05 + 1


def test_minimax_capacity_equals_brute_force():
    from itertools import combinations
    pick = random.Random(2)
    for _ in range(60):
        sizes, shards = [pick.choice([0, 1, 2, 5, 9, 30]) for _ in range(pick.randint(1, 8))], pick.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        cuts = sharding.minimax_cuts(sizes, shards)
        assert cuts == sorted(cuts) and len(cuts) == shards - 1
        assert largest(cuts) == min(largest(c) for c in combinations(sorted([*range(len(sizes) + 1)] * 3), shards - 1))


def test_shards_keep_equal_texts_together(docs, work):
    texts = ODD + [f"text {k % 90}" for k in range(400)]
    rows = sharding.assign_shards(docs(texts), work, 5).toPandas()
    slots = rows.groupby("shard").slot.apply(sorted)
    assert all(s == list(range(len(s))) for s in slots) and len(rows) == len(texts)
    assert rows.assign(text=[texts[i] or "" for i in rows.doc_id]).query("text != ''").groupby("text").shard.nunique().max() == 1


def test_licence_notices(docs):
    texts = ODD + ["Some words.\nReleased under the MIT License.\nMore words.", "licensed under the apache license version 2.0",
                   "This work is licensed under the GNU General Public License, version 2.",
                   licenses.TEMPLATES["ISC"][0].replace(" hereby", "\nhereby") + "\n\nother text", "the MIT in Boston"]
    found = sorted((r.doc_id - len(ODD), r.license) for r in licenses.scan_licences(docs(texts)).collect())
    assert found == [(0, "MIT"), (1, "Apache-2.0"), (2, "GPL-2.0"), (3, "ISC")]


def test_licence_notices_in_running_text(docs):
    texts = ["Copyright 2024 Example. Released under the MIT License. See the LICENSE file for details.",
             "This tool is released under the MIT license and its manual is licensed\nunder CC BY-SA 4.0, as are all drawings.",
             "The film was released under the title of the book, with a license to all cinemas."]
    found = sorted((r.doc_id, r.license, r.passage) for r in licenses.scan_licences(docs(texts)).collect())
    assert found == [(0, "MIT", "released under the mit license"), (1, "CC-BY-SA-4.0", "licensed under cc by sa 4 0"),
                     (1, "MIT", "released under the mit license")]


def test_every_template_names_its_own_licence(docs):
    known = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    found = {r.doc_id: r.license for r in licenses.scan_licences(docs([text for _, text in known])).collect()}
    assert all(name in found[i].split(" OR ") for i, (name, _) in enumerate(known))
    assert {x for x in found.values() if " OR " in x} == {"BSD-2-Clause OR BSD-3-Clause"}
    assert {"AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC-BY-ND-4.0"} <= set(found.values())


def test_raking_meets_the_marginals(spark, work):
    tokens = np.random.default_rng(3).integers(50, 1000, (4, 3, 2)).astype(float)
    targets = [np.array([.3, .3, .2, .2]), np.array([.4, .3, .3]), np.array([.5, .5])]
    cells = spark.createDataFrame([(*map(str, at), float(n)) for at, n in np.ndenumerate(tokens)],
                                  "a string, b string, c string, tokens double")
    tables = {c: spark.createDataFrame([(str(k), float(x)) for k, x in enumerate(t)], "value string, share double")
              for c, t in zip("abc", targets)}
    kept = np.zeros(tokens.shape)
    for r in mixing.rake(cells, tables, 0.4 * tokens.sum(), work, tolerance=1e-8).collect():
        kept[int(r.a), int(r.b), int(r.c)] = r.tokens * r.probability
    for axis, target in enumerate(targets):
        shares = np.moveaxis(kept, axis, 0).reshape(len(target), -1).sum(axis=1) / kept.sum()
        assert np.allclose(shares, target, atol=1e-6)
    assert kept.sum() == pytest.approx(0.4 * tokens.sum())


def test_every_source_has_a_target_of_its_own(spark):
    """A thousand equal sources are kept alike; beside a large one, small ones are kept whole."""
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('s', id % 1000) source", "'en' lang", "10L n_tokens")
    kept = mixing.mix_to_targets(docs, {c: mixing.tempered(docs, c, 0.7) for c in ("source", "lang")}, 0.6)
    chances = {r.source: r.probability for r in kept.select("source", "probability").distinct().collect()}
    assert len(chances) == 1_000 and np.allclose(list(chances.values()), 0.6, atol=1e-6)
    large = docs.withColumn("source", F.expr("if(doc_id < 15000, 'large', source)"))
    kept = mixing.mix_to_targets(large, {"source": mixing.tempered(large, "source", 0.7)}, 0.6)
    chances = {r.source: r.probability for r in kept.select("source", "probability").distinct().collect()}
    assert len(chances) == 1_001 and chances.pop("large") == pytest.approx(7 / 15) and set(chances.values()) == {1.0}


def test_topics_are_learned_from_all_documents(docs, prose):
    texts = ODD + [f"{prose(k % 2, 40)} {prose(k, 5)}" for k in range(5_000)]
    centres = mixing.learn_topics(mixing.word_profiles(docs(texts)), topics=2, steps=3)
    profile, counts = mixing._word_profile(texts)
    nearest = (profile @ centres.T).argmax(axis=1)
    assert len(set(nearest[len(ODD)::2])) == len(set(nearest[len(ODD) + 1::2])) == 1 and nearest[-1] != nearest[-2]
    for k in range(2):
        total = profile[(nearest == k) & (counts > 0)].sum(axis=0)
        assert np.allclose(centres[k], total / np.linalg.norm(total), atol=1e-9)


def test_mixture_of_odd_rows_repeats_itself(docs, work, prose):
    table = docs(ODD + [prose(k, 30) for k in range(200)]).withColumn("topic", F.lit(7))
    first = mixing.mixture(table, work).toPandas()
    assert first.n_tokens.sum() > 0 and first.probability.between(0, 1).all()
    labelled = mixing.label_topics(table, np.eye(2, mixing.FEATURES))
    targets = {"source": {"s0": 1.0}}
    kept = [sorted(r.doc_id for r in mixing.mix_to_targets(labelled, targets, 0.2).collect()) for _ in range(2)]
    assert kept[0] == kept[1] and all(i % 3 == 0 for i in kept[0]) and kept[0]


def test_quality_is_learned_from_document_labels(spark, docs, prose):
    good = [prose(k, 150) for k in range(240)]
    bad = [t if k % 2 else " ".join(w + "###" if i > 75 else w for i, w in enumerate(t.split())) for k, t in enumerate(good)]
    table = docs(bad + ODD)
    labels = spark.createDataFrame([(k, k % 2) for k in range(240)] + [(None, 1), (3_000, None)], "doc_id long, quality int")
    scored = quality.score_quality(table, quality.train_quality(table, labels)).withColumn("held", quality.held_out())
    rows = [r for r in scored.collect() if r.held and r.doc_id < 240]
    assert np.mean([(r.score >= 0.7) == bool(r.doc_id % 2) for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_gradients_match_finite_differences():
    random_ = np.random.default_rng(0)
    x, starts, labels = random_.normal(size=(9, quality.FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    model = quality.fit(x, starts, labels, width=4, epochs=2)

    def loss():
        y = model._forward(x, starts)["y"]
        return -np.mean(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    for name, g in model.gradients(x, starts, labels).items():
        w, at = model.weights[name], tuple(0 for _ in g.shape)
        w[at] += 1e-5
        high = loss()
        w[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(g[at], abs=1e-6)
        w[at] += 1e-5


def test_empty_tables(spark, docs, work):
    none = docs([])
    assert line_dedup.drop_repeated_lines(none, work).count() == 0
    assert sharding.assign_shards(none, work, 3).count() == 0
    assert licenses.scan_licences(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(none, quality.train_quality(none, labels)).count() == 0


def test_empty_tables_of_joins_and_samples(spark, docs):
    from clipstat.llm.storage import Workspace
    none = docs([])
    assert shingle_join.near_duplicates(none, Workspace(spark, "test")).count() == 0
    assert mixing.mixture(none, Workspace(spark, "test")).count() == 0
    pieces = spark.createDataFrame([], "doc_id long, piece int, start long, length long, ids_crc32 long")
    assert packing.pack(pieces).count() == 0
