"""Vector groups and search against brute force; main text of made-up pages."""

import time

import numpy as np
import pytest

from clipstat.llm import embedding_dedup, html_text, vector_search
from clipstat.llm.page_layouts import labelled_pages

SCHEMA = "vec_id long, embedding array<float>, label int"
#: Vectors that take no part.
ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 8, 1), (903, [float("nan")] * 8, 1), (904, [None] + [1.0] * 7, 1)]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    x = random.normal(size=(300, 8))
    x[100:180] = x[7] + random.normal(size=(80, 8)) * 0.15
    x[200:204] = x[3]
    return x.astype(np.float32)


def _table(spark, vectors):
    rows = [(i, v.tolist(), None if i % 50 == 49 else i % 2) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_vector_groups_equal_brute_force(spark, work, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    label = np.array([-i if i % 50 == 49 else i % 2 for i in range(len(units))])
    near = (units @ units.T >= 0.96) & (label[:, None] == label) & ~np.eye(len(units), dtype=bool)
    group = list(range(len(units)))
    for i, j in zip(*np.nonzero(near)):
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(_table(spark, vectors), work, 0.96).collect()}
    assert [found[i].component_id for i in range(len(units))] == group
    assert [found[i].n_links for i in range(len(units))] == near.sum(axis=1).tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, *_ in ODD)


def test_search_finds_the_nearest(spark, work, vectors):
    table = _table(spark, vectors)
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0"), work, 5).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 300, 10):
        cosine = units @ units[q]
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], cosine[[r.vec_id for r in own]])
        cosine[q] = -2
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(300), -cosine))[:5].tolist()))
    assert hits >= 0.95 * 5 * 30 and not {r.vec_id for r in rows} & {i for i, *_ in ODD}


def test_few_and_no_vectors(spark, work):
    two = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 1.0], 1)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(two, two.where("vec_id = 1"), work).collect()] == [(1, 2)]
    assert embedding_dedup.near_vectors(two.where("false"), work).count() == 0


def test_main_text(spark):
    # Made-up pages.
    page = ("<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<article><h1>Caf&eacute; &amp; co</h1><p>One  <b>bold</b>\nline.<br>Next<p>Two.<div class='ad'>Buy this now.</div>"
            "</article><div class=comments><p>Nice words, thanks.</p></div><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(rows).collect()}
    text = "Café & co\nOne bold line. Next\nTwo."
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0)


@pytest.mark.parametrize("before", [
    "<svg class='icon' viewBox='0 0 1 1'/>", "<SVG/>", "<svg title='a > b' />", "<svg width='1'>", "<title-block></title-block>",
    "<svg-icon name='x'></svg-icon>", "<svg><title>Icon</title><path d='M0'/></svg>", "<script>var a = '<p>no</p>'</script>"])
def test_hidden_tags_end_before_the_article(before):
    blocks = html_text.leaf_blocks(f"<body>{before}<article><p>One.</p><p>Two.</p></article>")
    assert [b.text for b in blocks] == ["One.", "Two."]


def test_unseen_layouts():
    model, wrong, total = html_text.layout_model(), 0, 0
    for page, main in labelled_pages(150, seed=9):
        blocks = html_text.leaf_blocks(page)
        wrong += sum(g != (b.text in main) for b, g in zip(blocks, model.decode(blocks)))
        total += len(blocks)
    assert wrong < 0.01 * total


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<script ", "<svg ", "<!", "<p class=x "])
def test_unclosed_tags_take_linear_time(broken):
    """Made-up pages; searching to the end from every tag would take many minutes."""
    began = time.process_time()
    blocks = html_text.leaf_blocks("<p>before</p>" + broken * 60_000)
    assert blocks[0].text == "before" and time.process_time() - began < 20
