"""Page texts and vector operators, held against plain versions over small made-up rows."""

import numpy as np
import pytest

from starmart.llm import embedding_dedup, html_text, neighbours
from starmart.llm.buckets import deal_buckets
from starmart.llm.components import connected_components

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu {0}</a></li></ul></nav><div class="ad">Buy {0}</div>
<article><h1>Title&nbsp;{0}</h1><p><b>One &amp; two<br>
 lines<p>Three {0} &lt; 4</p><p>Read our rules</p><div class="comments"><p>First!</p></div></article><footer>&copy; {0}</footer>"""


def test_pages_keep_the_article_alone(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(25)]
    rows += [(50 + i, f"https://c.example/{i}", PAGE.format(i).replace("article>", "div>")) for i in range(25)]
    odd = [(100, None, None), (101, "nonsense", ""), (102, "http://b.example/", "<div>Only <i>this</i></div><form>x</form>"), (103, "http://b.example", "a < b <p title='>'>c")]
    found = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame([*rows, *odd], "page_id long, url string, html string")).collect()}
    # Texts on every page of the host belong to its template, inside an article element too.
    assert found[7].text == "Title 7\n\nThree 7 < 4" and found[7].n_chars == len(found[7].text)
    assert found[57].text == "Title 7\n\nThree 7 < 4"
    assert [found[i].text for i in (100, 101, 102, 103)] == ["", "", "Only this", "a < b\n\nc"]
    assert html_text.main_text(PAGE.format(1)) == "Title 1\n\nOne & two lines\n\nThree 1 < 4\n\nRead our rules"


def test_templates_inside_articles_come_from_different_pages(spark):
    page = "<main><p>Text {0}</p><ul><li><a href='/{0}'>More {0}</a></ul><p>Share this</p></main><footer>{1}</footer>"
    rows = [(i, f"https://small.example/{i}", page.format(i, i)) for i in range(6)]
    # Copies of one article that differ outside it, and six pages with other markup.
    rows += [(10 + i, f"https://copies.example/{i}", f"<article><h2>Copied</h2><h2>Note {i // 29}</h2></article><footer>{i}</footer>") for i in range(30)]
    rows += [(40 + i, f"https://copies.example/{i}", f"<article><p>Text {i}</p></article>") for i in range(6)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == [f"Text {i}" for i in range(6)]
    assert found[10] == "Copied\n\nNote 0" and found[40] == "Text 0"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='has-sidebar'><article><p>All of it</article><div class=sidebar>No</div></div>", "All of it"),
        ("<main><h1>A</h1><div id=search-page><h2>B</h2><article>All of it</article></div></main>", "A\n\nB\n\nAll of it"),
        ("<article>All of it</article><div class=related><article>No</article></div>", "All of it"),
        ("<div class=banner><main>All of it<div class=share>No, not this</div></main></div>", "All of it"),
        ("<div class='layout share'><article>It</article><div class=comments><article>No, not this</article></div></div>", "It"),
        ("<h1>A</h1><div class='page with-sidebar'><p>All of it</p><div class=sidebar>No</div></div>", "A\n\nAll of it"),
        ("<div class=search-page><p>All of it</p><div class=share>No, not this</div></div>", "All of it"),
        ("<p>Only this</p><div class=cookies>No, not this text</div>", "Only this"),
    ],
)
def test_wrappers_of_the_article_are_not_left_out(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><meta charset=utf-8><title>No</title><body><p>All of it</p></body></html>",
        "<html><head><title>No</title>\n<link rel=icon><p>All of it",
        "<html><head><title>No</title>All <b>of</b> it",
        "<html><head>\n<style>p{}</style></head><body><svg viewBox='0 0 1 1' /><p>All of it</p><svg><text>No</text></svg>",
        "<svg/><title-bar></title-bar><p>All of it",
    ],
)
def test_omitted_and_self_closed_tags_lose_no_text(page):
    assert html_text.main_text(page) == "All of it"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(0)
    centres = random.standard_normal((40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + random.standard_normal(16) * (0.05 + 0.004 * i / 10)]) for i in range(400)]
    rows += [(500 + i, rows[3][1]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 16), (902, [1.0, None] * 8), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (905, [1.0]), (906, [])]
    return rows, odd, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")


def test_vector_links_match_all_pairs(vectors):
    rows, odd, table = vectors
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    component = ids.copy()
    for _ in range(50):
        component = np.array([component[n].min() for n in near])
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    exact = sum(found[i].n_links == n - 1 for i, n in zip(ids.tolist(), near.sum(axis=1), strict=True))
    assert exact >= 0.97 * len(ids)
    assert all(found[i].component_id == c and found[i].kept == (i == c) for i, c in zip(ids.tolist(), component, strict=True))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd)


def test_neighbours_match_a_full_search(vectors):
    rows, _, table = vectors
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for r in neighbours.nearest_neighbours(table, "vec_id % 20 = 0", 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    asked = [i for i in ids.tolist() if i % 20 == 0]
    hits = 0
    for q in asked:
        score = (x * x[ids == q][0]).sum(axis=1)
        score[ids == q] = -np.inf
        best = np.lexsort((ids, -score))[:10]
        hits += len(set(ids[best].tolist()) & {i for i, _ in found[q]})
        assert all(s == pytest.approx(score[ids == i][0], abs=1e-12) for i, s in found[q])
    assert set(found) == set(asked) and hits >= 0.9 * 10 * len(asked)


def test_small_tables_give_all_neighbours(spark):
    x = np.random.default_rng(5).standard_normal((40, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for n in (15, 40):
        found = neighbours.nearest_neighbours(table.where(f"vec_id < {n}"), "vec_id < 5").orderBy("query_id", "rank").collect()
        for q in range(5):
            best = [i for i in np.argsort(-(x[:n] @ x[q])).tolist() if i != q][:20]
            assert [r.vec_id for r in found if r.query_id == q] == best


def test_no_vectors(vectors):
    table = vectors[2].limit(0)
    assert embedding_dedup.near_duplicate_vectors(table).count() == 0
    assert neighbours.nearest_neighbours(table, "true").count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(20)}


def test_large_buckets_are_cut_but_every_pair_meets_once(spark):
    dealt = deal_buckets(spark.createDataFrame([(1, i) for i in range(50)] + [(2, 99)], "bucket long, member long"), limit=10).collect()
    cells = {}
    for r in dealt:
        cells.setdefault(r.cell, []).append((r.member, r.side))
    met = [frozenset((a, b)) for rows in cells.values() for i, (a, s) in enumerate(rows) for b, t in rows[:i] if s == 0 or s != t]
    assert len(met) == len(set(met)) == 50 * 49 // 2 and max(map(len, cells.values())) < 40
