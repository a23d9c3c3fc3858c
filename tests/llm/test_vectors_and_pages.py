"""Vector links against brute force, and main texts of made-up pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from candlekit.llm import embedding_dedup, html_extraction
from candlekit.llm.html_extraction import extracted, main_text, minimum_cut


def test_links_match_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = r.standard_normal((40, 16))
    vectors = [c + 0.05 * r.standard_normal(16) for c in centres for _ in range(5)] + [centres[0]] * 30
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    got = {x.vec_id: x for x in embedding_dedup.near_vectors(table.repartition(3)).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    assert all(got[i].n_links == near[i].sum() - 1 for i in range(len(rows)))
    assert all(got[i].component_id == np.flatnonzero(near[i])[0] for i in range(len(rows)))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert embedding_dedup.near_vectors(table.filter("false")).count() == 0


def test_blocks_of_a_large_bucket_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 10)
    r = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.ones(8) + 0.01 * r.standard_normal(8)]) for i in range(75)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(x.n_links, x.component_id) for x in got} == {(74, 0)}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>My site</header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies to make this site better for all.</div>
<main><h1>Title</h1><p>First &amp; <i>be</i>st paragraph,<br>with two lines.</p><script>x("<p>no</p>")</script>
<div class="ad">Buy now!</div><p>Second &eacute;.</main><aside>Popular</aside>
<section id="comments"><article><p>I liked reading this one a lot!</p></article></section><form>Mail</form><footer>(c)</footer></body></html>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (PAGE, "Title First & best paragraph, with two lines. Second é."),
        ("<p>Only text.<p>More of it.", "Only text. More of it."),
        ("plain", "plain"),
        ("", ""),
        (None, ""),
        ("<nav>Home</nav>", ""),
        ("<p>unclosed <b>bold</p></div>end", "unclosed bold end"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_cut_is_the_cheapest():
    r = np.random.default_rng(6)
    for _ in range(40):
        scores = r.normal(0, 2, 7).tolist()
        ties = {(i, j): float(r.uniform(0, 2)) for i in range(7) for j in range(i + 1, 7) if r.random() < 0.5}

        def cost(side, scores=scores, ties=ties):
            return sum(abs(s) for s, c in zip(scores, side, strict=True) if (s > 0) != c) + sum(
                w for (i, j), w in ties.items() if side[i] != side[j]
            )

        best = min(cost([bool(k >> i & 1) for i in range(7)]) for k in range(128))
        assert cost(minimum_cut(scores, ties)) == pytest.approx(best)


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in extracted(pages).collect()}
    assert got[1].n_chars == len(got[1].text) > 40 and got[2].text == "" and got[2].n_chars == 0


STORY = "<h2>Notes</h2><p>The river rose by two metres last night, and the old bridge was closed to all traffic.</p><p>See map</p>"


@pytest.mark.parametrize("name", ["share-price-report", "header-image-caption", "article-hidden-gems", "ad-free-text", "related-work"])
def test_names_that_only_mention_boilerplate(name):
    want = "Notes The river rose by two metres last night, and the old bridge was closed to all traffic. See map"
    assert main_text(f'<nav>Home</nav><article><div class="{name}">{STORY}</div></article>') == want
    assert main_text(f'<nav>Home</nav><div class="{name}">{STORY}</div><div class="site-footer">All rights reserved.</div>') == want


def test_neighbours_decide_doubtful_blocks():
    blocks = html_extraction.Blocks(f'<div class="related-work">{STORY}</div><ul><li><a>Home</a><li>Map<li><a>Help</a></ul>').blocks
    alone = [html_extraction.score(b) > 0 for b in blocks]
    content = minimum_cut([html_extraction.score(b) for b in blocks], html_extraction.ties(blocks))
    assert content == [True, True, True, False, False, False] != alone


def test_deeply_nested_pages_take_linear_time():
    started = time.monotonic()
    deep = "<div>x" * 100_000
    assert main_text(f"<article>{deep}<p>Last words.</p></article>").endswith("x Last words.")
    assert main_text("<p><b>" * 50_000 + "end.") == "end."
    assert time.monotonic() - started < 30
