"""Main texts of hand-made pages, and nearest neighbours against all distances."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.html_text import extract, main_text
from sensorlake.llm.nearest import nearest, search

PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does, on every page of this site.</div>
<div id="content"><h1>Rain &amp; wind</h1><p>It rained, and it <b>blew</b>,
all day long over the hills.<p>Then, at night, the <a href="x">moon</a> rose over the quiet valley.<br></div>
<div class="comments"><p>As a reader, I think this is a nice text, a very nice one indeed.</p></div>
<aside>More</aside><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    text = ("Rain & wind\nIt rained, and it blew, all day long over the hills.\n"
            "Then, at night, the moon rose over the quiet valley.")
    pages = spark.createDataFrame([(1, PAGE, "u"), (2, None, None), (3, "", "u"), (None, "<p>x", "u")],
                                  "page_id long, html string, url string")
    assert sorted((r.page_id or 0, r.text) for r in extract(pages).collect()) == [(0, "x"), (1, text), (2, ""), (3, "")]


def test_articles_in_elements_named_after_surroundings():
    lines = [f"On day {i}, the rain fell, the wind blew, and the river rose by another foot." for i in range(12)]
    whole = "".join(f"<p>{x}</p>" for x in lines)
    parts = "".join(f'<div class="elementor-widget elementor-widget-text-editor"><p>{x}</p></div>' for x in lines)
    around = ('<div class="sidebar"><p>Read our letter, every week, with all the news of the valley.</p></div>'
              "<form><p>Search for words, names, or places in all of our older texts.</p></form>")
    for page in (f'<div class="content with-sidebar"><div>{whole}</div>{around}</div>',
                 f'<div class="post no-comments">{whole}</div>{around}', f"<div>{parts}</div>{around}",
                 f'<form id="page"><div>{whole}</div>{around}</form>'):
        assert main_text(f"<body>{page}</body>").split("\n") == lines
    widgets = "".join(f'<div class="widget-{i}"><p>{x}</p></div>' for i, x in enumerate(lines))
    assert main_text(f"<body>{widgets}</body>").split("\n") == lines


def test_broken_markup():
    assert [main_text(x) for x in ("<", "<p", "a < b", "<script>x", "<!-- x", "<div>" * 3000 + "x")] == ["<", "", "a < b", "", "", "x"]


def test_time_grows_with_the_page_not_with_its_depth():
    deep = ['<div class="ad-{}">text, of some length and more', "<b>x <i>", "<div></i></p>"]
    for part in deep:
        seconds = []
        for n in (2000, 16000):
            page = "".join(part.format(i) for i in range(n))
            start = time.process_time()
            main_text(page)
            seconds.append(time.process_time() - start)
        assert seconds[1] < 24 * max(seconds[0], 0.02)  # eight times the page


def test_stopping_test_skips_vectors_but_few_neighbours():
    rng = np.random.default_rng(4)
    own = rng.standard_normal((4000, 64))
    own /= np.sqrt((own * own).sum(1))[:, None]
    ids = np.arange(4000)
    query, found, _, verified = search(ids, own, ids[::20], own[::20], 1.0, 20)
    scores = own[::20] @ own.T
    scores[np.arange(200), ids[::20]] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len(set(found[query == q]) & set(b)) for q, b in zip(ids[::20], best, strict=True))
    assert hits >= 0.93 * best.size
    assert verified < 0.7 * 200 * 4000


def test_neighbours_reach_most_of_the_nearest(spark):
    rng = np.random.default_rng(2)
    own = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    own[10:40] = own[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(own)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [float("nan")] * 24), (2080, [None] * 24), (None, [1.0] * 24)]
    out = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10)
    found: dict[int, list] = {}
    for r in out.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, best in found.items():
        score = np.round(own @ own[q], 9)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        hits += len({i for i, _ in best} & set(order))
        assert len(best) == 10 and np.allclose([s for _, s in best], [own[i] @ own[q] for i, _ in best], rtol=1e-12)
    assert hits >= 0.95 * 10 * len(found)
    assert nearest(spark.createDataFrame(odd, "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
