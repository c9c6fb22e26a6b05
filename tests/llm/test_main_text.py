"""Main text of made-up pages in several layouts, with and without a marked article."""

from __future__ import annotations

import time

import pytest

from chillwatch.llm import main_text

# Pages made up for the test.
MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav>'
PARTS = ["Pears &amp; plums", "The harvest was <b>good</b> this\n year, growers say.", "Prices fell<br>in every market.", "Short end."]
WANT = "Pears & plums\nThe harvest was good this year, growers say.\nPrices fell in every market.\nShort end."
BODY = f"<h1>{PARTS[0]}</h1>" + "".join(f"<p>{p}</p>" for p in PARTS[1:])
MARKED = (f"<html><head><title>T</title></head><body>{MENU}<div class='ad'>Buy now and save</div><article>{BODY}</article>"
          "<footer>&copy; Growers</footer></body></html>")
PAGES = {
    "marked": MARKED,
    "main": f"<body><header><h2>The Grower</h2></header><main>{BODY}</main><div>Latest news from all over the world</div>",
    "plain": f"<body><div class='top-menu'><a href=x>Home</a></div><div id=content>{BODY}</div><div id='footer'>All rights</div>",
    "divisions": "<body><div class=wrap>" + "".join(f"<div>{p}</div>" for p in PARTS) + "</div><aside>Read on</aside></body>",
    "unclosed": f"<body>{MENU}<article><h1>{PARTS[0]}</h1>" + "".join(f"<p>{p}" for p in PARTS[1:]) + "</article><footer>x",
    "advert within": MARKED.replace("<p>Prices", "<div class='ad-slot'><p>Cheap <a href=x>seeds</a></p></div><script>var p='<p>no</p>'</script><p>Prices"),
    "notices": MARKED.replace("<article>", "<div class=cookie-notice>We use cookies <button>Fine</button></div><article>"),
    "form": MARKED.replace("<p>Short", "<form><label>Your mail</label><input name=q></form><p>Short"),
    "comments": MARKED.replace("</article>", "<section id='comments'><article class='comment'><p>Great read, thanks a lot to the writer!</p>"
                               "</article></section></article>"),
    "comments outside": MARKED.replace("<footer>", "<div class='comment-list'><article><p>Great read, thanks!</p></article></div><footer>"),
    "unclosed advert": f"<body><div class=ad>Buy now<article class='post has-sidebar'>{BODY}</article>",
    "quoted bracket": MARKED.replace("<b>", "<b title=\"a > b\">").replace("<p>Short", "<!-- <p>hidden</p> --><p hidden>Not shown</p><p>Short"),
    "capitals": MARKED.replace("article>", "ARTICLE>").replace("<p>", "<P>"),
}


@pytest.fixture(scope="module")
def scores():
    return main_text.weights(main_text.count_kinds(MARKED))


@pytest.mark.parametrize("name", PAGES)
def test_layouts(scores, name):
    assert main_text.main_text(PAGES[name], scores) == WANT
    assert main_text.main_text(PAGES[name], main_text.weights({})) == WANT


def test_odd_pages(scores):
    read = lambda page: main_text.main_text(page, scores)
    assert [read(None), read(""), read("<p> </p>"), read("<"), read("<p")] == ["", "", "", "<", ""]
    assert read("just words") == "just words"
    assert read("a &lt;p&gt; b&nbsp;c &eacute &unknown;") == "a <p> b c é &unknown;"


def test_best_stretch_is_the_best_of_all(scores):
    """The scan against all stretches of a page without a marked article."""
    page = "<div>one</div><ul><li>two</li></ul><p>three four</p><div><div><div><div>five six seven</div></div></div></div><p>eight</p>"
    pieces = main_text.read_page(page)
    value = [main_text._size(p.text) * scores[p.kind] if p.text else scores[p.kind] for p in pieces]
    best = max(((sum(value[a:b]), b - a, a, b) for a in range(len(value)) for b in range(a + 1, len(value) + 1)))
    want = [p.text for p in pieces[best[2] : best[3]] if p.text]
    assert main_text.main_text(page, scores).split("\n") == want


def test_time_grows_with_the_page_only(scores):
    for part in ['<a "', "<div>", "<div><p>a", "<p><table><td><div>", "<", "<!--", "<script>", "</p>", "<b class='ad'>", "&amp"]:
        start = time.process_time()
        main_text.main_text(part * 30_000, scores)
        assert time.process_time() - start < 5, part


def test_tables(spark):
    rows = [(1, "u", MARKED, "old", 5), (1, "u", MARKED, None, 5), (None, None, None, None, None), (2, "v", PAGES["plain"], "x", 1)]
    schema = "page_id long, url string, html string, text string, n_chars int"
    found = main_text.extract(spark.createDataFrame(rows, schema)).orderBy("page_id").collect()
    assert [tuple(r) for r in found] == [(None, None, "", 0), *[(i, u, WANT, len(WANT)) for i, u in [(1, "u"), (1, "u"), (2, "v")]]]
    assert main_text.extract(spark.createDataFrame([], schema)).count() == 0
