"""The pages below are made up for the tests."""

import pytest

from tabprobe.llm.main_text import extract, main_text

LONG = "Some words of an article that go on for quite a while, as articles do, until they end at last in a full stop."


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain", "plain"),
        ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>Hi</h1><p>a <b>b\n c</b>d<br>e</article><footer>f</footer>", "Hi a b cd e"),
        (f"<div class='menu-top'><ul><li>x</ul></div><div><h1>Head</h1><p>{LONG}</p><p>End.</p></div><div id=comments><p>{LONG}</p></div>", f"Head {LONG} End."),
        (f"<header><h1>Site</h1></header><main><p>One</p><aside>{LONG}</aside><form>Mail<input></form><p>Two</p></main><p>{LONG}", "One Two"),
        ("<article><script>var t='</p>';</script><!-- <p>no</p> --><p>1 &lt; 2 &amp;amp; 3&nbsp;4</p></arti", "1 < 2 &amp; 3 4"),
        ("<article><p>cut <a href='x", "cut"),
        ("<ARTICLE><P title='a>b'>x</P></ARTICLE>", "x"),
        ("<article><p>a</p><section class='comments'><article>reply</article></section><p>b</p></article>", "a b"),
        ("<article><script>never closed <p>x</p>", ""),
        ("<article class='post has-sidebar'><p>a</p></article>", "a"),
        ("<article><div class='article-header'><h1>Title</h1></div><p>a</p></article>", "Title a"),
        (f"<div><h1>Title</h1><div class='ad'>{LONG}</div><p>{LONG}</p><form>Mail</form><p>End.</p></div>", f"Title {LONG} End."),
        ("<div class='layout-sidebar-right'><article><p>a</p></article><div class='sidebar'>b</div></div>", "a"),
        ("<div class='content-with-menu'><p>a</p><ul class='site-menu'><li>b</ul></div>", "a"),
    ],
)
def test_extracts_the_article(page, text):
    assert extract(page) == text


def test_long_damaged_pages_take_linear_time():
    for page in ("<" * 300_000, "<p " * 100_000, "<!--" * 100_000, "<div>" * 100_000, "<a href='" * 50_000):
        extract(page)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, "u", "<p>a</p>", None), (None, "u", "", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.text for r in main_text(df).collect()) == ["", "", "a"]
    assert main_text(df.limit(0)).count() == 0
