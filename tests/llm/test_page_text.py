"""Main text of small pages made up for the tests."""

import pytest

from uapace.llm.page_text import extract_text, main_text

LONG = "Enough words to be read as a piece of running text, without any links in it."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("only words &amp; signs", "only words & signs"),
        ("<p>one<p>two<br>three", "one\n\ntwo three"),
        ("<nav><a href=/>Home</a></nav><footer>&copy;</footer>", ""),
        ("<script>var t='</p>'</script><style>p{}</style><!-- note --><p>a&nbsp;\n b</p>", "a b"),
        (f"<article><h1>T</h1><p>Of.</p><p>{LONG}</p></article><aside><article>more</article></aside>", f"T\n\nOf.\n\n{LONG}"),
        (f"<main><header><h1>T</h1></header><p>{LONG}<section class='reader-comments'><p>{LONG}{LONG}</main>", f"T\n\n{LONG}"),
        (f"<header><h1>Site</h1></header><div id=content><h1>T</h1><p>{LONG}</p></div>", f"T\n\n{LONG}"),
        (f"<body class=with-sidebar><div class=cookieNotice>{LONG}</div><div><p>{LONG}</div>", LONG),
        (f"<form id=page><article>{LONG}<form><input value=x>Name</form></article></form>", LONG),
        (f"<div><a>one two</a> <a>three four</a> <a>five</a></div><h1>T</h1><div><p>{LONG}<p>{LONG}</div>", f"T\n\n{LONG}\n\n{LONG}"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\n\nb\n\nc\n\nd"),
        ("<article>a <span class=ad>x <b>y</b></span>b<script>1</script>c<aside>z</aside>d</article>", "a bc\n\nd"),
        ("<p>cut off <b", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
)
def test_keeps_the_article_alone(html, text):
    assert main_text(html) == text


def test_returns_every_page_with_the_columns_asked_for(spark):
    rows = [(1, None, "u", "x"), (2, "<p>é" * 3, "u", "x"), (2, "<p>é" * 3, "u", "x"), (None, f"<p>{'a ' * 100_000}", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    got = extract_text(pages, ["page_id", "url"]).collect()
    assert sorted((r.page_id or 0, r.url or "", len(r.text), r.n_chars) for r in got) == [
        (0, "", 199_999, 199_999),
        (1, "u", 0, 0),
        (2, "u", 7, 7),
        (2, "u", 7, 7),
    ]
    assert extract_text(pages.limit(0), ["page_id"]).collect() == []
