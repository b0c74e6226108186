"""Main texts of small made-up pages whose article is known."""

from __future__ import annotations

import time

import pytest

from listenlake.llm.html_text import article_text, extract_text, own_path, read_page

WORDS = "Some running text of the article that goes on for a while"


def alone(page: str) -> str:
    return article_text(read_page(page), [])


@pytest.mark.parametrize("page,text", [
    ("", ""),
    ("just text", "just text"),
    (f"<p>{WORDS}<p>a&nbsp;&lt;b&gt;  &amp\n c<br>d", f"{WORDS}\na <b> & c d"),
    (f"<head><title>T</title><body><header>Site <a href=/>home</a></header><article><header><h1>Title</h1></header><p>{WORDS}</p>"
     "<aside>see also</aside><form>mail</form></article><footer>&copy;</footer>", f"Title\n{WORDS}"),
    (f"<title>x<p></title><div class='no-sidebar post-17'><p>{WORDS}</p><script>if (a<b) '</p>'</script><style>p{{}}</style>"
     f"<!-- <p>no --><ul><li>one<li>two</ul></div><div id=sidebar><p>{WORDS * 3}</div><div class='commentList'>{WORDS * 3}</div>",
     f"{WORDS}\none\ntwo"),
    (f"<html><head><meta charset=x><p>{WORDS}</p><div hidden class=cookie-notice>We use cookies</div>", WORDS),
    (f"<nav>{WORDS}</nav><footer>end</footer>", ""),
    (f"<article><p>{WORDS}</p><article class=comment>{WORDS}</article></article>", WORDS),
    (f"<td>{WORDS}</div></span></td x='", WORDS),
])
def test_single_page(page, text):
    assert alone(page) == text


def test_pages_are_read_where_their_host_has_its_text(spark):
    page = lambda article, rest, n: f"<body><div class='main{n}'>{article}</div><div class=replies>{rest}</div>"
    usual = [("http://A.example/x", page(f"<p>{WORDS}</p>" * 3, "ok", n), "ignored", n) for n in range(5)]
    odd = [("https://u@a.example:80?q", page("<p>Short.</p>", WORDS * 9, 7), "ignored", 10),  # replies outweigh the article
           ("http://b.example", page("<p>Short.</p>", WORDS * 9, 7), "ignored", 11),  # another host
           (None, page("<p>Short.</p>", WORDS * 9, 7), "ignored", 12), ("http://a.example", None, None, 13),
           ("http://a.example", f"<body><p>{WORDS}", None, None), ("http://a.example", f"<body><p>{WORDS}", None, None)]
    pages = spark.createDataFrame(usual + odd, "url string, html string, text string, `a.b` int")
    found = extract_text(pages)
    assert found.columns == ["url", "html", "a.b", "text"]
    texts = sorted(((r["a.b"] if r["a.b"] is not None else 99, r["text"]) for r in found.collect()))
    assert texts == [*[(n, "\n".join([WORDS] * 3)) for n in range(5)], (10, "Short."), (11, WORDS * 9), (12, WORDS * 9), (13, ""),
                     (99, WORDS), (99, WORDS)]
    assert extract_text(pages.limit(0)).count() == 0


def test_long_and_broken_pages_take_linear_time():
    start = time.monotonic()
    deep = "<div class=x1>" * 50_000 + WORDS
    assert alone(deep) == WORDS and own_path(read_page(deep)).count(">") == 49_999
    assert len(alone(f"<p>{WORDS} " * 50_000).split("\n")) == 50_000
    alone("<!--" * 200_000), alone("<a href='" * 200_001), alone("<script>" * 200_000), alone("<" * 500_000), alone("&" * 500_000)
    assert time.monotonic() - start < 60
