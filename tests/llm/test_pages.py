import html as h
import re
from html.parser import HTMLParser

import pytest

from tessera.llm.pages import PageReader, PageWeights, best_run, extracted_pages, main_text, page_texts, tag_counts

PLAIN = PageWeights({"li": 6.0, "a": 6.0, "div": 4.0, "p": 0.1, "b": 0.1, "h1": 0.1, "header": 0.1})
BODY = " ".join(f"word{i}" for i in range(40))


def test_best_run_matches_brute_force():
    scores = [2.0, -3.0, 4.0, -1.0, 2.5, -9.0, 5.0, 0.0, -0.5]
    sums = {(i, j): sum(scores[i:j]) for i in range(9) for j in range(i + 1, 10)}
    assert sum(scores[slice(*best_run(scores))]) == max(sums.values())
    assert best_run([-1.0, 0.0]) == (0, 0) == best_run([])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<p></p><br>", ""),
        (f"<ul><li><a>x</a><li><a>y</a></ul><h1>T &amp; &eacute;</h1><p>{BODY}  <b>bo</b>ld\n<p>end&nbsp;x<div>z</div>", f"T & é\n{BODY} bold\nend x"),
        (f"<nav>{BODY}</nav><p>{BODY}<script>var a='</p>';</script><div class='user-comments'><p>{BODY}</div>", BODY),
        (f"<form>{BODY}<p>never closed {BODY}", f"{BODY}\nnever closed {BODY}"),
        (f"<header>site</header><article><header><h1>Title</h1></header><p>{BODY}</article><aside>{BODY}</aside>", f"Title\n{BODY}"),
        (f"<!-- {BODY} --><p class=lead>{BODY}<img alt='a>b'>", BODY),
    ],
)
def test_pages_made_up_for_the_test(page, text):
    assert main_text(page, PLAIN) == text


MENU = "<div><ul>" + "<li><a href=x>menu entry</a>" * 8 + "</ul></div>"
LISTED = "<ul>" + "<li>short item</li>" * 5 + "</ul>"
LINKED = " ".join(f"<a href=x>link{i}</a> and eight more words in the same line" for i in range(8))
# As learned from pages whose articles hold paragraphs only.
NARROW = PageWeights({t: 3.0 for t in ("html", "body", "ul", "li", "a", "div", "table", "tr", "td")} | {"p": 0.1, "article": 0.1}, 3.0)


@pytest.mark.parametrize("mark", ["article", "main", "div"])
def test_articles_with_links_lists_tables_and_divs(mark):
    """Made-up pages whose articles hold tags that stood outside all articles so far."""
    parts = [f"<p>{BODY}</p>", LISTED, f"<p>{LINKED}</p>", "<table><tr><td>one<td>two</table>", f"<div>{BODY}</div>", f"<p>{BODY} <a href=x>last link</a></p>"]
    lines = [BODY, *["short item"] * 5, re.sub("<.*?>", "", LINKED), "one", "two", BODY, f"{BODY} last link"]
    assert main_text(f"<body>{MENU}<{mark}>{''.join(parts)}</{mark}>{MENU}", NARROW) == "\n".join(lines)


def test_marked_articles_are_whole():
    """Made-up pages: a list may end an article, and a small teaser is not the content."""
    page = f"<div>{BODY} {BODY}</div><article><p>{BODY}</p>{LISTED}</article>"
    assert main_text(page, NARROW) == "\n".join([BODY, *["short item"] * 5])
    assert main_text(f"<div>{BODY}</div><article><a href=x>More</a></article>", NARROW).startswith(BODY)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div class='with-sidebar'><div class=sidebar>{BODY}</div><article><p>{BODY}</article></div>", BODY),
        (f"<form id=login><div class=menu>x y</div><p>{BODY}</p><script>{BODY} {BODY}</script></form>", BODY),
        (f"<article><h2 id=login>Log in</h2><p>{BODY}</p><section id=cookies><p>About cookies</p></section></article>", f"Log in\n{BODY}\nAbout cookies"),
        (f"<h1 id=share>Shares</h1><p>{BODY}</p><div id=share>Share this</div>", f"Shares\n{BODY}"),
    ],
)
def test_wrappers_and_content_ids_stay(page, text):
    """Pages made up for the test."""
    assert main_text(page, PLAIN) == text


COMMENT = f"<article><p>reader {BODY}</p></article>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p>{BODY}</p></article><section class=comments>{COMMENT * 4}</section>", BODY),
        (f"<article><p>{BODY}</p><div id=x class='comment-list'>{COMMENT * 4}</div></article>", BODY),
        (f"<main><p>{BODY}</p><article class=comment><p>{BODY}</p></article></main>", BODY),
        (f"<div class=comments><main><p>{BODY}</p></main></div>", BODY),
        (f"<div><p>{BODY}</p></div><div class=userComments><p>{BODY} {BODY} {BODY}</div>", BODY),
    ],
)
def test_reader_comments_go(page, text):
    """Pages made up for the test."""
    assert main_text(page, PLAIN) == text


def test_names_are_read_as_a_whole():
    """A page made up for the test: only the noun of a class name says what the element is."""
    parts = "<p class=share-price>The share price rose</p><section class=related-work><p>Related work</p></section>"
    apart = "<div class='share-buttons'>Share</div><ul class='main-menu'><li>Menu</ul><div class=adSlot>Buy</div><p class='cookie-notice'>Cookies</p>"
    assert main_text(f"<article><p>{BODY}</p>{parts}{apart}</article>", PLAIN) == f"{BODY}\nThe share price rose\nRelated work"


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, text int, page string"
    rows = [(1, None, None, 1, "x"), (1, None, None, 1, "x"), (None, "u", f"<p>{BODY}", None, None)]
    assert sorted(r.text for r in extracted_pages(spark.createDataFrame(rows, schema)).collect()) == ["", "", BODY]
    assert extracted_pages(spark.createDataFrame([], schema)).count() == 0


def test_pages_table(spark, sf001):
    """These pages mark their article, so its text can be read off the markup."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", re.sub(r"</?b>", "", article))
        lines = [" ".join(h.unescape(b).split()) for b in blocks]
        assert r.text == "\n".join(x for x in lines if x)
        assert r.n_chars == len(r.text)


def test_only_tags_with_attributes_are_searched_for_them(monkeypatch):
    searched = []
    standard = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: searched.append(self.rawdata[i : i + 4]) or standard(self, i))
    assert main_text(f"<article><p>{BODY}</p><DIV id=x>More</DIV></article>", PLAIN) == f"{BODY}\nMore"
    assert searched == ["<DIV"]


# Made-up damaged markup.
@pytest.mark.parametrize("html", [
    "", "<", "<p", "<p>", "</p><p>a", "<P>a<Li>b<lI>c</UL>", "<p/><div/>a<br>b", "<script><p>a</p></script><p>b</p>", "<title><b>a</b></title>b",
    "<textarea><p>a</textarea><p>b", "<!-- <p>a</p> --><p>b", "<p>a &lt;p> &amp b", "<x-y>a</x-y><p:q>b", "<article>a<div class=comments><p>b</p></div></article>",
])
def test_short_tags_read_as_the_standard_parser_does(monkeypatch, html):
    found = PageReader(html), main_text(html, PLAIN), tag_counts(html)
    monkeypatch.setattr("tessera.llm.pages._PLAIN_TAG", re.compile("(?!)"))
    assert (found[0].items, found[0].inside) == (PageReader(html).items, PageReader(html).inside)
    assert found[1:] == (main_text(html, PLAIN), tag_counts(html))
