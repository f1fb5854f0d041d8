"""Main text of small pages, and what the pages of a site share."""

from __future__ import annotations

import html
import re
import tracemalloc

from postlens.llm import page_text
from tests.conftest import sf_dir
from tests.llm.rows import words

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style>
<script>var t="</p><article>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/a">Menu {n}</a></li></ul></nav><div class="ad-box">Buy {n}</div>
<article><h1>Head &amp; {n}</h1><p><b>Lead.<br><p>One <i>two</i>
 three&nbsp;four<p>a &lt; b<div class="share-row">Share {n}</div><div class="x1">{same}</div>
<ul><li>item<li>other</ul><form>Mail <input></form>
<section id="comments"><p>Reader says {n}</section></article>
<aside>Side</aside><footer>&copy; {n}</footer>"""


def test_article_text_alone_remains():
    got = page_text.main_text(PAGE.format(n=1, same="Body"))
    assert got.split("\n") == ["Head & 1", "Lead.", "One two three four", "a < b", "Body",
                               "item", "other"]


def test_pages_without_an_article_and_broken_markup():
    assert page_text.main_text("<body><p>a<p>b</body>") == "a\nb"
    assert page_text.main_text("plain &eacute; text") == "plain é text"
    assert page_text.main_text("<p>a < b <!-- open") == "a < b"
    assert page_text.main_text("<div class='a>b'>x</span></div></div>y") == "x\ny"
    assert [page_text.main_text(x) for x in (None, "", "<nav>m</nav>")] == ["", "", ""]


def test_text_after_icons_remains():
    for icon in ('<svg-icon name="a"></svg-icon>', '<svg/>', '<svg class="a>b" />',
                 "<svg><path d='M0'/><text>no</text></svg>", "<title-bar></title-bar>"):
        assert page_text.main_text(f"<p>a</p>{icon}<p>b</p>") == "a\nb", icon


def test_names_that_mention_noise_do_not_hide_the_article():
    for page in ('<body class="right-sidebar"><p>a</p></body>',
                 '<article class="post has-sidebar"><p>a</p></article>',
                 '<div class="content with-comments"><p>a</p></div>',
                 '<div class="menu"><article><p>a</p></article></div>',
                 '<main id="comments"><p>a</p></main><div class="related"><article>b</article></div>',
                 '<p>a</p><div class="sidebar-left">b</div><div id="adBox">c</div>'):
        assert page_text.main_text(page) == "a", page


def test_text_stays_around_and_inside_named_elements():
    for page, text in (
            ('<article><p>Intro <a class="share">link</a> and the rest.</p></article>',
             "Intro link and the rest."),
            ('<article><p>Before <span class="ad">Buy!</span> after</p></article>', "Before after"),
            ('<article><p>a</p><p><a class="share">Share</a></p></article>', "a"),
            ('<pre><code>x = 1 <span class="hljs-comment"># one</span> y</code></pre>', "x = 1 # one y"),
            ('<article><header class="entry-header"><h1>Title</h1></header><p>a</p></article>', "Title\na"),
            ('<header class="entry-header"><h1>Title</h1></header><p>a</p>', "Title\na"),
            ('<h1 class="page-header">Title</h1><p>a</p>', "Title\na"),
            ('<header>Site</header><p>a</p>', "a"),
            ('<article><p data-id="related">a</p></article>', "a"),
            ('<article><p>a</p><ol class="commentlist"><li>b</ol></article>', "a")):
        assert page_text.main_text(page) == text, page


def test_the_longest_text_is_the_article():
    story = "<div><p>A long story that fills most of the page.</p></div>"
    assert page_text.main_text(story + "<article><p>A teaser</p></article>") == \
        "A long story that fills most of the page."
    links = "<div>" + "<a href='/'>somewhere else on this site</a> " * 9 + "</div>"
    assert page_text.main_text(links + "<article><p>A brief note</p></article>") == "A brief note"
    assert page_text.main_text("<article>one</article><article>two</article>") == "one\ntwo"


def test_memory_stays_in_proportion_on_deep_pages():
    for opening in ("<div>", "<div class='menu'>"):
        tracemalloc.start()
        text = page_text.main_text(opening * 16_000 + "<article>a</article>")
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert text == "a" and peak < 50_000_000


def test_a_menu_without_a_telling_name_is_removed(spark):
    """Only the site's style tree can tell the menu, as nothing else marks it."""
    page = '<body><div class="qa"><p>Home</p><p>About us</p></div><div class="qb"><p>{n}</p></div></body>'
    rows = [(k, f"https://a.example/{k}", page.format(n=words(k, 9))) for k in range(30)]
    rows += [(100, "https://b.example/", page.format(n="b"))]
    got = {r.page_id: r.text for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert all(got[k] == words(k, 9) for k in range(30)) and got[100] == "Home\nAbout us\nb"


def test_the_pages_table_gives_its_articles(spark):
    """The article element's own text, taken by a plain expression, for every page."""
    folder = sf_dir("sf0.001")
    got = {r.page_id: r.text for r in page_text.page_texts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("<article>(.*?)</article>", r.html or "", re.S)
        plain = html.unescape(re.sub("<[^>]*>", " ", article[1])) if article else ""
        assert got[r.page_id].split() == plain.split()


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "page_id long, url string, html string, host string, place string")


def test_what_a_site_repeats_is_removed(spark):
    rows = [(k, f"https://A.example/{k}", PAGE.format(n=words(k, 5), same="Always the same"))
            for k in range(30)]
    rows += [(100, "https://b.example/", PAGE.format(n=1, same="Always the same")),
             (101, None, None), (102, "no address", "")]
    got = {r.page_id: r for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert "Always the same" not in got[7].text and words(7, 5) in got[7].text
    assert "Always the same" in got[100].text and got[7].n_chars == len(got[7].text)
    assert (got[101].text, got[101].n_chars, got[102].text) == ("", 0, "")


def test_text_of_its_own_stays_where_most_pages_repeat_theirs(spark):
    page = "<body><p>{n}</p><article>{top}<p>{text}</p></article></body>"
    rows = [(k, "https://a.example/", page.format(
        n=k, top="Always", text="Shared text" if k % 10 else words(k, 9))) for k in range(200)]
    got = {r.page_id: r.text for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert all(got[k] == words(k, 9) for k in range(0, 200, 10))
    assert "Shared text" not in got[1] and "Always" not in got[1]


def test_copies_of_one_page_do_not_make_it_noise(spark):
    rows = [(k, "https://a.example/", PAGE.format(n=1, same="Body")) for k in range(40)]
    assert {r.text.count("\n") for r in page_text.extract_text(pages(spark, rows)).collect()} == {6}


def test_empty_table(spark):
    assert page_text.extract_text(pages(spark, [])).count() == 0
