"""Main text of made-up pages."""

from pyspark.sql import functions as F

from logrollup.llm.html_text import extracted_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a> Site of the day</header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav><!-- ad --><div class="ad">Buy the new car</div>
%s
<aside>More of the same</aside><form>Name <input></form><footer>&copy; 2024 of the site</footer></body></html>"""


def test_article_without_its_surroundings():
    body = """<article><h1>Head&shy;line</h1><p><b>First  of\n all.<br><p>A &lt;tag&gt;&nbsp;&eacute; <a href="/x">link</a>, 1 < 2
    <p>Ok.<ul><li>One<li>Two</ul><div id="comments"><p>I agree with the article</div><p>End.</article>"""
    assert main_text(PAGE % body) == "Head\xadline\nFirst of all.\nA <tag> é link, 1 < 2\nOk.\nOne\nTwo\nEnd."


def test_pages_without_article_element():
    long = "This is the text of a page that has been written for the people who read it in the morning."
    body = f"<div><h2>Short head</h2><p>{long}</p><p>Yes.</p><p>{long}</p></div><div><a href='/'>See all of the other pages here</a></div>"
    assert main_text(PAGE % body) == f"Short head\n{long}\nYes.\n{long}"


LONG = "This is the text of a page that has been written for the people who read it in the morning."


def test_articles_in_loosely_marked_wrappers():
    menu, foot = "<nav><a href='/'>Home</a></nav>", "<footer>All of it is ours</footer>"
    for page in (
        f'<body>{menu}<div style="overflow:hidden"><p>{LONG}</p></div>{foot}',
        f'<body>{menu}<div title="a hidden place"><p>{LONG}</p></div>{foot}',
        f'<body>{menu}<div class="content-sidebar-wrap"><p>{LONG}</p></div>{foot}',
        f'<body>{menu}<div class="content-sidebar-wrap"><main><p>{LONG}</p></main></div><p>{foot}',
        f"<body><form action='/'>{menu}<p>{LONG}</p><div class='comments'><p>{LONG}</p></div>{foot}</form>",
        f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<p>{LONG}</p>{foot}",
        f"<head><title>T</title><p>{LONG}</p>{foot}",
        f"<body><div hidden><p>{LONG}</p></div><div style='display: none'>{LONG}</div><p>{LONG}</p>{foot}",
    ):
        assert main_text(page) == LONG, page


def test_unmarked_menus_inside_the_article_element():
    links = "<ul><li><a href='/a'>One of the pages</a></li><li><a href='/b'>Another of them</a></li></ul>"
    for start, end in (("<main>", "</main>"), ("<div id='content'>", "</div>"), ("<article>", "</article>")):
        assert main_text(f"<body>{start}{links}<h1><a href='/x'>Head</a></h1><p>{LONG}</p><p>Yes.</p>{links}{end}") == f"Head\n{LONG}\nYes."


def test_odd_pages(spark):
    rows = [(1, None, "", "x"), (2, "", "", "x"), (3, "plain & simple", "", "x"), (4, "<script>x", "", "x"), (5, "<p>a" * 20_000, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    found = dict(pages.select("page_id", extracted_text(F.col("html"))).collect())
    assert found == {1: "", 2: "", 3: "plain & simple", 4: "", 5: "\n".join("a" * 20_000)}
    assert pages.limit(0).select(extracted_text(F.col("html"))).collect() == []


def test_articles_keep_linked_sentences_and_sections_named_for_their_subject():
    """Made-up articles."""
    link = "See <a href='/r'>the annual report of the committee for 2024</a>."
    body = f"<article><p>{LONG}</p><p>{link}</p><section class='social-history'><p>{LONG}</p></section><div class='social-links'>Ours</div></article>"
    assert main_text(PAGE % body) == f"{LONG}\nSee the annual report of the committee for 2024.\n{LONG}"


def test_short_articles_and_languages_without_listed_words():
    """Made-up articles that say too little, or in too foreign a language, to be told by their words."""
    russian = "Вчера вечером жители города собрались на площади, чтобы обсудить новый проект библиотеки."
    menu, foot = "<nav><a href='/'>Home</a></nav>", "<footer>All of it is ours</footer>"
    for text in ("Closed today.", russian):
        assert main_text(f"<body>{menu}<div><p>{text}</p></div>{foot}") == text
        assert main_text(f"<body>{menu}<article class='post comments-open'><p>{text}</p></article>{foot}") == text


def test_broken_markup_takes_time_in_proportion():
    """Each of these took hours when every tag was looked for up to the end of the page."""
    for page in ("<a " * 500_000, "<a \"' " * 100_000, "<script " * 100_000, "</ " * 300_000, "<div>" * 50_000 + "</p>" * 50_000):
        main_text(page + "x")
    assert main_text(f"<p>{LONG}</p><p>1 <2, a<b") == f"{LONG}\n1 <2, a<b"
