"""Article text of HTML pages made up for the test."""

from __future__ import annotations

import re

from carelens.llm.main_text import article_tree, extract
from carelens.llm.queries import page_texts

LONG = "This is a paragraph with enough words to count as running text in an article of a page. " * 3


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body>
    <header><p>{LONG}</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="cookie-notice">{LONG}</div>
    <article><header><h1>Fish &amp; chips</h1></header><p>Short.</p><script>var x = "<p>no</p>";</script>
    <p title="a > b">One <b>bo</b>ld<br>line,&nbsp; two</p><!-- <p>no</p> --><div class='ad'>Buy now</div>
    <form><p>Write to us</p></form><p>End &lt;here&gt;</p><section id="comments"><p>{LONG}</p></section></article>
    <aside>{LONG}</aside><div>Subscribe today</div><footer>&copy; us</footer></body></html>"""
    assert extract(page) == "Fish & chips Short. One bold line, two End <here>"


def test_pages_without_an_article_element():
    menu = "<ul>" + "<li><a href=x>Link text</a></li>" * 5 + "</ul>"
    page = f"<body>{menu}<div><h2>A heading here</h2><p>{LONG}<p>{LONG}</div><div>All rights reserved</div>{menu}"
    assert extract(page) == f"A heading here {LONG}{LONG}".strip()


def test_odd_pages():
    assert [extract(p) for p in (None, "", "<", "<p", "<article>", "<!-- x", "<script>x")] == [""] * 7
    assert extract("<article><p>It breaks o") == "It breaks o"
    assert extract("<article><p>1 < 2 &am") == "1 < 2 &am"
    assert extract("<article><p title='x>Lost quote</p><p>Next</p>").endswith("Next")
    assert extract("<article>" + "<p>word</p>" * 20000) == " ".join(["word"] * 20000)
    assert isinstance(article_tree(), tuple)


def test_text_after_options_and_custom_elements_stays():
    options = "<datalist id=d><option value=a>Apple<option>Pear</datalist>"
    for part in (options, "<svg-icon></svg-icon>", "<button-group><button>Go</button></button-group>"):
        assert extract(f"<article><p>Before it.</p>{part}<p>After it.</p></article>") == "Before it. After it."
    assert extract("<article><p>One.</p><svg><text>no</text></svg><script\n>no</script><p>Two.</p>") == "One. Two."


def test_short_blocks_of_a_marked_article_stay():
    assert extract("<article>" + "<p>Well. No.</p><p>Yes.</p>" * 9 + "</article>") == " ".join(["Well. No. Yes."] * 9)


def test_all_pages(spark, data_root):
    rows = page_texts(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len({r.page_id for r in rows}) > 0
    assert all(r.n_chars == len(r.text) and not re.search(r"</?p>|\s\s|^\s|\s$", r.text) for r in rows)
    assert sum(r.n_chars > 0 for r in rows) > 0.9 * len(rows)


def test_wrappers_named_after_something_else():
    article = f"<article><p>{LONG}</p></article>"
    for name in ("content has-sidebar", "search-results", "no-comments post", "widget-page", "layout-sidebar", "with-nav"):
        assert extract(f'<div class="{name}">{article}</div>') == LONG.strip(), name
    for name in ("comment-list", "related-posts", "siteFooter", "ad-300x250", "cookie-notice", "post-comments", "share-buttons"):
        assert extract(f'{article}<div class="{name}"><p>{LONG}</p></div>') == LONG.strip(), name
        assert extract(f'<article><p>Own.</p><div id="{name}"><p>{LONG}</p></div></article>') == "Own.", name
    assert extract(f'{article}<div class="sidebar"><article><p>{LONG}</p></article></div>') == LONG.strip()


def test_linked_headings_and_empty_blocks():
    page = '<article><h2><a href="#s">Section title</a></h2><p>&nbsp;</p><p>Text.</p><ul><li><a href=x>A source</a></li></ul></article>'
    assert extract(page) == "Section title Text. A source"


def test_brackets_that_open_nothing():
    assert extract("<article><p>a < b holds.</p><p>< 5 items left</p><p>x <3 y <</p></article>") == "a < b holds. < 5 items left x <3 y <"
