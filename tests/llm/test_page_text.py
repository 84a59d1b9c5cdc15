"""Which parts of a page count as its text."""

from __future__ import annotations

import time

import pytest

from tally.llm import html_text


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><p>Text</p></article></div>",
    "<article><div class='elementor-widget-container'><p>Text</p></div></article>",
    "<div class='sidebar'><p>links</p><main><p>Text</p></main></div>",
    "<form id=page><nav>menu</nav><article><p>Text</p></article></form>",
    "<aside><article>teaser</article></aside><article><p>Text</p></article>",
    "<div><p>Text</p></div><div class=comments><article>one</article><article>two</article></div>"])
def test_names_around_or_inside_an_article_do_not_drop_it(page):
    assert html_text.main_text(page) == "Text"


def test_what_a_site_repeats_inside_its_articles_is_removed(spark):
    page = "<article><div class=a>Read this on our site</div><p>Text {}</p></article>"
    rows = [(i, "http://h/x", page.format(i)) for i in range(6)]
    rows += [(10 + i, "http://copies/x", f"<p>{i}</p><article><p>Same text</p></article>") for i in range(4)]
    found = {r.page_id: r.text for r in html_text.page_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}" for i in range(6)}, **{10 + i: "Same text" for i in range(4)}}


def _texts(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(i, "http://h/x", page) for i, page in enumerate(pages)], "page_id bigint, url string, html string")
    return [r.text for r in html_text.page_texts(rows).orderBy("page_id").collect()]


def test_headings_that_articles_share_stay(spark):
    # Pages made up for the test.
    page = "<{0}><h2>Summary</h2><p>Text {1}</p><div class=part><h2>References</h2></div><p>More {1}</p></{0}>"
    for around in ("article", "div"):
        assert _texts(spark, [page.format(around, i) for i in range(5)]) == [
            f"Summary\nText {i}\nReferences\nMore {i}" for i in range(5)]


@pytest.mark.parametrize("name", ["class='notice'", "class='cookie-bar'", "class=ad-slot", "id='user-comments'", 'id="userComments"'])
def test_compound_names_are_left_out_inside_an_article(name):
    text = "A sentence of the article, which is longer than what stands around it. " * 2
    assert html_text.main_text(f"<article><p>{text}</p><div {name}><p>Something else</p></div></article>") == text.strip()
    assert html_text.main_text(f"<article><div {name}-around><p>{text}</p></div></article>") == text.strip()


@pytest.mark.parametrize("tag", ["<p class=it's>", "<p title='a>b' class=x>", '<p title="it\'s" hidden_not>', "<p class = a\"b>", "<p a='b'c>"])
def test_quotes_in_tags_do_not_come_out_as_text(tag):
    assert html_text.main_text(f"<article>{tag}Text</p></article>") == "Text"


def test_a_host_without_articles_loses_what_it_repeats(spark):
    page = "<div id=top><p>Welcome to the site</p></div><div id=body><h1>Title {0}</h1><p>Text {0}</p></div><div id=end>All rights</div>"
    assert _texts(spark, [page.format(i) for i in range(5)]) == [f"Title {i}\nText {i}" for i in range(5)]


def test_unclosed_elements_take_time_in_proportion():
    for tag in ("<div>", "<div class=ad-x>", "<b>", "<li>"):
        page = f"{tag}word</section></p>" * 2000
        started = time.perf_counter()
        assert html_text.main_text(page).count("word") == 2000 or "class" in tag
        assert len(html_text.branches(page)) <= 2001 and time.perf_counter() - started < 1
