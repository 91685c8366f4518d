"""Tests for HTML main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertworth.llm import queries
from alertworth.llm.html_text import LineBlocks, extract_main_text
from alertworth.sources.tables import create_local_dataframe
from tests.llm.corpus import generate_sentence
from tests.support import read_input_rows, collect_sorted_rows

main_text = LineBlocks().main_text
ONE, TWO, OTHER = (generate_sentence(Random(seed), 40) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/'>Section</a>" * 8 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>End.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside><footer>{OTHER}</footer>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>About us</p><p>Made in 2020</p></div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>Buy<p>now</table>",
        f"<div id=cookieNotice>{OTHER}</div><div>{ARTICLE_HTML}</div><div class='user-comments'><p>{OTHER * 9}</div>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article>{OTHER * 9}</article></section></article></main>",
        f"<article>{ARTICLE_HTML.replace('<p>Yes', f'<div class=ad>{OTHER}</div><form>Join</form><p>Yes')}</article>",
        f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}</article><p>{OTHER}",
        f"<form><div class='page has-sidebar'><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></div></form>",
        f"<title>No</title><script>x='</p><p>{OTHER}'</script><!-- <p>{OTHER} --><div title='a>b'>{ARTICLE_HTML}<a href='",
        f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}",
        f"<div><h1>Title</h1></div><div>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</div><p hidden>{OTHER}",
        f"<div><div>{ARTICLE_HTML}</div><div><p>{OTHER}</p><p>Well said.</p></div></div>",
    ],
    ids=range(12),
)
def test_extracts_article_with_or_without_markup_hints(page):
    assert main_text(page) == f"Title {ONE} Yes. {TWO} End."


def test_keeps_text_between_dense_blocks():
    sections = [f"<p>{ONE}<p>a", "<p>b<p>c", f"<p>d<p>{TWO}", "<p>Imprint<p>Top"]
    assert (
        main_text("".join(f"<div>{section}</div>" for section in sections))
        == f"{ONE} a b c d {TWO}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "{other}<div class=post-content><h1>Title</h1>{opening}{middle}{closing}</div>{other}",
        "{other}<div class=post-content><div><h1>Title</h1></div>{opening}{middle}{closing}</div>{other}",
        "{other}<div><h1>Title</h1><div>{opening}</div><div>{middle}</div><div>{closing}</div></div>{other}",
        "{other}<section><h1>Title</h1>{opening}{middle}{closing}</section>{other}",
        "<body>{other}<div><h1>Title</h1></div><div>{opening}{middle}{closing}</div>{other}</body>",
        "<body><h1>Title</h1>{opening}{middle}{closing}<footer>{other}</footer></body>",
    ],
    ids=range(6),
)
def test_keeps_unequal_length_sections_without_article_tag(layout):
    long_text = generate_sentence(Random(3), 3000)
    sections = {"opening": ONE, "middle": long_text, "closing": TWO}
    html_sections = {
        name: f"<section><p>{text}</p><p>Yes.</p></section>"
        for name, text in sections.items()
    }
    page = layout.format(
        other=f"<div><p>{OTHER}</p><p>About us</p></div>", **html_sections
    )
    assert main_text(page).split(long_text) == [
        f"Title {ONE} Yes. ",
        f" Yes. {TWO} Yes.",
    ]


@pytest.mark.parametrize(
    "opening",
    [
        "<section><h1>Title</h1><p>By<p>us",
        "<h1>Title</h1><section><p>By<p>us</section><section>",
    ],
)
def test_keeps_title_and_conclusion_around_long_section(opening):
    long_text = generate_sentence(Random(3), 3000)
    page = f"<div>{opening}<p>{long_text}<p>Yes.</section><section><p>{TWO}<p>End.</section></div><div><p>{OTHER}<p>Top"
    assert main_text(page).split(long_text) == ["Title By us ", f" Yes. {TWO} End."]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> A&amp;B  &lt;i&gt;\n un<b>brok</b>en &amp;amp; &#x1F642; 1 < 2<br>next</p><p></p><p>last"
    assert main_text(page) == "A&B <i> unbroken &amp; 🙂 1 < 2 next last"


@pytest.mark.parametrize(
    "junk", ["<", "<div>", "</p>", "<a b='", "<!--", "<script ", "&#1", "<p a=b "]
)
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert main_text(
        f"<article><h1>Title</h1><p>Text &#{'9' * 5000};</article>" + junk * 20_000
    ).startswith(("Title Text", junk))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <article> <div> </div> <nav> <h1> <a> <li> <br/> <main> x & < >".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None, 5),
        (2, "", 5),
        (3, "<p>🙂 é", 5),
        (3, "<p>🙂 é", 5),
        (None, f"<nav>{MENU_HTML}</nav>", 5),
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, html string, text int"
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id text n_chars") == [
        (None, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, "🙂 é", 3),
        (3, "🙂 é", 3),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_article_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_input_rows(sample_dir, "pages")
    )
    assert (
        collect_sorted_rows(queries.page_texts(spark, sample_dir), "page_id text")
        == expected
    )
