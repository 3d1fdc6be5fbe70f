"""Tests for main text extraction from HTML. All pages and their user comments are synthetic."""

import re
from html import unescape
from random import Random

import pytest

from rollbook.llm import queries
from rollbook.llm.extraction import (
    find_best_region,
    extract_text,
    label_by_markup,
    learn_weights,
    extract_main_text,
)
from rollbook.llm.tables import read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    prose,
    query_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, table

FIRST, SECOND, NOISE = (prose(Random(seed), 45) for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>No.</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\nNo.\n{SECOND}\nEnd."
LINKS = "<ul>" + '<li><a href="/x">Some link</a>' * 8 + "</ul>"

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
    "named divs": f'<div id="cookieNotice"><p>{NOISE}</div><div class="post">{BODY}</div>'
    f"<div class='user-comments'>{f'<p>{NOISE}</p>' * 9}</div>",
    "bare divs": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{LINKS}</div><div>(c) 2024",
    "unnamed notice and comments": f"<div><p>{NOISE}</div><div>{BODY}</div><div>"
    + f"<div><span>Reader</span><p>{NOISE}</p><a>Reply</a></div>" * 3,
    "table layout": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table>",
    "advert inside": "<article>"
    + BODY.replace(
        "<p>No.", f'<div class="ad"><p>{NOISE}</p></div><form>Join us</form><p>No.'
    ),
    "comments as articles": f"<main><article>{BODY}</article><section id=comments>"
    f"<article>{NOISE * 5}</article></section></main>",
    "article with a misleading class": f'<article class="comments-open">{BODY}'
    f'<span class="sponsored">Buy</span></article><aside>{NOISE * 5}',
    "unnamed text beside an article": f"<article>{BODY}</article><div><p>{NOISE}</p></div>",
    "headline in a header": "<article>"
    + BODY.replace(
        "<h1>Title</h1>", "<header><h1>Title</h1><p>Share this</p></header>"
    ),
    "wrapped in a form": f'<body class="sidebar"><form><div class="has-sidebar">{BODY}</form>',
    "scripts and hidden text": f"<title>{NOISE}</title><script>a = '</p>' + 1 < 2</script>"
    f"<STYLE>p {{}}</STYLE><!-- <p>{NOISE} -->{BODY}<p hidden>{NOISE}</p>",
}


@pytest.fixture(scope="module")
def sample_weights(spark):
    return learn_weights(
        label_by_markup(read_table(spark, sample_dir("sf0.001"), "pages"))
    )


def test_best_region_is_maximum_sum_subarray():
    rng = Random(1)
    for size in range(40):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(
            sum(scores[start:end])
            for end in range(size + 1)
            for start in range(end + 1)
        )
        assert sum(scores[i] for i in find_best_region(scores)) == max_sum
    assert find_best_region([2, -5, 2]) == range(1)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_with_default_and_learned_weights(sample_weights, layout):
    assert (
        extract_main_text(PAGES[layout], {})
        == extract_main_text(PAGES[layout], sample_weights)
        == TEXT
    )


def test_region_spans_sections_while_words_outweigh_tags():
    section = f"<div><p>{FIRST}</p><p>{SECOND}</p></div>"
    html = f"<div>{section}{section}</div>{LINKS}<p>{NOISE}"
    assert extract_main_text(html, {}) == "\n".join([FIRST, SECOND] * 2)


def test_decodes_entities_and_normalizes_whitespace():
    html = """<article><p title="a > b"> A&amp;B &lt;i&gt; &#233;&#x41;&nbsp; in<b>line</b>\n 1 < 2
              <br>next<ul><li>one<li>two</ul></i></div><p><a href=x>link</a>"""
    assert (
        extract_main_text(html, {}) == "A&B <i> éA inline 1 < 2\nnext\none\ntwo\nlink"
    )


def test_learned_weights_identify_content_without_semantic_markup(spark):
    rng = Random(2)

    def generate_page() -> tuple[str, str]:
        content = prose(rng, 40)
        boilerplate = prose(rng, 90)
        return (
            f"<div class=kx><p>{content}</p></div><div class=qz><p>{boilerplate}</p></div>",
            content,
        )

    labelled_pages = [
        *(generate_page() for _ in range(20)),
        (None, None),
        ("<p>text</p>", "elsewhere"),
    ]
    weights = learn_weights(table(spark, "html string, content string", labelled_pages))
    html, content = generate_page()
    assert extract_main_text(html, weights) == content != extract_main_text(html, {})


def test_extracts_non_null_text_from_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no markup": "no markup",
        "<p>cut <a href='": "cut",
        "<p>open<script>never closed": "open",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<" * 100_000: "<" * 100_000,
        "<p>word</p>" * 20_000: "\n".join(["word"] * 20_000),
    }
    pages_df = add_conflicting_columns(
        table(spark, "html string", zip([*expected_by_html] * 2))
    )
    extracted_df = extract_text(pages_df.withColumn("text", pages_df.html), {})
    assert_extra_columns_preserved(extracted_df)
    assert_rows(extracted_df.select("html", "text"), [*expected_by_html.items()] * 2)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, "page_id long, url string, html string", [])
    assert extract_text(pages_df, learn_weights(label_by_markup(pages_df))).isEmpty()


def test_report_extracts_articles_from_sample_pages(spark):
    data_dir, expected = sample_dir("sf0.01"), []
    for page_id, url, html in query_tables(data_dir, "FROM pages"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        lines = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)
