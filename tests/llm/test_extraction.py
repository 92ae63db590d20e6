"""Tests for main text extraction, using synthetic pages with known article text."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm.extraction import select_article_blocks, extract_main_text
from lendlake.llm.markup import parse_page
from lendlake.llm.queries import page_texts
from lendlake.llm.templates import check_nesting, infer_templates
from lendlake.operators import joins
from lendlake.sources.scratch import create_small_dataframe
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_final_plan


def extract_single_page_text(page: str) -> str:
    return " ".join(
        block.text for block in select_article_blocks(parse_page(page, "host"), (), {})
    )


def unlabelled_site(i: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text.

    No tag or class name identifies the boilerplate, and the longest block is a site-wide notice.
    """
    title = generate_text(i, 5)
    paragraphs = [generate_text(100 * i + j, 25) for j in range(2 + i % 3)]
    paragraphs += ["A licence line that some articles share."] * (i % 3 == 0)
    links = "".join(
        f'<li><a href="/{j}">{generate_text(i + j, 6)}</a>' for j in range(3 + i % 2)
    )
    comments = "".join(
        f'<div class="q"><div>{generate_text(j, 2)}</div><p>{generate_text(-i * j - 1, 20)}</div>'
        for j in range(i % 7)
    )
    ad = f'<div class="v">{generate_text(-i, 8)}</div>'
    page = (
        f'<body><div class="t"><p>{generate_text(1000, 300)}</p></div>{ad * (i % 2)}'
        f'<div class="m"><h1>{title}</h1><div class="k">Read us every week.</div>'
        f"<p>{'</p><p>'.join(paragraphs)}</p><ul>{links}</ul><p>Printed from the example site.</p>"
        f'</div>{ad * (1 - i % 2)}<div class="z">{comments}</div>'
    )
    return page, " ".join([title, *paragraphs])


def table_site(i: int) -> tuple[str, str]:
    text = generate_text(i, 3 if i == 4 else 60)
    return (
        f"<table><tr><td>{generate_text(-i, 12)}<td>{text}<tr><td>All rights reserved.</table>",
        text,
    )


def make_site_pages(spark, sites, pages_per_site=12):
    rows = [
        (
            f"https://{site.__name__.upper() if i % 2 else site.__name__}.test:80/{i}",
            *site(i),
        )
        for site in sites
        for i in range(1, pages_per_site + 1)
    ]
    return create_small_dataframe(
        spark, rows, "url string, html string, wanted string"
    ).coalesce(2)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  words < more", "plain words < more"),
        ("<p>a&amp;b &lt;p&gt; &#233;&#x41;&amp;lt;</p>", "a&b <p> éA&lt;"),
        (
            "<p>in<b>line</b><br>next\n\tline<p>open<hr>rule",
            "inline next line open rule",
        ),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><P title="a>b">z',
            "z",
        ),
        (
            "<title>t</title><nav>n</nav><header>h</header><p>x</p><aside>s</aside><footer>f",
            "x",
        ),
        (
            "<article><header><h1>T</h1></header><p>x</p>"
            "<form>f</form><div class=ad>a</div></article>",
            "T x",
        ),
        (
            '<article><p>x</p><section id="userComments">'
            "<article><p>long reply</article></section></article>",
            "x",
        ),
        (
            '<p>x <span class="promo">a <span>b</span> c</span> y</p><div hidden>h</div>',
            "x y",
        ),
        (
            '<div class="with-sidebar"><main><p>the whole article</p></main>'
            "<div id=sidebar>s</div></div>",
            "the whole article",
        ),
        (
            "<h1>T</h1><div><p>long enough body</p></div><div>tip</div>",
            "T long enough body",
        ),
        (
            '<header><h1>Site</h1></header><div class="post"><header><h1>T</h1></header>'
            '<p>x</p><div id="sidebar2">s</div></div>',
            "T x",
        ),
        (
            "<article><h1>T</h1><p>x</p><div><article><p>a reply</article></div></article>",
            "T x",
        ),
        (
            '<article class="tag-cookies"><h1>T</h1><p>x</p></article>'
            '<div class="comments"><p>a reply that is far longer than the article</div>',
            "T x",
        ),
        (
            "<div><h1>T</h1><p>the whole story</div><div>"
            + "<article><p>a teaser</article>" * 2,
            "T the whole story",
        ),
        (
            "<div><h1>T</h1><p>a short story</div><div>"
            + "<div class=q><p>one of many</div>" * 30,
            "T a short story",
        ),
        ('<div><h1>T</h1><p>x</div><div id="comments"><article><p>a long reply', "T x"),
        (
            "<article><article><h1>T</h1><p>wrapped twice</article></article>",
            "T wrapped twice",
        ),
        ("<h1>T</h1><section><p>one</section><section><p>two</section>", "T one two"),
        ('<div class="header"><h1>The site</h1></div><article><p>x</article>', "x"),
        ("<article></article><footer>only a footer</footer>", ""),
        ("</div></p><div>" * 3000 + "<div>" * 3000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_template(page, text):
    assert extract_single_page_text(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div </div> <h1> <a> <li> <article> <nav> <!-- <script> > " = x &'.split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_classes_must_be_ordered_and_nested():
    roles = {"(": (0, 0, 2), ")": (0, 1, 2), "[": (1, 0, 2), "]": (1, 1, 2)}
    assert check_nesting("([x][])", roles) == [(0, -1, False), (1, 0, False)]
    assert check_nesting("([)]", roles) == [(0, -1, False), (1, 0, True)]
    assert check_nesting(")([]", roles) == [(0, -1, True), (1, 0, False)]


def test_templates_recover_articles_missed_by_single_page_extraction(
    spark, monkeypatch
):
    assert extract_single_page_text(unlabelled_site(5)[0]) != unlabelled_site(5)[1]
    assert extract_single_page_text(table_site(4)[0]) != table_site(4)[1]
    pages = with_conflicting_columns(
        make_site_pages(spark, [unlabelled_site, table_site]), ["host", "slots", "text"]
    )
    templates = infer_templates(pages)
    classes = templates.filter("host = 'unlabelled_site.test'").first().classes
    assert any(
        token_class.repeats and token_class.parent is not None
        for token_class in classes
    )
    for broadcast_limit, expected_join in (
        (10**6, "BroadcastHashJoin"),
        (0, "SortMergeJoin"),
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast_limit)
        extracted = extract_main_text(pages, templates)
        assert_same_rows(
            extracted.select("host", "text"), pages.select("host", "wanted")
        )
        assert expected_join in get_final_plan(extracted)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    def mirror(i: int) -> tuple[str, str]:
        return (
            f"<nav>{i}</nav><article><h1>Title</h1><p>Same text.</article>",
            "Title Same text.",
        )

    pages = make_site_pages(spark, [mirror])
    assert_same_rows(
        extract_main_text(pages, infer_templates(pages)).select("text"),
        pages.select("wanted"),
    )


def test_extracts_full_articles_from_supplied_pages(spark, medium_books):
    expected = []
    for page in pq.read_table(f"{medium_books}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_books), expected)


def test_handles_null_and_duplicate_pages(spark, odd_corpus):
    expected = [
        (1, None, "", 0),
        (None, "", "x", 1),
        *[(2, "http://a.test/", "", 0)] * 2,
    ]
    assert_same_rows(page_texts(spark, odd_corpus), expected)


@pytest.mark.parametrize(
    ("number", "character"),
    [
        ("0" * 5000 + "65", "A"),
        ("000128512", "\N{GRINNING FACE}"),
        ("1" * 5000, "\N{REPLACEMENT CHARACTER}"),
        ("0" * 5000, "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=["padded", "nine digits", "too large", "zero"],
)
def test_decodes_numeric_character_references_of_any_length(number, character):
    blocks = parse_page(f"<p>a&#{number};b", "").blocks
    assert [block.text for block in blocks] == [f"a{character}b"]
