"""Tests for HTML block parsing and two-pass main text extraction."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderwatch.llm import queries
from larderwatch.llm.main_text import extract_page_text
from larderwatch.llm.page_blocks import extract_blocks
from tests.llm.corpora import read_rows

MEDIUM_TEXT = "The figs were sent back to the port because a test had found mould in some of them."
LONG_TEXT = " ".join([MEDIUM_TEXT] * 3)
NAV_LINKS_HTML = '<div><a href="/">Home</a> <a href="/news">News</a></div>'


def test_extracts_articles_from_sample_pages(report, sample_dir):
    expected = {}
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))

    assert {
        row["page_id"]: row["text"]
        for row in report(queries.page_main_text, sample_dir)
    } == expected


def test_reports_text_and_length_for_every_page(report, corpus_dir):
    rows = report(queries.page_main_text, corpus_dir)

    assert len(rows) == len(read_rows(corpus_dir, "pages"))
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n  c<br>d<br> <br>e<P>f", ["ab c d", "e", "f"]),
        (
            "1 < 2 &amp;lt; &eacute;&#x1F600;&#0000000065;&nbsp;&ccaron; &am",
            ["1 < 2 &lt; é😀A č &am"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x<![if x]>",
            ["x"],
        ),
        ('<p title="a > b" data-x=\'<p>\'>x<img alt=">">y', ["xy"]),
        (
            '<div hidden><p>a</div><i style="display: none">b</i><svg><text>c</text></svg><svg/>d',
            ["d"],
        ),
        ("a</div></p>b<script>never closed", ["a", "b"]),
    ],
)
def test_extracts_visible_text_blocks(page, blocks):
    assert [block.text for block in extract_blocks(page)] == blocks


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        (
            f"{NAV_LINKS_HTML}<p>Short</p><p>{LONG_TEXT}</p><p>Between</p><p>{LONG_TEXT}</p><p>After</p>{NAV_LINKS_HTML}",
            [LONG_TEXT, "Between", LONG_TEXT],
        ),
        (
            f"{NAV_LINKS_HTML}<h1>Title</h1><p>{LONG_TEXT}</p><p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}!</p>",
            ["Title", LONG_TEXT, MEDIUM_TEXT],
        ),
        (
            f"{NAV_LINKS_HTML}<p>{'figs dates raisins ' * 20}</p>{NAV_LINKS_HTML}<p>{LONG_TEXT}</p>",
            [LONG_TEXT],
        ),
        (f'<p><a href="/">{LONG_TEXT}</a></p><p>{MEDIUM_TEXT}</p>', [MEDIUM_TEXT]),
        (f"{NAV_LINKS_HTML}<p>Nothing much</p>", []),
    ],
)
def test_classifies_blocks_by_content_and_neighbours_without_semantic_markup(
    page, kept
):
    assert extract_page_text(page) == "\n\n".join(kept)


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Hi.</article>Bye",
            ["Title", "Hi."],
        ),
        (
            f'<main><p>A.<p class="ad-slot">{LONG_TEXT}<p>B.<div id="userComments"><article>{LONG_TEXT}</div></main>',
            ["A.", "B."],
        ),
        (
            f'<div class="cookie-notice">{LONG_TEXT}</div><div class="has-sidebar">{MEDIUM_TEXT}</div><aside>{LONG_TEXT}',
            [MEDIUM_TEXT],
        ),
        (
            f"<article><p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>Tags</p>{NAV_LINKS_HTML}<form><p>{MEDIUM_TEXT}</form></article>",
            [LONG_TEXT],
        ),
        (f"<article>Teaser</article><nav></nav><div>{LONG_TEXT}</div>", [LONG_TEXT]),
        (
            f"<main><h1>Title</h1><article>{MEDIUM_TEXT}</article><div>{MEDIUM_TEXT}!</div></main>",
            ["Title", MEDIUM_TEXT],
        ),
        (
            f'<form id="page"><div class="with-sidebar"><article>{MEDIUM_TEXT}</article></div></form>',
            [MEDIUM_TEXT],
        ),
    ],
)
def test_semantic_markup_separates_boilerplate_from_articles(page, kept):
    assert extract_page_text(page) == "\n\n".join(kept)


def test_infers_article_boundaries_from_similar_siblings():
    article = [
        "Title",
        "Short.",
        LONG_TEXT,
        "Point",
        LONG_TEXT,
        "More",
        f"{LONG_TEXT}!",
    ]
    page = (
        f'{NAV_LINKS_HTML}<div class="a"><p>{MEDIUM_TEXT}</div>'
        '<div class="b"><h1>{}</h1><p>{}<p>{}<ul><li>{}</ul><p>{}</div><div class="b"><p>{}<p>{}</div>'
        f'<div class="c"><div><a href="/kim">Kim</a><p>{LONG_TEXT}?</div></div>'
    )

    assert extract_page_text(page.format(*article)) == "\n\n".join(article)
    assert (
        extract_page_text(
            f"{NAV_LINKS_HTML}<div><p>Brief.<p>Very.</div>{NAV_LINKS_HTML}"
        )
        == "Brief.\n\nVery."
    )


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<!--", "<div>", "</b>", "<script ", "&#1", "1", "<p><b>x"],
)
def test_handles_very_long_malformed_html(unit):
    assert extract_page_text(f"<p>{LONG_TEXT}</p>&#" + unit * 50_000).startswith(
        LONG_TEXT
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;x",
                "p",
                "a",
                "article",
                "nav",
                "script",
                "!--",
                "br",
                MEDIUM_TEXT,
            ]
        )
    )
)
@settings(deadline=None, database=None)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )
