"""Test main-text extraction on synthetic pages and against the sample pages' article elements."""

import html
import random
import re

import pytest

from boothlog.llm import queries
from boothlog.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from boothlog.llm.html_tokens import LINK_WORDS, UNMARKED, WORDS
from boothlog.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import prose
from tests.made_up import create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND = prose(1, 40), prose(2, 30)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<div class='inline-ad'>Buy this now</div><p>{SECOND}</p><p>End</p>"
EXPECTED_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd"
LINKS = "<ul>" + "<li><a href='/?a>b'>Some other story</a>" * 9 + "</ul>"
COMMENT_TEXT = prose(3, 300)
LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>Us",
    "text beside the article": f"<p>{COMMENT_TEXT}</p><article>{ARTICLE_HTML}</article><div>{COMMENT_TEXT}</div>",
    "comments as articles": (
        f"<main><article>{ARTICLE_HTML}</article><section id=comments><article>{COMMENT_TEXT}</article></main>"
    ),
    "named boxes": (
        f"<div class=cookieNotice>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div><div id=side_bar>{COMMENT_TEXT}</div>"
    ),
    "bare boxes": f"<div><div>{LINKS}</div></div><div>{ARTICLE_HTML}</div><div><div>Imprint</div></div>",
    "furniture inside": (
        f"<article><aside>{COMMENT_TEXT}</aside>{ARTICLE_HTML}<form><label>Mail</label></form>"
        "<p hidden>No</p><p style='display: none'>No</p><script>'</p>'</script><!-- <p>No -->"
    ),
    "wrappers with misleading names": (
        f"<body class=sidebar><form><div class=layout-sidebar><main>{ARTICLE_HTML}</main></div></form>"
    ),
    "a form around everything": f"<header><h1>Site</h1></header><form><div>{ARTICLE_HTML}</div></form>",
    "upper case": f"<TITLE>No</TITLE><NAV>{LINKS}</NAV><ARTICLE>{ARTICLE_HTML}</ARTICLE>",
}


def extract_reference_article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        re.sub("</?b>", "", block) for block in re.split("</?(?:p|h1|br)>", inner_html)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for length in range(40):
        scores = [rng.randint(-4, 4) for _ in range(length)]
        sums = [
            sum(scores[a:b]) for a in range(length + 1) for b in range(a, length + 1)
        ]
        assert sum(scores[slice(*find_max_subarray(scores))]) == max(sums)
    assert find_max_subarray([2, -5, 2]) == (0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout], TokenWeights()) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "layout", ["<div>{0}</div>{1}", "{1}<main>{0}</main>", "<main>{0}{1}</main>"]
)
def test_teaser_in_article_tag_does_not_replace_main_text(layout):
    teaser = f"<article><h2>Read next</h2><p>{prose(4, 25)}</p></article>"
    assert (
        extract_page_text(layout.format(ARTICLE_HTML, teaser), TokenWeights())
        == EXPECTED_TEXT
    )


def test_fitted_weights_apply_to_page_with_article_tag():
    page = f"<article>{SECOND}</article><div><a>{COMMENT_TEXT}</a></div>"
    assert extract_page_text(page, TokenWeights()) == SECOND
    assert (
        extract_page_text(page, TokenWeights({(UNMARKED, LINK_WORDS): (900, 1_000)}))
        == COMMENT_TEXT
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt; &#x1F600;\n\t<b>b</b><i>c</i><br>1 < 2 <a>link</a> <p> </p><li>d"
    assert extract_page_text(page, TokenWeights()) == "a&lt; 😀 bc 1 < 2 link\n\nd"


@pytest.mark.parametrize(
    "part", ["<div>", "</p>", "<a b='", "<!--", "<", "&#9", "9", "<p><b>x"]
)
def test_pathological_markup_parses_in_linear_time(part):
    assert extract_page_text("<p>text &#" + part * 100_000, TokenWeights()).startswith(
        "text"
    )


def test_fits_weights_from_labelled_pages(spark):
    page = f"<article><x-prose>{FIRST}</x-prose></article><pre>legal</pre>"
    weights = fit_token_weights(create_df(spark, [(0, None, page)] * 50, PAGE_SCHEMA))
    prior = TokenWeights()
    assert prior.weight(UNMARKED, "x-prose") < weights.weight(UNMARKED, "x-prose") < 0
    assert weights.weight(UNMARKED, "pre") < prior.weight(UNMARKED, "pre")
    assert weights.weight(UNMARKED, WORDS) > 0


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 100_000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<br>"),
        (3, "u", "é😀"),
        (3, "u", "é😀"),
    ]
    pages = with_conflicting_columns(
        create_df(spark, [*rows, (4, "u", f"<p>{long_text}")], PAGE_SCHEMA)
    )
    actual = extract_main_text(pages, fit_token_weights(pages))
    assert collect_sorted_rows(actual, "page_id", "text", "n_chars") == [
        *((page_id, "", 0) for page_id in (None, 1, 2)),
        *[(3, "é😀", 2)] * 2,
        (4, long_text, len(long_text)),
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(pages.limit(0), fit_token_weights(pages.limit(0)))
        )
        == []
    )


def test_extracts_sample_articles_with_and_without_article_tag(spark, sample_tables):
    pages = read_corpus_table(spark, sample_tables, "pages")
    page_rows = collect_sorted_rows(pages, "page_id", "html")
    actual = collect_sorted_rows(
        queries.main_texts(spark, sample_tables), "page_id", "text"
    )
    assert actual == [
        (page_id, extract_reference_article(page)) for page_id, page in page_rows
    ]
    weights = fit_token_weights(pages.filter("page_id % 2 = 0"))
    for _, page in page_rows[1::2]:
        assert extract_page_text(
            page.replace("article>", "div>"), weights
        ) == extract_reference_article(page)
