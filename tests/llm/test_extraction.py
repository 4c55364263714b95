"""Tests for main text extraction. All pages and URLs are synthetic."""

import random
import re
from functools import cache
from html import unescape
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.samples import sort_rows, create_documents_df, generate_text
from verigrid.llm import extraction, queries
from verigrid.llm.html_lines import parse_page

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages):
    return rows(
        extraction.extract_main_text(create_documents_df(spark, pages, PAGES_SCHEMA)),
        "page_id",
        "text",
    )


def test_diffing_alone_removes_template_shared_with_nearest_page(spark):
    def make_page(section, seed):
        return f"<div>Welcome to {section}</div><div>{generate_text(seed, 30)}</div><p>Call {section} now</p>"

    pages = [
        (n, f"https://site.example/news/{n}", make_page("news", n)) for n in range(40)
    ]
    pages += [
        (n, f"HTTP://Site.Example:80/shop?item={n}#top", make_page("shop", n))
        for n in range(40, 43)
    ]
    duplicates = [
        (50, "https://site.example/news/7?utm_source=x", make_page("news", 7))
    ]
    duplicates += [(51, "https://site.example/news/7/print", make_page("news", 7))]
    unpaired_pages = [(60, "https://other.example/news/1", make_page("news", 60))]
    assert extract_texts(spark, pages + duplicates + unpaired_pages) == [
        *((n, generate_text(n, 30)) for n in range(43)),
        *((n, generate_text(7, 30)) for n in (50, 51)),
        (60, f"Welcome to news {generate_text(60, 30)} Call news now"),
    ]


def test_markup_rules_remove_dynamic_boilerplate_and_preserve_shared_paragraphs(spark):
    def make_page(n):
        return f"""<html><head><title>T{n}</title><script>a = "</p>"</script></head><body class="has-sidebar">
            <header>Site {n}</header><nav><li>Menu {n}</nav><div id=cookie-notice>Notice {n}</div>
            <article><header><h1>Title {n}</h1></header><p><b>Fish &amp;\n chips<br>cost&nbsp;&#163;{n}
            <div class="ad">Buy {n}</div><p>Free <i>lic</i>ence.<span class=ad>{n}</span></p><div>Print this</div>
            <form><label>Mail {n}</label></form><section class="comments"><article>Great {n}</article></section>
            <p>{generate_text(n, 20)}</article><aside>More {n}</aside><div>Stray {n}</div><footer>End {n}"""

    pages = [(n, f"https://site.example/{n}", make_page(n)) for n in range(3)]
    assert extract_texts(spark, pages) == [
        (n, f"Title {n} Fish & chips cost £{n} Free licence. {generate_text(n, 20)}")
        for n in range(3)
    ]


# Maps HTML templates to the expected extracted text. {0} is the main content and {1} is other page-specific text.
LAYOUT_CASES = {
    '<div class="content-sidebar-wrap"><article><p>{0}</article><div class="sidebar">{1}</div></div>': "{0}",
    '<p>Welcome<article class="post comments-open"><p>{0}</article><div id="comments"><p>{1}<p>{0}!</div>': "{0}",
    "<form><nav>Home</nav><article><p>{0}</article><label>{1}</label></form>": "{0}",
    '<article><p>{0}<section id="related-work"><p>See <a id="social-history">{1}</a> too.': "{0} See {1} too.",
    "<div><p>{0}</div><article><h2>Read next</h2><p>A teaser.</article>": "{0}",
    "<div><p>{0}</div><article><h2>Read next</h2><p>{1}</article>": "{0}",
    "<main><ul><li>Home<li>News</ul><p>{0}<p>We use cookies.</main>": "{0}",
    "<div>Menu</div><p>{1}<p>" + "A long legal notice. " * 200: "{1}",
    '<article><h1>{1}</h1><div class="ad">{0}</div><form><p>{0}!</form></article>': "{1}",
    '<div id="header"><h1>Site</h1></div><p>{1}<div class="comments"><article><p>{0}</article></div>': "{1}",
    '<div class="widget"><article><p>{0}</article></div><div class="ad">{1}</div>': "{0}",
    '<div id="page-header"><h1>{1}</h1><p>{0}</div>': "{1} {0}",
    '<p>{0}, please <a class="share" href=x>share</a> it.<div class="ad-gpt">{1}</div>': "{0}, please share it.",
}


def test_class_and_id_rules_preserve_main_content_and_diffing_resolves_misleading_markup(
    spark,
):
    pages, expected = [], []
    for host, (html_template, expected_template) in enumerate(LAYOUT_CASES.items()):
        for n in range(3):
            pages.append(
                (
                    len(pages),
                    f"https://site{host}.example/{n}",
                    html_template.format(generate_text(n, 40), generate_text(9 + n, 5)),
                )
            )
            expected.append(
                (
                    len(expected),
                    expected_template.format(
                        generate_text(n, 40), generate_text(9 + n, 5)
                    ),
                )
            )
    assert extract_texts(spark, pages) == expected


def test_pages_without_semantic_markup_match_brute_force_pairing(spark, tmp_path):
    # Lines have the same order on every page, so the longest common subsequence is their intersection.
    rng, expected = random.Random(0), []
    page_specs = [
        (
            "ab"[n % 2],
            "/" + "".join(rng.choices("xy/", k=4)),
            sorted(rng.sample("cdefg", 3)),
        )
        for n in range(99)
    ]
    for page_id, (host, path, lines) in enumerate(page_specs):
        lines_by_path = {
            other_path: other_lines
            for other_host, other_path, other_lines in reversed(page_specs)
            if other_host == host
        }
        adjacent_paths = (
            sorted(filter(path.__gt__, lines_by_path))[-1:]
            + sorted(filter(path.__lt__, lines_by_path))[:1]
        )
        nearest_paths = sorted(
            adjacent_paths,
            key=lambda other_path: (-len(commonprefix([other_path, path])), other_path),
        )
        diffs = [
            [line for line in lines if line not in lines_by_path[other_path]]
            for other_path in nearest_paths
        ]
        text = " ".join(next(filter(None, diffs), lines)).replace("c", "😀")
        expected.append((page_id, f"https://{host}.example{path}", text, len(text)))
    pages = [
        (*row[:2], "<p>".join(lines).replace("c", "😀"))
        for row, (_, _, lines) in zip(expected, page_specs)
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert (
        rows(
            queries.page_texts(spark, str(tmp_path)),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_page_texts_extracts_article_text_from_every_page(spark, small_data):
    def extract_article_text(html):
        article_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = rows(spark.read.parquet(f"{small_data}/pages.parquet"), "page_id", "html")
    assert rows(queries.page_texts(spark, small_data), "page_id", "text") == [
        (n, extract_article_text(html)) for n, html in pages
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page_lines = [f"line {n}" for n in range(50_000)]
    pages = [
        (1, None, "<p>a"),
        (2, "", "b"),
        (3, "https://a.example/", None),
        (None, "::", ""),
        (None, None, None),
    ]
    pages += [(4, "https://a.example/x", "<p>twice")] * 2 + [
        (5, "https://a.example/y", "<p>".join(long_page_lines))
    ]
    expected = [
        (1, "a"),
        (2, "b"),
        (3, ""),
        (None, ""),
        (None, ""),
        (4, "twice"),
        (4, "twice"),
        (5, " ".join(long_page_lines)),
    ]
    assert extract_texts(spark, pages) == sort_rows(expected)
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    "html, expected",
    [
        ("a < b <!-- <p>c --> d<P title='x>y'>&lt;e&gt;", ["a < b d", "<e>"]),
        (
            "a</div></b>b<svg/>c<div hidden>d</div><i style='display: none'>e</i>",
            ["a", "bc"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        pytest.param("a" + "<a b " * 50_000, ["a"], id="unclosed tags"),
        pytest.param(
            "<div>" * 50_000 + "a" + "</p>" * 50_000, ["a"], id="deep nesting"
        ),
    ],
)
def test_parser_tolerates_malformed_html(html, expected):
    assert [line.text for line in parse_page(html).lines] == expected


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    indices = extraction.longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(len(left), len(right))
