"""Tests for extracting article text from HTML pages. All pages are synthetic."""

from html import escape
from random import Random

import pytest

from tests.llm import corpus
from tests.support.frames import make_df, values
from trastienda.llm.extraction import extract_main_text, rank_host_paths
from trastienda.llm.markup import blocks

PAGE_SCHEMA = "page_id long, url string, html string"

TEMPLATES = {
    "semantic.example": (
        "<!DOCTYPE html><html><head><title>T</title><script>var a='</p><p>x';</script></head><body>"
        "<header>Site</header><nav><a href=/>Home</a></nav><main><article>{article}"
        "<div class='ad-slot'>Buy</div><form><label>Mail</label><input></form></article>"
        "<section id=comments><p>{noise}</p></section></main><footer>&copy; Us"
    ),
    "unnamed.example": (
        "<body class='has-sidebar'><div class=a><div class=b><a href=/x>One</a> <a href=/y>Two</a>"
        "</div><div class='c post-{number}'>{article}</div><div class=d><p>{noise}</div></div>"
    ),
    "tables.example": (
        "<table><tr><td class=l><a href=/>Home</a><td class=m>{article}<td class=r>{noise}</table>"
    ),
}


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp;lt; b&#33; &eacute;\n\t c <b>d</b>e</p>", ["a &lt; b! é c de"]),
        (
            "<p><b>one<br>two<p>three</b><ul><li>x<li>y</ul>z",
            ["one two", "three", "x", "y", "z"],
        ),
        ("<p title='a>b'>1 < 2<!-- <p>no --> and 3 > 2</p></div>", ["1 < 2 and 3 > 2"]),
        ("<P>a<STYLE>p{}</Style>b<span hidden>c</span><svg/>d<script>e", ["abd"]),
        ("<p class=notice>no<p class='shadow loaded'>yes<aside><p>no</aside>", ["yes"]),
        (
            "<header><h1>no</h1></header><article><header><h1>yes</h1>no</header>",
            ["yes"],
        ),
        ("a<p class='unfinished", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, expected):
    assert [block.text for block in blocks(html)] == expected


def test_host_consensus_overrides_incorrect_page_level_path(spark):
    rng, pages, articles = Random(1), [], []
    for host, template in TEMPLATES.items():
        for page_index in range(8):
            lines = [
                corpus.random_sentence(rng) + " <&>"
                for _ in range(4 if page_index else 1)
            ]
            html = template.format(
                article="".join(f"<p>{escape(line)}</p>" for line in lines),
                noise=corpus.random_sentence(rng, 10 if page_index else 300),
                number=len(pages),
            )
            url = (
                f"https://{host}/{page_index}"
                if page_index
                else f"HTTP://me@WWW.{host.upper()}:80?q"
            )
            pages.append((len(pages), url, html))
            articles.append("\n\n".join(lines))
    pages_df = make_df(spark, PAGE_SCHEMA, *pages)

    assert values(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(articles)
    )
    assert dict(values(rank_host_paths(pages_df)))["unnamed.example"] == [
        "/div.a/div.c.post-#/"
    ]


def test_handles_multiple_templates_per_host_and_unmatched_pages(spark):
    html_pages = ["<div class=x>one</div>", "<div class=y>two</div>"] * 4 + [
        "<main>three</main>"
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, *((n, "//h/", html) for n, html in enumerate(html_pages))
    )
    assert values(rank_host_paths(pages_df), "paths") == [["/div.x/", "/div.y/"]]
    assert (
        values(extract_main_text(pages_df), "text")
        == ["one"] * 4 + ["three"] + ["two"] * 4
    )


def test_extracts_text_from_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<article>" + "<p>word</p>" * 50_000
    rows = [
        (1, None, "plain"),
        (1, None, "plain"),
        (2, "no url", nested_html),
        (3, "//a/", long_html),
    ]
    rows += [(None, "//b/", None), (4, "//b/", ""), (5, "//b/", "<nav>only</nav>")]

    result = extract_main_text(
        corpus.with_conflicting_columns(make_df(spark, PAGE_SCHEMA, *rows))
    )

    assert values(result, "page_id", "text") == [
        *[(None, ""), (1, "plain"), (1, "plain"), (2, "deep")],
        *[(3, "\n\n".join(["word"] * 50_000)), (4, ""), (5, "")],
    ]
    corpus.assert_extra_columns_preserved(result, "path")


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA)).collect() == []
