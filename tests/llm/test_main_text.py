"""Tests for main text extraction across HTML layouts. All pages defined here are synthetic."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.main_text import extract_main_text, html_to_main_text
from docketry.llm.queries import page_articles, read_corpus_table
from tests.llm.samples import get_physical_plan, generate_text, table

RNG = random.Random(0)
PARAGRAPHS = [generate_text(RNG, num_words) for num_words in (2, 60, 1, 1, 1, 1, 45, 3)]
HTML_FRAGMENTS = {
    "head": '<head><title>Site</title><script>var t="</p>";</script><style>p{}</style></head>',
    "links": "<ul>" + '<li><a href="/x?a>b">Some section</a>' * 9 + "</ul>",
    "h1": "<h1>Headline</h1>",
    "ps": "".join(f"<p>{text}</p>\n" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "brs": "<br><br>".join(PARAGRAPHS),
    "first": "".join(f"<p>{text}" for text in PARAGRAPHS[:3]),
    "rest": "".join(f"<p>{text}" for text in PARAGRAPHS[3:]),
    "short": generate_text(RNG, 8),
    "long": generate_text(RNG, 150),
}
PAGE_TEMPLATES = [
    "{head}<header>{short}</header><nav>{links}</nav><article>{h1}{ps}</article><aside>{long}",
    "<main><article><header>{h1}</header>{first}<aside>{long}</aside>{rest}<footer>{short}</footer>"
    '<section id="comments"><article><p>{long}</article></section></article></main>',
    '<div class="cookieBar">{long}</div><div class="sidebar-layout"><div class="post">{h1}{first}'
    '<div class="ad-slot">{short}</div>{rest}</div><div class="sidebar">{short}</div></div>',
    "<div>{links}</div><div>{short}</div><div>{h1}<div>{first}</div><div>{rest}</div>{links}</div>"
    "<div><div>{short}</div><div>{long}</div></div>",
    "<form><div>{links}</div><div>{h1}{ps}<p hidden>{short}</div><button>Go</button></form>",
    "<table><tr><td>{links}<td>{h1}{brs}<td>{short}<tr><td>{short}</table>",
    "<div><h1>Site</h1></div><div>{h1}{divs}<form><p>{short}</form></div><div>{short}</div>",
    "<article><p>{short}</article><article>{h1}{ps}</article><article><p>{long}</article>",
    "<div>{links}</div><div>{short}</div><div>{ps}</div><div>{short}</div><div>{links}</div>",
    "<body>{links}{h1}<div>{ps}</div><div>{short}</div></body>",
    "<body>{links}{h1}{ps}<div>{short}</div></body>",
    '<div><header><h1>Site</h1></header><div class="tag-social">{ps}</div><div>{short}</div></div>',
    '<div class="post"><div class="header">{h1}</div>{ps}<span class="ad">{short}</span></div>',
    "<table><tr><td>{short}<td>{brs}<td>{short}</table>",
    "<form><div>{links}</div><div>{ps}</div></form>",
    "<body>{short}{links}{divs}{links}{short}</body>",
    "<div>{first}</div>{links}<div>{rest}</div>{links}<div>{short}</div>",
]


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(layout):
    expected = ["Headline"] * ("{h1}" in layout) + PARAGRAPHS
    assert html_to_main_text(layout.format(**HTML_FRAGMENTS)).split("\n") == expected


@pytest.mark.parametrize(
    "sizes", [(400, 100), (100, 400), (60, 900, 5, 35, 2, 300, 40)]
)
@pytest.mark.parametrize(
    "section",
    [
        "<section><div><p>{}</div></section>",
        "<div><div><p>{}</div></div>",
        "<p>{}</p>{links}",
    ],
)
def test_keeps_sections_of_uneven_length(section, sizes):
    texts = [generate_text(random.Random(size), size) for size in sizes]
    sections = "".join(section.format(text, **HTML_FRAGMENTS) for text in texts)
    page = (
        f"<body><h1>Headline</h1>{sections}<div>{HTML_FRAGMENTS['short']}</div></body>"
    )
    assert html_to_main_text(page).split("\n") == ["Headline", *texts]


@pytest.mark.parametrize("lead_words", [5, 60, 500])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{h1}<p>{0}</section><section><h2>{1}</h2><p>{2}<p>{3}</section></main>",
        "<section>{h1}<p>{0}</section>{links}<section><h2>{1}</h2><div><p>{2}</div></section>"
        "<section><div><p>{3}</div></section>",
        "<div>{h1}<p>{0}</div><div><h2>{1}</h2><p>{2}<p>{3}</div>",
        "<div>{h1}<p>{0}</div><article><h2>{1}</h2><p>{2}<p>{3}</article>",
        "<div>{h1}<p>{0}</p>{links}</div><div><div>{1}</div><div>{2}<br>{3}</div></div>",
        "{h1}<p>{0}</p>{links}<div><h2>{1}</h2><div><p>{2}<p>{3}</div></div>",
    ],
)
def test_extraction_continues_past_headline_section(layout, lead_words):
    texts = [
        generate_text(random.Random(size), size) for size in (lead_words, 2, 650, 4)
    ]
    page = ("<body>{links}" + layout + "<div>{short}</div></body>").format(
        *texts, **HTML_FRAGMENTS
    )
    assert html_to_main_text(page).split("\n") == ["Headline", *texts]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_thresholds_set_boundaries_regardless_of_headline_container(tag):
    page = "<{0}>{h1}{ps}</{0}>{links}<div><p>{long}</div><div>{short}</div>".format(
        tag, **HTML_FRAGMENTS
    )
    assert html_to_main_text(page).split("\n") == [
        "Headline",
        *PARAGRAPHS,
        HTML_FRAGMENTS["long"],
    ]
    assert html_to_main_text(page, surge=10).split("\n")[-2:] == [
        HTML_FRAGMENTS["long"],
        HTML_FRAGMENTS["short"],
    ]


def test_keeps_short_blocks_inside_article_element():
    page = (
        "<article><div>Kicker</div>{h1}{links}<div><div><p>{long}</div></div>{links}<p>The end"
        "<table><tr><td>1<td>2</table>{links}<div>Source</div></article><div>{short}</div>"
    )
    expected = [
        "Kicker",
        "Headline",
        HTML_FRAGMENTS["long"],
        "The end",
        "1",
        "2",
        "Source",
    ]
    assert html_to_main_text(page.format(**HTML_FRAGMENTS)).split("\n") == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#x21; &lt;p&gt;\n\t c&nbsp;</p>", "a &lt; b! <p> c"),
        (
            "<P>un<B>bro</B>ken <!-- <p>no --><a href=/>link</a> and more<P><b>open<br><p>next",
            None,
        ),
        (
            "<article><p>1 < 2<svg><text>no</text></svg><ul><li>one<li>two</ul>",
            "1 < 2\none\ntwo",
        ),
        (
            "<article><p>see also</p><p><a href=x>this link</a></p></article>",
            "see also\nthis link",
        ),
        ("<article><h1>Hi</h1></article><footer>A far longer footer</footer>", "Hi"),
        ("plain text", "plain text"),
        ("<nav>only furniture</nav><script>never closed <p>text", ""),
    ],
)
def test_handles_entities_whitespace_and_markup_edge_cases(page, text):
    assert html_to_main_text(page) == (
        "unbroken link and more\nopen\nnext" if text is None else text
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "p a b div li td tr svg nav article h1 form br script".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} x='", "text ", "<", "&"]
            )
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<p><b>", "</i>", "<a ", "<!--", "<script ", "<"]
)
def test_large_malformed_page_parses_in_linear_time(unit):
    html_to_main_text("<i><div>" + "<u>" * 20_000 + f"{unit}word " * 50_000)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pages = [None, "", "<p>twice", "<p>twice", "<article>" + "<p>long" * 100_000]
    result_df = extract_main_text(
        table(spark, "html string, Text int, page_id long", zip(pages))
    )
    assert result_df.columns == ["html", "page_id", "text"]
    assert "Exchange" not in get_physical_plan(result_df)
    expected = ["", "", "twice", "twice", "\n".join(["long"] * 100_000)]
    assert [row.text for row in result_df.collect()] == expected
    assert extract_main_text(table(spark, "html string")).collect() == []


def test_extracted_text_matches_article_element_on_sample_pages(spark, medium_tables):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_corpus_table(spark, medium_tables, "pages").collect()
    expected = [
        (p.page_id, p.url, get_article_text(p.html), len(get_article_text(p.html)))
        for p in pages
    ]
    assert sorted(map(tuple, page_articles(spark, medium_tables).collect())) == sorted(
        expected
    )


def test_precision_and_recall_without_semantic_tags(medium_tables):
    expected_count = 0
    extracted_count = 0
    matched_count = 0
    for page in pq.read_table(f"{medium_tables}/pages.parquet")["html"].to_pylist():
        non_semantic_page = re.sub(
            r"<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page
        )
        non_semantic_page = non_semantic_page.replace("h1>", "p>")
        expected, extracted = (
            Counter(html_to_main_text(markup).split())
            for markup in (page, non_semantic_page)
        )
        expected_count = expected_count + expected.total()
        extracted_count = extracted_count + extracted.total()
        matched_count += (expected & extracted).total()
    assert (
        matched_count / expected_count > 0.99 and matched_count / extracted_count > 0.99
    )
