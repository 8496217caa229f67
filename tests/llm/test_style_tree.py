"""Tests for entropy-based separation of main text from site boilerplate. All pages are synthetic."""

import html
import re

import pytest

from finecast.llm import queries
from finecast.llm.corpus import read_table
from finecast.llm.page_layout import parse_layout
from finecast.llm.style_tree import extract_main_text, build_style_tree
from tests.llm.samples import collect_by_id, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, frame

PAGES_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = generate_text(1000, 120, line_words=1000)


def generate_paragraphs(seed: int) -> list[str]:
    return [
        *generate_text(seed, 90).split("\n"),
        "A closing line that every article has.",
    ]


def generate_non_semantic_page(seed: int) -> str:
    """Generate a page with no semantic markup and more boilerplate than article text."""
    body = "".join(f"<p>{paragraph}" for paragraph in generate_paragraphs(seed))
    return (
        f"<body><div class=k1>Welcome, visitor {seed}. {LEGAL_BOILERPLATE}</div><div class=zq>{body}"
        f"<div class=mm>Tell your friends about us</div></div><div class=vv>Offer {generate_text(-seed - 1, 5)}</div>"
        f"<div><a href=/a>{generate_text(seed + 2000, 60)}</a></div>"
    )


def extract_page_texts(*pages: tuple[str | None, str | None]) -> list[str]:
    results_by_id = collect_by_id(
        extract_main_text(
            frame(PAGES_SCHEMA, *((n, *page) for n, page in enumerate(pages)))
        ),
        "page_id",
    )
    return [results_by_id[page_id].text for page_id in range(len(pages))]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_source):
    results_by_id = collect_by_id(queries.page_texts(spark, medium_source), "page_id")
    for page in read_table(spark, medium_source, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(results_by_id.pop(page.page_id)) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
    assert not results_by_id


def test_template_detection_uses_only_pages_from_same_host():
    site_pages = [
        (
            f"https://{'A' if seed else 'a'}.example/{seed}",
            generate_non_semantic_page(seed),
        )
        for seed in range(6)
    ]
    *same_host_texts, other_host_text = extract_page_texts(
        *site_pages, ("https://b.example/", generate_non_semantic_page(7))
    )
    assert same_host_texts == [
        "\n".join(generate_paragraphs(seed)) for seed in range(6)
    ]
    assert (
        LEGAL_BOILERPLATE in other_host_text
        and generate_paragraphs(7)[0] in other_host_text
    )


def test_layout_table_cells_are_distinguished_by_position():
    pages = [
        (
            "http://a.example/",
            f"<table><tr><td>{LEGAL_BOILERPLATE}<td>{generate_text(seed, 25)}</table>",
        )
        for seed in range(3)
    ]
    assert extract_page_texts(*pages) == [generate_text(seed, 25) for seed in range(3)]


def test_groups_same_class_blocks_and_drops_non_semantic_comments():
    def make_page(seed, n_words):
        blocks = [
            generate_text(seed, n_words, line_words=1000),
            f"Short {generate_text(seed + 10, 1)}",
            generate_text(seed + 20, 2),
        ]
        first, second, third = (f"<p class=t>{block}</p>" for block in blocks)
        comments = "".join(
            f"<div class=r>{generate_text(100 * seed + n + 50, 30)}</div>"
            for n in range(4)
        )
        return (
            blocks,
            f"<div class=s>{first}{second}</div><div class=s>{third}</div><div class=u>{comments}</div>",
        )

    expected_blocks, pages = zip(
        *(make_page(seed, n_words) for seed, n_words in enumerate((400, 300, 500, 40)))
    )
    assert extract_page_texts(*(("http://a.example/", page) for page in pages)) == list(
        map("\n".join, expected_blocks)
    )


def test_node_importance_is_entropy_across_pages():
    nodes_df = frame(
        "node long, style long, texts array<struct<value: long, chars: long>>",
        *((1, 7, [(100, 10)]) for _ in range(4)),
        *(
            (2, style, [(100, 10), (200 + page, 30)])
            for page, style in enumerate((7, 7, 8, 8))
        ),
        (3, 7, []),
    )
    assert_rows_equal(
        build_style_tree(nodes_df),
        [
            (1, 4, 1, 0.0, 0.0, 10.0),
            (2, 4, 2, 0.5, 0.75, 40.0),
            (3, 1, 1, 1.0, 1.0, 0.0),
        ],
    )


def test_uses_markup_heuristics_when_entropy_is_uninformative():
    comments = "".join(
        f"<article><p>{generate_text(seed, 200)}</p></article>" for seed in range(3)
    )
    semantic_page = (
        "<header><h1>Site</h1></header><nav>Home</nav><div id=cookieBanner>We use cookies</div>"
        "<div class='layout with-sidebar'><main><article><header><h1>Title</h1></header><p>First <a href=/>link</a>."
        "<div class=ad-slot>Buy</div><ul><li>One<li>Two</ul><table><tr><td>Cell</table><footer>Tags</footer></article>"
        f"<section id=comments>{comments}</section></main><aside>More</aside></div><form>Sign up</form><footer>Legal"
    )
    form_page = "<form><div><h1>Title</h1><p>The whole page is one form.</div></form>"
    div_only_page = f"<div><div>{LEGAL_BOILERPLATE}</div><div>Short.</div></div>"
    pages = (
        semantic_page,
        form_page,
        div_only_page,
        "<nav>Only a menu</nav>",
        "No markup at all",
    )
    assert extract_page_texts(*((None, page) for page in pages)) == [
        "Title\nFirst link.\nOne\nTwo\nCell",
        "Title\nThe whole page is one form.",
        f"{LEGAL_BOILERPLATE}\nShort.",
        "",
        "No markup at all",
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a&amp;b &#x41;&nbsp;&lt;p&gt;\n\t&eacute; </p>", ["a&b A <p> é"]),
        ("<p>un<b>brok</i>en<br>next</b><P>last", ["unbroken", "next", "last"]),
        (
            '<script>var s = "</p><p>x";</SCRIPT >a<style>p {}</style><!-- <p>b -->c',
            ["ac"],
        ),
        ("<head><title>t</title><meta charset=x><p>1 < 2 > 0", ["1 < 2 > 0"]),
        (
            "<p title='a>b' data-x=it's>text<p hidden>x<p style='display: none'>y<p>z",
            ["text", "z"],
        ),
        (
            "a<svg/>b<svg><text>c</text></svg><button>d</button><!-- never closed <p>e",
            ["ab"],
        ),
        ("<div>" * 3000 + "deep" + "</span>" * 3000 + '<a href="' * 3000, ["deep"]),
    ],
    ids=[
        "references",
        "unclosed",
        "raw text",
        "stray brackets",
        "attributes",
        "unseen",
        "pathological",
    ],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in parse_layout(markup).blocks] == blocks


def test_long_page_is_not_truncated():
    text = generate_text(1, 300_000)
    assert extract_page_texts(
        ("http://a.example/", "<nav>Menu</nav><article><p>" + text.replace("\n", "<p>"))
    ) == [text]


def test_returns_one_result_per_row_for_duplicates_and_edge_cases():
    duplicate_row = (
        1,
        "http://a.example/",
        "<nav>Menu</nav><div>Same 𝒜 on all pages</div>",
    )
    edge_case_rows = [
        (None, None, None),
        (None, "no host", ""),
        (1, "http://b.example/", "<p>Other"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            frame(
                PAGES_SCHEMA,
                duplicate_row,
                duplicate_row,
                duplicate_row,
                *edge_case_rows,
            )
        )
    )
    expected_edge_cases = [
        (None, None, "", 0),
        (None, "no host", "", 0),
        (1, "http://b.example/", "Other", 5),
    ]
    assert_rows_equal(
        result_df,
        [(*duplicate_row[:2], "Same 𝒜 on all pages", 19)] * 3 + expected_edge_cases,
    )
    assert extract_main_text(frame(PAGES_SCHEMA)).isEmpty()
