"""Tests for main text extraction. All pages are synthetic."""

import random
import re
from html import unescape
from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.llm import queries
from adlens.llm.main_text import (
    MIN_SHARE,
    compute_page_stats,
    extract_main_text,
    main_text,
    score_elements,
)
from tests.llm.support import get_executed_plan, read_sample_rows, make_sentence
from tests.support import create_df, collect_rows

PARAGRAPHS = [
    make_sentence(1, 60),
    "Short.",
    make_sentence(2, 80),
    make_sentence(3, 40),
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_sentence(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(f"<p>{make_sentence(n, 90)}</p>" for n in range(10, 16))
FRAGMENTS = [*"<>/&![-] x#;", "<p", "<a href", "</p>", "<li>", "<td>", "<h1>"]


def expected_article_text(html: str) -> str:
    inner = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", inner))
    return "\n\n".join(
        " ".join(unescape(block).split()) for block in blocks if block.strip()
    )


class Node:
    """A random DOM tree of plain divs and links, with a recursive reference extractor."""

    def __init__(self, rng: random.Random, depth: int):
        self.children = [Node(rng, depth - 1) for _ in range(rng.randint(0, depth))]
        self.is_link = depth < 4 and not self.children and rng.random() < 0.4
        # Use few distinct lengths so that density sums often tie.
        self.text = (
            "" if self.children else make_sentence(rng.random(), rng.choice([1, 4, 30]))
        )

    def html(self) -> str:
        inner = self.text + " ".join(child.html() for child in self.children)
        return f"<a href=x>{inner}</a>" if self.is_link else f"<div>{inner}</div>"

    def nodes(self) -> list["Node"]:
        return [self, *(node for child in self.children for node in child.nodes())]

    def counts(self) -> tuple[int, int, int]:
        link_lengths = [len(node.text) for node in self.nodes() if node.is_link]
        return (
            sum(len(node.text) for node in self.nodes()),
            sum(link_lengths),
            len(link_lengths),
        )

    def density(self, link_ratio: float) -> float:
        (chars, link_chars, links), tags = self.counts(), len(self.nodes()) - 1 or 1
        base = log(
            chars / (chars - link_chars or 1) * link_chars + link_ratio * chars + e
        )
        return chars / tags * log(chars / (link_chars or 1) * tags / (links or 1), base)

    def main_words(self) -> list[str]:
        link_ratio = (self.counts()[1] or 1) / self.counts()[0]

        def density_sum(node: Node) -> float:
            return (
                0
                if node.is_link
                else sum(child.density(link_ratio) for child in node.children or [node])
            )

        def find_candidates(node: Node) -> list[Node]:
            if node.density(link_ratio) < threshold:
                return []
            return [
                max(node.nodes(), key=density_sum),
                *sum(map(find_candidates, node.children), []),
            ]

        def collect_words(node: Node, in_content: bool) -> list[str]:
            chars, link_chars, links = node.counts()
            if (
                in_content
                and links > 1
                and 2 * link_chars > chars
                and node.density(link_ratio) < threshold
            ):
                return []
            in_content = in_content or node in content_nodes
            return sum(
                (collect_words(child, in_content) for child in node.children),
                node.text.split() * in_content,
            )

        best_node = max(self.nodes(), key=density_sum)
        threshold = min(
            node.density(link_ratio)
            for node in self.nodes()
            if best_node in node.nodes()
        )
        content_nodes = [
            node
            for node in find_candidates(self)
            if density_sum(node) >= MIN_SHARE * density_sum(best_node)
        ]
        return collect_words(self, False)


def test_extracts_article_text_from_sample_pages(spark, sample):
    result = queries.page_texts(spark, sample)
    assert sorted(collect_rows(result)) == [
        (
            page["page_id"],
            page["url"],
            text := expected_article_text(page["html"]),
            len(text),
        )
        for page in sorted(
            read_sample_rows(sample, "pages"), key=lambda page: page["page_id"]
        )
    ]
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )


def test_density_finds_sample_articles_without_article_tag(sample):
    for page in read_sample_rows(sample, "pages"):
        untagged_html = page["html"].replace("article>", "div>")
        assert main_text(untagged_html) == main_text(page["html"])


def test_density_alone_finds_most_sample_articles_but_semantic_hints_alone_do_not(
    sample, monkeypatch
):
    pages = [page["html"] for page in read_sample_rows(sample, "pages")]

    def strip_semantic_hints(html: str) -> str:
        return re.sub("(article|nav|footer)>", "div>", html).replace(' class="ad"', "")

    assert sum(
        main_text(strip_semantic_hints(html)) == expected_article_text(html)
        for html in pages
    ) > 0.7 * len(pages)
    for constant in (0.0, 1.0):
        monkeypatch.setattr(
            "adlens.llm.main_text.composite_density", lambda *_: constant
        )
        assert sum(
            main_text(html) == expected_article_text(html) for html in pages
        ) < 0.5 * len(pages)


def test_random_trees_match_recursive_reference():
    rng = random.Random(1)
    for _ in range(1500):
        body = Node(rng, 4)
        assert (
            main_text(body.html()[len("<div>") : -len("</div>")]).split()
            == body.main_words()
        )


def test_density_sum_tie_selects_first_element():
    page = compute_page_stats(
        f"<div id=one>{ARTICLE_HTML}{LINKS_HTML}</div><div id=other>{ARTICLE_HTML}{LINKS_HTML}</div>"
    )
    assert score_elements(page, {}).attributes["id"] == "one"


@pytest.mark.parametrize(
    ("layout", "blocks"),
    [
        ("<form><article><h2>Title</h2>{}</article></form>", ["Title", ...]),
        (
            "<header><h1>Site</h1></header><div class='content-sidebar-wrap'>{}</div>",
            [...],
        ),
        ("<h1>Title</h1><div class='post-body share-enabled'>{}</div>", ["Title", ...]),
        (
            "<article><h1>Title</h1><p>By Jo</p></article><div>{}</div>",
            ["Title", "By Jo", ...],
        ),
        (
            "<main><article>{}</article><article><p>More.</p></article></main>",
            [..., "More."],
        ),
        (
            "<article><h1>Title</h1>{0}</article><article>{0}</article>",
            ["Title", ..., ...],
        ),
        ("<div class='sidebar'>{}<div class='ad'>Buy now!</div></div>", [...]),
        (
            "<div class='ad-free'>{0}</div><aside>Buy</aside><div class='ad-free'>{0}</div>",
            [...] * 2,
        ),
        (
            "<article><p>Lead.</p><div>{}</div><div>End.</div></article>",
            ["Lead.", ..., "End."],
        ),
    ],
    ids=range(9),
)
def test_preserves_content_with_misleading_hints_or_split_articles(layout, blocks):
    page = f"<nav>{LINKS_HTML}</nav>{layout.format(ARTICLE_HTML)}<footer>{make_sentence(9, 30)}</footer>"
    expected = [
        text for block in blocks for text in (PARAGRAPHS if block is ... else [block])
    ]
    assert main_text(page).split("\n\n") == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>Buy now!</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML} (c) Someone</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}<div>{LINKS_HTML}</div></div>",
        f"<main><article>{ARTICLE_HTML}<section id='comments'>{COMMENTS_HTML}</section></article></main>",
        f"<div>{ARTICLE_HTML}</div><div class='userComments'>{COMMENTS_HTML}</div><aside>{COMMENTS_HTML}</aside>",
        f"<form><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}<form>Your name <button>Go</button></form></main>",
        f"<div class='has-sidebar'><div role='dialog'>{COMMENTS_HTML}</div><div>{ARTICLE_HTML}</div></div>",
        f"<title>T</title><script>'<p>x</p>'</script><style>p{{}}</style><!-- <p>y -->{ARTICLE_HTML}",
        f"<div hidden>{COMMENTS_HTML}</div>" + ARTICLE_HTML.replace("</p>", ""),
        f"<div>{LINKS_HTML}</div><div>{'<br> <br/>'.join(PARAGRAPHS)}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>6 Comments</h3>{COMMENTS_HTML}</div>",
        f"<main><div>{ARTICLE_HTML}</div></main><div>{COMMENTS_HTML}</div>",
    ],
    ids=range(12),
)
def test_removes_boilerplate_from_each_layout(page):
    assert main_text(page).split("\n\n") == PARAGRAPHS


def test_includes_heading_and_second_dense_block():
    extra_paragraph = make_sentence(4, 100)
    page = f"{LINKS_HTML}<div><h1>Title</h1><div>{ARTICLE_HTML}</div>{LINKS_HTML}<div><p>{extra_paragraph}</p></div></div>"
    assert main_text(page).split("\n\n") == ["Title", *PARAGRAPHS, extra_paragraph]


def test_prefers_titled_article_over_longer_sibling():
    page = f"<article><h1>Title</h1>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>"
    assert main_text(page).split("\n\n") == ["Title", *PARAGRAPHS]


def test_normalizes_character_references_whitespace_and_inline_markup():
    page = """<article><header><h1>A &amp; B</h1><p>Posted today</p></header>
        <p> one\n\t <b>t<i>w</i>o</b><br>three <a href=x>four</a>&#33; &lt;p&gt; &eacute;
        <ul><li>first<li>second</ul>rest"""
    assert (
        main_text(page)
        == "A & B\n\none two three four! <p> é\n\nfirst\n\nsecond\n\nrest"
    )


def test_handles_marked_sections_and_overlong_character_references():
    assert main_text("<p>a<![<>b<![unknown x]>c<![if old]>d<![endif]>") == "abcd"
    assert main_text(f"<p>&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_handles_very_long_and_deeply_nested_pages():
    assert main_text("<div>" * 20_000 + ARTICLE_HTML).split("\n\n") == PARAGRAPHS
    assert main_text(ARTICLE_HTML * 3000).split("\n\n") == PARAGRAPHS * 3000


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip() and "  " not in text


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(None,), ("",), ("<nav>menu</nav>",), ("bare text",), ("bare text",)]
    pages = create_df(spark, rows, "html string").withColumn("text", F.lit(1))
    assert (
        collect_rows(extract_main_text(pages), "text")
        == [("",)] * 3 + [("bare text",)] * 2
    )
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []
