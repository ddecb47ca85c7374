"""Tests for main text extraction on synthetic pages, most without semantic tags or class names."""

import pytest

from clumpwise.llm.kernels.markup import parse_html
from clumpwise.llm.kernels.templates import TokenStats, hash_token_orders
from clumpwise.llm.main_text import extract_main_text
from tests.llm.samples import prose
from tests.support.compare import assert_rows

SCHEMA = "page_id bigint, url string, html string"
MENU_HTML = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(6))
COMMENT_TEMPLATE = "<div class=k5><div class=k6>Reader {0}</div><p>{1}</p><div class=k7>Answer</div></div>"


def make_article(n):
    """Return a title and paragraphs. A third of the articles share one story; half share a line."""
    seed = "story" if n % 3 == 0 else n
    paragraphs = [
        prose(f"{seed} {k}", 30) for k in range(2 if n % 3 == 0 else 2 + n % 4)
    ]
    return [
        prose(f"title {seed}", 4),
        *["A line in many articles."] * (n % 2),
        *paragraphs,
    ]


def render_article_html(n):
    title, *paragraphs = make_article(n)
    return f"<h1>{title}</h1>", "".join(f"<p>{paragraph}" for paragraph in paragraphs)


def boxed_page(n):
    comments = "".join(
        COMMENT_TEMPLATE.format(f"{n} {k}", prose(f"{n} says {k}", 25))
        for k in range(n % 7)
    )
    offer = "<div class=k8>Three issues for the price of two</div>" * (n % 2)
    return f"""<div class=k1>{MENU_HTML}</div><div class=k2><div class=k3>{"".join(render_article_html(n))}
        <p>Thank you for reading.</p>{offer}</div><div class=k4>{comments}</div>
        <div class=k9><p>{prose(f"teaser {n}", 12)}</p></div></div><div>All rights reserved</div>"""


def table_page(n):
    title, paragraphs = render_article_html(n)
    return f"""<table><tr><td><h1>The Daily Syllable</h1><tr><td>{MENU_HTML}<td>{title}
        <div class=x>{paragraphs}</div><td>{prose(f"aside {n}", 8)}<tr><td>Page {n}</table>"""


def marked_page(n):
    title, paragraphs = render_article_html(n)
    return f"""<html><head><title>{n}</title></head><body><div class="page has-sidebar">
        <header><h1>A site</h1></header><nav>{MENU_HTML}</nav><div class=ad>{prose("ad", 20)}</div>
        <article><header>{title}<p>By someone</p></header>{paragraphs}<aside>Aside</aside>
        <form><label>Name</label></form><section id=comments><p>Nice</p></section>
        </article></div>"""


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        ("&amp;lt; &#233;&#x1F600; &nbsp;&copy; &unknown;", ["&lt; é😀 © &unknown;"]),
        ('x<script>"</p><p>"</SCRIPT>y<!-- <p> -->z<style>p{}', ["xyz"]),
        ('<p title="a > b">1 < 2 <img src=x/>ok</div></p><p', ["1 < 2 ok"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ('<a b="' * 20_000, []),
    ],
    ids=["blocks", "references", "scripts", "brackets", "deep", "unclosed"],
)
def test_parses_malformed_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


def test_equivalence_classes_must_be_ordered_and_nested():
    def find_invalid_classes(html, **class_by_tag):
        nodes = parse_html(html)
        template = {
            n.token: TokenStats(class_by_tag[n.tag or "text"]) for n in nodes[1:]
        }
        valid_tokens = hash_token_orders(nodes, template)
        return {
            stats.class_id
            for token, stats in template.items()
            if token not in valid_tokens
        }

    assert (
        find_invalid_classes(
            "<h2></h2><h3></h3><h4></h4><h5></h5>", h2=1, h3=2, h4=2, h5=1
        )
        == set()
    )
    assert find_invalid_classes(
        "<h2></h2><h3></h3><h4></h4><h5></h5>", h2=1, h3=2, h4=1, h5=2
    ) == {2}
    assert find_invalid_classes("<h2></h2><h3></h3><h3></h3><h2></h2>", h2=1, h3=1) == {
        1
    }
    assert find_invalid_classes("<p>same</p>", p=1, text=2) == {2}


def test_extracts_articles_from_every_layout(table, tiny_blocks):
    hosts = {
        "boxes": (boxed_page, 40),
        "tables": (table_page, 8),
        "marked": (marked_page, 6),
    }
    hosts |= {"single": (marked_page, 1), "copies": (lambda n: marked_page(0), 5)}
    cases = [
        (
            f"https://{host}.example/{n}",
            render_page(n),
            "\n".join(make_article(n * (host != "copies"))),
        )
        for host, (render_page, n_pages) in hosts.items()
        for n in range(n_pages)
    ]
    cases += [
        ("HTTP://user@Boxes.example:80?x", boxed_page(41), "\n".join(make_article(41))),
        (None, marked_page(2), "\n".join(make_article(2))),
        ("https://marked.example/null", None, ""),
        ("https://marked.example/empty", "", ""),
        ("https://marked.example/menu", f"<nav>{MENU_HTML}</nav>", ""),
        ("not a url", "Just text", "Just text"),
        ("https://long.example", f"<p>{prose(0, 50_000)}", prose(0, 50_000)),
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)]
    rows += [rows[1], (None, *cases[2])]
    result_df = extract_main_text(table([row[:3] for row in rows], SCHEMA))
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])


def test_empty_table(table):
    assert extract_main_text(table([], SCHEMA)).collect() == []
