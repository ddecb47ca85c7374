"""Per-page kernels for inferring a host's template and extracting the main content."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.markup import HEADING_TAGS, Node, parse_html
from clumpwise.llm.kernels.ragged import iter_strings

# Elements that are part of body text; any other element is treated as a container.
PROSE_TAGS = {
    *HEADING_TAGS,
    *"address blockquote dd dl dt figure li ol p pre ul".split(),
}
ARTICLE_TAGS = ("article", "main")
# Share of its parent's prose that a container must exceed to be selected, with and without the title.
TITLED_SHARE, UNTITLED_SHARE = 0.2, 0.5
# Maximum prose directly in the parent, as a fraction of the prose in the selected container.
MAX_OUTSIDE_PROSE_FRACTION = 0.25
MENU_LINK_DENSITY = 0.8


class TokenStats(NamedTuple):
    """A token's equivalence class and its mean total (``prose``) and direct (``loose``) prose length."""

    class_id: int
    repeats: bool = False
    prose: float = 0.0
    loose: float = 0.0


def _iter_parsed_pages(
    table: pa.Table,
) -> Iterator[tuple[list[Node], dict[int, TokenStats]]]:
    """Yield each parsed page with its host's ``template``, which is deserialized once per table."""
    templates = {}
    for row, (host, html) in enumerate(
        zip(table["host"].to_pylist(), iter_strings(table["html"]))
    ):
        if host not in templates:
            entries = table["template"][row].as_py() or []
            templates[host] = {
                entry.pop("token"): TokenStats(**entry) for entry in entries
            }
        yield parse_html(html), templates[host]


def count_tokens(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Count the occurrences of each ``token`` in each ``page``."""
    for table in tables:
        page_counts = [
            Counter(node.token for node in parse_html(html))
            for html in iter_strings(table["html"])
        ]
        rows = np.repeat(
            np.arange(len(page_counts)), [len(counts) for counts in page_counts]
        )
        yield {
            "host": table["host"].take(rows),
            "page": table["page"].take(rows),
            "token": [token for counts in page_counts for token in counts],
            "count": [count for counts in page_counts for count in counts.values()],
        }


class PageLayout:
    """A page's boilerplate (``furniture``) flags and the prose length of every other node.

    Prose is non-link text that is not in ``template``. Among sibling containers with the same
    token, such as teasers or comments, only the largest is counted.
    """

    def __init__(self, nodes: list[Node], template: dict[int, TokenStats]):
        self.nodes, n = nodes, len(nodes)
        self.children = [[] for _ in nodes]
        self.chars = [len(node.text) for node in nodes]
        self.link_chars = [0] * n
        has_title = [node.tag in ("h1", "main") for node in nodes]
        for index in range(n - 1, 0, -1):
            parent = nodes[index].parent
            self.children[parent].append(index)
            self.chars[parent] += self.chars[index]
            self.link_chars[parent] += self.link_chars[index] + nodes[index].link_chars
            has_title[parent] |= has_title[index]

        self.furniture = [False] * n
        self._in_article = [False] * n
        for index, node in enumerate(nodes):
            # A marked container with the title and most of the text is a page wrapper, not boilerplate.
            is_wrapper = has_title[index] and 2 * self.chars[index] > self.chars[0]
            is_boilerplate = node.marked and (node.tag == "header" or not is_wrapper)
            self.furniture[index] = is_boilerplate or self.furniture[node.parent]
            self._in_article[index] = (
                node.tag in ARTICLE_TAGS or self._in_article[node.parent]
            )
        self.title = self._find_title(template)

        self.prose, self.loose = [0] * n, [0] * n
        for index in range(n - 1, -1, -1):
            if not self.furniture[index]:
                self._weigh(index, template)

    def _find_title(self, template: dict[int, TokenStats]) -> int | None:
        """Return the index of the main heading's text node, preferring one inside an article.

        A heading inside a header may be the site name, so it is accepted only if it is in an
        article or the template shows that its text varies between pages.
        """
        candidates = []
        for index, node in enumerate(self.nodes):
            heading = self.nodes[node.parent]
            if node.text and heading.tag == "h1" and node.token not in template:
                is_page_specific = self._in_article[index] or heading.token in template
                header_in_content = not self.furniture[
                    self.nodes[heading.parent].parent
                ]
                if not self.furniture[index] or (
                    is_page_specific and header_in_content
                ):
                    candidates.append(
                        (not self._in_article[index], self.furniture[index], index)
                    )
        return min(candidates)[-1] if candidates else None

    def _weigh(self, index: int, template: dict[int, TokenStats]) -> None:
        node, max_prose_by_token = self.nodes[index], {}
        if node.text and node.token not in template:
            self.loose[index] = len(node.text) - node.link_chars
        for child in self.children[index]:
            if self.is_box(child):
                token = self.nodes[child].token
                max_prose_by_token[token] = max(
                    max_prose_by_token.get(token, 0), self.prose[child]
                )
            else:
                self.loose[index] += self.prose[child]
        self.prose[index] = self.loose[index] + sum(max_prose_by_token.values())

    def is_box(self, index: int) -> bool:
        """Return whether a node is a container, i.e. an element that is not in ``PROSE_TAGS``."""
        return bool(self.nodes[index].tag) and self.nodes[index].tag not in PROSE_TAGS

    def ancestors(self, index: int | None) -> set[int]:
        """Return the indices of a node and all its ancestors."""
        path = {0}
        while index:
            path.add(index)
            index = self.nodes[index].parent
        return path


def _find_non_template_texts(
    nodes: list[Node], template: dict[int, TokenStats]
) -> tuple[set[int], set[int]]:
    """Find text tokens with no ancestor of their own class, and classes made mostly of such text.

    These are lines and articles duplicated across pages rather than parts of a template.
    """
    enclosing_classes = [frozenset()] * len(nodes)
    orphan_tokens = set()
    net_enclosed_chars = Counter()
    for index, node in enumerate(nodes):
        enclosing_classes[index] = enclosing_classes[node.parent]
        if stats := template.get(node.token):
            is_enclosed = stats.class_id in enclosing_classes[index]
            net_enclosed_chars[stats.class_id] += (
                len(node.text) if is_enclosed else -len(node.text)
            )
            if node.text and not is_enclosed:
                orphan_tokens.add(node.token)
            elif not is_enclosed:
                enclosing_classes[index] |= {stats.class_id}
    return orphan_tokens, set(-net_enclosed_chars)


def hash_token_orders(
    nodes: list[Node], template: dict[int, TokenStats]
) -> dict[int, int]:
    """Map each token whose class is valid on this page to a hash of that class's token order.

    A class is valid if its tokens appear in the same order in every occurrence, and each
    occurrence is nested between two tokens of the enclosing class.
    """
    orphan_tokens, invalid_classes = _find_non_template_texts(nodes, template)
    tokens = [
        node.token
        for node in nodes
        if node.token in template and node.token not in orphan_tokens
    ]
    sequences = defaultdict(list)
    for token in tokens:
        sequences[template[token].class_id].append(token)
    orders = {
        class_id: tuple(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    for class_id, order in orders.items():
        if (
            list(order) * (len(sequences[class_id]) // len(order))
            != sequences[class_id]
        ):
            invalid_classes.add(class_id)

    class_stack = []
    for token in tokens:
        if (class_id := template[token].class_id) in invalid_classes:
            continue
        if token == orders[class_id][0]:
            class_stack.append(class_id)
        while class_stack[-1] != class_id:
            invalid_classes.add(class_stack.pop())
        if token == orders[class_id][-1]:
            class_stack.pop()
    hashes = {
        class_id: hash(order)
        for class_id, order in orders.items()
        if class_id not in invalid_classes
    }
    return {
        token: hashes[class_id] for class_id in hashes for token in orders[class_id]
    }


def examine_classes(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Emit the class's ``token_order`` and the prose lengths for each page and template ``token``."""
    column_names = "host", "token", "token_order", "prose", "loose"
    for table in tables:
        rows = []
        for host, (nodes, template) in zip(
            table["host"].to_pylist(), _iter_parsed_pages(table)
        ):
            layout = PageLayout(nodes, template)
            order_hashes = hash_token_orders(nodes, template)
            node_lengths = sorted(
                zip(layout.prose, layout.loose, (node.token for node in nodes))
            )
            max_lengths = {
                token: lengths for *lengths, token in node_lengths if token in template
            }
            for token, lengths in max_lengths.items():
                rows.append((host, token, order_hashes.get(token), *lengths))
        if rows:
            yield dict(zip(column_names, map(list, zip(*rows))))


def _get_prose_stats(
    layout: PageLayout, template: dict[int, TokenStats], index: int
) -> TokenStats:
    """Return an element's host-level prose stats, or this page's if it is not in the template."""
    page_stats = TokenStats(0, prose=layout.prose[index], loose=layout.loose[index])
    return template.get(layout.nodes[index].token, page_stats)


def _find_content_container(layout: PageLayout, template: dict[int, TokenStats]) -> int:
    """Find the main content container by descending while one child dominates its parent's prose."""
    nodes = layout.nodes
    title_ancestors = layout.ancestors(layout.title)

    def is_dominant(child: int, parent: int) -> bool:
        prose = _get_prose_stats(layout, template, child).prose
        parent_stats = _get_prose_stats(layout, template, parent)
        min_share = TITLED_SHARE if child in title_ancestors else UNTITLED_SHARE
        return (
            prose > min_share * parent_stats.prose
            and parent_stats.loose <= MAX_OUTSIDE_PROSE_FRACTION * prose
        )

    container = max(
        (index for index in title_ancestors if nodes[index].tag == "article"), default=0
    )
    while nodes[container].tag != "article":
        children = [
            c
            for c in layout.children[container]
            if layout.is_box(c) and not layout.furniture[c]
        ]
        token_counts = Counter(nodes[child].token for child in children)
        candidates = [
            child
            for child in children
            if token_counts[nodes[child].token] == 1 and is_dominant(child, container)
        ]
        if not candidates:
            break
        container = max(candidates, key=lambda child: child in title_ancestors)
    return container


def _select_content_nodes(
    layout: PageLayout, template: dict[int, TokenStats], container: int
) -> set[int]:
    """Return a container's nodes, excluding boilerplate, menus and repeated records with fixed labels."""
    nodes, selected = layout.nodes, {container}
    labelled_classes = {
        template[n.token].class_id for n in nodes if n.text and n.token in template
    }
    for index, node in enumerate(nodes[container + 1 :], container + 1):
        stats = template.get(node.token)
        is_menu = layout.link_chars[index] > MENU_LINK_DENSITY * layout.chars[index]
        is_record = (
            stats is not None and stats.repeats and stats.class_id in labelled_classes
        )
        is_excluded = node.tag in ("div", "section") and (is_menu or is_record)
        if node.parent in selected and not (is_excluded or layout.furniture[index]):
            selected.add(index)
    return selected


def _extract_page_text(nodes: list[Node], template: dict[int, TokenStats]) -> str:
    # If no text varies, or template text outweighs variable text, the pages duplicate one article.
    if not any(stats.prose for stats in template.values()):
        template = {}
    layout = PageLayout(nodes, template)
    container = _find_content_container(layout, template)
    selected = _select_content_nodes(layout, template, container) | {
        layout.title or container
    }
    blocks = [nodes[index] for index in sorted(selected) if nodes[index].text]
    n_template_chars = sum(
        len(block.text) for block in blocks if block.token in template
    )
    if n_template_chars <= _get_prose_stats(layout, template, container).prose:
        blocks = [block for block in blocks if block.token not in template]
    return "\n".join(block.text for block in blocks)


def extract_texts(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Extract each page's ``text`` from the main content container of its host's template."""
    for table in tables:
        texts = [
            _extract_page_text(nodes, template)
            for nodes, template in _iter_parsed_pages(table)
        ]
        yield {"page_id": table["page_id"], "url": table["url"], "text": texts}
