"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, weighted to favour nodes with few links. Its density sum is the total
density of its children, which peaks where text paragraphs are siblings. That subtree is selected as the content.
The minimum density on the path from the body to it is the threshold for finding more content and filtering noise.
Elements that the markup identifies as boilerplate, such as ``<nav>`` or ``class="comments"``, are counted as links.
"""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from roadrisk.llm.batches import Batches, slice_batches, sanitize_text

# HTML element categories. Any element that is not inline starts a new text block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt
    ruby s samp script select small span strike strong style sub sup svg time tt u var wbr""".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
GROUP_TAGS = frozenset("div dl ol table ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags, ARIA roles, and class or id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu select textarea".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Keywords that distinguish an article header from the page header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Another subtree also counts as content if its density sum is at least this fraction of the maximum.
MIN_CANDIDATE_RATIO = 0.5
# Prefer the subtree with the page title if it reaches this fraction, even when the reader comments are longer.
MIN_TITLED_TEXT_RATIO = 0.25

# An HTML comment that closes any open quote, tag or comment. HTMLParser takes quadratic time on unterminated ones.
_MARKUP_TERMINATOR = "<!--\"'-->"
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" and "tag-cookies" are modifiers and do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` of its full ``html`` (empty if there is none).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Malformed markup is repaired roughly as a browser would. Ties between subtrees go to the first.
    """
    html_df = pages_df.select("page_id", "url", sanitize_text("html").alias("text"))

    def extract_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.set_column(
                2,
                "text",
                pa.array(map(main_text, batch["text"].to_pylist()), pa.string()),
            )

    return html_df.mapInArrow(extract_partition, html_df.schema)


def main_text(html: str) -> str:
    """Extract the main text from a single page."""
    nodes = parse(html)
    measure_densities(nodes)
    content, threshold = _select_content(nodes[0])
    blocks = (
        " ".join("".join(parts).split())
        for node in content
        for parts in _iter_text_blocks(node, threshold)
    )
    return "\n".join(filter(None, blocks))


class Node:
    """An HTML element whose ``children`` are elements and strings. Counts are aggregated over its subtree."""

    def __init__(self, tag: str, parent: "Node | None"):
        self.tag = tag
        self.parent = parent
        self.names = ""
        self.children = []
        self.block = parent.block if tag in INLINE_TAGS else self
        self.article = self if tag == "article" else parent and parent.article
        self.in_content = tag in ("article", "main") or bool(
            parent and parent.in_content
        )
        self.is_unseen = self.is_link = self.is_furniture = self.is_suspect = False
        self.holds_content = self.holds_title = False
        self.characters = self.tags = self.link_characters = self.link_tags = 0
        self.paragraphs = self.furniture_characters = 0
        self.density = self.density_sum = 0.0
        self.best: Node | None = None

    def elements(self) -> list["Node"]:
        return [
            child
            for child in self.children
            if isinstance(child, Node) and child.is_shown
        ]

    def walk(self, stop_at: Container["Node"] = ()) -> Iterator["Node"]:
        """Yield this node and its visible, non-boilerplate descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if node not in stop_at:
                stack += reversed(node.elements())

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the body."""
        node = self
        while node:
            yield node
            node = node.parent

    @property
    def is_shown(self) -> bool:
        return not (self.is_unseen or self.is_furniture)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first is the body, which is the root of the whole page."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}") + _MARKUP_TERMINATOR)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._current = self.nodes[0]
        self._open = Counter()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE_TAGS and tag != "br":
            while (
                block_tag := self._current.block.tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        elif tag == "a":
            self.handle_endtag("a")
        node = Node(tag, self._current)
        _classify(node, dict(attributes))
        self.nodes.append(node)
        self._current.children.append(node)
        if tag not in VOID_TAGS:
            self._current = node
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        self._current.children.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; some versions of HTMLParser raise on it."""
        return self.parse_bogus_comment(start, report)


def _classify(node: Node, attributes: dict[str, str | None]) -> None:
    """Set the node's flags. A suspect node, such as a form or sidebar, is boilerplate unless it wraps the article."""
    role = (attributes.get("role") or "").lower()
    node.names = attributes.get("class") or ""
    names = _QUALIFIER_PATTERN.sub("", f"{node.names} {attributes.get('id') or ''}")
    words = (
        set()
        if node.tag in INLINE_TAGS | HEADING_TAGS
        else {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    node.holds_content = node.tag == "main" or role == "main"
    node.in_content |= node.holds_content
    is_page_header = (
        (node.tag == "header" or "header" in words)
        and not node.in_content
        and words.isdisjoint(ARTICLE_KEYWORDS)
    )
    node.is_unseen = is_hidden or node.tag in HIDDEN_TAGS
    node.is_link = node.tag == "a" and "href" in attributes
    node.is_furniture = node.tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
    node.is_suspect = (
        node.tag in ("form", "nav")
        or is_page_header
        or not words.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    node.holds_title, node.paragraphs = node.tag == "h1", int(node.tag == "p")


def composite_density(
    n_chars: int,
    n_tags: int,
    n_link_chars: int,
    n_link_tags: int,
    page_link_ratio: float,
) -> float:
    """Return characters per tag, scaled by a log factor that favours fewer links. Zero divisors are treated as 1."""
    if not n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    link_weight = (
        n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
        + page_link_ratio * n_chars
    )
    inverse_link_ratio = n_chars / max(n_link_chars, 1) * n_tags / max(n_link_tags, 1)
    return (
        n_chars
        / n_tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(link_weight + math.e))
    )


def measure_densities(nodes: list[Node]) -> None:
    """Set each node's counts, density, density sum and ``best``, the container in its subtree with the highest sum."""
    direct_chars = {}
    for node in reversed(nodes):
        direct_chars[node] = sum(
            len(child.strip()) for child in node.children if isinstance(child, str)
        )
        node.characters += direct_chars[node]
        node.holds_content |= node.holds_title and (
            node.tag == "article" or node.paragraphs > 2
        )
        node.is_furniture |= node.is_suspect and not node.holds_content
        is_noise = node.is_link or node.is_furniture
        if is_noise:
            node.link_characters, node.link_tags = node.characters, node.tags
        if (parent := node.parent) and not node.is_unseen:
            parent.characters += node.characters
            parent.tags += node.tags + 1
            parent.link_characters += node.link_characters
            parent.link_tags += node.link_tags + is_noise
            parent.furniture_characters += (
                node.characters if node.is_furniture else node.furniture_characters
            )
            if not node.is_furniture:
                parent.paragraphs += node.paragraphs
                parent.holds_title |= node.holds_title
                parent.holds_content |= node.holds_content

    link_ratio = max(nodes[0].link_characters, 1) / max(nodes[0].characters, 1)
    for node in reversed(nodes):
        node.density = composite_density(
            node.characters, node.tags, node.link_characters, node.link_tags, link_ratio
        )
        children = node.elements()
        # Treat the node's direct text as an additional child.
        direct_text_density = composite_density(direct_chars[node], 0, 0, 0, link_ratio)
        node.density_sum = (
            sum(child.density for child in children) + direct_text_density
        )
        candidates = [node] * (node.tag in CONTAINER_TAGS) + [
            child.best for child in children if child.best
        ]
        node.best = max(
            candidates, key=lambda candidate: candidate.density_sum, default=None
        )


def _select_content(body: Node) -> tuple[list[Node], float]:
    """Return the content subtrees in document order, and the density threshold."""
    stack = _find_search_roots(body)
    best = max((node.best for node in stack), key=lambda node: node.density_sum)
    threshold = min(node.density for node in best.lineage())
    selected = set()
    while stack:
        node = stack.pop()
        if (
            node.density >= threshold
            and node.best
            and node.best.density_sum >= MIN_CANDIDATE_RATIO * best.density_sum
        ):
            selected.add(node.best)
            stack += node.elements()
    content = {
        _expand_to_article(node)
        for node in selected
        if node.article or not best.article
    }
    return [node for node in body.walk(stop_at=content) if node in content], threshold


def _find_search_roots(body: Node) -> list[Node]:
    """Return the innermost titled containers that are articles or have enough text, plus later siblings with the same
    tag and class that contain paragraphs. Fall back to the ``<main>`` elements, then to the body.
    """
    visible_nodes = list(body.walk())
    min_sum = MIN_TITLED_TEXT_RATIO * body.best.density_sum
    titled_nodes, ancestors = set(), set()
    for node in reversed(visible_nodes):
        is_candidate = (
            node.holds_title
            and node.tag in CONTAINER_TAGS
            and node.parent
            and node not in ancestors
        )
        if is_candidate and (
            node.tag == "article"
            or node.paragraphs
            and node.best.density_sum >= min_sum
        ):
            titled_nodes.add(node)
        if node in titled_nodes or node in ancestors:
            ancestors.add(node.parent)

    roots, sibling_keys = [], set()
    for node in visible_nodes:
        sibling_key = (node.parent, node.tag, node.names)
        if (
            node in titled_nodes
            or sibling_key in sibling_keys
            and any(child.tag == "p" for child in node.elements())
        ):
            roots.append(node)
            sibling_keys.add(sibling_key)
    return roots or [node for node in visible_nodes if node.tag == "main"] or [body]


def _expand_to_article(node: Node) -> Node:
    """Expand a container to its enclosing article or, where applicable, the nearest ancestor with a heading."""
    if node.article:
        return node.article
    for ancestor in node.lineage():
        child_tags = {child.tag for child in ancestor.elements()}
        if ancestor.parent and (
            ancestor.tag == "main"
            or child_tags & (HEADING_TAGS | {"p"})
            or node.tag == "section"
        ):
            node = ancestor
        if child_tags & HEADING_TAGS and ancestor.tag != "section":
            break
    return node


def _iter_text_blocks(content: Node, threshold: float) -> Iterator[list[str]]:
    """Yield the text fragments of each block, skipping boilerplate and link lists."""
    parts, stack = [], [None, content]
    while stack:
        item = stack.pop()
        if item is None:
            yield parts
            parts = []
        elif isinstance(item, str):
            parts.append(item)
        else:
            children = (
                item.children[::-1]
                if item.is_shown and not _is_link_list(item, threshold)
                else []
            )
            stack += children if item.tag in INLINE_TAGS else [None, *children, None]


def _is_link_list(node: Node, threshold: float) -> bool:
    """Check if a group's non-boilerplate text is over 90% links, or over 70% when its density is <= ``threshold``."""
    link_chars, total_chars = (
        count - node.furniture_characters
        for count in (node.link_characters, node.characters)
    )
    return (
        node.tag in GROUP_TAGS
        and node.link_tags > 1
        and link_chars > (0.7 if node.density <= threshold else 0.9) * total_chars
    )
