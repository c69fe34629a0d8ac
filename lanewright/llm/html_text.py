"""Extract the main text of web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011):
characters per tag, discounted by links. The content is the subtree whose children's densities have
the largest sum, and the minimum density on its path to the body is the threshold for other nodes.
Elements that the page marks as boilerplate, such as ``<nav>``, count as links and are never
content. ``<article>`` and ``<main>`` are only hints: elements outside them remain candidates.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INVISIBLE_TAGS = _to_name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video"
)
HEADING_TAGS = _to_name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | {"p"}
CONTAINER_TAGS = _to_name_set("article body center div form main section td")
BOILERPLATE_TAGS = _to_name_set("aside dialog footer form header menu nav")
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | _to_name_set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li"
        " ol p pre summary table tbody tfoot th thead tr ul"
    )
)

# Elements with optional end tags, keyed by the start tag that implicitly closes them.
IMPLICITLY_CLOSED_BY = {
    "li": _to_name_set("li"),
    "dd": _to_name_set("dd dt"),
    "dt": _to_name_set("dd dt"),
    "td": _to_name_set("td th"),
    "th": _to_name_set("td th"),
    "tr": _to_name_set("td th tr"),
    "tbody": _to_name_set("td th tr thead tbody"),
}

# Keywords in a class, id or role that indicate boilerplate or user comments.
BOILERPLATE_KEYWORDS = _to_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner"
    " breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog"
    " footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget"
)
COMMENT_KEYWORDS = _to_name_set(
    "comment commentlist comments discussion disqus replies reply respond"
)

# Keywords that identify a header as part of the article, as in "post-header".
ARTICLE_KEYWORDS = _to_name_set("article content entry post story")

# Fraction of the best candidate's density sum that another container needs to also be content.
SIBLING_SCORE_RATIO = 0.5

# Fraction of the largest density sum at which a node in <article> or <main> may be the article.
HINTED_SCORE_RATIO = 0.25

_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_LABEL = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class _Node:
    """A DOM element. After ``_compute_densities``, the counts cover its whole subtree."""

    tag: str
    parent: "_Node | None"
    label: str = ""
    marks: frozenset[str] = frozenset()
    unseen: bool = False
    linked: bool = False
    article: "_Node | None" = None
    in_main: bool = False
    in_own_header: bool = False
    furniture: bool = False
    wraps_content: bool = False
    has_title: bool = False
    has_heading: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _PageParser(HTMLParser):
    """Parses a page into nodes in document order and text runs of (block index, node, text)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [_Node("body", None)]
        self.runs: list[tuple[int, _Node, str]] = []
        self._stack = [self.nodes[0]]
        self._open = Counter()
        self._block = 0
        # Browsers treat a marked section as a comment, whereas HTMLParser may fail on it.
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and not self._stack[-1].unseen:
            self.handle_endtag("p")
            if self._stack[-1].tag in HEADING_TAGS:
                self._pop()
        while (
            self._stack[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            or self._stack[-1].tag == tag == "p"
        ):
            self._pop()
        if tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        parent = self._stack[-1]
        node = _Node(
            tag,
            parent,
            linked=parent.linked,
            unseen=parent.unseen or tag in INVISIBLE_TAGS,
        )
        node.article = node if tag == "article" else parent.article
        node.in_main = parent.in_main or tag == "main"
        node.in_own_header = parent.in_own_header
        if attrs:
            self._read_attributes(node, {name: value or "" for name, value in attrs})
        if tag in BOILERPLATE_TAGS:
            node.marks |= {tag}
        self.nodes.append(node)
        self._stack.append(node)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._pop()
        elif self._open[tag]:
            while self._pop() != tag:
                pass
        if tag in BLOCK_TAGS and not self._stack[-1].unseen:
            self._block += 1

    def handle_data(self, data: str) -> None:
        node = self._stack[-1]
        if not node.unseen:
            node.own_chars += len(data.strip())
            self.runs.append((self._block, node, data))

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag

    @staticmethod
    def _read_attributes(node: _Node, attributes: dict[str, str]) -> None:
        node.linked |= node.tag == "a" and "href" in attributes
        node.in_main |= attributes.get("role") == "main"
        if (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            node.unseen = True
        # Classes and ids on headings and inline phrases describe their topic, not their purpose.
        if node.tag not in HEADING_TAGS and (
            node.tag in BLOCK_TAGS or node.parent.tag in CONTAINER_TAGS
        ):
            node.label = attributes.get("class", "")
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = {
                word.lower()
                for word in _LABEL_WORD.findall(_STATE_LABEL.sub("", names))
            }
            node.marks = (BOILERPLATE_KEYWORDS & words) | (COMMENT_KEYWORDS & words)
            node.in_own_header |= "header" in words and bool(ARTICLE_KEYWORDS & words)


def _mark_boilerplate(nodes: list[_Node]) -> None:
    """Flag nodes with boilerplate markers, except content wrappers and article titles."""
    non_link_chars = {node: 0 if node.linked else node.own_chars for node in nodes}
    for node in reversed(nodes[1:]):
        node.has_title |= node.tag == "h1"
        node.has_heading |= node.tag in HEADING_TAGS
        node.wraps_content |= node.tag == "main" or (
            node.tag == "article" and node.has_title
        )
        non_link_chars[node.parent] += non_link_chars[node]
        node.parent.has_title |= node.has_title
        node.parent.has_heading |= node.has_heading
        node.parent.wraps_content |= node.wraps_content
    body = nodes[0]
    for node in nodes[1:]:
        if node.marks and not node.marks & COMMENT_KEYWORDS:
            may_wrap = node.tag in CONTAINER_TAGS and not body.wraps_content
            titled = node.has_title or (node.tag == "form" and not body.has_title)
            if node.wraps_content or (
                may_wrap and titled and 2 * non_link_chars[node] > non_link_chars[body]
            ):
                node.marks = frozenset()
        node.marks |= node.parent.marks
        in_article = node.article or node.in_main or node.in_own_header
        if node.tag in HEADING_TAGS and node.marks == {"header"} and in_article:
            node.marks = frozenset()
        node.furniture = bool(node.marks)


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, discounted by the proportion of link characters and link tags."""
    if chars <= link_chars:
        return 0.0
    tags = max(tags, 1)
    link_tags = max(link_tags, 1)
    safe_link_chars = max(link_chars, 1)
    base = math.log(
        chars / (chars - link_chars) * safe_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(1 + chars / safe_link_chars * tags / link_tags, base)


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density and density sum. Inline formatting tags are not counted."""
    for node in reversed(nodes):
        is_noise = node.linked or node.furniture
        node.chars += node.own_chars
        node.link_chars += node.own_chars * is_noise
        if parent := node.parent:
            is_counted = node.tag in BLOCK_TAGS or node.tag == "a"
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + is_counted
            parent.link_tags += node.link_tags + (is_counted and is_noise)
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(
            node.chars, node.link_chars, node.tags, node.link_tags, page_link_ratio
        )
        if node.parent:
            node.parent.density_sum += node.density
        if node.tag in CONTAINER_TAGS and not (node.linked or node.furniture):
            # Text directly inside a container counts as an additional child.
            node.density_sum += composite_density(
                node.own_chars, 0, 0, 0, page_link_ratio
            )


def _select_top_candidates(candidates: list[_Node]) -> list[_Node]:
    """Return the node with the largest density sum, the one marked up as the article, or both."""
    best = max(candidates, key=lambda node: node.density_sum)
    hinted = [
        node for node in candidates if node.density and (node.article or node.in_main)
    ]
    titled = [node for node in hinted if node.article and node.article.has_title]
    if not titled and any(node.has_title for node in hinted):
        titled = [node for node in hinted if node.in_main]
    best_hinted = max(titled or hinted, key=lambda node: node.density_sum, default=best)
    meets_ratio = best_hinted.density_sum >= HINTED_SCORE_RATIO * best.density_sum
    # Lower-density text with no class or heading after a titled article may be user comments, so it
    # must pass the article's threshold like any other node.
    is_sparse_tail = (
        candidates.index(best_hinted) < candidates.index(best)
        and best.density < best_hinted.density
    )
    if (
        titled
        and meets_ratio
        and is_sparse_tail
        and not (best.label or best.has_heading or best in hinted)
    ):
        return [best_hinted]
    return (
        [best, best_hinted]
        if (titled or meets_ratio) and not best.has_title
        else [best]
    )


def _is_continuation(node: _Node, best: _Node) -> bool:
    """Return whether the markup indicates that ``node`` continues the same text as ``best``."""
    if node.tag == "article" and best.article and node.parent is best.article.parent:
        return node.label == best.article.label
    same_markup = (node.tag, node.label) == (best.tag, best.label)
    return same_markup and bool(best.label or best.tag == "section")


def _find_content_roots(nodes: list[_Node]) -> tuple[set[_Node], float]:
    """Return the roots of the content subtrees and the density threshold."""
    candidates = [
        node for node in nodes if node.tag in CONTAINER_TAGS and not node.furniture
    ]
    best, *hinted = _select_top_candidates(candidates)
    if not best.density:
        return set(), 0.0
    threshold, path, ancestor = math.inf, set(), best
    while ancestor:
        threshold = min(threshold, ancestor.density)
        path.add(ancestor)
        ancestor = ancestor.parent
    # An ancestor of the best candidate that has its own paragraphs is part of the same text.
    prose_parents = {
        node.parent for node in nodes if node.tag in PROSE_TAGS and node.density
    }
    main_root = best
    while main_root.parent in prose_parents and main_root.parent.parent:
        main_root = main_root.parent
    roots, dense_nodes = {main_root, *hinted}, set(path)
    for node in nodes[1:]:
        if node.density >= threshold and node.parent in dense_nodes:
            dense_nodes.add(node)
    for node in dense_nodes.intersection(candidates) - path:
        if (
            _is_continuation(node, best)
            or node.density_sum >= SIBLING_SCORE_RATIO * best.density_sum
        ):
            roots.add(node)
    roots = {root.article or root for root in roots}
    if not any(root.has_title for root in roots):
        preceding = nodes[: nodes.index(best)]
        roots.update(
            [node for node in preceding if node.tag == "h1" and not node.furniture][-1:]
        )
    return roots, threshold


def _extract_content_blocks(html: str) -> Iterator[str]:
    page = _PageParser(html)
    _mark_boilerplate(page.nodes)
    _compute_densities(page.nodes)
    content, threshold = _find_content_roots(page.nodes)
    for node in page.nodes:
        is_link_list = (
            node.tag in BLOCK_TAGS
            and node.tag != "p"
            and node.link_tags > 1
            and not (node.has_title or node.furniture)
            and 2 * node.link_chars > node.chars
        )
        if node.parent in content and not (is_link_list and node.density < threshold):
            content.add(node)
    runs = (run for run in page.runs if run[1] in content and not run[1].furniture)
    for _, block in groupby(runs, key=lambda run: run[0]):
        if words := "".join(text for _, _, text in block).split():
            yield " ".join(words)


def main_text(html: Column | str) -> Column:
    """Extract each page's main text, without boilerplate, scripts, styles, markup or comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with a blank line. A page that is null, empty or all
    boilerplate returns an empty string. Malformed HTML is parsed on a best-effort basis, and there
    is no limit on page length or depth. Density ties go to the first element. Rows are processed
    independently without a shuffle, so duplicate rows, other columns and empty input need no
    special handling.
    """

    @arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        texts = (
            "\n\n".join(_extract_content_blocks(page.as_py() or "")) for page in pages
        )
        return pa.array([text.encode(errors="replace") for text in texts], pa.string())

    return extract_main_text(html)
