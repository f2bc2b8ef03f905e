"""Parse HTML into a tree of block elements with text nodes as leaves, and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

TEXT_TAG = "#text"

# HTML tags grouped by role. Any other element is treated as inline, unless its name contains a hyphen.
_HIDDEN_TAGS = frozenset(
    "script style title template noscript iframe svg canvas select textarea".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_CONTENT_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu button".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p pre blockquote".split())
_ITEM_TAGS = frozenset("li dt dd td th tr caption figcaption summary".split())
_GROUP_TAGS = frozenset("ul ol dl table thead tbody tfoot figure details".split())
_CONTAINER_TAGS = frozenset("div section header hgroup center fieldset address".split())
_BLOCK_TAGS = (
    _CONTENT_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | _PROSE_TAGS
    | _ITEM_TAGS
    | _GROUP_TAGS
    | _CONTAINER_TAGS
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords matched against the class, id and role attributes.
CONTENT_KEYWORDS = (
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
)
BOILERPLATE_KEYWORDS = {
    "menu": (
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "toolbar",
    ),
    "header": ("masthead", "topbar", "branding", "logo"),
    "footer": ("footer", "foot", "copyright", "legal", "contentinfo"),
    "sidebar": (
        "sidebar",
        "side",
        "aside",
        "rail",
        "widget",
        "related",
        "recommended",
        "popular",
        "complementary",
    ),
    "notice": (
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "notice",
        "alert",
        "popup",
        "modal",
        "overlay",
        "paywall",
    ),
    "advert": (
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "promo",
        "sponsor",
        "sponsored",
        "share",
        "social",
    ),
    "form": ("newsletter", "subscribe", "signup", "login", "search"),
    "comments": (
        "comment",
        "comments",
        "reply",
        "replies",
        "respond",
        "responses",
        "discussion",
    ),
}
_ALL_BOILERPLATE_KEYWORDS = frozenset().union(*BOILERPLATE_KEYWORDS.values())

FEATURES = (
    "is_text",
    "is_prose",
    "is_title",
    "is_heading",
    "is_item",
    "depth",
    "chars",
    "page_share",
    "link_density",
    "chars_per_node",
    "holds_title",
    "content_words",
    "furniture_words",
    "in_content",
    "in_header",
    "furniture_share",
    "in_side_furniture",
    "page_has_content",
    "siblings",
    "sibling_place",
    "parent_share",
    "parent_link_density",
    "prose_rank",
    "in_best_prose",
    "after_title",
    "title_distance",
)


@dataclass
class Node:
    """A DOM node. ``parent`` is an index into the page's pre-order node list, or -1 for the root."""

    tag: str
    parent: int
    attributes: dict[str, str | None]
    text: str = ""
    link_chars: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse possibly malformed HTML into nodes, skipping text in scripts, styles, comments and hidden blocks."""
    builder = _TreeBuilder()
    # HTMLParser raises on invalid marked sections (comments to a browser) and overlong numeric character references.
    cleaned_html = re.sub("&#[0-9]{100,}", "&#0", (html or "").replace("<![", "<! ["))
    # The trailing space flushes the final text. Calling close() instead would emit an unfinished tag or comment as text.
    builder.feed(cleaned_html.removeprefix("\N{BYTE ORDER MARK}") + " ")
    builder.end_run()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, {})]
        self._path = [0]
        self._open: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._unseen: str | None = None
        # Stack depths at which the current link and hidden block were opened, or 0 if there is none.
        self._link_depth = self._hidden_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen or tag in _HIDDEN_TAGS:
            self._unseen = self._unseen or tag
        elif tag == "a":
            self._link_depth = len(self._path)
        elif tag in _BREAK_TAGS:
            self.end_run()
        elif tag in _BLOCK_TAGS or "-" in tag:
            self.end_run()
            while self.nodes[self._path[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._leave()
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            self._unseen = None if tag == self._unseen else self._unseen
        elif tag == "a":
            self._link_depth = 0
        elif tag in _BLOCK_TAGS or self._open[tag]:
            self.end_run()
            while self._open[tag] and self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._unseen and not self._hidden_depth:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.nodes.append(
                Node(
                    TEXT_TAG, self._path[-1], {}, text, min(self._link_chars, len(text))
                )
            )
        self._run, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.nodes.append(Node(tag, self._path[-1], attributes))
        self._path.append(len(self.nodes) - 1)
        self._open[tag] += 1
        if "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", ""):
            self._hidden_depth = self._hidden_depth or len(self._path)

    def _leave(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open[tag] -= 1
        self._link_depth *= self._link_depth <= len(self._path)
        self._hidden_depth *= self._hidden_depth <= len(self._path)
        return tag


class DomForest:
    """DOM trees of multiple pages flattened into one list, with vectorized sums over subtrees and ancestor paths."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        trees = list(map(parse, pages))
        self.nodes = [node for tree in trees for node in tree]
        sizes = np.array(list(map(len, trees)))
        self.roots = np.cumsum(sizes) - sizes
        self.root = np.repeat(self.roots, sizes)
        self.parent = self.root + np.maximum(0, [node.parent for node in self.nodes])
        subtree_ends = list(range(1, len(self.nodes) + 1))
        for child, parent in reversed(list(enumerate(self.parent.tolist()))):
            subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[child])
        self._ends = np.array(subtree_ends)
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        self._tag_names, self._tags = np.unique(
            [node.tag[:12] for node in self.nodes], return_inverse=True
        )

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self._tag_names, tags)[self._tags]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, which is contiguous in the pre-order node list."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._ends, values)[:-1])

    def features(self) -> np.ndarray:
        """Return a nodes-by-``FEATURES`` matrix. Text nodes use the tag and siblings of their enclosing element."""
        is_text = self.has_tag(TEXT_TAG)
        is_title = self.has_tag("h1")
        index = np.arange(len(self.nodes))
        element = np.where(is_text, self.parent, index)
        element_parent = self.parent[element]
        chars = self.below(self.own_chars)
        page_chars = np.maximum(1, chars[self.root])
        # Elements that only wrap another element don't count towards depths and distances.
        is_branch = chars < chars[self.parent]
        link_chars = np.array([node.link_chars for node in self.nodes])
        link_density = self.below(link_chars) / np.maximum(1, chars)
        contains_title = self.below(is_title) > 0
        cumulative_titles = np.cumsum(is_title)

        attr_tokens = [_tokenize_attributes(node.attributes) for node in self.nodes]
        has_boilerplate_keyword = np.array(
            [not tokens.isdisjoint(_ALL_BOILERPLATE_KEYWORDS) for tokens in attr_tokens]
        )
        has_content_keyword = (
            np.array(
                [not tokens.isdisjoint(CONTENT_KEYWORDS) for tokens in attr_tokens]
            )
            & ~has_boilerplate_keyword
        )
        has_header_keyword = (
            np.array(["header" in tokens for tokens in attr_tokens])
            & ~has_content_keyword
        )
        maybe_boilerplate = has_boilerplate_keyword | self.has_tag(*_BOILERPLATE_TAGS)
        is_content = self.has_tag(*_CONTENT_TAGS)
        # Wrappers can have classes like "with-sidebar". They contain the title, or most text and every landmark.
        landmark_counts = self.below(is_title | is_content)
        spans_page = (2 * chars > page_chars) & (
            landmark_counts == landmark_counts[self.root]
        )
        is_wrapper = (
            contains_title | spans_page | (self.below(self.has_tag("main")) > 0)
        )
        is_boilerplate = (maybe_boilerplate & ~is_wrapper) | self.has_tag(
            "nav", "aside", "footer"
        )
        boilerplate_depth = self.above(is_boilerplate)
        outermost_boilerplate_chars = self.above(
            chars * (is_boilerplate & (boilerplate_depth == 1))
        )

        # Count non-link, non-boilerplate characters in each element's children, to compare with the page maximum.
        prose_chars = np.bincount(
            element_parent,
            (self.own_chars - link_chars) * (boilerplate_depth == 0),
            len(index),
        )
        max_prose_chars = np.maximum(1, np.maximum.reduceat(prose_chars, self.roots))[
            np.searchsorted(self.roots, self.root)
        ]
        columns = {
            "is_text": is_text,
            "is_prose": self.has_tag(*_PROSE_TAGS)[element],
            "is_title": is_title[element],
            "is_heading": self.has_tag(*_HEADING_TAGS)[element],
            "is_item": self.has_tag(*_ITEM_TAGS, *_GROUP_TAGS)[element],
            "depth": self.above(is_branch),
            "chars": chars,
            "page_share": chars / page_chars,
            "link_density": link_density,
            "chars_per_node": chars / (self._ends - index),
            "holds_title": contains_title[element],
            "content_words": self.above(has_content_keyword),
            "furniture_words": self.above(has_boilerplate_keyword),
            "in_content": self.above(is_content),
            "in_header": self.above(self.has_tag("header") | has_header_keyword),
            "furniture_share": outermost_boilerplate_chars / page_chars,
            "in_side_furniture": boilerplate_depth,
            "page_has_content": self.below(is_content & (boilerplate_depth == 0))[
                self.root
            ]
            > 0,
            "siblings": np.bincount(self.parent, minlength=len(index))[element_parent],
            "sibling_place": (element - element_parent)
            / (self._ends[element_parent] - element_parent),
            "parent_share": chars[element_parent] / page_chars,
            "parent_link_density": link_density[element_parent],
            "prose_rank": np.maximum(prose_chars, prose_chars[element_parent])
            / max_prose_chars,
            "in_best_prose": self.above(prose_chars == max_prose_chars)
            + self.below(prose_chars == max_prose_chars)
            > 0,
            "after_title": cumulative_titles > cumulative_titles[self.root],
            "title_distance": self.above(is_branch & ~contains_title)[element],
        }
        return np.column_stack([columns[name] for name in FEATURES]).astype(float)


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    if not attributes:
        return set()
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)}
