"""Lenient parsing of HTML into a tree of block elements, and feature extraction for its nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from functools import lru_cache
from html import unescape

import numpy as np


class Role(IntEnum):
    """The structural role of a node, determined by its tag."""

    TEXT = 0
    PARAGRAPH = 1
    TITLE = 2
    HEADING = 3
    ITEM = 4
    CONTAINER = 5
    ARTICLE = 6
    HEADER = 7
    FURNITURE = 8


# Block-level HTML tags by role. All other tags are treated as inline.
TAGS_BY_ROLE = {
    Role.PARAGRAPH: "address blockquote caption figcaption p pre summary",
    Role.TITLE: "h1",
    Role.HEADING: "h2 h3 h4 h5 h6",
    Role.ITEM: "dd dt li td th",
    Role.CONTAINER: "center details div dl fieldset figure hgroup ol section table tr ul",
    Role.ARTICLE: "article main",
    Role.HEADER: "header",
    Role.FURNITURE: "aside dialog footer form menu nav",
}
ROLE_BY_TAG = {tag: role for role, tags in TAGS_BY_ROLE.items() for tag in tags.split()}
# Start tags that implicitly close an open element, and tags whose content is never prose.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
SKIPPED_TAGS = "button|iframe|noscript|script|select|style|svg|template|textarea|title"
# Tokens in class, id and role attributes that commonly indicate main content or boilerplate.
CONTENT_TOKENS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_TOKENS = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr header
    legal login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    recommended related replies reply search share side sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar widget""".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<unseen>{SKIPPED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=unseen)\s*>|\Z))
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"\shidden(?![\w-])|display\s*:\s*none", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and no code point needs eight digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


class BlockTrees:
    """The block elements and text nodes of a batch of pages, stored in pre-order."""

    def __init__(self, pages: Iterable[str]):
        self.texts: list[str] = []
        self._nodes: list[tuple] = []
        for html in pages:
            self._read(html)
        columns = np.array(self._nodes, np.int64).reshape(-1, 9).T
        self.parent, self.depth, self.role, self.content_hint, self.boilerplate_hint = (
            columns[:5]
        )
        self._own_counts = columns[5:]
        self.page = np.cumsum(self.depth == 0) - 1
        by_depth = np.argsort(self.depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(self.depth))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.arange(len(mask))
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        parent = self.parent
        role = self.role
        root = self.roots[self.page]
        chars, link_chars, punctuation, tags = map(self.subtree_sums, self._own_counts)
        blocks, titles, articles = (
            self.subtree_sums(role == target)
            for target in (Role.TEXT, Role.TITLE, Role.ARTICLE)
        )
        non_link_chars = chars - link_chars
        page_share = _safe_ratio(non_link_chars, non_link_chars[root])
        density = [
            chars,
            _safe_ratio(link_chars, chars),
            _safe_ratio(chars, tags),
            _safe_ratio(punctuation, chars),
        ]
        density += [_safe_ratio(chars, blocks), page_share, titles]
        # Use the enclosing container's features so a paragraph is scored along with its siblings.
        container = self.nearest(role >= Role.CONTAINER)[parent]
        n_siblings = np.bincount(parent[self.depth > 0], minlength=len(parent))[parent]
        siblings = [
            n_siblings,
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars[parent], n_siblings),
        ]
        ancestry = []
        for mask in (
            role == Role.ARTICLE,
            role == Role.HEADER,
            self.content_hint > self.boilerplate_hint,
            (role == Role.FURNITURE) | (self.boilerplate_hint > 0),
            (titles > 0) & (blocks > 2 * titles),
        ):
            ancestor = self.nearest(mask)
            ancestry += [
                np.where(mask[ancestor], x[ancestor], -1) for x in (page_share, titles)
            ]
            ancestry += [
                np.where(mask[ancestor], self.depth - self.depth[ancestor], -1)
            ]
        in_boilerplate = self.in_boilerplate()
        titles_before = np.cumsum(role == Role.TITLE)
        position = [
            self.depth,
            titles_before - titles_before[root],
            titles[root],
            articles[root],
        ]
        markup = [
            role,
            role[parent],
            self.content_hint,
            self.boilerplate_hint,
            articles,
            in_boilerplate,
        ]
        context = [values[container] for values in density]
        return np.array(
            markup + density + context + siblings + ancestry + position, np.float64
        )

    def in_boilerplate(self) -> np.ndarray:
        """Return a mask of nodes within an element whose tag or attributes indicate boilerplate.

        Hints such as ``has-sidebar`` are ignored on article wrappers, which contain either a title
        with further text or all of a page's articles and titles. An article's own header is also
        exempt.
        """
        role, root = self.role, self.roots[self.page]
        titles, blocks, articles = (
            self.subtree_sums(role == target)
            for target in (Role.TITLE, Role.TEXT, Role.ARTICLE)
        )
        is_content = (role == Role.ARTICLE) | (
            self.content_hint > self.boilerplate_hint
        )
        in_content = is_content[self.nearest(is_content)] | (self.content_hint > 0)
        paragraphs = self.subtree_sums((role == Role.PARAGRAPH) | is_content)
        wraps_article = (titles > 0) & (
            in_content | (paragraphs > 1) & (blocks > titles)
        )
        wraps_article |= (articles > 0) & (
            articles + titles == (articles + titles)[root]
        )
        is_boilerplate = (
            (role >= Role.HEADER) | (self.boilerplate_hint > 0)
        ) & ~wraps_article
        return is_boilerplate[self.nearest(is_boilerplate)]

    def _read(self, html: str) -> None:
        open_nodes = [len(self._nodes)]
        open_tags = [""]
        n_open = Counter()
        self._add((open_nodes[0], 0, Role.CONTAINER, 0, 0, 0, 0, 0, 1))
        fragments = []
        link_chars = 0
        in_link = False
        cursor = 0

        def close_element() -> str:
            open_nodes.pop()
            n_open[open_tags[-1]] -= 1
            return open_tags.pop()

        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > cursor:
                fragments.append(html[cursor : match.start()])
                link_chars += in_link * len(fragments[-1])
            cursor = match.end()
            _, closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                fragments.append(" ")
            elif (
                tag in ("hr", "p")
                or tag in ROLE_BY_TAG
                and (n_open[tag] or not closing)
            ):
                if fragments:
                    self._add_text(fragments, link_chars, open_nodes)
                    fragments, link_chars = [], 0
                if closing:
                    in_link = False
                    while n_open[tag] and close_element() != tag:
                        continue
                elif tag != "hr":
                    while open_tags[-1] == "p" or open_tags[-1] in IMPLIED_END_TAGS.get(
                        tag, ()
                    ):
                        close_element()
                    position = open_nodes[-1], len(open_nodes)
                    open_nodes.append(len(self._nodes))
                    open_tags.append(tag)
                    n_open[tag] += 1
                    self._add(
                        (
                            *position,
                            ROLE_BY_TAG[tag],
                            *_get_attribute_hints(attributes),
                            0,
                            0,
                            0,
                            1,
                        )
                    )
        self._add_text([*fragments, html[cursor:]], link_chars, open_nodes)

    def _add_text(
        self, fragments: list[str], link_chars: int, open_nodes: list[int]
    ) -> None:
        text = " ".join("".join(map(_decode_entities, fragments)).split())
        if text:
            counts = (
                len(text),
                min(link_chars, len(text)),
                text.count(".") + text.count(","),
            )
            self._add(
                (
                    open_nodes[-1],
                    len(open_nodes),
                    Role.TEXT,
                    0,
                    0,
                    *counts,
                    len(fragments),
                ),
                text,
            )

    def _add(self, node: tuple, text: str = "") -> None:
        self._nodes.append(node)
        self.texts.append(text)


def _decode_entities(text: str) -> str:
    return unescape(OVERLONG_CHARREF_PATTERN.sub(r"\1", text) if "&#" in text else text)


@lru_cache(maxsize=4096)
def _get_attribute_hints(attributes: str) -> tuple[bool, bool]:
    """Return the ``(is_content, is_boilerplate)`` hints found in an element's attributes."""
    hint_values = " ".join(HINT_ATTRIBUTE_PATTERN.findall(attributes))
    tokens = {token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_values)}
    is_boilerplate = bool(
        tokens & BOILERPLATE_TOKENS or HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    )
    return bool(tokens & CONTENT_TOKENS), is_boilerplate


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
