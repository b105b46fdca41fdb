"""Parse an HTML page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _TEXT_BLOCK_TAGS
    | _BOILERPLATE_TAGS
    | set("article center div fieldset legend main section".split())
)
# A start tag implicitly closes an open element from the first tuple, unless one from the second is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Tokens in a class, id or role that mark an element as boilerplate.
_FURNITURE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Section and heading ids in an article usually repeat their title, so only these tokens mark them as boilerplate.
_AD_AND_COMMENT_WORDS = set(
    "ad ads advert adverts advertisement commentlist comments disqus replies respond".split()
)
_ARTICLE_WORDS = set("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's role.
_MODIFIER_WORDS = set("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TagPath:
    """A path of block elements from the root. Identical paths within a page share one instance.

    ``n_elements`` counts the page's elements that have this path.
    """

    def __init__(
        self,
        parent: TagPath | None = None,
        tag: str = "",
        names: frozenset[str] = frozenset(),
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.n_elements = 0
        self.in_article_tag = tag == "article" or bool(parent and parent.in_article_tag)
        self.depth = parent.depth + 1 if parent else 0
        self.is_layout = tag not in _TEXT_BLOCK_TAGS
        self.in_article = bool(
            parent and parent.in_article
        ) or not _ARTICLE_WORDS.isdisjoint(names | {tag})
        self.in_main = (
            bool(parent and parent.in_main)
            or self.in_article
            or "main" in names | {tag}
        )
        boilerplate_markers = (names & _FURNITURE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        self.furniture = (parent.furniture if parent else 0) + bool(boilerplate_markers)
        # In an article's header, the title is content, while bylines and dates are boilerplate.
        is_main_header = boilerplate_markers == {"header"} and (
            parent.in_main or self.in_article
        )
        self.in_main_header = is_main_header or bool(parent and parent.in_main_header)
        if self.in_main_header and tag in HEADING_TAGS:
            self.furniture = self.furniture - 1
            self.in_main_header = False
        self._children: dict[tuple, TagPath] = {}

    def child(self, tag: str, names: frozenset[str]) -> TagPath:
        if (tag, names) not in self._children:
            self._children[tag, names] = TagPath(self, tag, names)
        self._children[tag, names].n_elements += 1
        return self._children[tag, names]


class Block(NamedTuple):
    """The text between two block tags. ``link_share`` is its link density, the fraction of text inside links."""

    path: TagPath
    text: str
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: TagPath
    unseen: bool


def _tokenize_attributes(*attributes: str | None) -> frozenset[str]:
    """Split attribute values, such as class names, into lowercase tokens, skipping modifier labels."""
    labels = " ".join(filter(None, attributes)).split()
    token_lists = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(label)]
        for label in labels
    )
    return frozenset(
        token
        for tokens in token_lists
        if _MODIFIER_WORDS.isdisjoint(tokens)
        for token in tokens
    )


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", TagPath(), False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_hidden_tag = self._open[-1].unseen and self._innermost(_HIDDEN_TAGS)
        if tag in _BLOCK_TAGS and not in_hidden_tag:
            self.end_block()
            self._close(self._innermost(("p",)))
            if tag in _IMPLIED_END_TAGS:
                sibling_depth, scope_depth = map(
                    self._innermost, _IMPLIED_END_TAGS[tag]
                )
                self._close(sibling_depth if sibling_depth > scope_depth else 0)
        if tag == "br":
            self.handle_data(" ")
        attributes = dict(attrs)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "a" and "href" not in attributes)
        ):
            return
        parent, names = self._open[-1], frozenset()
        if attrs:
            id_tokens = _tokenize_attributes(attributes.get("id"))
            is_section_or_heading = tag == "section" or tag in HEADING_TAGS
            names = _tokenize_attributes(
                attributes.get("class"), attributes.get("role")
            )
            names |= (
                id_tokens & _AD_AND_COMMENT_WORDS
                if is_section_or_heading and parent.path.in_article
                else id_tokens
            )
        has_hidden_attr = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_inline_boilerplate = (
            tag not in _BLOCK_TAGS
            and parent.path.is_layout
            and not names.isdisjoint(_FURNITURE_WORDS)
        )
        is_hidden = (
            parent.unseen
            or tag in _HIDDEN_TAGS
            or has_hidden_attr
            or is_inline_boilerplate
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(
                tag,
                parent.path.child(tag, names) if tag in _BLOCK_TAGS else parent.path,
                is_hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open[-1].unseen:
            self.end_block()
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        element = self._open[depth]
        if (
            depth
            and tag not in _BLOCK_TAGS
            and not element.unseen
            and element.path is not self._open[-1].path
        ):
            # Closing an inline element from inside a nested block leaves that block open.
            self._depths[tag].pop()
        else:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        self._open[-1].path,
                        text,
                        min(1.0, self._link_chars / len(text)),
                    )
                )
            self._parts, self._link_chars = [], 0

    def _innermost(self, tags: set[str] | tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its descendants. No-op for depth 0."""
        while 0 < depth < len(self._open):
            tag = self._open[-1].tag
            if tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            self._open.pop()
            if self._depths[tag][-1:] == [len(self._open)]:
                self._depths[tag].pop()


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, decoding entities and collapsing whitespace and ``<br>`` to one space."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
