"""Parse an HTML page into a flat list of text blocks, with features derived from the enclosing markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "a": {"a"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {cell: {"td", "th", "tr"} for cell in ("td", "th")}

# Tags, ARIA roles and class/id tokens that indicate main content or boilerplate.
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer form gdpr masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply search share sidebar social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Modifier classes such as "has-sidebar", "comments-open" or "tag-cookies" do not identify an element's role.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]|[-_](?:open|closed|free)$",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Used to truncate references: Python rejects integers with thousands of digits, and over seven is outside Unicode.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block and its features.

    `content_rank` is 3 inside an article element, 2 inside the main element, and 1 for a keyword match only.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    in_furniture: bool
    in_header: bool
    content_rank: int


class _ElementContext(NamedTuple):
    """The state of an open element, including properties inherited from its ancestors."""

    tag: str = ""
    ends_block: bool = False
    is_unseen: bool = False
    is_link: bool = False
    is_heading: bool = False
    furniture: frozenset[str] = frozenset()
    in_header: bool = False
    content_rank: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


def _build_element_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    roles = {tag}
    name_tokens = set()
    is_hidden = False
    if attributes:
        roles.add((attributes.get("role") or "").lower())
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
        name_tokens = {
            token.lower()
            for name in names
            if not _MODIFIER_PATTERN.search(name)
            for token in _NAME_TOKEN_PATTERN.findall(name)
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    is_heading = tag in _HEADING_TAGS
    # Ignore class/id tokens on headings, since a heading's id is usually generated from its text.
    keywords = roles if is_heading else roles | name_tokens
    boilerplate = _BOILERPLATE_KEYWORDS & keywords
    # Treat any wrapper of the main element, and a form around an article, as layout rather than boilerplate.
    layout = (
        parent.furniture | boilerplate
        if "main" in roles
        else {"form"} if "article" in roles else set()
    )
    rank = (
        3
        if "article" in roles
        else 2 if "main" in roles else int(not _CONTENT_KEYWORDS.isdisjoint(keywords))
    )
    return _ElementContext(
        tag,
        ends_block=tag in _BLOCK_TAGS or bool(boilerplate),
        is_unseen=parent.is_unseen or is_hidden or tag in _INVISIBLE_TAGS,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_heading=parent.is_heading or is_heading,
        furniture=(parent.furniture | boilerplate) - layout,
        in_header=parent.in_header or "header" in keywords,
        content_rank=max(parent.content_rank, rank if tag in _BLOCK_TAGS else 0),
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._setting = None

    def handle_starttag(self, tag, attrs):
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._leave()
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
        elif tag not in _DOCUMENT_TAGS:
            self._open.append(_build_element_context(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1
            if self._open[-1].ends_block:
                self._end_block()

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data):
        context = self._open[-1]
        if context.is_unseen:
            return
        self._parts.append(data)
        if context.is_link:
            self._link_chars += len("".join(data.split()))
        if self._setting is None and data.strip():
            self._setting = context

    def parse_marked_section(self, i, report=1):
        """Parse `<![` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        """Finish parsing, discarding an unterminated tag or comment that the base class would emit as text."""
        if re.match(r"<[a-zA-Z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _leave(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.ends_block:
            self._end_block()
        return element.tag

    def _end_block(self) -> None:
        if context := self._setting:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            markup_features = (
                context.is_heading,
                bool(context.furniture),
                context.in_header,
                context.content_rank,
            )
            self.blocks.append(Block(text, len(words), link_density, *markup_features))
        self._parts, self._link_chars, self._setting = [], 0, None
