"""Extract leaf text blocks from HTML, along with the context inherited from their ancestors.

The parser accepts any string and runs in linear time. Elements with optional end tags are closed
implicitly, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        !(?=--).*?(?:-->|\Z)
        | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar or content-sidebar-wrap mention a role that the element does not have.
_MODIFIER = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcontent[-_]sidebar[-_]\S*"
)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML element categories.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe template".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = {"button", "label", "select", "datalist"}
_MEDIA_TAGS = {"svg", "canvas", "audio", "video", "object"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"})
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# Tag names and keywords in class, id and role attributes that identify each page role.
_ROLE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar",
    "footer": "footer contentinfo copyright colophon",
    "sidebar": "aside sidebar side complementary widget rail",
    "teaser": "related recommended popular trending share sharing social teaser",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer paywall",
    "advert": "ad ads advert adverts advertisement adsbygoogle banner promo sponsor sponsored",
    "form": "form button label select datalist search login signup subscribe newsletter",
    "comments": "comment comments commentlist reply replies respond",
    "hidden": "hidden",
}
_ROLE_BY_WORD = {
    word: role for role, words in _ROLE_WORDS.items() for word in words.split()
}
_CONTENT_RANK = {
    "content": 1,
    "main": 2,
    "post": 3,
    "entry": 3,
    "story": 3,
    "article": 3,
}
_ARTICLE_RANK = 4
_BOILERPLATE_ROLES = {
    "nav",
    "aside",
    "footer",
    "comments",
    "teaser",
    "advert",
    "notice",
    "hidden",
}


class Context(NamedTuple):
    """The block-level ``tags`` and the ``roles`` of a block's ancestors.

    ``content`` ranks the strongest main-content signal among them, or is 0 if there is none.
    """

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    content: int = 0


class Block(NamedTuple):
    """The decoded text between two block-level tags, with its link density and context."""

    text: str
    link_share: float
    context: Context


def leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with whitespace normalised."""
    stack = _ElementStack()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            stack.add_text(html[position : markup.start()])
        closing_slash, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            stack.close(tag)
        elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).start()
        elif tag:
            stack.open(tag, attributes)
    stack.add_text(html[position:])
    stack.end_block()
    return stack.blocks


class _Element(NamedTuple):
    tag: str
    context: Context
    is_block: bool
    block_tag: str


class _ElementStack:
    """Parser state: the stack of open elements and the blocks emitted so far."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._path = [_Element("", Context(), True, "")]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._path[-1].block_tag, ()):
            self.close(self._path[-1].block_tag)
        parent = self._path[-1]
        words = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else []
        )
        is_ad_or_hidden = any(
            _ROLE_BY_WORD.get(word) in ("advert", "hidden") for word in words
        )
        is_empty = (
            tag in _VOID_TAGS or attributes.endswith("/") and tag not in _BLOCK_TAGS
        )
        is_block = (
            tag in _BLOCK_TAGS
            or not is_empty
            and (tag in _FORM_CONTROL_TAGS or is_ad_or_hidden)
        )
        if is_block:
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        if not is_empty:
            context = (
                _child_context(parent.context, tag, words)
                if is_block
                else parent.context
            )
            block_tag = tag if is_block else parent.block_tag
            self._path.append(_Element(tag, context, is_block, block_tag))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._path[-1].is_block:
                self.end_block()
            self._open[self._path.pop().tag] -= 1

    def add_text(self, text: str) -> None:
        if any(map(self._open.get, _MEDIA_TAGS)):
            return
        if "&" in text:
            # Truncate long numeric character references: no code point has nine digits, and
            # thousands of digits would exceed Python's integer string conversion limit.
            text = unescape(_LONG_NUMBER.sub(r"&#\1", text))
        self._pieces.append(text)
        self._linked += len(text.strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._linked / len(text), self._path[-1].context)
                )
            self._pieces, self._linked = [], 0


def _extract_attribute_words(attributes: str) -> list[str]:
    words = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words += map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", value)))
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            words.append("hidden")
    return words


def _child_context(parent: Context, tag: str, words: list[str]) -> Context:
    """Derive a block-level element's context from its parent context, tag and attribute words."""
    tags = parent.tags | {tag} if tag in _BLOCK_TAGS else parent.tags
    # A heading's id usually repeats its text and does not indicate its role.
    names = [tag] if tag in _HEADING_TAGS else [tag, *words]
    roles = {_ROLE_BY_WORD[name] for name in names if name in _ROLE_BY_WORD}
    rank = (
        _ARTICLE_RANK
        if tag == "article"
        else max(_CONTENT_RANK.get(n, 0) for n in names)
    )
    # Some pages are wrapped in a form or layout element, so main content resets inherited roles.
    is_content_root = (
        tag in ("article", "main") or rank and not roles and parent.roles <= {"form"}
    )
    if is_content_root and _BOILERPLATE_ROLES.isdisjoint(tags | parent.roles | roles):
        return Context(tags, frozenset(), max(parent.content, rank))
    return Context(tags, parent.roles | roles, parent.content)
