"""Parse possibly malformed HTML into a tree of blocks with decoded text at its leaves.

Inline markup is flattened. Scripts, styles and hidden elements are dropped, as is boilerplate identifiable by its tag,
role or class: menus, sidebars, adverts, forms, comments. Any remaining boilerplate is handled by ``wrappers``.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption caption address".split()
)
"""Block-level tags used for article content rather than page layout."""

_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select svg object video audio canvas".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header form table tr td th center details summary fieldset".split()
)
_BLOCK_TAGS = FLOW_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)

# Any block start tag implicitly closes an open paragraph or heading. List and table tags also close their siblings.
_AUTO_CLOSED_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    tag: _AUTO_CLOSED_TAGS.union(closed_tags.split())
    for start_tags, closed_tags in {
        "li": "li",
        "dt dd": "dt dd",
        "td th": "td th",
        "tr": "tr td th",
    }.items()
    for tag in start_tags.split()
}

# Keywords in a class, id or role that commonly identify page sections.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
_CONTENT_WORDS = frozenset("article content entry layout main page post story".split())

_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TITLE_PATTERN = re.compile(r"<title>([^<]*)", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Block:
    """An element, or a text node if its tag is ``TEXT_TAG``.

    For a text node, ``links`` is the number of links and ``linked`` is the number of characters of anchor text.
    """

    tag: str
    name: str = ""
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    links: int = 0

    def descendants(self) -> Iterator["Block"]:
        """Yield this block and all its descendants in document order."""
        stack = [self]
        while stack:
            yield (block := stack.pop())
            stack += reversed(block.children)

    def size(self) -> int:
        return sum(len(block.text) for block in self.descendants())


def parse_html(html: str) -> Block:
    """Parse a page into a block tree. As in a browser, missing end tags are implied and unmatched ones are ignored."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    page = builder.finish()
    if title_match := _TITLE_PATTERN.search(html):
        _mark_headline(page, " ".join(_decode_entities(title_match[1]).split()))
    return page


def _mark_headline(page: Block, title: str) -> None:
    """Retag as ``h1`` the first heading or div whose text makes up more than half of the page title."""
    for block in page.descendants():
        text = (
            block.children[0].text
            if block.tag in ("h1", "h2", "h3", "div") and len(block.children) == 1
            else ""
        )
        if 2 * len(text) > len(title) and text in title:
            block.tag = "h1"
            return


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._root = Block("body")
        self._blocks = [self._root]
        self._open: list[tuple[str, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links: list[int] = []
        self._furniture: list[Block] = []
        self._suspects: list[Block] = []

    def add_text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text))
        if self._open_count.get("a"):
            self._links.append(len(self._pieces[-1].strip()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _IGNORED_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            name, words, is_hidden = _parse_attributes(attributes)
            prune_list = self._list_for(tag, words, is_hidden)
            block = self._enter(
                tag, name, is_block=tag in _BLOCK_TAGS or prune_list is not None
            )
            if block and prune_list is not None:
                prune_list.append(block)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        closed_tag = None
        while closed_tag != tag and self._open_count.get(tag):
            closed_tag, is_block = self._open.pop()
            self._open_count[closed_tag] -= 1
            if is_block:
                self._flush()
                self._blocks.pop()

    def finish(self) -> Block:
        """Prune boilerplate and return the root.

        Suspected boilerplate is kept if it wraps the main content. Headers keep their headline.
        """
        self._flush()
        for block in self._furniture:
            block.children = []
        total_size = self._root.size()
        for block in self._suspects:
            landmarks = [
                node for node in block.descendants() if node.tag in ("h1", "main")
            ]
            if 2 * block.size() < total_size or not (
                landmarks or _may_be_content_wrapper(block)
            ):
                block.children = (
                    landmarks if "header" in f"{block.tag} {block.name}".lower() else []
                )
        return self._root

    def _list_for(
        self, tag: str, words: list[str], is_hidden: bool
    ) -> list[Block] | None:
        """Return the list of definite or suspected boilerplate that the element belongs in, or None if neither."""
        is_landmark = tag in ("main", "article", "h1")
        if (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _COMMENT_WORDS.isdisjoint(words[:1] if is_landmark else words)
        ):
            return self._furniture
        is_header = (tag == "header" or "header" in words) and not self._open_count.get(
            "article"
        )
        if not is_landmark and (
            is_header or tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
        ):
            return self._suspects
        return None

    def _enter(self, tag: str, name: str, is_block: bool) -> Block | None:
        if tag == "a":
            self.end("a")
        while tag in _BLOCK_TAGS and self._blocks[-1].tag in _IMPLIED_END_TAGS.get(
            tag, _AUTO_CLOSED_TAGS
        ):
            self.end(self._blocks[-1].tag)
        block = None
        if is_block:
            self._flush()
            if len(self._blocks) < _MAX_DEPTH:
                self._blocks[-1].children.append(block := Block(tag, name))
                self._blocks.append(block)
        self._open.append((tag, block is not None))
        self._open_count[tag] += 1
        return block

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(sum(self._links), len(text))
                self._blocks[-1].children.append(
                    Block(
                        TEXT_TAG, text=text, linked=link_chars, links=len(self._links)
                    )
                )
            self._pieces, self._links = [], []


def _may_be_content_wrapper(block: Block) -> bool:
    """Check whether a suspected boilerplate block may wrap the main content.

    Some sites wrap the whole page in a form, or name the main column 'content-with-sidebar'.
    """
    if block.tag == "form":
        return sum(node.tag in _LAYOUT_TAGS for node in block.descendants()) > 2
    return not _CONTENT_WORDS.isdisjoint(_tokenize_class_names(block.name))


def _tokenize_class_names(names: str) -> list[str]:
    """Split class names into lowercase words.

    Modifiers such as 'has-sidebar' or 'tag-social' are skipped because they do not identify the element itself.
    """
    base_names = (
        name
        for name in names.split()
        if not name.startswith(("has-", "no-", "tag-", "category-"))
    )
    return [
        word.lower() for name in base_names for word in _NAME_WORD_PATTERN.findall(name)
    ]


def _parse_attributes(attributes: str) -> tuple[str, list[str], bool]:
    """Return an element's name (class, else id, else role), the words in all three, and whether it is hidden."""
    if not attributes:
        return "", [], False
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [values[key] for key in ("class", "id", "role") if values.get(key)]
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        names[0] if names else "",
        _tokenize_class_names(" ".join(names)),
        bool(is_hidden),
    )
