"""Lenient HTML parser that splits a page into layout branches and text blocks.

A branch is a layout element, or a block element with an id, class or role. Plain paragraphs, headings,
lists and inline markup belong to the enclosing branch and are kept or dropped with it.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Branch roles, inferred from the element's own tag and attributes.
PLAIN, PARAGRAPH, ARTICLE, HEADLINE, CHROME = range(5)

# HTML element categories.
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "iframe"}
_HIDDEN_TAGS = {
    "head",
    "template",
    "svg",
    "select",
    "button",
    "object",
    "canvas",
    "audio",
    "video",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_LAYOUT_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "td",
    "center",
    "h1",
} | _BOILERPLATE_TAGS
_BLOCK_TAGS = _LAYOUT_TAGS | {
    *(
        "p",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "ul",
        "ol",
        "li",
        "dl",
        "dt",
        "dd",
        "pre",
        "blockquote",
        "address",
    ),
    *(
        "table",
        "caption",
        "tr",
        "th",
        "figure",
        "figcaption",
        "details",
        "summary",
        "fieldset",
        "br",
        "hr",
    ),
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("id", "class", "role")
# Keywords in a class, id or role that usually indicate boilerplate.
_BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "breadcrumb",
        "breadcrumbs",
        "comment",
        "comments",
    ),
    *(
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "footer",
        "masthead",
        "menu",
        "modal",
        "nav",
    ),
    *(
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
        "related",
        "replies",
        "share",
    ),
    *(
        "sidebar",
        "social",
        "sponsor",
        "sponsored",
        "subscribe",
        "toolbar",
        "widget",
        "commentlist",
        "discussion",
    ),
}
_MAX_DEPTH = (
    512  # as in browsers, deeper elements are flattened into siblings; no text is lost
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Branch(NamedTuple):
    """A node in the layout tree. Branch 0 is the page root, and parents always precede their children."""

    parent: int
    label: str  # the tag plus its id, class and role tokens, with digits removed
    role: int


class Block(NamedTuple):
    """A run of text between two line breaks, with whitespace collapsed."""

    branch: int
    text: str
    link_chars: int


class Layout(NamedTuple):
    """A page's branches and blocks, in document order."""

    branches: list[Branch]
    blocks: list[Block]


class _Element(NamedTuple):
    tag: str
    branch: int
    is_unseen: bool = False
    in_article: bool = False
    in_link: bool = False


def parse_layout(html: str) -> Layout:
    """Parse a full page into its layout, skipping scripts, styles, comments and hidden content."""
    parser, position = _LayoutParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(f"</{tag}", re.I).search(html, position)
            position = end_match.start() if end_match else len(html)
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    parser.break_line()
    return parser.layout


class _LayoutParser:
    def __init__(self):
        self.layout = Layout([Branch(-1, "", PLAIN)], [])
        self._open = [_Element("", 0)]
        self._line: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            self._line.append(unescape(text))
            if self._open[-1].in_link:
                self._link_chars += len(self._line[-1].strip())

    def break_line(self) -> None:
        if self._line:
            if text := " ".join("".join(self._line).split()):
                self.layout.blocks.append(
                    Block(self._open[-1].branch, text, min(self._link_chars, len(text)))
                )
            self._line, self._link_chars = [], 0

    def start(self, tag: str, markup: str) -> None:
        if tag in _BLOCK_TAGS or tag == "body":
            self.break_line()
            self._end_implied(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (markup.endswith("/") and tag in _HIDDEN_TAGS)
        ):
            return
        del self._open[_MAX_DEPTH:]
        attributes = (
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE.findall(markup)
            }
            if markup
            else {}
        )
        has_hidden_attr = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        _, branch, in_hidden, in_article, in_link = self._open[-1]
        if tag in _BLOCK_TAGS:
            names = [
                word.lower()
                for key in _NAMING_ATTRIBUTES
                for word in _NAME_WORD.findall(attributes.get(key, ""))
            ]
            if names or (tag in _LAYOUT_TAGS and not (tag == "td" and in_article)):
                role = _classify_role(tag, names, in_article)
                self.layout.branches.append(
                    Branch(branch, ".".join([tag, *names]), role)
                )
                branch = len(self.layout.branches) - 1
                in_article = in_article or role == ARTICLE
        is_link = tag == "a" and "href" in attributes
        is_hidden = in_hidden or has_hidden_attr or tag in _HIDDEN_TAGS
        self._open.append(
            _Element(tag, branch, is_hidden, in_article, in_link or is_link)
        )

    def end(self, tag: str) -> None:
        """Close the matching element and its open descendants. An inline end tag never closes a block element."""
        if tag in _BLOCK_TAGS:
            self.break_line()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if (
                self._open[depth].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _HIDDEN_TAGS
            ):
                return

    def _end_implied(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if open_tag in ("p", "head") or open_tag in _IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ):
                del self._open[depth:]
            elif open_tag in _BLOCK_TAGS:
                return


def _classify_role(tag: str, names: list[str], in_article: bool) -> int:
    has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(names)
    if tag == "main" or (tag == "article" and not has_boilerplate_keyword):
        return ARTICLE
    if has_boilerplate_keyword or (
        tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    ):
        return CHROME
    if tag not in _LAYOUT_TAGS:
        return PARAGRAPH
    return HEADLINE if tag == "h1" else PLAIN


def sibling_keys(branches: list[Branch]) -> list[str]:
    """Return a key identifying each branch among its siblings across pages: its label, plus an ordinal for bare tags."""
    label_counts = Counter()
    keys = []
    for parent, label, _ in branches:
        label_counts[parent, label] += 1
        keys.append(label if "." in label else f"{label}:{label_counts[parent, label]}")
    return keys
