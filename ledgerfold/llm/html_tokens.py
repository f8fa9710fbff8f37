"""Fault-tolerant HTML parsing into text blocks and a well-nested wrapper tree."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape

from ledgerfold.llm.wrappers import TEXT, WrapperNode, collapse_repeats

# Element key prefixes: definite boilerplate (e.g. by tag or role) and suspected boilerplate (e.g. by class or id).
FURNITURE, SUSPECT = "!", "~"
MAX_DEPTH = 60

# HTML elements grouped by their effect on text flow, and the open elements that each start tag implicitly closes.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_TOKEN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
          | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_NAME = re.compile(r"(?:has|with|no|is|tag|category)[-_]")


def parse_page(html: str) -> tuple[WrapperNode, list[str]]:
    """Return a page's wrapper tree and text blocks, with HTML entities decoded and whitespace collapsed."""
    parser = _PageParser()
    tokens = _TOKEN.split(html)
    for text, closing, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            parser.text(text)
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(tokens[-1])
    return parser.finish()


def tag_of(key: str) -> str:
    """Extract the tag name from an element key."""
    return key.lstrip(FURNITURE + SUSPECT).partition(".")[0].partition(">")[0]


def _key(tag: str, attributes: str, in_article: bool) -> str:
    """Build a key from the tag and its class/id words (ignoring digits), adding a boilerplate prefix if needed."""
    attrs = (
        {
            name: "".join(groups)
            for name, *groups in _ATTRIBUTE.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    words = {
        word
        for name in names
        if not _STATE_NAME.match(name)
        for word in re.findall("[a-z]+", name)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_site_header = not in_article and (tag == "header" or "header" in words)
    key = ".".join([tag, *sorted(words)])
    if tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES or is_hidden:
        return FURNITURE + key
    return (
        SUSPECT + key
        if tag == "form" or is_site_header or words & BOILERPLATE_WORDS
        else key
    )


class _PageParser:
    """Builds the wrapper tree from tokens. Inline elements add no nodes; they only mark links and suppress text."""

    def __init__(self):
        self.blocks: list[str] = []
        self.stack = [("", WrapperNode("page"))]
        self.open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_chars = False, 0
        self.muted_tag, self.muted_depth = "", 0

    def text(self, text: str) -> None:
        if not self.muted_depth:
            text = unescape(text)
            self.pieces.append(text)
            if self.in_link:
                self.link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.stack[-1][0] == "p" or self.stack[-1][
                0
            ] in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            if tag not in VOID_TAGS:
                self.stack.append(
                    (tag, WrapperNode(_key(tag, attributes, self.open["article"] > 0)))
                )
                self.open[tag] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif tag == "a" and "class" not in attributes:
            self.in_link = "href" in attributes.lower()
        elif (
            tag not in VOID_TAGS
            and tag not in DOCUMENT_TAGS
            and not attributes.endswith("/")
        ):
            if tag in CONTROL_TAGS or (
                attributes and _key(tag, attributes, True)[0] in (FURNITURE, SUSPECT)
            ):
                self.muted_tag, self.muted_depth = tag, 1
            elif tag == "a":
                self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            depth = self.open[tag]
            while depth and self.open[tag] == depth:
                self._close()
        elif self.muted_depth:
            self.muted_depth -= tag == self.muted_tag
        elif tag == "a":
            self.in_link = False

    def finish(self) -> tuple[WrapperNode, list[str]]:
        self._end_block()
        while len(self.stack) > 1:
            self._close()
        root = self.stack[0][1]
        root.parts = collapse_repeats(root.parts)
        return root, self.blocks

    def _end_block(self) -> None:
        self.muted_depth = 0
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                stats = (
                    zlib.crc32(text.encode()),
                    len(text),
                    min(self.link_chars, len(text)),
                )
                self.stack[-1][1].parts.append(
                    WrapperNode(TEXT, [], *stats, blocks=[len(self.blocks)])
                )
                self.blocks.append(text)
                self.in_link = False
            self.pieces, self.link_chars = [], 0

    def _close(self) -> None:
        tag, element = self.stack.pop()
        self.open[tag] -= 1
        siblings = self.stack[-1][1].parts
        if len(self.stack) > MAX_DEPTH:
            # As in browsers, content beyond the depth limit is flattened into its parent.
            siblings += (
                element.parts if element.key[0] not in (FURNITURE, SUSPECT) else []
            )
        elif element.parts:
            if len(element.parts) > 1:
                element.parts = collapse_repeats(element.parts)
            # Disambiguate containers that have no class/id words by their first child's tag.
            if element.key in ("div", "section", "td"):
                element.key += ">" + tag_of(element.parts[0].key)
            siblings.append(element)
