"""HTML parsing into a simplified DOM tree of block elements and flagged inline elements, with text nodes as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import zip_longest

from shelfscan.llm.main_text.marks import BOILERPLATE, FLAGS, TEXT, get_element_flags

# Tags grouped by HTML layout. Any other element is inline, and becomes a node only if it is flagged as boilerplate.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_NODE_TAGS = frozenset(
    "area base body col colgroup embed head html img input link meta param source tbody tfoot thead track wbr".split()
)
# Elements whose text is not rendered: those closed by the first matching end tag, and those that can be nested.
_INVISIBLE_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|select"
_NESTABLE_INVISIBLE_TAGS = frozenset({"svg", "template"})

# HTML allows omitted end tags. Each key closes an open element of the first set, unless one of the second is nearer.
_LISTS = frozenset({"ul", "ol", "menu"})
_CELLS = frozenset({"td", "th"})
_TERMS = frozenset({"dt", "dd"})
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LISTS),
    "dt": (_TERMS, {"dl"}),
    "dd": (_TERMS, {"dl"}),
    "td": (_CELLS, {"table"}),
    "th": (_CELLS, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Match a comment, an invisible element, a tag or a declaration. Unterminated markup extends to the end of the page.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_INVISIBLE_TAG_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Tree:
    """DOM nodes in document order, so parents precede their children. Node 0 is the root and is its own parent."""

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    marks: list[int] = field(default_factory=lambda: [0])
    # For each text node, its separator from the previous text (newline, space or empty) and its content.
    separators: list[str] = field(default_factory=lambda: [""])
    contents: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str,
        flags: int,
        separator: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.marks.append(flags)
        self.separators.append(separator)
        self.contents.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree, self._in_link = Tree(), False
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._link_chars, self._separator = 0, "\n"
        # For each open inline node, keyed by tag: the number of unflagged elements with that tag open inside it.
        self._nested: dict[str, list[int]] = defaultdict(list)

    def text(self, raw: str) -> None:
        # Truncate numeric entities: Python rejects integers with thousands of digits, and eight already exceed Unicode.
        self._pieces.append(
            html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self._link_chars += len(raw.strip()) * self._in_link

    def end_text(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces)
        link_chars = self._link_chars
        self._pieces, self._link_chars = [], 0
        self._separator = self._separator or " " * text[:1].isspace()
        if content := " ".join(text.split()):
            self.tree.add(
                self._open[-1],
                TEXT,
                FLAGS["text"],
                self._separator,
                content,
                min(link_chars, len(content)),
            )
            self._separator = " " * text[-1].isspace()

    def end_line(self) -> None:
        self.end_text()
        self._separator = "\n"

    def _push(self, tag: str, flags: int) -> None:
        self._open.append(self.tree.add(self._open[-1], tag, flags))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self.tree.tags[self._open.pop()]
            self._open_tags[closed_tag] -= 1
            if closed_tag not in _BLOCK_TAGS:
                self._nested[closed_tag].pop()

    def end_block(self, tag: str) -> None:
        self.end_line()
        self._close(tag)
        self._in_link = False

    def start_block(self, tag: str, attributes: str) -> None:
        self.end_line()
        self._close("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[other] for other in tags_to_close):
            open_tags = (self.tree.tags[node] for node in reversed(self._open))
            nearest = next(
                other
                for other in open_tags
                if other in tags_to_close or other in scope_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)
        self._push(tag, get_element_flags(tag, attributes))

    def end_inline(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag] and self._nested[tag][-1]:
            self._nested[tag][-1] -= 1
        elif self._open_tags[tag]:
            self.end_text()
            self._close(tag)

    def start_inline(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in _NON_NODE_TAGS or attributes.endswith("/"):
            return
        if (flags := get_element_flags(tag, attributes)) & BOILERPLATE:
            self.end_text()
            self._push(tag, flags | FLAGS["inline"])
            self._nested[tag].append(0)
        elif self._open_tags[tag]:
            self._nested[tag][-1] += 1


def parse(page: str | None) -> Tree:
    """Parse any text as HTML. Character references are decoded, whitespace is collapsed, and `<br>` ends a block."""
    builder = _TreeBuilder()
    skipped_tag = None
    depth = 0
    parts = _MARKUP_PATTERN.split((page or "").removeprefix("\ufeff"))
    for raw, closing, tag, attributes in zip_longest(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if raw and not depth:
            builder.text(raw)
        tag = tag and tag.lower()
        if tag == skipped_tag if depth else tag in _NESTABLE_INVISIBLE_TAGS:
            skipped_tag = tag
            depth = (
                max(depth - 1, 0) if closing else depth + (not attributes.endswith("/"))
            )
        elif depth or not tag:
            continue
        elif tag in _BREAK_TAGS:
            builder.end_line()
        elif closing:
            (builder.end_block if tag in _BLOCK_TAGS else builder.end_inline)(tag)
        else:
            (builder.start_block if tag in _BLOCK_TAGS else builder.start_inline)(
                tag, attributes
            )
    builder.end_text()
    return builder.tree
