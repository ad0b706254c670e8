"""Parse HTML into a simplified DOM tree of block-level elements."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

# Layout elements, each of which becomes a node.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div dl fieldset figure footer form h1 header main menu nav ol section table ul".split()
)

# Text-content elements. They end the current block, but become nodes only if they have a class or id.
_PROSE_TAGS = frozenset(
    "address blockquote caption dd details dt figcaption h2 h3 h4 h5 h6 li p pre summary td th tr".split()
)

_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination
    popup promo related share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])"""
)


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a leaf holding consecutive text blocks. ``mass`` is a leaf's non-link character count."""

    label: str
    children: list[Node] = field(default_factory=list)
    digest: int = 0
    mass: int = 0
    blocks: list[str] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The tag name: the label without its classes."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]

    def outline(self) -> list:
        """Serialize the tree in document order, without text. The list is flat to avoid JSON nesting limits."""
        return [
            [node.label, node.digest, node.mass, len(node.children)]
            for node in self.walk()
        ]

    @classmethod
    def from_outline(cls, outline: list) -> Node:
        """Rebuild a tree from the output of :meth:`outline`."""
        stack: list[Node] = []
        for label, digest, mass, n_children in reversed(outline):
            stack.append(
                cls(label, [stack.pop() for _ in range(n_children)], digest, mass)
            )
        return stack[0]


class _TreeBuilder:
    """Build a tree from tag and text events, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        # Stack of open elements, as (tag, node, is_boilerplate, tags seen so far in the subtree).
        self.open: list[tuple[str, Node, bool, set[str]]] = [
            ("", Node("body"), False, set())
        ]
        self.muted_by: list[str] = []
        self.n_open, self.n_muting = Counter(), Counter()
        self.pieces: list[str] = []
        self.in_link, self.linked = False, 0

    def text(self, raw: str) -> None:
        if not self.muted_by:
            self.pieces.append(
                unescape(
                    re.sub(r"&#0*+[0-9]{8,};?", "\ufffd", raw) if "&#" in raw else raw
                )
            )
            self.linked += len(self.pieces[-1]) * self.in_link

    def end_block(self) -> None:
        if not self.pieces:
            return
        block = " ".join("".join(self.pieces).split())
        if block:
            siblings = self.open[-1][1].children
            if not siblings or siblings[-1].label != TEXT_TAG:
                siblings.append(Node(TEXT_TAG))
            text_node = siblings[-1]
            text_node.blocks.append(block)
            text_node.digest = zlib.crc32(block.encode(), text_node.digest)
            text_node.mass += max(len(block) - self.linked, 0)
        self.pieces, self.linked = [], 0

    def _is_furniture(self, tag: str, names: list[str], attributes: str) -> bool:
        relevant_names = (
            name
            for name in names
            if not re.match("(?:has|with|no|tag|category)[-_]", name)
        )
        words = {word for name in relevant_names for word in re.split("[-_]", name)}
        signals = (words & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
        if "header" in signals and self.n_open["article"]:
            signals.remove("header")
        return bool(signals) or (
            ("hidden" in attributes or "none" in attributes)
            and bool(_HIDDEN_PATTERN.search(attributes))
        )

    def mute(self, tag: str) -> None:
        self.muted_by.append(tag)
        self.n_muting[tag] += 1

    def start(self, tag: str, attributes: str) -> None:
        names = [
            name
            for value in _CLASS_ID_ROLE_PATTERN.findall(attributes)
            for name in re.findall("[a-z][a-z_-]*", value)
        ]
        is_boilerplate = (
            names or tag in _BOILERPLATE_TAGS or attributes
        ) and self._is_furniture(tag, names, attributes)
        if tag in _CONTAINER_TAGS or tag in _PROSE_TAGS:
            if self.muted_by:
                self.mute(tag)
                return
            self.end_block()
            if self.open[-1][0] == "p" or (
                self.open[-1][0] == tag and tag in _PROSE_TAGS
            ):
                self.close()
            if tag in _CONTAINER_TAGS or names or is_boilerplate:
                self.open.append(
                    (
                        tag,
                        Node(" ".join([tag, *sorted(names)])),
                        bool(is_boilerplate),
                        {tag},
                    )
                )
                self.n_open[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif (is_boilerplate or tag in self.muted_by[:1]) and not attributes.endswith(
            "/"
        ):
            self.mute(tag)
        elif tag == "a":
            self.in_link = "href" in attributes

    def end(self, tag: str) -> None:
        if count := self.n_muting[tag]:
            while self.n_muting[tag] == count:
                self.n_muting[self.muted_by.pop()] -= 1
        elif tag in _CONTAINER_TAGS or tag in _PROSE_TAGS:
            self.end_block()
            self.muted_by, self.in_link = [], False
            self.n_muting.clear()
            if self.open[-1][0] == tag or (tag in _CONTAINER_TAGS and self.n_open[tag]):
                while self.close() != tag:
                    pass
        elif tag == "a":
            self.in_link = False

    def close(self) -> str:
        """Close the innermost element and return its tag. Boilerplate is dropped unless it wraps the main content."""
        tag, node, is_boilerplate, subtree_tags = self.open.pop()
        self.n_open[tag] -= 1
        if node.children and (
            not is_boilerplate
            or "main" in subtree_tags
            or {"article", "h1"} <= subtree_tags
        ):
            _, parent, _, parent_subtree_tags = self.open[-1]
            parent.children.append(node)
            parent_subtree_tags.update(subtree_tags)
        return tag


def parse_page(html: str | None) -> Node:
    """Parse a page into a tree, dropping scripts, styles, empty elements and elements marked as boilerplate."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html or "")
    builder.text(parts[0].lstrip("\ufeff"))
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if closing_slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes.lower())
        if text:
            builder.text(text)
    builder.end_block()
    while len(builder.open) > 1:
        builder.close()
    _, root, _, _ = builder.open[0]
    return root
