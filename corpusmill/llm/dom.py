"""Parse HTML into a simplified DOM tree of block elements and text nodes, annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from corpusmill.llm.element_names import (
    EMPTY_NAME_FEATURES,
    NameFeatures,
    tokenize_name,
    extract_name_features,
)

# Standard HTML tags, grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
# Optional end tags: maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags that indicate main content or boilerplate.
LANDMARK_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Headings of comment sections and related-link lists, in English, French, German and Spanish.
BOILERPLATE_HEADING = re.compile(
    r"(?:\d++ )?(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|commentaires?|kommentare?|comentarios?)(?: \(\d++\))?:?",
    re.IGNORECASE,
)

_ENCLOSING_TAGS = BLOCK_TAGS | SKIPPED_TAGS | {"a"}
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|<(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate to eight digits, which already exceeds the Unicode range; Python rejects integers with thousands of digits.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """An element or a text node (tag ``#text``). Text nodes with the same ``block`` form one line."""

    parent: int
    depth: int
    tag: str
    landmark: bool = False
    names: NameFeatures = EMPTY_NAME_FEATURES
    named_boilerplate: bool = False
    # Headings only: whether the text indicates boilerplate, and whether it does so unambiguously (it could not be the
    # title of an article section).
    announces: bool = False
    announces_clearly: bool = False
    block: int = -1
    pieces: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse any string as HTML and return its nodes in document order, root first. Malformed nesting is repaired.

    Runs in linear time even on unterminated tags, unlike the standard library's parser.
    """
    builder = _DomBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["slash"]:
            builder.end(tag)
        elif tag in _RAW_TEXT_ENDS and not markup[0].endswith("/>"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(markup["rest"])
            }
            builder.start(tag, attrs)
            if markup[0].endswith("/>"):
                builder.end(tag)
    builder.add_text(html[position:])
    return builder.nodes


class _DomBuilder:
    """Build the node tree, omitting skipped and hidden elements. Inline elements get a node only if boilerplate."""

    def __init__(self):
        self.nodes = [Node(-1, 0, "#root")]
        # Stack of open elements: (tag, index of the node its children attach to, visibility).
        self._open = [("#root", 0, True)]
        self._n_open = Counter()
        self._block = 0

    def start(self, tag: str, attrs: dict[str, str]) -> None:
        """Open an element with the given attributes."""
        if tag == "br":
            self.add_text(" ")
        if tag == "a" == self._open[-1][0]:
            self.end("a")
        is_block = tag in BLOCK_TAGS
        if is_block or tag == "hr":
            self._end_implied(tag)
        _, parent, visible = self._open[-1]
        self._block += visible and (is_block or tag == "hr")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        visible = (
            visible and tag not in SKIPPED_TAGS and not (attrs and _is_hidden(attrs))
        )
        # Ignore ids on or inside headings: they are link anchors that repeat the heading text.
        in_heading = tag in HEADING_TAGS or self.nodes[parent].tag in HEADING_TAGS
        classes = f"{attrs.get('class', '')} {attrs.get('role', '')}"
        features = extract_name_features(
            classes, "" if in_heading else attrs.get("id", "")
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag not in HEADING_TAGS and features.is_boilerplate
        )
        if visible and (
            is_block
            or (is_boilerplate and not self._n_open["pre"] and not self._n_open["code"])
        ):
            landmark = (
                not LANDMARK_TAGS.isdisjoint([tag, attrs.get("role")])
                or attrs.get("itemprop") == "articleBody"
            )
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    tag,
                    landmark,
                    features,
                    is_boilerplate,
                )
            )
            parent = len(self.nodes) - 1
        self._open.append((tag, parent, visible))
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag does not close an open block."""
        if not self._n_open[tag] or (
            tag not in _ENCLOSING_TAGS and self._open[-1][0] in BLOCK_TAGS
        ):
            return
        while True:
            closed_tag, node_idx, visible = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._block += visible and closed_tag in BLOCK_TAGS
            if visible and closed_tag in HEADING_TAGS:
                self._read_heading(node_idx)
            if closed_tag == tag:
                return

    def add_text(self, raw_text: str) -> None:
        """Unescape and append the text between two tags."""
        text = (
            unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        _, parent, visible = self._open[-1]
        node, n_chars = self.nodes[-1], len(text.strip())
        if not visible or not text or (node.block != self._block and not n_chars):
            return
        if node.block != self._block or node.parent != parent:
            node = Node(
                parent, self.nodes[parent].depth + 1, "#text", block=self._block
            )
            self.nodes.append(node)
        node.pieces.append(text)
        node.n_chars += n_chars
        node.n_link_chars += n_chars * (self._n_open["a"] > 0)

    def _read_heading(self, node_idx: int) -> None:
        """Classify a heading and, if it is a first child, update its parent's boilerplate flag.

        A subheading such as "3 Comments" marks the parent as boilerplate. A heading that repeats the parent's id shows
        that the id describes a topic instead.
        """
        heading = self.nodes[node_idx]
        title = " ".join(
            "".join(
                chunk
                for node in self.nodes[node_idx : node_idx + 8]
                for chunk in node.pieces
            ).split()
        )
        heading.announces = heading.tag != "h1" and bool(
            BOILERPLATE_HEADING.fullmatch(title)
        )
        heading.announces_clearly = heading.announces and " " in title
        parent = self.nodes[heading.parent]
        if not 0 < heading.parent == node_idx - 1:
            return
        if heading.announces:
            parent.named_boilerplate |= not (parent.landmark or parent.names.is_content)
        elif parent.tag == "section" or (
            parent.tag == "div" and not parent.names.is_plain
        ):
            parent.named_boilerplate &= (
                parent.names.in_class
                or not parent.names.suspect <= tokenize_name(title)
            )

    def _end_implied(self, tag: str) -> None:
        if self._n_open["p"] and not any(
            self._n_open[skipped_tag] for skipped_tag in SKIPPED_TAGS
        ):
            self.end("p")
        while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self.end(self._open[-1][0])


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
