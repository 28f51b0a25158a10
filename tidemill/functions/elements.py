"""Executor-side parsing of nested HTML elements that tolerates malformed markup."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# From the HTML standard: void elements, and elements whose start tag implicitly closes an open paragraph.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = set(
    "article aside blockquote div footer h1 h2 h3 h4 h5 h6 header li main nav ol p pre section table ul".split()
)

# A start tag implicitly closes an open element of the same kind, unless a listed container is open inside it.
_CELL_END_RULE = (("td", "th"), ("table",))
_IMPLIED_END_RULES = {
    "li": (("li",), ("ul", "ol", "table")),
    "tr": (("tr",), ("table",)),
    "td": _CELL_END_RULE,
    "th": _CELL_END_RULE,
}


@dataclass
class Element:
    """An HTML element with its start and end indices in the page's node list."""

    name: str
    attributes: dict[str, str | None]
    start: int
    end: int | None = None

    def has_class(self, css_class: str) -> bool:
        """Return whether the class attribute contains `css_class` as a whole token."""
        return css_class in (self.attributes.get("class") or "").split()


class Page(HTMLParser):
    """An HTML page parsed into a flat list of elements, decoded text nodes and None for each end tag.

    Script and style content is discarded.
    """

    def __init__(self, markup: str):
        super().__init__()
        self._nodes = []
        self._open = []
        self._depths = defaultdict(list)
        # HTMLParser supports only a few marked sections and fails on others; browsers treat them all as comments.
        self.feed(markup.replace("<![", "<! ["))
        self.close()

    def elements(self, root: Element | None = None) -> Iterator[Element]:
        """Iterate over elements in document order, limited to `root` and its descendants if given."""
        nodes = self._nodes[root.start : root.end] if root else self._nodes
        return (node for node in nodes if isinstance(node, Element))

    def text(self, element: Element, tag_replacement: str = "") -> str:
        """Return the text content of an element, substituting `tag_replacement` for each tag."""
        return "".join(
            node if isinstance(node, str) else tag_replacement
            for node in self._nodes[element.start : element.end]
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end(("p",), ("table",))
        if tag in _IMPLIED_END_RULES:
            self._end(*_IMPLIED_END_RULES[tag])
        self._depths[tag].append(len(self._open))
        self._open.append(Element(tag, dict(reversed(attrs)), len(self._nodes)))
        self._nodes.append(self._open[-1])
        if tag in _VOID_TAGS:
            self._end((tag,), ())

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), ("table",))
        self._nodes.append(None)

    def handle_data(self, data: str) -> None:
        if not (self._depths["script"] or self._depths["style"]):
            self._nodes.append(data)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=-1
        )

    def _end(self, tags: tuple[str, ...], container_tags: tuple[str, ...]) -> None:
        """Close the innermost open element in `tags` and its descendants, unless a container is open inside it."""
        depth = self._innermost(tags)
        if depth >= max(self._innermost(container_tags), 0):
            while len(self._open) > depth:
                element = self._open.pop()
                element.end = len(self._nodes)
                self._depths[element.name].pop()
