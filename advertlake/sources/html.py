"""A small element tree over the standard library's HTML tokenizer.

Stored pages are untidy: unclosed ``<p>``, ``</p>`` inside scripts, entities.
The tree follows the browser rules that matter for them: a block element
closes an open paragraph, a list item closes the previous one, void elements
have no children, stray end tags are ignored, and script/style bodies are
raw text. Selection is by tag, classes, id and attribute, in document order.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li".split()
)
SCOPE_BOUNDARY = frozenset("html table td th caption marquee object template button applet".split())
LIST_BOUNDARY = SCOPE_BOUNDARY | {"ul", "ol"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None) -> None:
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def text(self) -> str:
        """Text content: all descendant text in document order."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self) -> Iterator[Element]:
        """This element and all descendant elements, in document order."""
        stack: list[Element] = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = (), **attrs: str) -> list[Element]:
        """Descendants with this tag, all these classes and these attribute values."""
        want = set(classes)
        out = []
        for el in self.iter():
            if el is self:
                continue
            if tag is not None and el.tag != tag:
                continue
            if want and not want <= el.classes:
                continue
            if any(el.attrs.get(k.replace("_", "-")) != v for k, v in attrs.items()):
                continue
            out.append(el)
        return out

    def find(self, tag: str | None = None, classes: tuple[str, ...] = (), **attrs: str) -> Element | None:
        """First match of ``find_all``, or None."""
        found = self.find_all(tag, classes, **attrs)
        return found[0] if found else None

    def by_id(self, element_id: str) -> Element | None:
        """First descendant with this id."""
        for el in self.iter():
            if el is not self and el.attrs.get("id") == element_id:
                return el
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]

    def _close_through(self, tag: str, boundary: frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name == tag:
                del self.stack[i:]
                return
            if name in boundary:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self._close_through("p", SCOPE_BOUNDARY)
        if tag == "li":
            self._close_through("li", LIST_BOUNDARY)
        parent = self.stack[-1]
        el = Element(tag, {k: (v or "") for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data: str) -> None:
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """Element tree of a page; never raises on malformed markup."""
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except (AssertionError, ValueError):
        pass
    return builder.root


def text_of(el: Element | None) -> str | None:
    """Text content of an element, or None when it is absent."""
    return None if el is None else el.text()
