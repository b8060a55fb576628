"""A lenient HTML reader on the standard library's ``html.parser``.

Elements are indexed while they are parsed, by name and by each class and
attribute, so that looking one up is a search in a sorted list of positions instead of
a walk over the page. A lookup key is an element name, alone or with one condition:
``td``, ``span.a-price-whole``, ``li[data-hook=review]``, ``div[data-asin]``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser

#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not shown.
UNSEEN = frozenset(["script", "style", "template"])


class Element:
    """An element; those inside it are the page's elements from ``start`` up to ``end``."""

    def __init__(self, page: Page, name: str, attributes: dict[str, str], parent: Element | None):
        self.page, self.name, self.attributes, self.parent = page, name, attributes, parent
        self.start = self.end = len(page.elements) + 1
        self.content: list[Element | str | None] = []

    def all(self, key: str) -> list[Element]:
        """The elements inside this one that match ``key``, in page order."""
        places = self.page.index.get(key, [])
        return [self.page.elements[i] for i in places[bisect_left(places, self.start):bisect_left(places, self.end)]]

    def first(self, key: str) -> Element | None:
        places = self.page.index.get(key, [])
        i = bisect_left(places, self.start)
        return self.page.elements[places[i]] if i < len(places) and places[i] < self.end else None

    def pieces(self) -> list[str]:
        """The text nodes inside, in page order."""
        found, waiting = [], self.content[::-1]
        while waiting:
            item = waiting.pop()
            if isinstance(item, str):
                found.append(item)
            elif item is not None and item.name not in UNSEEN:
                waiting += item.content[::-1]
        return found

    @property
    def text(self) -> str:
        return "".join(self.pieces()).strip()


class Page(HTMLParser):
    """A parsed page. Cut-off or malformed markup gives what could be read."""

    def __init__(self, markup: str | None):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.index: dict[str, list[int]] = defaultdict(list)
        self.root = Element(self, "", {}, None)
        self.root.start = 0
        self.open = [self.root]
        self.feed(markup or "")
        self.close()
        for element in self.open:
            element.end = len(self.elements)

    def handle_starttag(self, tag, attrs):
        element = Element(self, tag, {k: v or "" for k, v in attrs}, self.open[-1])
        place = len(self.elements)
        self.elements.append(element)
        self.open[-1].content.append(element)
        keys = {tag, *(f"{tag}.{c}" for c in element.attributes.get("class", "").split())}
        for k, v in element.attributes.items():
            keys |= {f"{tag}[{k}]", f"{tag}[{k}={v}]"}
        for key in keys:
            self.index[key].append(place)
        if tag not in EMPTY:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(e.name == tag for e in self.open[1:]):
            while True:
                element = self.open.pop()
                element.end = len(self.elements)
                if element.name == tag:
                    return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_data(self, data):
        content = self.open[-1].content
        if content and isinstance(content[-1], str):
            content[-1] += data  # the parser cuts text at a bare "<"
        else:
            content.append(data)

    def handle_comment(self, data):
        self.open[-1].content.append(None)  # text before and after it stays apart
