"""A brute-force reading of pages with the standard library's HTML parser.

It walks the whole document tree-free: anchors outside comments, scripts and
styles, their href with entities decoded, and their text pieces stripped and
joined, for comparison with the regex-based Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[list] = []
        self.open: list[int] = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
        elif tag == "a":
            self.anchors.append([dict(attrs).get("href"), []])
            self.open.append(len(self.anchors) - 1)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.anchors.append([dict(attrs).get("href"), []])

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a" and self.open:
            self.open.pop()

    def handle_data(self, data):
        if self.hidden:
            return
        for i in self.open:
            self.anchors[i][1].append(data)


def page_anchors(body: str | None) -> list[tuple[str | None, str]]:
    if body is None:
        return []
    parser = _Anchors()
    parser.feed(body)
    parser.close()
    return [(href, "".join(p.strip() for p in pieces if p.strip()))
            for href, pieces in parser.anchors]
