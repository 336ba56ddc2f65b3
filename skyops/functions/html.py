"""Lenient HTML reading for page jobs: link texts inside container elements.

A small helper run inside Arrow-batched pandas UDFs. It uses the standard
library's event parser, which accepts malformed markup, treats script and
style bodies as raw text and decodes character references.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# HTML white space: space, tab, line feed, form feed and carriage return.
_HTML_SPACE = re.compile(r"[ \t\n\f\r]+")


def collapse_space(text: str) -> str:
    """Runs of HTML white space as one space, trimmed at both ends."""
    return _HTML_SPACE.sub(" ", text).strip(" ")


class _LinkTexts(HTMLParser):
    """Collects the text of each ``link`` element opened inside a ``container`` element."""

    def __init__(self, container: str, link: str) -> None:
        super().__init__(convert_charrefs=True)
        self.container = container
        self.link = link
        self.depth = 0
        self.parts: list[str] | None = None
        self.texts: list[str] = []

    def _finish(self) -> None:
        if self.parts is not None:
            self.texts.append(collapse_space("".join(self.parts)))
            self.parts = None

    def handle_starttag(self, tag, attrs):
        if tag == self.container:
            self.depth += 1
        elif tag == self.link and self.depth:
            # A new link start ends one left open.
            self._finish()
            self.parts = []

    def handle_startendtag(self, tag, attrs):
        if tag == self.link and self.depth:
            self._finish()
            self.texts.append("")

    def handle_endtag(self, tag):
        if tag == self.link:
            self._finish()
        elif tag == self.container and self.depth:
            self._finish()
            self.depth -= 1

    def handle_data(self, data):
        if self.parts is not None:
            self.parts.append(data)


def link_texts(html: str | None, container: str = "nav", link: str = "a") -> list[str]:
    """Texts of the ``link`` elements nested in ``container`` elements, in document order.

    Tag names compare case-insensitively. A link left open ends at the next
    link, at the end of its container or at the end of the page.
    """
    if not html:
        return []
    parser = _LinkTexts(container.lower(), link.lower())
    parser.feed(html)
    parser.close()
    parser._finish()
    return parser.texts
