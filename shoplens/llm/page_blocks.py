"""Text blocks of web pages, and pages with known main text to learn from.

A block is the text between two tags that start a new line; inline markup
doesn't end it.  Blocks know the tags and class words they stand in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

# Tags that don't break a line.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Tags without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose text isn't shown as text.
HIDDEN = set(
    "script style template noscript head title textarea select button svg math iframe "
    "object canvas audio video datalist".split()
)
# Pages leave out the end tags of some hidden parts.  A head or a list of options
# ends at any tag but these, a button at the tags below.
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title".split())
OPTION_TAGS = set("option optgroup hr script template".split())
BUTTON_ENDS = set("article aside button footer form h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split())
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A block's text, the tags and class words around it, and its characters within links."""

    text: str
    tags: frozenset[str]
    words: frozenset[str]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str], frozenset[str]]] = [("", frozenset(), frozenset())]
        self._text: list[str] = []
        self._linked = self._links = self._hidden = 0

    def _end_block(self) -> None:
        if self._text:
            text = SPACE.sub(" ", "".join(self._text)).strip()
            if text:
                _, tags, words = self._open[-1]
                self.blocks.append(Block(text, tags, words, self._linked))
            self._text, self._linked = [], 0

    def handle_starttag(self, tag, attrs) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag == "a":
            self._links += 1
        self._end_unclosed(tag)
        if tag in VOID:
            return
        if tag == "p" and self._open[-1][0] in ("p", *INLINE):
            # A paragraph ends where the next one starts.
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == "p":
                    self._close(i)
                    break
                if self._open[i][0] not in INLINE:
                    break
        self._hidden += tag in HIDDEN
        _, tags, words = self._open[-1]
        if tag not in INLINE:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            if named:
                words = words | frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
            tags = tags | {tag}
        self._open.append((tag, tags, words))

    def _end_unclosed(self, tag: str) -> None:
        """End a head, list of options or button that ``tag`` can't stand in."""
        for i in range(len(self._open) - 1, 0, -1):
            ends = {"head": tag not in HEAD_TAGS, "button": tag in BUTTON_ENDS}
            ends |= dict.fromkeys(("select", "datalist"), tag not in OPTION_TAGS)
            if ends.get(self._open[i][0]):
                self._close(i)

    def handle_endtag(self, tag) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._close(i)
                break

    def _close(self, depth: int) -> None:
        for tag, _, _ in self._open[depth:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[depth:]

    def handle_data(self, data) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._close(len(self._open) - 1)
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; none for null, empty or text-free pages."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


# Layouts of pages with known main text: where each kind of text stands.  In the
# main part, {title} and {body} are the article; everything else is not.
MAIN_PARTS = (
    "<article><h1>{title}</h1>{body}</article>",
    '<article class="post"><header><h1>{title}</h1></header>{body}<aside>{other}</aside>'
    '<section id="comments"><p>{other}</p><div class="comment"><p>{long}</p></div></section></article>',
    '<main><h1>{title}</h1>{body}<div class="advert">{other}</div></main>',
    '<div id="content" class="entry-content"><h2>{title}</h2>{body}</div><div class="comments"><ul><li>{long}</li></ul></div>',
    '<div class="main"><div class="article-body"><h1>{title}</h1>{body}<form><p>{other}</p></form></div></div>',
)
HEADS = (
    "<nav><ul>{links}</ul></nav>",
    '<header><p>{other}</p><nav>{links}</nav></header><div class="cookie-notice"><p>{long}</p></div>',
    '<div class="header"><div class="menu">{links}</div></div><div class="ad">{other}</div>',
    '<div id="banner"><p>{other}</p></div><form class="search"><label>{other}</label></form>',
)
FEET = (
    "<footer>&copy; {other}</footer>",
    '<aside class="sidebar"><h3>{other}</h3><p>{long}</p></aside><footer><p>{other}</p>{links}</footer>',
    '<div class="sidebar"><ul>{links}</ul></div><div class="related"><p>{long}</p></div><div id="footer">{other}</div>',
    '<div class="newsletter"><p>{other}</p></div><div class="promo ad">{long}</div><footer>{links}</footer>',
)


def laid_out(nth: int, title: str, body: list[str], other: list[str]) -> tuple[str, list[bool]]:
    """A page of the ``nth`` layout, and for each of its blocks whether it is main text."""
    marks = {True: "⁠", False: "⁡"}  # invisible, to find the texts again
    mark = lambda text, main: marks[main] + escape(text)
    texts = iter(other * 20)
    layout = HEADS[nth % 4] + MAIN_PARTS[nth % 5] + FEET[nth // 4 % 4]
    layout = re.sub(r"\{(links|other|long)\}", lambda m: {
        "links": lambda: "".join(f'<li><a href="/">{mark(next(texts).split(" ")[0] or "-", False)}</a></li>' for _ in range(4)),
        "other": lambda: mark(" ".join(next(texts).split(" ")[:12]), False),
        "long": lambda: mark(next(texts), False),
    }[m[1]](), layout)
    paragraphs = "".join(f"<p>{mark(t, True)}</p>" for t in body)
    html = f"<html><body>{layout}</body></html>".replace("{title}", mark(title, True)).replace("{body}", paragraphs)
    labels = [marks[True] in b.text for b in page_blocks(html)]
    return html.replace(marks[True], "").replace(marks[False], ""), labels
