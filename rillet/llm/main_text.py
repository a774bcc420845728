"""Extract the main text of web pages by their line-block distribution.

Markup is stripped into lines, one per block element. Lines of menus, forms, adverts
and the like have no weight. Text lengths are summed over sliding windows of lines:
the main text starts where the sum surges and ends where it dives for good.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches

#: Elements that start a new line.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose content isn't text of the page.
OPAQUE = frozenset("script style noscript template svg math iframe object select textarea title head".split())
#: Elements that hold no main text.
ASIDE = frozenset("nav footer aside form button menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NESTED = 30  # such parts around each other, of which further ones inside say nothing new
#: Elements that often stay open by mistake; their mark then ends where an article starts.
LOOSE = frozenset("div section ul ol li nav a header".split())
#: Words of a class, id or role that mark a part as no main text.
MARKS = re.compile(r"""(?<![^\s_-])(?:(?P<talk>comments?|respond|replies|disqus|related|recommended)
|(?P<extra>ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|share|sharing|social|newsletter|subscribe|signup|login)
|(?P<header>header|masthead|banner)
|(?P<layout>notices?|alert|overlay|sidebar|side|widget|nav\w*|menu|breadcrumbs?|footer|toolbar|search|pagination|pager
|complementary|contentinfo))(?![^\s_-])""", re.I | re.X)
#: Comments, declarations and tags. A quote opens a value only right after an equals sign, and what is never closed
#: reaches to the end of the page, so that no part of a page is searched twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)
|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(?:(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))|(hidden)(?![^\s=/])
|[^\s=/]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))""", re.I | re.X)


@dataclass(eq=False)
class Part:
    """An element that may hold no main text, for its ``kind``: element, talk (comments, related pages) or name.

    ``article`` is the number of the first line of an article inside it.
    """

    name: str
    kind: str
    article: int | None = None
    closed: bool = False

    def holds(self, line: int) -> bool:
        loose = not self.closed and self.kind != "talk" and self.name in LOOSE
        return not loose or self.article is None or line < self.article


@dataclass
class Line:
    """The text of a block; ``main`` if an article element holds it, ``parts`` that may take its weight."""

    text: str
    main: bool
    parts: list[Part]
    linked: int = 0

    def weight(self, extra: int = 0) -> int:
        """Text of an article counts twice, and ``extra``; elsewhere a line that is mostly links has no weight."""
        return 2 * len(self.text) + extra if self.main else 0 if 2 * self.linked > len(self.text) else len(self.text)


def part_kind(name: str, attributes: str, outer: Container[str]) -> str | None:
    """Why an element inside those named ``outer`` may hold no main text; None if nothing says so."""
    found = [a.groups() for a in ATTRIBUTE.finditer(attributes) if a.lastindex]
    if name in ASIDE or name == "header" and "article" not in outer and "main" not in outer:
        return "element"
    if name in ("html", "body"):
        return None
    if any(hidden for *_, hidden in found):
        return "element"
    values = [" ".join(filter(None, a[1:])) for a in found]
    words = {m.lastgroup for v in values for m in MARKS.finditer(v)}
    if name == "article" or "article" in outer:  # its header and boxes are part of it
        words -= {"header", "layout"}
    elif "main" in outer:
        words.discard("header")
    return "talk" if "talk" in words else "name" if words or "hidden" in values else None


def page_lines(page: str) -> list[Line]:
    """Blocks of visible text in page order, with white space joined and references decoded."""
    lines: list[Line] = []
    texts: list[str] = []
    linked = 0
    stack: list[tuple[str, Part | None]] = []  # open elements
    names: Counter[str] = Counter()  # and how many of each name; those of the stack only
    parts: list[Part] = []
    unclosed: set[str] = set()

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            lines.append(Line(text, "article" in names or "main" in names, parts.copy(), linked))
        texts.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        texts.append(text)
        if "a" in names:
            linked += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in OPAQUE and not tag[1]:
            end = name not in unclosed and re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I).search(page, at)
            if end or name not in ("head", "title"):
                at = end.end() if end else len(page)
            else:
                unclosed.add(name)
            continue
        if name in BLOCKS:
            end_line()
        elif name == "br":
            texts.append(" ")
        if not name or name in VOID or tag[3].endswith("/"):
            continue
        if tag[1]:
            while name in names:
                closed, part = stack.pop()
                names[closed] -= 1
                if not names[closed]:
                    del names[closed]
                if part:
                    parts.pop()
                if closed == name:
                    if part:
                        part.closed = True
                    break
        elif name != "p":
            if name in ("article", "main"):
                for part in reversed(parts):
                    if part.article is not None:  # so have those around it
                        break
                    part.article = len(lines)
            # What is inside an element that never holds main text needs no reason of its own.
            settled = parts and (len(parts) >= NESTED or parts[-1].kind == "element" and parts[-1].name not in LOOSE)
            kind = None if settled else part_kind(name, tag[3], names)
            stack.append((name, Part(name, kind) if kind else None))
            names[name] += 1
            if kind:
                parts.append(stack[-1][1])
    end_line()
    for i, line in enumerate(lines):
        line.parts = [part for part in line.parts if part.holds(i)]
    return lines


def weighty(lines: list[Line], surge: int) -> set[int]:
    """Numbers of the lines outside menus, adverts, comments and the like.

    A class name alone doesn't take the weight of most of the page's text, as it may
    describe the whole page ("no-sidebar"). Comments can be longer than the text they
    are about; they lose their weight wherever there is a surge of other text.
    """
    left = {i for i, line in enumerate(lines) if not any(part.kind == "element" for part in line.parts)}
    for kind in ("talk", "name"):
        inside, sizes = Counter(), Counter()
        total = sum(lines[i].weight(surge) for i in left)
        for i in left:
            for part in lines[i].parts:
                if part.kind == kind:
                    sizes[part] += len(lines[i].text)
                    inside[part] += lines[i].weight(surge)
        dull = {part for part, size in sizes.items() if total - inside[part] >= (surge if kind == "talk" else size)}
        left = {i for i in left if dull.isdisjoint(lines[i].parts)} or left
    return left


def main_text(page: str, window: int = 3, surge: int = 80) -> str:
    """The main text, blocks joined by an empty line; empty if there is none.

    It reaches from the first surge of the window sums, with the lines right before it
    (a headline, a date), to where they dive to zero after the last surge.
    """
    lines = page_lines(page)
    left = weighty(lines, surge)
    weights = [line.weight() if i in left else 0 for i, line in enumerate(lines)]
    sums = [sum(weights[i:i + window]) for i in range(len(weights))]
    surges = [i for i, total in enumerate(sums) if total >= surge]
    start, end = (surges[0], surges[-1]) if surges else (0, len(lines))  # all of a page too short for a surge
    while start and weights[start - 1]:
        start -= 1
    while end < len(lines) and sums[end]:
        end += 1
    return "\n\n".join(line.text for line, w in zip(lines[start:end], weights[start:end], strict=True) if w)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``out_col``.

    A null or empty page has an empty text. Repeated rows each get theirs, and an empty table
    stays empty. The whole page is read, however long. Other columns pass through; one that is
    called ``out_col`` gives way.
    """
    @F.arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array([main_text(m.as_py() or "") for m in markup], pa.string())

    return text_batches(pages).withColumn(out_col, extract(F.col(f"`{html_col}`")))
