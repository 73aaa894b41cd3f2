"""Main text of web pages: the part of a page that scores most.

A page is read as a row of words and tags. Words score by the kind of element
they stand in, positive where words are mostly content, and tags score
negative, the more so the less they occur in content. One pass finds the
contiguous part with the highest sum. The weights are learned from pages that
mark their content with <article> or <main>.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|object|select)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"""|(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)>|[!?/][^>]*+>)""",
    re.IGNORECASE | re.DOTALL,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Elements, and words in class, id or role, that mark what is not part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav\w*|menu|breadcrumbs?|footer|"
    r"comments?|respond|disqus\w*|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|social|related|complementary)"
)
ASIDE_WORDS = re.compile(rf"(?<![a-z])(?<!with[-_])(?<!has[-_])(?<!no[-_]){_WORDS}(?![a-z])", re.IGNORECASE)
# Names made of nothing but such words and words for parts of a page: share-buttons, but not share-price.
_PARTS = (
    r"(?:area|articles?|bar|block|box|buttons?|container|icons?|inner|items?|links?|list|module|panel|posts?|section|signup|stories|"
    r"thread|unit|widget|wrap|wrapper|top|bottom|left|right|facebook|twitter|linkedin|whatsapp|email|\d+)"
)
ASIDE_NAME = re.compile(rf"(?:{_PARTS}[-_]+)*{_WORDS}(?:[-_]+(?:{_WORDS}|{_PARTS}))*", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT = {"article", "main"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# An element that starts ends an open one of these kinds, if no container lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "article", "main", "div", "section", "body"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dd", "dt", "td", "th", "pre", "blockquote", "div", "section", "figcaption"}


@dataclass(slots=True)
class Part:
    """A tag, or text with its place: the key of its weight, its block, and whether it is marked content or aside."""

    key: str
    text: str
    block: int
    content: bool
    aside: bool


class Open(NamedTuple):
    """An open element: the innermost block it is or stands in, whether that is content or aside, and the number of the doubtful block around."""

    inner: str
    content: bool
    aside: bool
    doubt: int


OUTSIDE = Open("body", False, False, 0)


def _named_aside(name: str, more: str) -> bool:
    """Whether a whole class, id or role of an element says that it is aside; ids of headings come from their text."""
    for mark in MARKS.finditer(more):
        if not (name in HEADINGS and mark[0][:2].lower() == "id") and any(map(ASIDE_NAME.fullmatch, mark[1].strip("\"'").split())):
            return True
    return False


def _mostly_links(texts: list[tuple[Part, bool]]) -> bool:
    words = [(len(part.text.split()), linked) for part, linked in texts if part.key[0] != "<"]
    return 2 * sum(n for n, linked in words if linked) > sum(n for n, _ in words)


def parts(page: str) -> list[Part]:
    """The tags and texts of a page in order; scripts, styles, comments and the like are left out.

    Inside content, a word within a longer class or id marks a block as aside only if most of its words are links.
    """
    stack: list[Open] = []
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name in the stack
    found: list[Part] = []
    doubtful: list[list[tuple[Part, bool]]] = [[]]  # their parts, and whether they are in links; 0 stands for none
    block, at = 0, 0

    def add(part: Part, doubt: int) -> None:
        found.append(part)
        if doubt:
            doubtful[doubt].append((part, bool(places["a"])))

    def text(until: int) -> None:
        if until > at:
            inner, content, aside, doubt = stack[-1] if stack else OUTSIDE
            key = "aside" if aside else inner if inner in BLOCKS else "other"
            add(Part(key, html.unescape(page[at:until]), block, content, aside), doubt)

    def end(names: set[str], within: set[str]) -> None:
        last = max((places[name][-1] for name in names if places[name]), default=-1)
        if last >= 0 and last >= max((places[name][-1] for name in within if places[name]), default=-1):
            del stack[last:]
            for own in places.values():
                while own and own[-1] >= last:
                    own.pop()

    start = page.find("<")
    while start >= 0:
        token = TOKEN.match(page, start)
        if not token:  # a plain < in the text
            start = page.find("<", start + 1)
            continue
        text(start)
        at = token.end()
        start = page.find("<", at)
        if not token["name"]:
            continue
        name = token["name"].lower()
        block += name not in INLINE
        inner, content, aside, doubt = stack[-1] if stack else OUTSIDE  # a closing tag belongs to what it closes
        if token["close"]:
            end({name}, CONTENT if name not in CONTENT | {"body", "html"} else set())
        else:
            if name not in INLINE:
                end({"p"}, CONTAINERS)
            end(ENDS.get(name, set()), CONTAINERS)
            inner, content, aside, doubt = stack[-1] if stack else OUTSIDE
            if name not in CONTENT | {"html", "body"}:
                marks = " ".join(MARKS.findall(token["more"] or ""))
                aside = aside or (name in ASIDE and not (name == "header" and content))
                if not aside and ASIDE_WORDS.search(marks):
                    aside = not content or _named_aside(name, token["more"])
                    if not aside and not doubt and name not in INLINE | HEADINGS | EMPTY:
                        doubt = len(doubtful)
                        doubtful.append([])
            content = content or name in CONTENT
            if name not in EMPTY:
                places[name].append(len(stack))
                stack.append(Open(inner if name in INLINE else name, content, aside, doubt))
        key = f"<{name if name in BLOCKS | INLINE | ASIDE | CONTENT else 'other'}"
        add(Part(key, " " if name == "br" else "", block, content, aside), doubt)
    text(len(page))
    for own in filter(_mostly_links, doubtful):
        for part, _ in own:
            part.aside, part.key = True, part.key if part.key[0] == "<" else "aside"
    return found


def _score(key: str, inside: int, outside: int) -> float:
    """A word's score lies between -1 and 1, a tag's between -1 and 0. Rare keys stay near a fixed start."""
    usual = 0.05 if key == "aside" else 0.8 if key[0] != "<" or key[1:] in BLOCKS | INLINE else 0.5
    share = (inside + 5 * usual) / (inside + outside + 5)
    return share - 1 if key[0] == "<" else 2 * share - 1


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The main text: one line per block, white space inside a block as one space; empty if there is none."""
    found = parts(page or "")
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, part in enumerate(found):
        if part.content and part.aside:
            continue  # cut out of the article below, so it must not divide it
        words = 1 if part.key[0] == "<" else len(part.text.split())
        score = weights.get(part.key)
        total += words * (_score(part.key, 0, 0) if score is None else score)
        if total < 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks: dict[int, list[str]] = defaultdict(list)
    for part in found[first:last]:
        if not part.aside:
            blocks[part.block].append(part.text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """The score of each kind of word and tag, from all pages that mark their content."""

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = defaultdict(int), defaultdict(int)
        for batch in source:
            for page in batch.column(0):
                found = parts(page.as_py() or "")
                if any(part.content for part in found):
                    for part in found:
                        into = inside if part.content and not part.aside else outside
                        into[part.key] += 1 if part.key[0] == "<" else len(part.text.split())
        keys = sorted({*inside, *outside})
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([d[k] for k in keys], pa.int64()) for d in (inside, outside))], ["key", "inside", "outside"]
        )

    counts = pages.select(column).mapInArrow(counted, "key string, inside bigint, outside bigint")
    rows = counts.groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()  # one per kind
    return {row["key"]: _score(row["key"], row["inside"], row["outside"]) for row in rows}


def extract_main_text(pages: DataFrame, column: str = "html", weights: dict[str, float] | None = None) -> DataFrame:
    """Adds `text`, the main text of each page, and `n_chars`, its length.

    Null and empty pages, and those without words outside menus and the like,
    give an empty text. Rows stay as they are; columns named text or n_chars are
    replaced. Weights are learned from pages unless given.
    """
    weights = learn_weights(pages, column) if weights is None else weights
    text = F.pandas_udf(lambda found: found.map(lambda page: extract(page, weights)), "string")
    return pages.withColumn("text", text(F.col(column))).withColumn("n_chars", F.length("text").cast("bigint"))
