"""Main text of web pages by <article> and <main>, or else by line-block distribution.

Markup is stripped into lines, one for each block of the page. Lines within
menus, headers, footers, sidebars, notices, adverts, forms and reader comments
are emptied. What <article> or <main> holds is the article. On pages without
them, the text lengths of a few neighbouring lines are summed, leaving out empty
ones: the article begins where that sum surges and ends with the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.batches import map_column

#: Lines that are summed at each place.
WINDOW = 3

#: Characters that a window must hold for the article to begin, on pages without <article> or <main>.
SURGE = 80

#: Share of link text from which a line of such a page counts as a menu.
LINKED = 0.5

#: Share of the page's text from which a form, sidebar or the like counts as a wrapper of the page.
WRAPPED = 2 / 3

# Comments and raw text elements, then tags, then a tag or comment cut off by the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|svg|math|textarea|select|title|object)\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I)

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table
tbody tfoot thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACES = frozenset("br td th option".split())
_LEFT_OPEN = frozenset("p li dt dd tr td th thead tbody tfoot option html body".split())
_ASIDE = frozenset("head nav footer aside form button dialog menu".split())

# Words in class, id and role that name parts around an article.
_ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion
banner cookie cookies consent gdpr notice notices alert newsletter subscribe subscription signup login menu nav
navbar navigation breadcrumb breadcrumbs sidebar aside footer masthead comment comments disqus respond replies
share sharing social related recommended recommendations popup modal widget widgets toolbar pagination pager
copyright complementary contentinfo search""".split())
# Words that don't change what a name with one of those says, as in site-footer.
_PLAIN_NAMES = frozenset("""site page global main top bottom left right box bar block area section container wrapper
wrap inner outer list item form header title links link buttons button icons text message slot unit module primary
secondary post""".split())
_COMMENTS = frozenset("comment comments disqus respond replies".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")
_COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b)\W*(?:\(c\)\s*)?\d{4}|all rights reserved", re.I)
_HIDDEN = re.compile(r"\shidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


def _aside_names(attributes: str) -> set[str]:
    """Words for parts around an article, from names made of such and plain words alone: site-footer, not has-sidebar."""
    found = set()
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = set(_WORDS.findall(name))
            if words <= _ASIDE_NAMES | _PLAIN_NAMES:
                found |= words & _ASIDE_NAMES
    return found


@dataclass
class _Part:
    """A part of the page that may be left out, and what it holds: characters outside links, <article> and <main>."""

    outer: int = 0
    never: bool = False
    comments: bool = False
    own: int = 0
    own_marks: set[str] = field(default_factory=set)
    size: int = 0
    marks: set[str] = field(default_factory=set)


def _part_of(tag: str, attributes: str, in_article: bool, outer: int) -> _Part | None:
    """The part that a tag begins, if it is of a kind that belongs around an article."""
    names = set()
    if attributes and not (tag in ("html", "body", "article", "main") and "comment" not in attributes.lower()):
        if _HIDDEN.search(attributes):
            return _Part(outer, never=True)
        names = _aside_names(attributes)
    if names or tag in _ASIDE or tag == "header" and not in_article:
        return _Part(outer, never=tag == "head", comments=bool(names & _COMMENTS))
    return None


def _left_out(parts: list[_Part]) -> list[bool]:
    """Which parts to leave out: all but those that wrap the article or most of the page's text."""
    for part in parts:
        part.size, part.marks = part.own, set(part.own_marks)
    for part in reversed(parts[1:]):
        parts[part.outer].size += part.size
        parts[part.outer].marks |= part.marks
    left = [False]
    around = [(parts[0].own, parts[0].own_marks)]  # text and marks of a part and those around it, without parts inside
    for part in parts[1:]:
        text, marks = around[part.outer]
        wraps = "main" in part.marks or not part.comments and (
            "article" in part.marks and "article" not in marks and part.size > text
            or not marks and part.size > WRAPPED * parts[0].size)
        left.append(left[part.outer] or part.never or not wraps)
        around.append((text + part.own, marks | part.own_marks))
    return left


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """Lines of a page: text, number of characters within links, and whether <article> or <main>, and <h1>, hold it.

    Lines of menus and the like are empty.
    """
    lines: list[tuple[list[tuple[int, str, bool]], bool, bool]] = []
    line: list[tuple[int, str, bool]] = []
    open_tags: list[str] = []
    parts = [_Part()]
    inside = [(0, 0)]  # open parts, each with the number of open tags at the one that began it
    articles = links = at = 0

    def end_line() -> None:
        nonlocal line
        if line:
            lines.append((line, articles > 0, "h1" in open_tags))
            line = []

    def text(piece: str) -> None:
        if piece:
            part = inside[-1][1]
            line.append((part, piece, links > 0))
            if not links:
                parts[part].own += len(piece.strip())

    for token in _TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag, attributes = token[3].lower(), token[4]
        if tag in _BLOCKS:
            end_line()
        elif tag in _SPACES:
            text(" ")
        if token[2]:
            if tag in _LEFT_OPEN or tag not in open_tags:
                continue
            while open_tags:
                closed = open_tags.pop()
                articles -= closed in ("article", "main")
                links -= closed == "a"
                if len(open_tags) < inside[-1][0]:
                    inside.pop()
                if closed == tag:
                    break
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag in _LEFT_OPEN:
                continue
            part = _part_of(tag, attributes, articles > 0, inside[-1][1])
            open_tags.append(tag)
            articles += tag in ("article", "main")
            links += tag == "a"
            if part:
                inside.append((len(open_tags), len(parts)))
                parts.append(part)
            elif tag in ("article", "main"):
                parts[inside[-1][1]].own_marks.add(tag)
    text(page[at:])
    end_line()
    left = _left_out(parts)
    result = []
    for pieces, marked, heading in lines:
        kept = [(piece, linked) for part, piece, linked in pieces if not left[part]]
        result.append((" ".join(html.unescape("".join(piece for piece, _ in kept)).split()),
                       sum(len(piece) for piece, linked in kept if linked), marked, heading))
    return result


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by blank lines; empty for null or a page without text.

    Without <article> or <main>, it begins where a few lines together hold
    enough text, or at the <h1> before, and ends with the last line that is
    neither a menu nor a copyright notice.
    """
    if not page:
        return ""
    lines = [line for line in page_lines(page) if line[0]]
    if any(inside for _, _, inside, _ in lines):
        return "\n\n".join(text for text, _, inside, _ in lines if inside)
    lines = [line for line in lines if line[1] <= LINKED * len(line[0])]
    texts = [text for text, _, _, _ in lines]
    while len(texts) > 1 and len(texts[-1]) <= SURGE and _COPYRIGHT.match(texts[-1]):
        texts.pop()
    surge = next((i for i in range(len(texts)) if sum(map(len, texts[i : i + WINDOW])) > SURGE), 0)
    begin = max((i for i in range(surge) if lines[i][3]), default=surge)
    return "\n\n".join(texts[begin:])


def extract_main_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), column: str = "html") -> DataFrame:
    """The main text of every page: the columns to keep, `text`, and its length `n_chars` in code points.

    Null and empty pages, and pages of markup alone, give an empty text. Rows
    with equal or null keys stay apart. Other columns are not read.
    """
    def extract(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page) for page in column.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]

    return map_column(pages, keep, column, extract, "text string, n_chars bigint")
