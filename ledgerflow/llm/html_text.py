"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element becomes one line.  The text
lengths of a few neighbouring lines are summed; the text starts where this sum
surges from nothing and ends where it dives back to nothing.  Lines inside
elements that never hold the article (menus, forms, adverts, comments and the
like) and lines made of links are blank for this purpose.  An article or main
element is kept whole: what interrupts it leaves no gap, and nothing around it
hides it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import add_columns

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td textarea tfoot th thead title tr ul".split())
#: Elements without readable text; their content is not markup either.
RAW = frozenset("script style noscript template iframe textarea title svg math canvas object".split())
#: Elements that never hold the main text.
OUTSIDE = frozenset("nav aside footer form head menu dialog button select search".split())
#: Elements made for the main text.
ARTICLE = frozenset(("article", "main"))
#: Words in a class, id or role that mark such elements, unless it says that a page has or lacks them.
HINT = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|gdpr|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|"
    r"related|replies|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class _Element:
    """An open element; ``hidden`` and ``articles`` are the hidden and article elements around it."""

    name: str
    hidden: tuple[_Element, ...]
    articles: tuple[_Element, ...]
    #: Characters outside links and outside hidden elements in it.
    size: int = 0


def _around_article(articles: list[_Element], visible: int) -> set[_Element]:
    """The hidden elements that contain the article, given the characters that are not hidden.

    A main element is the article.  So is the largest article element if it
    outweighs everything visible and no other article is visible.
    """
    found = {e for a in articles if a.name == "main" for e in a.hidden}
    best = max(articles, key=lambda a: a.size, default=None)
    if best and best.size >= max(visible, 1) and not any(
            a.size and not a.hidden and a is not best and a not in best.articles for a in articles):
        found.update(best.hidden)
    return found


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """(text, weight, in an article) of every block in page order; the weight counts its characters outside links."""
    lines: list[tuple[list[tuple[str, int, tuple[_Element, ...]]], tuple[_Element, ...], bool]] = []
    parts: list[tuple[str, int, tuple[_Element, ...]]] = []
    open_elements: list[_Element] = []
    every_article: list[_Element] = []
    hidden: tuple[_Element, ...] = ()
    articles: tuple[_Element, ...] = ()
    links = at = visible = 0

    def close_line() -> None:
        nonlocal parts
        if parts or hidden:
            lines.append((parts, hidden, bool(articles)))
        parts = []

    while at < len(page):
        token = _TOKEN.search(page, at)
        piece = page[at:token.start() if token else len(page)]
        if piece:
            free = 0 if links else len(piece.strip())
            parts.append((piece, free, hidden))
            visible += 0 if hidden else free
            for article in articles:
                if len(article.hidden) == len(hidden):
                    article.size += free
        if token is None:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_line()
        elif name == "br":
            parts.append((" ", 0, hidden))
        if token[1]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth].name == name:
                    links -= sum(e.name == "a" for e in open_elements[depth:])
                    hidden, articles = open_elements[depth].hidden, open_elements[depth].articles
                    del open_elements[depth:]
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or token[3].endswith("/"):
            continue
        hints = " ".join("".join(m.groups("")) for m in _NAMED.finditer(token[3]))
        hinted = bool(hints and HINT.search(hints))
        hides = name in OUTSIDE or name == "header" and not any(e.name in ARTICLE for e in open_elements)
        hides |= hinted and name not in ("html", "body", *ARTICLE)
        element = _Element(name, hidden, articles)
        open_elements.append(element)
        if hides:
            hidden += (element,)
        if name == "main" or name == "article" and not hinted:
            articles += (element,)
            every_article.append(element)
        links += name == "a"
    close_line()

    shown = _around_article(every_article, visible)
    result = []
    for parts, around, inside in lines:
        seen = [(piece, free) for piece, free, by in parts if shown.issuperset(by)]
        text = _SPACE.sub(" ", html.unescape("".join(piece for piece, _ in seen))).strip()
        if text:
            result.append((text, sum(free for _, free in seen), inside))
        elif not shown.issuperset(around) and not next(e for e in around if e not in shown).articles:
            result.append(("", 0, False))
    return result


def main_text(page: str | None, window: int = 3, surge: float = 0.2) -> str:
    """The lines between each surge and dive of the windowed text length, joined by line breaks.

    A stretch of text belongs to the main text when its densest window holds at
    least the share ``surge`` of the characters of the page's densest window;
    of other stretches only lines in an article or main element do.
    A page without text outside links has an empty main text.
    """
    lines = lines_of(page) if page else []
    weights = [weight for _, weight, _ in lines]
    sums = [sum(weights[i:i + window]) for i in range(len(lines))]
    least = surge * max(sums, default=0)
    kept: list[str] = []
    start = 0
    while start < len(lines):
        if not sums[start]:
            start += 1
            continue
        end = start
        while end < len(lines) and sums[end]:
            end += 1
        dense = max(sums[start:end]) >= least
        kept += [text for text, _, inside in lines[start:end] if text and (dense or inside)]
        start = end
    return "\n".join(kept)


def extract_text(pages: DataFrame, page: str = "html", text: str = "text", window: int = 3,
                 surge: float = 0.2) -> DataFrame:
    """Add the main text of every whole page; null, empty and textless pages have an empty one."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            return [[main_text(value.as_py(), window, surge) for value in batch.column(page)]]

        return compute

    return add_columns(pages, f"`{text}` string", start)
