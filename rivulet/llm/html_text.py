"""Main text of web pages by their line-block distribution.

A page is cut into lines at its block elements.  Markup beside the article
(menus, scripts, forms, comments of readers and the like) leaves an empty line,
adverts and all that stands within an article element leave none.  Text lengths
are summed over a sliding window of lines: the article begins where the sum
surges, and ends where it dives to nothing.  Inside an article element less text
makes a surge, and text outside one counts only if there is more of it.  If no
line surges, an element named like a sidebar may hold the article after all.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, text_slices

WINDOW_LINES = 3
SURGE_CHARS = 80               # window sum at which an article begins
ARTICLE_SURGE_CHARS = 20       # the same inside an article element

# Elements whose content is raw text or is never shown as text.
_HIDDEN = "script|style|noscript|template|iframe|svg|title|textarea|object|canvas|math"
# Elements that hold no article text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_BLOCKS = set("""address article aside blockquote body br caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu
    nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
_ARTICLE = {"article", "main"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark an element as something beside the article.
_BESIDE = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary contentinfo consent cookie cookies disclaimer disqus footer form gdpr menu
    modal nav navbar navigation newsletter notice notices notification popup promo promotion related
    replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
    teaser toolbar widget""".split())
# These mark the page's head, or the article's own head if they stand inside it.
_HEAD = {"header", "masthead"}
# These never hold the article, however little else a page has.
_NEVER = set("""comment comments consent cookie cookies disclaimer disqus gdpr notice notices notification
    popup replies respond""".split())
# These interrupt the article without ending it.
_ADVERTS = set("ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored".split())
# A name with one of these tells of an article, or of what an element has beside it.
_ARTICLE_WORDS = set("article free has main no page story with without".split())
# Words that only say where or how such an element stands.
_PLACES = set("area block bottom box left link links list page right section site top".split())
_MARKED = {"div", "section", "ul", "ol", "dl", "p", "span", "table", "li", "details", "figure", "header"}

# Quotes hold a ">" only as an attribute's value.  Nothing here is tried twice, so odd markup takes no longer.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_RAW = re.compile(rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?/][^>]*+(?:>|\Z))")
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")


def _names(attributes: str) -> Iterator[list[str]]:
    """The words of each class, id and role."""
    for marks in _MARKS.finditer(attributes):
        for name in "".join(filter(None, marks.groups())).split():
            words = [w.lower() for w in _WORD.findall(name) if len(w) > 1]
            if words:
                yield words


def _is_named(attributes: str, known: set[str]) -> bool:
    """Whether a class, id or role ends with a word of ``known``, begins with one, or has one among places."""
    for words in _names(attributes):
        if known.isdisjoint(words):
            continue
        plain = _ARTICLE_WORDS.isdisjoint(words)
        if (plain and (words[0] in known or words[-1] in known)) or known | _PLACES >= set(words):
            return True
    return False


def _is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not in_article):
        return True
    if tag not in _MARKED or not attributes:
        return False
    return _is_named(attributes, _BESIDE if in_article else _BESIDE | _HEAD)


class Beside:
    """An element that looks like something beside the article, and how much text it holds itself."""

    def __init__(self, tag: str, attributes: str, parent: Beside | None, level: int):
        self.tag, self.parent, self.level = tag, parent, level
        self.chars = 0
        self.never = _is_named(attributes, _NEVER)
        # A tag that never holds an article is sure; a name or a form around the page is a guess.
        self.guessed = tag == "form" or tag not in _ASIDE | {"header"}
        self.read = False


class Line(NamedTuple):
    text: str
    article: int               # number of the outermost article element around it, or 0
    beside: Beside | None      # innermost element around it that looks like something beside the article


def page_lines(html: str) -> tuple[list[Line], list[Beside]]:
    """The lines of a page, and its elements beside the article, outer ones first."""
    html = _RAW.sub(lambda m: "" if m.group(1) is None else "<br>", html)
    lines: list[Line] = []
    found: list[Beside] = []
    within: list[Beside] = []
    open_tags: Counter[str] = Counter()                            # tags opened and not yet closed
    levels: defaultdict[str, list[Beside]] = defaultdict(list)     # the elements of ``within`` by tag
    parts: list[str] = []
    depth = articles = at = 0

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, articles if depth else 0, within[-1] if within else None))
            if within:
                within[-1].chars += len(text)

    for tag in _TAG.finditer(html):
        parts.append(html[at:tag.start()])
        at = tag.end()
        end, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        beside = not end and name not in _VOID and _is_beside(name, attributes, depth > 0)
        if beside or name in _BLOCKS or levels[name]:
            close()
        if within and within[-1].tag == "p" and not end and name in _BLOCKS and name != "br":
            levels[within.pop().tag].pop()       # a block ends a paragraph
        open_tags[name] += -1 if end else 1
        if levels[name] and open_tags[name] < levels[name][-1].level:
            ended = levels[name][-1]
            while levels[name] and levels[name][-1] is ended:
                levels[within[-1].tag].pop()
                within.pop()
        if beside:
            parent = within[-1] if within else None
            if not depth and not _is_named(attributes, _ADVERTS):
                lines.append(Line("", 0, parent))
            within.append(Beside(name, attributes, parent, open_tags[name]))
            levels[name].append(within[-1])
            found.append(within[-1])
        elif name in _ARTICLE:
            articles += not end and not depth
            depth = max(0, depth - 1) if end else depth + 1
    parts.append(html[at:])
    close()
    for element in within:
        element.guessed = True # without an end tag nobody knows what it holds
    return lines, found


def _stretches(lines: list[tuple[int, str]], surge: int) -> list[list[tuple[int, str]]]:
    """Runs of numbered lines from a surge of the window sum to its dive to nothing.

    Lines just before a surge, such as a short heading, belong to it.
    """
    lengths = [len(text) for _, text in lines]
    found, reading = [], False
    for i, line in enumerate(lines):
        total = sum(lengths[i:i + WINDOW_LINES])
        if not reading and total >= surge:
            first = i
            while first > max(0, i - WINDOW_LINES + 1) and lengths[first - 1]:
                first -= 1
            found.append(lines[first:i])
        reading = total > 0 and (reading or total >= surge)
        if reading and line[1]:
            found[-1].append(line)
    return found


def _chars(lines: list[tuple[int, str]]) -> int:
    return sum(len(text) for _, text in lines)


def _article(lines: list[Line]) -> tuple[list[tuple[int, str]], bool]:
    """The numbered lines of the article among ``lines``, and whether their text surges."""
    outside: list[tuple[int, str]] = []
    articles: dict[int, list[tuple[int, str]]] = {}
    for i, line in enumerate(lines):
        if line.article and line.article not in articles:
            outside.append((i, ""))
        (articles.setdefault(line.article, []) if line.article else outside).append((i, line.text))
    inside = [s for own in articles.values() for s in _stretches(own, ARTICLE_SURGE_CHARS)]
    longest = max(map(_chars, inside), default=0)
    found = _stretches(outside, SURGE_CHARS)
    if max(map(_chars, found), default=0) > longest:
        # There is more text outside: the article elements are teasers or parts, and text like any other.
        found += [s for own in articles.values() for s in _stretches(own, SURGE_CHARS)]
    else:
        found = inside
    surges = bool(found)
    if not found:              # a page of a few words: where they are densest
        for own in (*articles.values(), outside):
            if any(text for _, text in own):
                lengths = [len(text) for _, text in own]
                found = _stretches(own, max(sum(lengths[i:i + WINDOW_LINES]) for i in range(len(own))))
                break
    return sorted(line for stretch in found for line in stretch), surges


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    lines, beside = page_lines(html)
    article, surges = _article([x for x in lines if x.beside is None])
    if not surges:
        # Nothing reads as an article: it may stand in the element with the most text, whatever its name.
        open_to: set[int] = set()
        for e in beside:
            if e.guessed and not e.never and (e.parent is None or id(e.parent) in open_to):
                open_to.add(id(e))
        held = max((e for e in beside if id(e) in open_to), key=lambda e: e.chars, default=None)
        if held is not None and held.chars > max(SURGE_CHARS, _chars(article)):
            while held is not None:
                held.read, held = True, held.parent
            article, _ = _article([x for x in lines if x.beside is None or x.beside.read])
    return " ".join(text for _, text in article)


def extracted(html: Column) -> Column:
    """Main text of a column of pages; a null page has none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(h) for part in text_slices(pages) for h in part], pa.string())

    return extract(html)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Article text of every page: page_id, url, text and its length in code points.

    A null or empty page has an empty text; null ids and urls are kept; repeated
    rows each give a row; other columns are ignored.
    """
    prepare(pages.sparkSession)
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article text of all crawled pages."""
    return with_main_text(read_table(spark, base_dir, "pages"))
