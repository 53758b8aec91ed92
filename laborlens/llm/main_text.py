"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block of text, and text lengths are summed over a sliding
window of lines. Windows do not reach over the border of a container, so the sums dive where
one ends. A container in which the sum surges is text, and so is all that lies between the first
and the last of them. An article element is a hint: where the fullest window lies in one, only the
lines inside such elements count.

Menus, footers, forms and the like are left out by their element or role. Names of classes and ids are
weaker signs: all words of a name have to speak of such a part, and inside an article they count only if
the sums stay low there or most of the text is links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3  # lines summed at a time
# Text in a window that makes a surge: a share of the fullest window, or this many characters.
SURGE, ENOUGH = 0.2, 100

# Elements whose content is not text of the page.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|iframe|svg|math|head|title)"
                    r"(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""")
# Elements that continue a line; all others begin a new one.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup td th time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | set("p li dt dd pre blockquote figcaption caption tr".split())  # hold text, not parts of a page
# Elements and roles of what is not the article.
ASIDE_TAGS = set("nav aside footer form button dialog menu".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of class names and ids: for parts that are not the article, and for parts of any kind.
ASIDE_WORDS = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer gdpr modal navbar newsletter pagination popup promoted replies "
                  "respond sidebar signup sponsor sponsored subscribe toolbar".split())
DOUBTFUL_WORDS = set("alert copyright login masthead menu nav navigation notice notification promo related search share "
                     "sharing social widget widgets".split())
LAYOUT_WORDS = set("area bar block bottom box button buttons col column container content form global group inner item items "
                   "left link links list main outer page panel post posts primary right row secondary section site top "
                   "wrap wrapper".split())
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# What becomes of an element: LINKS goes if it is mostly links, DOUBT also if the sums stay low in it.
KEEP, LINKS, DOUBT, DROP = range(4)


@dataclass
class Line:
    """One block of text and where it stands; what was left out is a line without text."""

    text: str
    linked: bool = True  # more than half of it
    article: int = -1
    container: tuple = ()
    heading: bool = False
    doubt: tuple[int, int] = (KEEP, 0)  # what its element's names suggest, and which element that is


def judged(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is a part of the page beside the article."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return DROP
    if not attributes or tag in ("html", "body"):
        return KEEP
    if UNSEEN.search(attributes):
        return DROP
    worst = KEEP
    for kind, value in ATTRIBUTE.findall(attributes):
        kind = kind.lower()
        for name in value.strip("\"'").split():
            if kind == "role" and name.lower() in ASIDE_ROLES:
                return DROP
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
            signs = words & (ASIDE_WORDS | DOUBTFUL_WORDS | {"header"})
            if kind == "role" or tag in HEADINGS or not signs or words - signs - LAYOUT_WORDS:
                continue
            if not in_article or words & {"comment", "comments"}:
                return DROP
            if words != {"header"}:
                worst = max(worst, LINKS if kind == "id" else DROP if words & ASIDE_WORDS else DOUBT)
    return worst


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """For each opening tag that is closed, the position of its closing tag."""
    ends, waiting = {}, {}
    for i, tag in enumerate(tags):
        name = (tag[2] or "").lower()
        if tag[1]:
            if waiting.get(name):
                ends[waiting[name].pop()] = i
        elif name and name not in VOID:
            waiting.setdefault(name, []).append(i)
    return ends


def page_lines(page: str) -> list[Line]:
    """All lines of a page but for parts that cannot be text of an article."""
    page = HIDDEN.sub(" ", page)
    tags = list(TAG.finditer(page))
    ends = _ends(tags)
    names = [(tag[2] or "").lower() for tag in tags]
    opened = [i for i, tag in enumerate(tags) if names[i] in ("article", "main") and not tag[1]
              and judged(names[i], tag[3], True) != DROP]
    kind = next((name for name in ("article", "main") if any(names[i] == name for i in opened)), None)
    articles = [i for i in opened if names[i] == kind]
    waiting = articles[::-1]  # those still ahead
    article, article_end, doubt, doubt_end = -1, -1, (KEEP, 0), -1
    lines: list[Line] = []
    text, free, stack = [], [], [(-1, "body")]  # pieces of the line, those outside links, open elements
    at = i = 0
    in_link = False

    def end_line() -> None:
        if words := html.unescape("".join(text)).split():
            (_, own), parent = stack[-1], stack[-2 if len(stack) > 1 else -1][0]
            line, unlinked = " ".join(words), len("".join(free).strip())
            lines.append(Line(line, 2 * unlinked < len(line), article, (parent, own in PROSE), own == "h1", doubt))
        text.clear()
        free.clear()

    while i < len(tags):
        tag, name = tags[i], names[i]
        piece = page[at:tag.start()]
        text.append(piece)
        if not in_link:
            free.append(piece)
        at = tag.end()
        if name == "a":
            in_link = not tag[1]
        if name and name not in INLINE:
            end_line()
            if tag[1]:
                if any(open_name == name for _, open_name in stack[:0:-1][:100]):
                    while stack.pop()[1] != name:
                        pass
            elif name not in VOID:
                if stack[-1][1] == "p" or stack[-1][1] == name and name in PROSE:
                    stack.pop()  # it needs no closing tag
                stack.append((i, name))
        elif name in ("br", "td", "th"):
            text.append(" ")
        if i == article_end:
            article = -1
        if i == doubt_end:
            doubt, doubt_end = (KEEP, 0), -1
        while waiting and waiting[-1] < i:
            waiting.pop()
        if waiting and waiting[-1] == i and article < 0:
            article, article_end = i, ends.get(i, -1)
        end = ends.get(i)
        if end and not (waiting and (waiting[-1] < end and waiting[-1] != i or i == article)):
            verdict = judged(name, tag[3], article >= 0)
            if verdict == DROP:
                end_line()
                lines.append(Line("", article=article, container=lines[-1].container if lines else ()))
                if name not in INLINE:
                    stack.pop()
                in_link = False
                i, at = end, tags[end].end()
            elif verdict != KEEP and doubt_end < 0:
                end_line()
                doubt, doubt_end = (verdict, i), end
        i += 1
    text.append(page[at:])
    free.append(text[-1])
    end_line()
    return lines


def fullest(lines: list[Line]) -> int:
    """The largest sum of text lengths in a window of consecutive lines; links count as no text."""
    sizes = [0 if line.linked else len(line.text) for line in lines]
    return max((sum(sizes[i:i + WINDOW]) for i in range(max(1, len(sizes) - WINDOW + 1))), default=0)


def main_text(page: str | None) -> str:
    """The article's lines joined by line breaks; empty if there is none."""
    lines = page_lines(page or "")
    sums: dict[tuple, int] = {}
    for place, run in groupby(lines, key=lambda line: (line.article, line.container)):
        sums[place] = max(sums.get(place, 0), fullest(list(run)))
    most = max(sums.values(), default=0)
    surge = min(SURGE * most, ENOUGH)
    texts = {place for place, size in sums.items() if size > surge or not most}
    if any(article >= 0 and sums[article, container] == most for article, container in sums):
        kept = [line for line in lines if line.article in {article for article, _ in texts if article >= 0}]
    else:
        inside = [i for i, line in enumerate(lines) if (line.article, line.container) in texts]
        kept = [line for i, line in enumerate(lines) if line.heading or inside and inside[0] <= i <= inside[-1]
                and (not line.linked or (line.article, line.container) in texts)]
    doubtful = {}
    for line in kept:
        if line.doubt[0]:
            doubtful.setdefault(line.doubt, []).append(line)
    gone = {doubt for doubt, part in doubtful.items()
            if 2 * sum(len(line.text) for line in part if line.linked) > sum(len(line.text) for line in part)
            or doubt[0] == DOUBT and fullest(part) <= surge}
    return "\n".join(line.text for line in kept if line.text and line.doubt not in gone)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty ``html`` has an empty text; other columns are ignored.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
