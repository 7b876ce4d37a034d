"""The main text of web pages, found by comparing each page with the one nearest to it on its site.

A page is read as lines: its blocks of text, each with the elements around it.  Pages are sorted by host and URL
path, and each is paired with its neighbour.  A longest common subsequence aligns the two pages' lines, and the
lines they share go.  What a site repeats from page to page is often the frame and not the words in it (menus,
adverts and footers change), so a line of the frame is compared by the elements around it, and any other line by
its text.  Frame lines that no neighbour shares go too: a site may have a single page.

Lines inside an ``article`` or ``main`` element, and outside any frame element within it, are the page's own words
and stay, even where two pages print the same article.

What an article stands in does not make it frame, unless that is a menu, a footer or the like.  A class, id or role
is a weaker sign than an element's name, since page builders also name what holds the text after what stands beside
it.  Lines that only such words mark as frame go where the page has words of its own.  Elsewhere they are compared by
their text, and stay unless the neighbour has them too.

Null and empty pages have an empty text.  A null URL counts as a host of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, ship_workers

# Elements that never hold text for readers.
UNSEEN = frozenset("script style noscript template svg math iframe object canvas audio video select option textarea button head title".split())
# Elements of a page's frame, and words in an element's class, id or role that tell the same.
FRAME = frozenset("nav footer aside form dialog menu".split())
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " masthead menu nav navbar navigation newsletter notice notification popup promo promoted related replies respond share"
    " sharing sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split()
)
# Class names like has-sidebar tell what an element stands beside, not what it is.
BESIDE = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][a-z_-]+")
OWN = frozenset(("article", "main"))
# What a head may hold; anything else ends it, with or without its end tag.
HEAD = frozenset("title style script noscript template base link meta".split())
# How sure it is that a line is frame: by class words, in a form (which may span the page), or by another element.
MARKED, FORM, SURE = 1, 2, 3
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class PageLines(HTMLParser):
    """``lines``: ``(text, elements around it, whether it is the page's own, how surely it is frame)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str, bool, int]] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # element, unseen, own, frame
        self.words: list[str] = []
        self.place = ("", False, 0)
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, *self.place))
        self.words = []

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag not in HEAD:
            self.end_head()
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd"):  # the last one's end tag may have been left out
            at = len(self.open) - 1
            while at >= 0 and self.open[at][0] in INLINE:
                at -= 1
            if at >= 0 and self.open[at][0] == tag:
                del self.open[at:]
        _, unseen, own, frame = self.open[-1] if self.open else ("", False, False, 0)
        named = re.split(r"[^a-z]+", BESIDE.sub(" ", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
        if tag in OWN and frame < SURE and not any(t == "article" for t, *_ in self.open):
            frame = framed = 0
        elif tag in FRAME or tag == "header" and not own:
            framed = FORM if tag == "form" else SURE
        else:
            framed = MARKED if not FRAME_WORDS.isdisjoint(named) and tag not in ("html", "body") else 0
        self.open.append((tag, unseen or tag in UNSEEN, own or tag in OWN, max(frame, framed)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        _, unseen, own, frame = self.open[-1] if self.open else ("", False, False, 0)
        if not unseen:
            if not self.words:
                path = "/".join(t for t, *_ in self.open if t not in INLINE) if frame > MARKED else ""
                self.place = (path, own and not frame, frame)
            self.words.append(data)

    def unknown_decl(self, data: str) -> None:
        pass


def shared_lines(a: list[str], b: list[str]) -> list[bool]:
    """For each line of ``a``, whether it is on a longest common subsequence with ``b``.

    Keeps a row of the length table as one whole number, with a bit for each line of ``b``: zero where the
    length grows.
    """
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    rows = []
    for line in a:
        match = row & where.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    shared, i, j = [False] * len(a), len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        elif i and not rows[i - 1] >> j & 1:
            i -= 1
        else:
            shared[i] = True
            i, j = i - 1, j - 1
    return shared


def main_text(page: PageLines, neighbour: PageLines | None) -> str:
    """The lines of ``page`` that are its own, or neither frame nor shared with its neighbour."""
    frame_from = MARKED if any(own for _, _, own, _ in page.lines) else FORM
    # Frame lines compare by place, others by text.  The page's own lines stay, so they are not aligned.
    lines = [x for x in page.lines if not x[2]]
    keys = [place or text for text, place, _, _ in lines]
    others = [place or text for text, place, own, _ in neighbour.lines if not own] if neighbour else []
    shared = iter(shared_lines(keys, others))
    kept = [text for text, _, own, frame in page.lines if own or not next(shared) and frame < frame_from]
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page.

    A task gets a stretch of the pages sorted by host and path, and holds two at a time.  Each is compared with
    the page before it; a host's first page, and a task's, with the one after.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, waiting = None, None  # (host, lines) of the last page; its row if it has no neighbour yet
        for batch in batches:
            out = []
            for page_id, url, host, html in zip(batch["page_id"], batch["url"], batch["host"], batch["html"]):
                page = PageLines(html)
                same = before is not None and before[0] == host
                if waiting:
                    out.append((*waiting, main_text(before[1], page if same else None)))
                waiting = None if same else (page_id, url)
                if same:
                    out.append((page_id, url, main_text(page, before[1])))
                before = (host, page)
            yield rows(out)
        yield rows([(*waiting, main_text(before[1], None))] if waiting else [])

    def rows(found: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(found, columns=["page_id", "url", "text"])
        return out.assign(n_chars=[len(t) for t in out["text"]])

    address = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", k) for k in (1, 2))
    ship_workers()
    return (
        pages.select("page_id", "url", F.lower(host).alias("host"), path.alias("path"), F.coalesce("html", F.lit("")).alias("html"))
        .repartitionByRange("host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
        .mapInPandas(run, "page_id long, url string, text string, n_chars long")
    )


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, folder, "pages"))
