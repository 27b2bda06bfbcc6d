"""Main text of web pages, by a vote on where the pages of a host keep it.

On each page every container (an element that holds blocks of text) is scored by the text that it holds, links
counting against it. If the containers around the best one add little but text, such as a title
above a wrapped body, the outermost of them takes its place. Its path, made of tags and
first classes without digits, is that page's vote. The path with the most votes of a host is used for all of
its pages, so a page with little text or much clutter is read like its siblings.
Pages without an element at that path use their own best container.

Left out are scripts, styles and forms, navigation, headers (an article's own, too), footers and sidebars, and
elements whose class or id names adverts, notices or reader comments. Neither a name nor a form
drops what holds the article: ``has-sidebar`` may stand on the element around it, and some
sites put the whole page into one form. Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barlake.llm.columns import per_text
from barlake.session import materialize

MARKUP = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|$)""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements that continue the block of text around them.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr"}

#: Elements that hold text but no further blocks, and never win a vote themselves.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "td", "th", "tr", "tbody", "thead", "tfoot",
          "ul", "ol", "dl", "table", "blockquote", "figure", "figcaption", "address", "summary", "option", "caption"}

#: Open elements that end where one of these starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}

DROPPED = RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "noscript", "template", "svg",
                 "math", "object", "dialog", "canvas", "audio", "video"}

#: Words in a class, id or role that mark an element as not part of the article.
CLUTTER = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

#: Clutter that can be longer than the article.
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}

WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element, or the page itself."""

    tag: str = ""
    #: Path of the innermost container.
    place: int = 0
    #: Innermost element that may be clutter, itself included.
    suspect: int = 0
    dropped: bool = False
    linked: bool = False
    in_article: bool = False


def add_upwards(values: list, above: list[int], share: float = 1) -> list:
    """Add to each node of a tree the values of those below it, times ``share`` per level. Parents precede children."""
    for node in range(len(values) - 1, 0, -1):
        values[above[node]] += share * values[node]
    return values


def mark_downwards(marked: list[bool], above: list[int]) -> list[bool]:
    """Also mark all nodes below marked ones."""
    for node in range(1, len(marked)):
        marked[node] |= marked[above[node]]
    return marked


class Page:
    """Blocks of text of a page in page order, each with the path of its container.

    Paths form a tree, and so do the elements that may be clutter. Each node only knows the
    one above, and node 0 is the page, so deep nesting costs no more than flat markup.
    """

    def __init__(self, html: str | None):
        #: Last step of each path, and the path without it.
        self.steps, self.above = [""], [0]
        self.numbers: dict[tuple[int, str], int] = {}
        #: (path, text, characters of it inside links)
        self.blocks: list[tuple[int, str, int]] = []
        self.stack = [Element()]
        self.open_tags: Counter[str] = Counter()
        #: For each element that may be clutter, the next one around it, and whether it takes a main heading to show
        #: that it holds the article.
        self.around, self.doubtful = [0], [False]
        #: How often each of them holds a tag that shows where the article is.
        self.signs: dict[str, list[int]] = {"main": [0], "article": [0], "h1": [0]}
        #: (text, whether it is linked, innermost element around it that may be clutter)
        self.text: list[tuple[str, bool, int]] = []
        self.unsifted: list[tuple[int, list[tuple[str, bool, int]]]] = []
        self.read(html or "")
        self.sift()
        sizes = [0] * len(self.steps)
        for place, _, _ in self.blocks:
            sizes[place] += 1
        #: Blocks directly at each path, and those at or below it.
        self.direct, self.held = sizes, add_upwards(sizes.copy(), self.above)

    def read(self, html: str) -> None:
        at = 0
        while match := MARKUP.search(html, at):
            self.add(html[at:match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if tag not in INLINE:
                self.end_block()
            if match[1]:
                self.close(tag)
                continue
            if tag in VOID or match[3].endswith("/") and tag in ("svg", "path"):
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            self.open(tag, match[3])
        self.add(html[at:])
        self.end_block()

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE and self.stack[-1].tag == "p":
            self.pop()
        if tag in CLOSED_BY and self.stack[-1].tag in CLOSED_BY[tag]:
            self.pop()
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)} if attributes else {}
        outer = self.stack[-1]
        place, suspect = outer.place, outer.suspect
        words = {word.lower() for value in names.values() for word in WORD.findall(value)}
        clutter = not words.isdisjoint(CLUTTER)
        if tag in ("main", "h1") or tag == "article" and not clutter and not outer.in_article:
            self.signs[tag][suspect] += 1
        # the page itself may be classed by what it has, such as a sidebar
        if tag == "form" or clutter and tag not in ("html", "body", "main", "article"):
            self.around.append(suspect)
            self.doubtful.append(clutter and (words <= CLUTTER or not words.isdisjoint(REPLIES)))
            for counts in self.signs.values():
                counts.append(0)
            suspect = len(self.around) - 1
        if tag not in INLINE and tag not in LEAVES:
            first = re.sub(r"[\d/]+", "", (names.get("class", "").split() or [""])[0])
            step = f"{tag}.{first}" if first else tag
            place = self.numbers.setdefault((outer.place, step), len(self.steps))
            if place == len(self.steps):
                self.steps.append(step)
                self.above.append(outer.place)
        self.stack.append(Element(tag, place, suspect, outer.dropped or tag in DROPPED, outer.linked or tag == "a",
                                  outer.in_article or tag == "article"))
        self.open_tags[tag] += 1

    def pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag

    def close(self, tag: str) -> None:
        """Close the innermost such element and all inside it; a stray end tag closes nothing."""
        if self.open_tags[tag]:
            while self.pop() != tag:
                pass

    def add(self, text: str) -> None:
        inner = self.stack[-1]
        if text and not inner.dropped:
            self.text.append((text, inner.linked, inner.suspect))

    def end_block(self) -> None:
        if self.text:
            self.unsifted.append((self.stack[-1].place, self.text))
            self.text = []

    def sift(self) -> None:
        """Make blocks of the text, without that of clutter.

        A form, or an element named like clutter, is none if it holds a ``main`` element, a single
        ``article``, or most of the page's text outside links and sure clutter.
        """
        main, article, heading = (add_upwards(counts, self.around) for counts in self.signs.values())
        suspects = range(1, len(self.around))
        unclear = [e for e in suspects if not main[e] and article[e] != 1]
        clutter = [False] * len(self.around)
        for e in unclear:
            clutter[e] = self.doubtful[e] and not heading[e]
        sure = mark_downwards(clutter.copy(), self.around)
        held = [0] * len(self.around)
        for _, pieces in self.unsifted:
            for text, linked, suspect in pieces:
                if not linked and not sure[suspect]:
                    held[suspect] += len(text.strip())
        add_upwards(held, self.around)
        for e in unclear:
            clutter[e] |= 2 * held[e] <= held[0]
        mark_downwards(clutter, self.around)
        for place, pieces in self.unsifted:
            left = [(text, linked) for text, linked, suspect in pieces if not clutter[suspect]]
            if block := " ".join(unescape("".join(text for text, _ in left)).split()):
                self.blocks.append((place, block, min(sum(len(text) for text, linked in left if linked), len(block))))
        self.unsifted = []

    def path(self, place: int) -> str:
        """A path in full, such as ``/html/body/div.content``."""
        steps = []
        while place:
            steps.append(self.steps[place])
            place = self.above[place]
        return "".join(f"/{step}" for step in reversed(steps))

    def best(self) -> int:
        """Path of the container that scores highest, widened to the whole article; the page if no container holds text.

        A block counts in full for the container that holds it, by half for the next
        one out, and so on, so an article wins over the page around it. Of equals the first wins.
        """
        worth = [0] * len(self.steps)
        for place, block, linked in self.blocks:
            worth[place] += len(block) - 2 * linked
        scores = add_upwards(worth.copy(), self.above, 0.5)
        holders = [place for place in range(1, len(self.steps)) if self.held[place]]
        if not holders:
            return 0
        return self.widen(max(holders, key=scores.__getitem__), add_upwards(worth, self.above))

    def widen(self, place: int, worth: list[int]) -> int:
        """Path of the outermost container that adds text, and not mostly links, to that at a path.

        The page as a whole also holds what is not the article, so it counts only if all
        that it adds stands directly in it.
        """
        widest = place
        while above := self.above[place]:
            if added := self.held[above] - self.held[place]:
                whole_page = self.steps[above].partition(".")[0] in ("html", "body")
                if worth[above] <= worth[place] or whole_page and added > self.direct[above]:
                    break
                widest = above
            place = above
        return widest

    def inside(self, path: str | None) -> str:
        """Text of all containers at a path, or of the best one if they hold none."""
        place = 0
        for step in (path or "").split("/")[1:]:
            place = self.numbers.get((place, step), -1)
        if place <= 0 or not self.held[place]:
            place = self.best()
        wanted = mark_downwards([p == place for p in range(len(self.steps))], self.above)
        return " ".join(block for at, block, _ in self.blocks if wanted[at])


def best_path(html: str | None) -> str | None:
    page = Page(html)
    return page.path(page.best()) or None


def texts_at(html: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array((Page(h.as_py()).inside(p.as_py()) for h, p in zip(html, paths)), pa.string())


#: Most hosts whose paths are broadcast (some 10 MB); beyond, they are joined by host.
BROADCAST_HOSTS = 100_000


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (columns ``page_id, url, html``) as ``(page_id, url, text)``.

    Votes are counted per host and path before they are shuffled. Pages without a host
    vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    votes = (pages.select(host.alias("of_host"), per_text("html", best_path, pa.string()).alias("path"))
             .where("path is not null").groupBy("of_host", "path").count())
    won = materialize(votes.groupBy("of_host").agg(F.max_by("path", F.struct("count", "path")).alias("path")))
    won = F.broadcast(won) if won.count() <= BROADCAST_HOSTS else won
    return (pages.select("page_id", "url", "html", host.alias("host")).join(won, F.col("host") == F.col("of_host"), "left")
            .select("page_id", "url", F.arrow_udf(texts_at, StringType())("html", "path").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in code points."""
    texts = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
