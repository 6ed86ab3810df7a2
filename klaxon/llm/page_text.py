"""The main text of web pages, without menus, notices, adverts, comments and other boilerplate.

Page differencing finds what is a page's own: the pages of a host are put in order of their URLs, each is
compared with its nearest neighbour, and lines that both have, in the same order, belong to the site's
template. Markup draws the borders: elements that by their tag, role, class or id are boilerplate go before
the pages are compared, and a marked article with a line of its own stays whole, since articles share lines
too. A marked article without one is part of the template and goes, as do shared lines of pages that mark none."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from posixpath import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klaxon.llm.common import text_key, written

#: Elements without text for readers.
SILENT = frozenset("title script style noscript template svg math iframe object canvas audio video select textarea button datalist".split())
#: Elements beside a page's main text.
BESIDE = frozenset("aside footer dialog menu".split())
#: Elements that some pages put around the marked article too.
AROUND = frozenset("header nav form".split())
MAIN = frozenset(["article", "main"])
#: Elements that do not end a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind starts.
ITEMS = frozenset("li dt dd tr td th option".split())
#: Words in a role, class or id that name boilerplate, the first ones also of an article.
TEASERS = frozenset("ad ads advert adverts advertisement advertising comment comments promo promotion related recommended sponsor sponsored teaser".split())
NAMES = TEASERS | frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter"
    " notice popup replies respond search share sharing sidebar social subscribe widget".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageLines(HTMLParser):
    """The lines of a page: `article`, those inside a marked article, and `open`, those that markup
    does not settle. A line is the text of a block without blanks at its ends and with single ones
    inside. `articles` has the number of the marked article, from 1, that each of the former is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: dict[str, list[str]] = {"article": [], "open": [], "around": [], "gone": []}
        self.part = "open"
        self.articles: list[int] = []
        self.article = self.last_article = 0
        self.stack: list[tuple[str, str, int]] = []
        self.held: Counter[str] = Counter()
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            self.text.clear()
            if line:
                self.lines[self.part].append(line)
                if self.part == "article":
                    self.articles.append(self.article)

    def turn(self, part: str) -> None:
        if part != self.part:
            self.end_line()
            self.part = part

    def leave(self, tag: str) -> None:
        """Ends the innermost open element of this tag and all that it holds."""
        while True:
            name, outside, article = self.stack.pop()
            self.held[name] -= 1
            self.turn(outside)
            self.article = article
            if name == tag:
                return

    def innermost_block(self) -> str | None:
        return next((name for name, *_ in reversed(self.stack) if name not in INLINE), None)

    def part_inside(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """What the text of a new element is."""
        if self.part == "gone" or tag in SILENT or tag in BESIDE:
            return "gone"
        named = {w.lower() for k, v in attrs if v and k in ("role", "class", "id") for w in WORD.findall(v)}
        if tag in MAIN or ("role", "main") in attrs:
            return "gone" if named & TEASERS else "article"
        if named & NAMES and tag not in ("html", "body"):
            return "gone"
        return "around" if tag in AROUND and (self.part != "article" or tag != "header") else self.part

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "wbr":
            self.end_line()
            self.text.append(" ")
            block = self.innermost_block() if self.stack else None
            if block == "p" and tag != "br" or block == tag and tag in ITEMS:
                self.leave(block)
        if tag not in VOID:
            self.stack.append((tag, self.part, self.article))
            self.turn(self.part_inside(tag, attrs))
            if self.part == "article" and not self.article:
                self.article = self.last_article = self.last_article + 1
            self.held[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        # The end of an inline element closes no block.
        if self.held[tag] and (tag not in INLINE or self.stack[-1][0] == tag):
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.part in ("article", "open"):
            self.text.append(data)


def prefix_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """`[j]`: the length of the longest common subsequence of `a` and the first j lines of `b`, by
    additions of one bit per line of `b`."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for line in a:
        met = row & places.get(line, 0)
        row = ((row + met) | (row - met)) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def shared(a: list[str], b: list[str]) -> list[int]:
    """The places in `a` of a longest common subsequence with `b`. Halves `a`, so that memory stays in
    proportion to the pages."""
    if not a or not b:
        return []
    if len(a) == 1:
        return [0] if a[0] in b else []
    half = len(a) // 2
    split = int(np.argmax(prefix_lengths(a[:half], b) + prefix_lengths(a[half:][::-1], b[::-1])[::-1]))
    return shared(a[:half], b[:split]) + [half + i for i in shared(a[half:], b[split:])]


def own_lines(page: dict, neighbours: list[dict | None]) -> list[bool]:
    """Which lines of a page stay: those that it does not share with its nearest neighbour, the one whose path
    agrees for longer, and all others of a marked article that has such a line. A copy of the page tells
    nothing and is passed over, and so is a neighbour with all marked articles of the page."""
    lines, articles = page["lines"], page["articles"]
    others = [x for x in neighbours if x and x["lines"] != lines]
    if not others:
        return [True] * len(lines)
    nearest = max(others, key=lambda x: len(commonprefix([page["path"], x["path"]])))
    gone = set(shared(lines, nearest["lines"]))
    if not articles:
        return [i not in gone for i in range(len(lines))]
    own = {article for i, article in enumerate(articles) if i not in gone}
    return [not own or article in own for article in articles]


def split_pages(pages: DataFrame) -> DataFrame:
    """Every page with `lines`, those of its marked articles or, if it has none, those that markup leaves
    open, and `articles`, the number of the marked article of each line, if it has any."""
    added = {"lines": F.lit(None).cast("array<string>"), "articles": F.lit(None).cast("array<int>")}
    schema = pages.drop("html").withColumns(added).schema

    def by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [PageLines(html.as_py() or "") for html in batch["html"]]
            lines = pa.array([x.lines["article"] or x.lines["open"] for x in found], pa.list_(pa.string()))
            kept = [batch[c] for c in schema.names[:-2]]
            yield pa.record_batch([*kept, lines, pa.array([x.articles for x in found], pa.list_(pa.int32()))], schema.names)

    return pages.mapInArrow(by_batch, schema)


def template_lines(pages: DataFrame) -> DataFrame:
    """`(row, main)` of those pages `(row, host, path, lines, articles)` that lose lines when they are compared
    with a neighbour on the same host: whether each line stays. Copies have one `row` and are compared once,
    under their first path. Pages with marked articles are compared with each other, and so are those without.
    Only hashes of lines are compared. The order of all URLs is cut into runs, of any host, so a host with many
    pages is spread over tasks; runs meet at their first and last page."""
    order, page = ["host", "marked", "path", "row"], F.struct("host", "marked", "path", "lines")
    hashes = F.transform("lines", lambda line: F.xxhash64(line)).alias("lines")
    placed = pages.where((F.size("lines") > 0) & F.col("host").isNotNull()).select("row", "host", (F.size("articles") > 0).alias("marked"), "path", hashes, "articles")
    placed = placed.groupBy("row").agg(F.min(F.struct("host", "marked", "path", "lines", "articles")).alias("first")).select("row", "first.*")
    placed = written(placed.repartitionByRange(*order).withColumn("run", F.spark_partition_id()), "page-order")
    ends = placed.groupBy("run").agg(F.min_by(page, F.struct(*order)).alias("first"), F.max_by(page, F.struct(*order)).alias("last"))
    runs = Window.orderBy("run")
    ends = ends.select("run", F.lag("last").over(runs).alias("run_before"), F.lead("first").over(runs).alias("run_after"))
    here = Window.partitionBy("run").orderBy(*order)
    near = placed.withColumns({"before": F.lag(page).over(here), "after": F.lead(page).over(here)}).join(ends, "run")
    sides = [F.coalesce("before", "run_before"), F.coalesce("after", "run_after")]
    same_kind = [F.when((x["host"] == F.col("host")) & (x["marked"] == F.col("marked")), x) for x in sides]
    near = near.select("row", "path", "lines", "articles", F.array(*same_kind).alias("near"))

    def by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [own_lines(x, x["near"]) for x in batch.select(["path", "lines", "articles", "near"]).to_pylist()]
            loses = pa.array([not all(x) for x in own], pa.bool_())
            yield pa.record_batch([batch["row"], pa.array(own, pa.list_(pa.bool_()))], ["row", "main"]).filter(loses)

    return written(near.mapInArrow(by_batch, "row binary, main array<boolean>"), "page-templates")


def page_text(pages: DataFrame) -> DataFrame:
    """Every row of `pages` (`url`, `html` and any other columns) with `text`, its main text, in place
    of `html`.

    Lines are joined by one space. A page without html or text has an empty text. A page without a
    valid url, or the only one of its host, has no neighbour, so only markup decides. An input column
    `text` is replaced, as are `row`, `main`, `lines` and `articles`."""
    # Pages are known by their content: reading them twice costs less than keeping all their lines.
    host, path = F.lower(F.try_parse_url("url", F.lit("HOST"))), F.coalesce(F.try_parse_url("url", F.lit("PATH")), F.lit(""))
    pages = pages.drop("text", "main", "lines", "articles").withColumn("row", F.concat(text_key(host), text_key("html")))
    main = template_lines(split_pages(pages.select("row", host.alias("host"), path.alias("path"), "html")))
    stays = F.filter("lines", lambda _, i: F.coalesce(F.get("main", i), F.lit(True)))
    return split_pages(pages).join(main, "row", "left").withColumn("text", F.array_join(stays, " ")).drop("row", "main", "lines", "articles")
