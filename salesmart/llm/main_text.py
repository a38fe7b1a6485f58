"""The main text of web pages: what the markup marks as an article, less the furniture that a host repeats around it.

The blocks of text of all pages of a host form token streams. The suffixes that begin or end a
block are compared over all pages, each as deep as the block or MIN_WORDS words, whichever is
longer. So every block that lies in a long passage found on other pages is known, while only a
few hashes of each page are shuffled. Such blocks are furniture only where nothing but furniture
stands before or after them. Everything between stays, repeated paragraphs included.

Where a page marks its article, the markup settles the edges, and only a short line that stands
there on most pages of the host goes. Pages with the same main text count as one, so copies
of an article are no furniture.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import in_slices, texts_of
from salesmart.operators.broadcast import broadcast_if_small
from salesmart.workspace import checkpointed

# A passage has at least this many words, and is furniture from this many different pages of a host on.
MIN_WORDS = 8
MIN_PAGES = 3
# Inside a marked article, furniture has no more words than this at either end, and stands on half of the host's pages.
LINE_WORDS = 20

# Where a block of text stands: in furniture, elsewhere on the page, or in an article.
ASIDE, BODY, INSIDE = "012"

ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements whose text a page doesn't show as such.
UNSEEN = {"canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
LEFT_OUT = {"aside", "button", "dialog", "footer", "form", "input", "menu", "nav", *UNSEEN}
# Words in a class, id or role that say the same of any element.
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar",
    "social", "sponsored", "subscribe",
}
# Those that say it of an article too, which is then a comment or an advert.
NO_ARTICLE_NAMES = {"ad", "ads", "advert", "advertisement", "comment", "comments", "promo", "related", "sponsored"}
# Words that make a class name say something of the page's layout, as in `no-sidebar`.
LAYOUT_WORDS = {"has", "hide", "no", "with", "without"}
# Elements that end an open paragraph or item of the same kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}


class _Page(HTMLParser):
    """Collects blocks of text, each with where it stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, left out, in an article, unseen
        self.parts: list[str] = []
        self.aside: list[str] = []
        self.blocks: list[tuple[str, str]] = []

    def _state(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False)

    def end_block(self) -> None:
        if self.aside:
            if text := " ".join("".join(self.aside).split()):
                self.blocks.append((text, ASIDE))
            self.aside = []
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((text, INSIDE if self._state()[1] else BODY))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            (self.aside if self._state()[0] else self.parts).append("\n")
        if tag not in INLINE and tag != "br":
            self.end_block()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in _CLOSES.get(tag, ()):
            self.open.pop()
        out, article, unseen = self._state()
        named = [set(re.split(r"[^a-z]+", n)) for key, value in attrs if key in ("class", "id", "role") for n in (value or "").lower().split()]
        names = set().union(*(words for words in named if not words & LAYOUT_WORDS))
        telling = {"html": set(), "body": set(), "main": set(), "article": NO_ARTICLE_NAMES}.get(tag, LEFT_OUT_NAMES)
        out = out or tag in LEFT_OUT or (tag == "header" and not article) or bool(names & telling)
        self.open.append((tag, out, article or (tag in ARTICLE and not out), unseen or tag in UNSEEN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        out, _, unseen = self._state()
        if not unseen:
            (self.aside if out else self.parts).append(data)


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The blocks of a page's article, or of the whole page if it marks none; whether it does."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    marked = any(place == INSIDE for _, place in page.blocks)
    return [text for text, place in page.blocks if place == (INSIDE if marked else BODY)], marked


def _key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def passages(texts: Sequence[str]) -> Iterator[tuple[int, str]]:
    """For each block, the passages of MIN_WORDS words or more that begin or end with it and hold it whole."""
    words = [word for text in texts for word in text.split(" ")]
    end = 0
    for i, text in enumerate(texts):
        start, end = end, end + text.count(" ") + 1
        if end - start >= MIN_WORDS:
            yield i, text
            continue
        if start + MIN_WORDS <= len(words):
            yield i, " ".join(words[start : start + MIN_WORDS])
        if end >= MIN_WORDS:
            yield i, " ".join(words[end - MIN_WORDS : end])


def _furniture(found: DataFrame) -> DataFrame:
    """(__row, lead, trail): how many blocks are furniture at both ends of a page, where any are.

    `found` has a row for each passage of a page, with its block and the block's number of words,
    and one for the page's host, whose block is NULL.
    """
    pages = found.select("key", "content").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= MIN_PAGES)
    seen = found.join(pages, "key").groupBy("__row", "block").agg(F.max("pages").alias("pages"), F.max("words").alias("words"))
    block = F.struct("block", "pages", "words")
    rows = seen.groupBy("__row").agg(
        F.sort_array(F.collect_list(F.when(F.col("block").isNotNull(), block))).alias("seen"),
        F.max(F.when(F.col("block").isNull(), F.col("pages"))).alias("of_host"),
    )
    shape = found.where("block IS NULL").select("__row", "blocks", "marked")
    rows = rows.join(shape, "__row").where(F.col("of_host").isNotNull())
    rows = rows.withColumn("seen", F.filter("seen", lambda s: ~F.col("marked") | (2 * s["pages"] >= F.col("of_host"))))

    def run(places: Column) -> Column:
        """The blocks that follow each other from one end of the page."""
        return F.filter(places, lambda s, i: s["at"] == i)

    at = lambda place: F.transform("seen", lambda s: F.struct(place(s).alias("at"), s["words"].alias("words")))
    rows = rows.select(
        "__row", "marked", run(at(lambda s: s["block"])).alias("first"),
        run(F.reverse(at(lambda s: F.col("blocks") - 1 - s["block"]))).alias("last"),
    )
    words = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda n, s: n + s["words"])
    size = lambda part: F.when(F.col("marked") & (words(part) > LINE_WORDS), 0).otherwise(F.size(part))
    return rows.select("__row", size("first").alias("lead"), size("last").alias("trail")).where("lead + trail > 0")


def main_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), html: str = "html", url: str = "url") -> DataFrame:
    """The columns `keep` of `pages`, then text: a page's main text, its blocks in order with an empty line between them.

    A null or empty page has an empty text, and so has one with nothing but furniture. Pages
    without a host are compared with each other. A kept column named text is left out.
    """
    kept = [F.col(f"`{c}`") for c in dict.fromkeys(keep) if c != "text"]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    narrow = pages.select(*kept, F.monotonically_increasing_id().alias("__row"), host.alias("__host"), F.col(f"`{html}`").cast("string").alias("__html"))
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-3]]
    names = narrow.schema.names[:-3]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for row, host, page in zip(batch.column("__row").to_pylist(), texts_of(batch, "__host"), texts_of(batch, "__html")):
                texts, marked = page_blocks(page)
                if texts:
                    content = _key(host, *texts)
                    rows.append((row, _key(host), content, None, None, len(texts), marked))
                    rows += [(row, _key(host, p), content, i, texts[i].count(" ") + 1, None, None) for i, p in passages(texts)]
            columns = zip(*rows) if rows else [()] * 7
            kinds = [pa.int64()] * 6 + [pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["__row", "key", "content", "block", "words", "blocks", "marked"]
            )

    keys = narrow.select("__row", "__host", "__html").mapInArrow(
        found, "__row long, key long, content long, block long, words long, blocks long, marked boolean"
    )
    edges = checkpointed(_furniture(checkpointed(keys)))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            out = []
            for page, lead, trail in zip(texts_of(batch, "__html"), batch.column("lead").to_pylist(), batch.column("trail").to_pylist()):
                blocks, _ = page_blocks(page)
                out.append("\n\n".join(blocks[lead or 0 : len(blocks) - (trail or 0)]).encode(errors="replace"))
            text = pa.array(out, type=pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], text], names=[*names, "text"])

    cut = narrow.join(broadcast_if_small(edges), "__row", "left").select(*[F.col(f"`{c}`") for c in names], "__html", "lead", "trail")
    return cut.mapInArrow(texts, ", ".join([*schema, "text string"]))
