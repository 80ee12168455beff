"""Extract the main text of web pages.

A page is cut into blocks of text, its frame (menus, footers, adverts and the
like) included. Every page is compared with the page of the same host whose URL
path is nearest: their lines are aligned by longest common subsequence, and the
lines that both share are taken for the site's frame, not the page's text. Copies
of a page say nothing about the frame: equal pages are compared as one, and near
copies are passed over.

The page's own markup then checks that difference. Two articles may quote the same
line, so lines of a marked article come back, unless their class hints at a frame.
A frame may differ from page to page, so what stands in a menu, a form, an advert
and the like goes, as does what stands outside a marked article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrow import list_column, prepare, slices
from .tables import stored

TAG_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
# Up to the end of a tag. A quote opens a value only behind an equals sign; elsewhere it is a character like any other.
TAG_REST = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
# Elements whose content is not markup, and none of the page's text.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template")}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no main text.
FRAME = frozenset("aside button canvas dialog footer form head iframe menu nav object select svg video audio".split())
# Words in class, id or role that mark such elements.
FRAME_WORDS = frozenset(
    "ad ads adbox adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related replies reply respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# What the markup says of a line: frame, main text, or nothing certain, so that the comparison of pages decides.
FRAME_LINE, TEXT_LINE, OPEN_LINE = 0, 1, 2
REOPENED = frozenset("dd dt li option p td th tr".split())  # a new one closes the one before


# Words that say where or how an element is shown; beside a frame word they change nothing.
PLACE_WORDS = frozenset(
    "area bar block bottom box btn button buttons container desktop first fixed global holder icons inner item items last left level "
    "links list main mobile outer page panel post posts primary right row section secondary site slot sticky sub text title top unit "
    "wrap wrapper".split()
)


def _names_frame(name: str) -> bool:
    """Whether a whole class name, such as ``cookie-notice``, stands for a part of the frame; ``no-sidebar`` and ``share-price`` do not."""
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - {""}
    return not words.isdisjoint(FRAME_WORDS) and words <= FRAME_WORDS | PLACE_WORDS


def _hints_frame(attributes: str) -> bool:
    """Whether a class name has a word of the frame among others, as ``newsletter-invite`` and ``share-price`` have."""
    names = (re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower() for found in NAMES.findall(attributes))
    return any(not FRAME_WORDS.isdisjoint(re.split(r"[^a-z]+", name)) for name in names)


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FRAME or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    return any(_names_frame(name) for found in NAMES.findall(attributes) for name in "".join(found).split())


def page_tags(source: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(start, end, name, closing, attributes) of every tag; comments and the like have no name.

    Reads forward only, so the time is linear however broken the page is.
    """
    at, last, quotes = 0, source.rfind(">"), True
    while (start := source.find("<", at)) >= 0:
        if source.startswith("<!--", start):
            stop = source.find("-->", start + 4)
            at = stop + 3 if stop >= 0 else len(source)
            yield start, at, "", False, ""
            continue
        if start > last:
            return  # no tag ends any more: the rest is text
        tag = TAG_NAME.match(source, start)
        if not tag:
            if source[start + 1] not in "!?/":
                at = start + 1
                continue
            at = source.index(">", start) + 1
            yield start, at, "", False, ""
            continue
        rest = TAG_REST.match(source, tag.end()) if quotes else None
        if not rest:
            quotes = False  # quotes do not pair up from here on: a tag ends with the next bracket
        at = rest.end() if rest else source.index(">", start) + 1
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            end = RAW[name].search(source, at)
            at = end.end() if end else len(source)
            yield start, at, "", False, ""
        else:
            yield start, at, name, closing, source[tag.end() : at - 1]


def page_blocks(source: str) -> tuple[list[str], bool]:
    """(text blocks in page order, whether they come from a marked article), as far as the markup alone tells."""
    lines, marked = page_lines(source)
    return [line for line, kind in lines if kind != FRAME_LINE], marked


def page_lines(source: str) -> tuple[list[tuple[str, int]], bool]:
    """(every line of the page with what the markup says of it, whether the page marks an article)."""
    lines, marked = _lines(source, False)
    if not marked and re.search(r"<(?:article|main)\b", source, re.I):
        # The article may stand in an element whose class reads like a frame's.
        inside, found = _lines(source, True)
        if found:
            return inside, True
    return lines, marked


def _lines(source: str, enter: bool) -> tuple[list[tuple[str, int]], bool]:
    """The lines of ``page_lines``; with ``enter`` a skipped element ends where an article starts in it."""
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    frame: list[str] = []  # text of skipped elements, which may stand inside a line
    article = main = 0
    skipped, depth, hinted = "", 0, False

    def close(parts: list[str]) -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            kind = FRAME_LINE if parts is frame else OPEN_LINE if hinted or not (article or main) else TEXT_LINE
            lines.append((line, kind, bool(article or main)))

    at = 0
    for start, end, name, closing, attributes in page_tags(source):
        (frame if skipped else text).append(source[at:start])
        at = end
        if not name:
            continue
        if skipped:
            if name in BLOCKS or name == skipped:
                close(frame)
            if enter and name in ("article", "main") and not closing:
                skipped = ""
            elif name == skipped and name in REOPENED and not closing:
                skipped = ""  # judged anew below
            elif name == skipped:
                depth += -1 if closing else 1
                if depth == 0:
                    skipped = ""
                continue
            elif closing and skipped in REOPENED and name in ("article", "div", "main", "ol", "section", "table", "ul"):
                skipped = ""
            else:
                continue
        if name == "br":
            text.append(" ")
        elif name in BLOCKS:
            close(text)
            hinted = not closing and bool(attributes) and _hints_frame(attributes)
        if not closing and name not in VOID and _is_frame(name, attributes, bool(article or main)):
            skipped, depth = name, 1
        elif name == "article":
            article = max(0, article + (-1 if closing else 1))
        elif name == "main":
            main = max(0, main + (-1 if closing else 1))
    (frame if skipped else text).append(source[at:])
    close(frame)
    close(text)
    marked = any(inside and kind != FRAME_LINE for _, kind, inside in lines)
    return [(line, kind if inside or not marked else FRAME_LINE) for line, kind, inside in lines], marked


def shared_lines(lines: list[int], other: list[int]) -> list[int]:
    """The positions in ``lines`` of a longest common subsequence with ``other``."""
    places = {}
    for j, x in enumerate(other):
        places.setdefault(x, []).append(j)
    # Patience: the longest increasing chain of matching places, kept by its ends.
    ends: list[int] = []
    nodes: list[tuple[int, object]] = []
    for i, x in enumerate(lines):
        for j in reversed(places.get(x, ())):
            k = bisect_left(ends, j)
            node = (i, nodes[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                nodes.append(node)
            else:
                ends[k], nodes[k] = j, node
    chain, out = nodes[-1] if nodes else None, []
    while chain:
        out.append(chain[0])
        chain = chain[1]
    return out[::-1]


NEIGHBOURS = 4  # pages looked at on each side
PAGES_PER_TASK = 20_000
COPIED = 0.9  # share of a page's characters that makes another page its near copy


def _nearest(lines: DataFrame) -> DataFrame:
    """Each page's lines beside those of the pages around it in the order of host and path (``near``, with the page itself).

    Pages are range-partitioned by (host, path), so a large host spreads over
    many tasks. Neighbours across a border come from the first and last pages
    of every partition.
    """
    order = ["host", "path", "page_id"]
    count = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // PAGES_PER_TASK))
    dealt = stored(lines.repartitionByRange(count, *order).withColumn("part", F.spark_partition_id()), "page_ranges")
    page = F.struct("host", "path", "page_id", "lines")
    within = Window.partitionBy("part").orderBy(*order)
    rows = dealt.withColumn("around", F.collect_list(page).over(within.rowsBetween(-NEIGHBOURS, NEIGHBOURS)))
    borders = rows.groupBy("part").agg(F.min_by("around", F.struct(*order)).alias("first"), F.max_by("around", F.struct(*order)).alias("last"))
    by_part = Window.orderBy("part")  # one row per partition
    earlier = F.reverse(F.flatten(F.collect_list("last").over(by_part.rowsBetween(-NEIGHBOURS, -1))))
    later = F.flatten(F.collect_list("first").over(by_part.rowsBetween(1, NEIGHBOURS)))
    borders = borders.select(F.col("part").alias("p"), F.slice(earlier, 1, NEIGHBOURS).alias("earlier"), F.slice(later, 1, NEIGHBOURS).alias("later"))
    rows = rows.join(F.broadcast(borders), F.col("part") == F.col("p"))
    return rows.select("print", "host", "path", "lines", "sizes", "kinds", F.concat("around", "earlier", "later").alias("near"))


def checked(shared: list[int], kinds: list[int]) -> list[int]:
    """Which of a page's blocks go as shared lines, after the markup has given back those of its article.

    ``shared`` are positions among all lines, the result those among the lines
    outside the frame.
    """
    place = np.cumsum(np.array(kinds) != FRAME_LINE) - 1
    return [int(place[i]) for i in shared if kinds[i] == OPEN_LINE]


def _common(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every (page_id, url, html) row.

    Returns page_id, url, ``text`` (blocks joined by a blank line; empty if
    there are none) and ``n_chars``. Null html gives empty text; a page with a
    null or broken URL has no neighbours; other columns are ignored. Every page
    is compared with the nearest page that is no near copy; without one, only
    the markup tells its frame.
    """
    prepare(pages.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [page_lines(h or "")[0] for h in batch.column("html").to_pylist()]
            hosts, paths = [], []
            for url in batch.column("url").to_pylist():
                try:
                    parts = urlsplit(url or "")
                    hosts.append(parts.netloc.lower())
                    paths.append(parts.path)
                except ValueError:
                    hosts.append("")
                    paths.append("")
            lines = [np.array([xxhash.xxh64_intdigest(b.encode()) for b, _ in page], dtype=np.uint64).view(np.int64) for page in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "page_id": batch.column("page_id"),
                    "url": batch.column("url"),
                    "host": pa.array(hosts, pa.string()),
                    "path": pa.array(paths, pa.string()),
                    "blocks": pa.array([[b for b, kind in page if kind != FRAME_LINE] for page in found], pa.list_(pa.string())),
                    "lines": list_column(lines, np.int64),
                    "sizes": pa.array([[len(b) for b, _ in page] for page in found], pa.list_(pa.int32())),
                    "kinds": pa.array([[kind for _, kind in page] for page in found], pa.list_(pa.int8())),
                }
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, gone = [], []
            for r in batch.to_pylist():
                near = [n for n in r["near"] if n["host"] == r["host"] and n["lines"] != r["lines"]]
                for other in sorted(near, key=lambda n: -_common(n["path"], r["path"])):
                    shared = shared_lines(r["lines"], other["lines"])
                    if sum(r["sizes"][i] for i in shared) < COPIED * sum(r["sizes"]):
                        places = checked(shared, r["kinds"])
                        if places:
                            prints.append(r["print"])
                            gone.append(places)
                        break
            yield pa.RecordBatch.from_pydict({"of": pa.array(prints, pa.int64()), "gone": pa.array(gone, pa.list_(pa.int32()))})

    schema = "page_id bigint, url string, host string, path string, blocks array<string>, lines array<bigint>, sizes array<int>, kinds array<tinyint>"
    # Pages are parsed again for their text: that takes less than keeping all texts on disk meanwhile.
    parsed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(parse, schema)
    # Equal pages of a host have one print; that of pages which no comparison changes only spreads them evenly.
    known = F.xxhash64("host", "lines", "kinds")
    page = F.struct("path", "page_id", "host", "lines", "sizes", "kinds")
    compared = parsed.where((F.col("host") != "") & (F.size("lines") > 0))
    distinct = stored(compared.groupBy(known.alias("print")).agg(F.min(page).alias("page")).select("print", "page.*"), "page_lines")
    deleted = stored(_nearest(distinct).mapInArrow(compare, "of bigint, gone array<int>"), "page_shared_lines")
    is_open = F.array_contains("kinds", F.lit(OPEN_LINE).cast("tinyint")) & (F.col("host") != "")
    parsed = parsed.withColumn("print", F.when(is_open, known).otherwise(F.xxhash64("page_id"))).withColumn("open", is_open)
    text = F.array_join(
        F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b, i: ~F.array_contains("gone", i))), "\n\n"
    )
    texts = parsed.join(deleted, F.col("open") & (F.col("print") == F.col("of")), "left").select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
