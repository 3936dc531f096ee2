"""The main text of web pages, by wrappers learned from the pages of each host.

Pages of one host are parsed into element trees and aligned pairwise by simple tree
matching.  An element whose text is the same wherever it is aligned belongs to the host's
template; elements whose text varies are slots for content.  Copies of one article teach
nothing, as all their text is the same.  The text of a page is what its slots hold, without
the parts that a page marks as something else than its article, such as menus and adverts:
their text may vary as well.  What a page marks as its article is kept whole, also a heading
that all articles of the host share.

Alignment sees a compact outline of each page, and a host's pages are dealt over tasks by
ranges, so a host of any size is learned from all its pages in parallel."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # ends at once
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?/][^>]*+>"
    r"|(?P<text>[^<]++|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# Elements that end when one of the same group begins beside them, and what keeps them open.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = set("article section div main aside nav header footer form ul ol dl table blockquote body td th".split())

# What a page marks as something else than its article.
OTHER_TAGS = set("head nav footer aside form button menu dialog".split())
OTHER_NAMES = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
                  "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADERS = {"header"}  # a header inside the article belongs to it
# What compound names such as "site-footer" add to these; "has-sidebar" and "comments-open" tell of a layout.
ADDED_NAMES = set("area bar block box bottom buttons container google inner item items links list main message notification "
                  "outer section signup site slot top unit wrap wrapper".split())

DEEPEST = 300  # elements inside each other; deeper ones count as siblings
TEMPLATE_PAIRS, TEMPLATE_SHARE = 3, 0.9  # alignments an element needs, and how many must agree


class Element:
    __slots__ = ("tag", "classes", "names", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        found = " ".join("".join(m[1:]) for m in ATTRIBUTE.findall(attributes)) if attributes else ""
        self.classes = tuple(found.lower().split())  # whole names, also ids and roles
        self.names = tuple(re.split(r"[\s_-]+", found.lower().strip())) if found.strip() else ()
        self.parts: list[str | Element] = []

    @property
    def label(self) -> str:
        return ".".join((self.tag, *self.names))


def parse(html: str) -> Element:
    """The element tree of a page; missing end tags are filled in, stray ones ignored."""
    root = Element("html")
    stack = [root]
    for m in TOKEN.finditer(html):
        if (text := m["text"]) is not None:
            stack[-1].parts.append(text)
        elif tag := m["tag"]:
            tag = tag.lower()
            if m["end"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        break
            elif tag != "html":
                if tag in CLOSED_BY_NEXT or tag not in INLINE and tag not in VOID:
                    ends = CLOSED_BY_NEXT.get(tag, {"p"})
                    for depth in range(len(stack) - 1, 0, -1):
                        if stack[depth].tag in ends:
                            del stack[depth:]
                            break
                        if stack[depth].tag in KEEPS_OPEN:
                            break
                element = Element(tag, m["attributes"])
                stack[-1].parts.append(element)
                if tag not in VOID and len(stack) < DEEPEST:
                    stack.append(element)
    return root


def holds_article(element: Element) -> bool:
    """Whether an element is or contains an article."""
    left = [element]
    while left:
        element = left.pop()
        if element.tag in ("article", "main"):
            return True
        left += (p for p in element.parts if not isinstance(p, str))
    return False


@lru_cache(1 << 16)
def compound_of_others(name: str, inside: bool) -> bool:
    """Whether all parts of a compound name say that it isn't the article."""
    parts = set(re.split(r"[_-]+", name)) - {""}
    others = OTHER_NAMES if inside else OTHER_NAMES | HEADERS
    return not parts.isdisjoint(others) and parts <= others | ADDED_NAMES


def marked_other(element: Element, inside: bool) -> bool:
    """Whether a page marks this element as no part of its article."""
    if element.tag in OTHER_TAGS or not inside and element.tag in HEADERS:
        return True
    if element.tag in ("html", "body", "main"):
        return False
    if any(n in OTHER_NAMES or not inside and n in HEADERS for n in element.classes):
        return True
    return any(compound_of_others(n, inside) for n in element.classes) and not holds_article(element)


def outline(element: Element) -> list:
    """[label, hash of own text, children], with like siblings joined into one."""
    children: dict[str, list] = {}
    own = 0
    for part in element.parts:
        if isinstance(part, str):
            if part := part.strip():
                own = crc32(part.encode(errors="replace"), own)
            continue
        label, text, inner = outline(part)
        same = children.setdefault(label, [label, 0, []])
        same[1] = crc32(text.to_bytes(4), same[1]) if text else same[1]
        known = {c[0]: c for c in same[2]}
        for c in inner:
            if c[0] in known:
                known[c[0]][1] = crc32(c[1].to_bytes(4), known[c[0]][1])
            else:
                same[2].append(c)
    return [element.label, own, list(children.values())]


def matching(a: list, b: list, path: str = "") -> tuple[int, list[tuple[str, int, int]]]:
    """Simple tree matching: the largest number of elements that two outlines share in order,
    and of each its path and the hashes of its text in both."""
    if a[0] != b[0]:
        return 0, []
    path = f"{path}/{a[0]}"
    best = [(0, [])] * (len(b[2]) + 1)
    for x in a[2]:
        row = [best[0]]
        for j, y in enumerate(b[2]):
            take = max(best[j + 1], row[j], key=lambda r: r[0])
            size, pairs = matching(x, y, path)
            if size and best[j][0] + size > take[0]:
                take = best[j][0] + size, best[j][1] + pairs
            row.append(take)
        best = row
    return best[-1][0] + 1, [(path, a[1], b[1]), *best[-1][1]]


def main_text(html: str | None, template: set[str] = frozenset()) -> str:
    """The text of a page without its template and what it marks as other than its article."""
    return tree_text(parse(html or ""), template)


def tree_text(root: Element, template: set[str] = frozenset()) -> str:
    """The main text of a parsed page; a marked article has no template elements."""
    found: list[tuple[int, list[str]]] = []  # per article: characters and pieces
    loose: list[str] = []

    def walk(element: Element, path: str, out: list[str], inside: bool) -> None:
        path = f"{path}/{element.label}"
        article = element.tag in ("article", "main") or "main" in element.names
        if marked_other(element, inside or article):
            return
        if article and not inside:
            out = []
        gap = element.tag not in INLINE
        if gap:
            out.append(" ")
        for part in element.parts:
            if not isinstance(part, str):
                walk(part, path, out, inside or article)
            elif inside or article or path not in template:
                out.append(unescape(part))
        if gap:
            out.append(" ")
        if article and not inside:
            found.append((sum(map(len, out)), out))

    walk(root, "", loose, False)
    pieces = [p for size, out in found for p in out] if any(size > 2 for size, _ in found) else loose
    return " ".join("".join(pieces).split())


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): the paths of elements whose text is the same on the host's pages."""
    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                trees = [parse(h or "") for h in part.column("html").to_pylist()]
                texts = [json.dumps(outline(t), separators=(",", ":")) for t in trees]
                articles = [crc32(tree_text(t).encode(errors="replace")) for t in trees]
                yield pa.RecordBatch.from_arrays(
                    [part.column("host"), part.column("turn"), pa.array(articles, pa.int64()), pa.array(texts, pa.string())],
                    ["host", "turn", "article", "outline"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("host", "article", "outline"))))
        same, total = Counter(), Counter()

        def report() -> pa.RecordBatch:
            keys = list(total)
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([same[k] for k in keys], pa.int64()), pa.array([total[k] for k in keys], pa.int64())],
                ["host", "path", "same", "total"])

        for (site, article, one), (other_site, other_article, other) in pairwise(rows):
            if site != other_site or article == other_article:  # copies tell nothing about a template
                continue
            for path, a, b in matching(json.loads(one), json.loads(other))[1]:
                if a or b:
                    total[site, path] += 1
                    same[site, path] += a == b
            if len(total) > 50_000:
                yield report()
                same, total = Counter(), Counter()
        yield report()

    laid = (pages.select(host(F.col("url")).alias("host"), F.xxhash64("page_id", "url").alias("turn"), "html")
            .mapInArrow(outlines, "host string, turn long, article long, outline string")
            .repartitionByRange("host", "turn").sortWithinPartitions("host", "turn"))
    return (laid.mapInArrow(align, "host string, path string, same long, total long")
            .groupBy("host", "path").agg(F.sum("same").alias("same"), F.sum("total").alias("total"))
            .filter((F.col("total") >= TEMPLATE_PAIRS) & (F.col("same") >= TEMPLATE_SHARE * F.col("total")))
            .groupBy("host").agg(F.collect_set("path").alias("template")))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html.  Character references are decoded and white space
    becomes single blanks.  A null or empty page has an empty text; pages without a host in
    their address share one template.  Other columns aren't read."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(h, frozenset(t or ())) for h, t in
                         zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array([t.encode(errors="replace") for t in texts], pa.binary()).cast(pa.string())],
                    ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    page = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    return (page.join(templates(pages), "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(spark.read.parquet(f"{root}/pages.parquet"))
