"""Benchmark decontamination: documents that hold a benchmark item, slightly changed or not.

A region of a document that differs from an item of m characters in at most e edits shares
all but q*e of the item's q-grams, and these lie on neighbouring diagonals (place in the
document less place in the item).  Shared q-grams are counted in overlapping bands of
diagonals; only bands that reach the count are aligned, inside the band, to tell the edits.

Texts are compared as lower-case letters and digits with one blank for anything between them.
An item with other numbers is another item, so the numbers must be the same.  Items too short
for a q-gram are looked up as whole words.  Items are held in blocks of a bounded size, and each block is compared with all documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.annotate import annotate, free_name
from keelson.llm.words import FIRST, LOWER, NO_LETTER, eight_bytes, text_bytes

Q = 8  # bytes of a q-gram
EDITS = 0.08  # edits allowed, as a share of the item's length
SPARE = 8  # q-grams that must be left after all edits
BLOCK_BYTES = 4 << 20  # of benchmark text held at once
SHORTEST = 3  # letters and digits of an item; shorter ones say nothing
BETWEEN = NO_LETTER.copy()
BETWEEN[0x30:0x3A] = False  # digits
LEAKS = "array<struct<item_id:bigint,start:bigint,length:bigint,edits:int>>"


def folded(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with one blank between runs, and the place of each in ``raw``."""
    blank = BETWEEN[raw]
    keep = ~blank
    keep[1:] |= blank[1:] & ~blank[:-1]
    place = np.flatnonzero(keep)
    return np.where(blank[place], 0x20, LOWER[raw[place]]).astype(np.uint8), place


@dataclass
class Items:
    """The q-grams of a block of benchmark items."""
    ids: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray  # shared q-grams that a region needs
    grams: np.ndarray  # sorted; of each: item and place in the item
    item: np.ndarray
    place: np.ndarray
    known: np.ndarray  # whether a q-gram with this hash may be there
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted items below Q bytes, and their ids

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> Items:
        found, short = [], {}
        for i, text in rows:
            letters = folded(np.frombuffer(text.encode(), np.uint8))[0]
            letters = np.frombuffer(letters.tobytes().strip(), np.uint8)
            if len(letters) >= Q:
                found.append((i, letters))
            elif np.count_nonzero(letters != 0x20) >= SHORTEST:
                short.setdefault(len(letters), []).append((int.from_bytes(letters.tobytes(), "little"), i))
        texts = [t for _, t in found]
        grams = [eight_bytes(t)[1][:len(t) - Q + 1] for t in texts]
        # e edits change Q * e q-grams at most; short items allow fewer edits, so that some are left
        edits = [min(int(EDITS * len(t)), max(0, len(g) - SPARE) // Q) for t, g in zip(texts, grams)]
        least = [len(g) - Q * e for g, e in zip(grams, edits)]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        values = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(values, kind="stable")
        known = np.zeros(1 << 20, bool)
        known[Items.slot(values)] = True
        return Items(np.array([i for i, _ in found], np.int64), texts, np.array(edits, np.int64),
                     np.array(least, np.int64), values[order], item[order], place[order], known,
                     {m: (np.array([v for v, _ in sorted(own)], np.uint64), np.array([i for _, i in sorted(own)], np.int64))
                      for m, own in short.items()})

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def whole_words(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item id, start, end) of short items that stand in ``text`` as whole words."""
        if not self.short or not len(text):
            return
        edge = np.zeros(len(text) + 1, bool)  # a blank, or the beginning or end of a text
        edge[:-1] = text == 0x20
        begin = np.flatnonzero(~edge[:-1] & np.concatenate([[True], edge[:-2]]))
        begin = np.union1d(begin, bounds[:-1][~edge[bounds[:-1]] & (np.diff(bounds) > 0)])
        edge[bounds] = True
        until = bounds[np.searchsorted(bounds, begin, "right")]
        eight = eight_bytes(text)[1]
        for m, (values, ids) in self.short.items():
            fits = begin[begin + m <= until]
            fits = fits[edge[fits + m]]
            own = eight[fits] & FIRST[m]
            low, high = (np.searchsorted(values, own, side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                for i in ids[low[k]:high[k]]:
                    yield int(i), int(fits[k]), int(fits[k]) + m

    def regions(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first, last diagonal) of the bands that share enough q-grams with an item."""
        if len(text) < Q or not len(self.grams):
            return
        grams = eight_bytes(text)[1][:len(text) - Q + 1]
        at = np.flatnonzero(self.known[self.slot(grams)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, times) - self.place[entry] + len(text)  # not negative
        width = self.edits[item] + 1
        band = item * (1 << 40) + diagonal // width
        bands, counts = np.unique(band, return_counts=True)
        both = counts.copy()
        follows = np.flatnonzero(np.diff(bands) == 1)
        both[follows] += counts[follows + 1]
        alone = both < self.least[bands >> 40]
        alone[follows + 1] &= counts[follows + 1] < self.least[bands[follows + 1] >> 40]
        for b in bands[~alone]:
            i, w = int(b >> 40), int(self.edits[b >> 40]) + 1
            first = int(b & ((1 << 40) - 1)) * w - len(text)
            yield i, first, first + 2 * w - 1


def align(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the part of ``text`` nearest to ``item``, within ``most`` edits.

    ``text`` is a region little longer than the item, so the rows of the table are the band."""
    if (exact := text.tobytes().find(item.tobytes())) >= 0:
        return exact, exact + len(item), 0
    steps = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, np.int64), steps.copy()
    scale = len(text) + 1  # cost and start travel as one number: the smaller cost, then the earlier start
    state = cost * scale + start
    for letter in item:
        new = state + scale
        np.minimum(new[1:], state[:-1] + scale * (text != letter), out=new[1:])
        state = np.minimum.accumulate(new - steps * scale) + steps * scale
    end = int((state // scale).argmin())
    edits = int(state[end] // scale)
    return (int(state[end] % scale), end, edits) if edits <= most else None


def digits(text: np.ndarray) -> bytes:
    return text[(text >= 0x30) & (text < 0x3A)].tobytes()


def find_leaks(items: Items, texts: pa.Array) -> list[list[dict]]:
    """For each text the benchmark items in it, with place and length in characters."""
    raw, at = text_bytes(texts)
    found: list[dict] = [{} for _ in range(len(texts))]
    letters, place = folded(raw)
    bounds = np.searchsorted(place, at)

    def characters(start: int, end: int, t: int) -> tuple[int, int]:
        """Place and length in the text's characters of a part of ``letters``."""
        first, last = place[start], place[end - 1] + 1
        return len(raw[at[t]:first].tobytes().decode(errors="ignore")), len(raw[first:last].tobytes().decode(errors="ignore"))

    for i, start, end in items.whole_words(letters, bounds):
        t = int(np.searchsorted(bounds, start, "right")) - 1
        before, length = characters(start, end, t)
        found[t][i, before] = {"item_id": i, "start": before, "length": length, "edits": 0}
    for i, first, last in items.regions(letters):
        m, e = len(items.texts[i]), int(items.edits[i])
        middle = min(max((first + last) // 2 + m // 2, 0), len(letters) - 1)
        t = int(np.searchsorted(bounds, middle, "right")) - 1
        a, b = max(first - e, bounds[t]), min(last + m + e, bounds[t + 1])
        if b - a < m - e or not (hit := align(items.texts[i], letters[a:b], e)):
            continue
        if digits(letters[a + hit[0]:a + hit[1]]) != digits(items.texts[i]):
            continue
        before, length = characters(a + hit[0], a + hit[1], t)
        key = (int(items.ids[i]), before // (e + 1))
        if hit[2] <= found[t].get(key, {"edits": e})["edits"]:
            found[t][key] = {"item_id": key[0], "start": before, "length": length, "edits": hit[2]}
    return [sorted(f.values(), key=lambda r: (r["item_id"], r["start"])) for f in found]


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items of a benchmark, a bounded amount of text at a time."""
    rows, held = [], 0
    for row in benchmark.filter("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        rows.append((row.item_id, row.text))
        held += len(row.text)
        if held > BLOCK_BYTES:
            yield rows
            rows, held = [], 0
    yield rows


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", leaks: str = "leaks") -> DataFrame:
    """``docs`` with a column of the benchmark items in each whole text.

    An item counts when some part of the text has its numbers and differs from it in at most 8%
    of its letters; one with fewer than eight letters and digits must be there word for word.
    Items with fewer than three, null items and null texts match nothing; an item listed twice
    is found twice.  Each entry has item_id, start and length in characters, and edits."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("edits", pa.int32())]))
    earlier = free_name(docs, "earlier leaks")
    marked = docs.withColumn(leaks, F.array().cast(LEAKS))
    for block in blocks(benchmark):
        items = Items.of(block)
        new = annotate(marked.withColumnRenamed(leaks, earlier), text_column, leaks, LEAKS,
                       lambda items=items: lambda texts: pa.array(find_leaks(items, texts), kind))
        marked = new.withColumn(leaks, F.concat(f"`{earlier}`", f"`{leaks}`")).drop(earlier)
    return marked


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Documents with null or empty texts stay, repeated rows are judged alike, and columns of any
    name pass through as they are."""
    mark = free_name(docs, "leaks")
    return mark_leaks(docs, benchmark, leaks=mark).filter(F.size(F.col(f"`{mark}`")) == 0).drop(mark)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, start, length, edits."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return mark_leaks(docs, benchmark).select("doc_id", F.inline("leaks"))
