"""Near copies: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  It rests on these facts about two sets A and B that are similar enough:

* Their sizes are close, so sets are compared inside bands of sizes only.
* They differ in at most k elements, where k follows from the band's largest size.  When
  the hash range is cut into more than k parts, one part holds the same elements in both.
  Sets that share such a part make a *tile*; all other pairs need no look.
* Inside a tile every set has a hashed bitmap.  Bits that only one bitmap has count
  elements that only one set has, which bounds the overlap from above.  Pairs that pass
  are compared by the exact intersection of their sorted arrays.

Documents are labelled by their set, so copies with equal sets cost one comparison, and a
pair that is already connected through other documents is not compared again: a group of
thousands of near copies costs about one comparison for each, not one for each pair."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.annotate import quoted
from keelson.llm.components import components
from keelson.llm.store import written
from keelson.llm.words import hashed_words, mix, shingle_hashes, slices

BAND = 1.5  # largest over smallest size of a band
ROUNDS = 3  # in which each set is compared with its likeliest mate only
TILE_BYTES = 4 << 20  # text that one side of a tile holds at most, on average


class Bands:
    """Size bands, and into how many parts the sets of a band are cut."""

    def __init__(self, percent: int):
        self.percent = percent
        self.from_size = [1]
        self.parts: list[int] = []
        self.most_differences: list[int] = []
        self.edges: dict[int, np.ndarray] = {}
        self.marks: dict[int, np.ndarray] = {}

    def _extend(self, size: int) -> None:
        while self.from_size[-1] <= size:
            low = self.from_size[-1]
            high = max(low + 1, int(low * BAND))
            k = 2 * (high - 1) * (100 - self.percent) // (100 + self.percent)
            smallest = -(-low * self.percent // 100)
            parts = k + 1
            while k and parts < 2 * k + 8:  # leave room for parts that happen to be empty
                empty = parts * math.exp(-smallest / parts)
                if parts - empty - 3 * math.sqrt(empty) > k:
                    break
                parts += 1
            self.from_size.append(high)
            self.parts.append(parts)
            self.most_differences.append(k)

    def of(self, size: int) -> Iterator[int]:
        """The band of a set, and those of larger sets that it may be similar to."""
        self._extend(size * 100 // self.percent + 1)
        band = int(np.searchsorted(self.from_size, size, "right")) - 1
        while self.from_size[band] * self.percent <= 100 * size:
            yield band
            band += 1

    def cuts(self, parts: int) -> np.ndarray:
        if parts not in self.edges:
            self.edges[parts] = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        return self.edges[parts]

    def numbers(self, band: int) -> np.ndarray:
        """A hash for each part of a band."""
        if band not in self.marks:
            self.marks[band] = mix(np.arange(self.parts[band], dtype=np.uint64) + np.uint64(band << 40))
        return self.marks[band]


def set_label(elements: np.ndarray) -> int:
    """A signed 64-bit label of a set of hashes."""
    total = mix(elements).sum(dtype=np.uint64) ^ np.uint64(len(elements) * 0x9E3779B97F4A7C15 % 2**64)
    return int(mix(np.array([total]))[0].astype(np.int64))


def part_hashes(elements: np.ndarray, bands: Bands) -> np.ndarray:
    """One 64-bit hash for each part of a set in each band it takes part in."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements ^ np.uint64(0x5851F42D4C957F2D)))])
    found = [np.zeros(0, np.uint64)]
    for band in bands.of(len(elements)):
        parts, k = bands.parts[band], bands.most_differences[band]
        if not k:
            continue  # only equal sets are similar here, and those share a label
        at = np.concatenate([[0], np.searchsorted(elements, bands.cuts(parts)), [len(elements)]])
        full = at[1:] > at[:-1]
        # Two sets agree in a part that isn't empty unless both have k or fewer such parts;
        # only then are their empty parts needed too.
        keep = full if full.sum() > k else slice(None)
        ends = sums[at]
        found.append(mix((bands.numbers(band) + (ends[1:] - ends[:-1]))[keep]))
    return np.concatenate(found)


def _sets(batches: Iterator[pa.RecordBatch], column: str, shingle: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for piece in slices(batch, column):
            yield piece, shingle_hashes(*hashed_words(piece.column(column)), shingle)


def set_labels(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, n_shingles, label) for each row of (id, text)."""
    def run(batches):
        for piece, sets in _sets(batches, "text", shingle):
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_label(s) if len(s) else None for s in sets], pa.int64())],
                ["id", "n_shingles", "label"])

    return docs.mapInArrow(run, "id long, n_shingles long, label long")


def tile_members(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(tile, label) for each part of each set."""
    def run(batches):
        bands, seen = Bands(percent), set()
        for _, sets in _sets(batches, "text", shingle):
            tiles, labels = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s in sets:
                if len(s) and (label := set_label(s)) not in seen:  # copies give the same rows again
                    seen.add(label)
                    tiles.append(part_hashes(s, bands))
                    labels.append(np.full(len(tiles[-1]), label))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tiles).view(np.int64)), pa.array(np.concatenate(labels))],
                ["tile", "label"])

    return docs.mapInArrow(run, "tile long, label long")


def bitmap(elements: np.ndarray) -> np.ndarray:
    """A hashed bitmap of a set, with about four bits for each element."""
    bits = np.zeros(1 << max(0, math.ceil(math.log2(max(1, len(elements)) / 16))), np.uint64)
    place = (elements >> np.uint64(6)) & np.uint64(len(bits) - 1)
    np.bitwise_or.at(bits, place, np.uint64(1) << (elements & np.uint64(63)))
    return bits


def one_width(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of a table, folded to the width of the smallest."""
    width = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(m.reshape(-1, width), 0) for m in maps])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct numbers reach the similarity."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def possible(i: int, first: int, apart: np.ndarray, sizes: np.ndarray, maps: np.ndarray,
             percent: int) -> tuple[np.ndarray, float]:
    """Those of the sets from ``first`` on that are ``apart`` from set i and, by their bitmaps,
    may be similar to it, the likeliest first; and how similar that one is at most."""
    others = first + np.flatnonzero(apart)
    a, b = sizes[i], sizes[others]
    only_a = np.bitwise_count(maps[i] & ~maps[others]).sum(1, dtype=np.int64)
    only_b = np.bitwise_count(maps[others] & ~maps[i]).sum(1, dtype=np.int64)
    overlap = np.minimum(a - only_a, b - only_b)
    share = overlap / (a + b - overlap)
    able = np.flatnonzero(100 * overlap >= percent * (a + b - overlap))
    return others[able[np.argsort(-share[able], kind="stable")]], float(share.max())


def folded(bits: bytes, width: int) -> int:
    """A bitmap as one number, folded to ``width`` bytes."""
    number, size = int.from_bytes(bits, "little"), len(bits)
    while size > width:
        size //= 2
        number = (number >> 8 * size) | (number & ((1 << 8 * size) - 1))
    return number


def pair_possible(sizes: tuple[int, int], bits: tuple[bytes, bytes], percent: int) -> bool:
    """Whether two sets may be similar by their sizes and bitmaps.

    Most tiles hold two sets that only share a passage; this settles them without arrays."""
    width = min(map(len, bits))
    a, b = (folded(own, width) for own in bits)
    both = (a & b).bit_count()
    overlap = min(sizes[0] - a.bit_count(), sizes[1] - b.bit_count()) + both
    return 100 * overlap >= percent * (sum(sizes) - overlap)


class Tile:
    """The sets that meet in a tile, ordered by size.

    Sets of one group count as connected.  A tile of two different blocks compares across
    the blocks only; the sets of each block meet in a tile of their own."""

    def __init__(self, groups: tuple[int, ...], blocks: tuple[int, ...], sizes: tuple[int, ...],
                 maps: list[np.ndarray], percent: int):
        self.order = np.argsort(sizes, kind="stable")
        names = {g: n for n, g in enumerate(dict.fromkeys(groups))}
        self.group = np.array([names[g] for g in groups])[self.order]
        self.block = np.array(blocks)[self.order]
        self.sizes = np.array(sizes, np.int64)[self.order]
        self.maps, self.percent = one_width(maps)[self.order], percent
        self.across = len(set(blocks)) > 1

    def pairs(self) -> Iterator[tuple[int, np.ndarray, float]]:
        """Each set with the smaller sets of other groups that it may be similar to."""
        for i in range(1, len(self.sizes)):
            first = int(np.searchsorted(self.sizes, -(-self.percent * self.sizes[i] // 100)))
            apart = self.group[first:i] != self.group[i]
            if self.across:
                apart &= self.block[first:i] != self.block[i]
            if apart.any():
                yield i, *possible(i, first, apart, self.sizes, self.maps, self.percent)

    def hopeful(self) -> np.ndarray:
        """The sets that may be similar to one of another group, by their bitmaps."""
        found = np.zeros(len(self.sizes), bool)
        for i, others, _ in self.pairs():
            found[others] = True
            found[i] |= len(others) > 0
        return np.sort(self.order[found])

    def links(self, labels: tuple[int, ...], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        """Links that connect the groups as far as their sets are similar."""
        found = []
        for i, others, _ in self.pairs():
            for j in others:
                x, y = self.order[i], self.order[j]
                if self.group[i] != self.group[j] and similar(sets[x], sets[y], self.percent):
                    found.append((labels[x], labels[y]))
                    self.group[self.group == self.group[i]] = self.group[j]
        return found


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def links_to_nearest(texts: DataFrame, nearest: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between each set and the one in ``nearest`` (label, mate), where they are similar."""
    def run(batches):
        mate, mate_set = None, None
        for piece, sets in _sets(batches, "text", shingle):
            labels, mates = piece.column("label").to_pylist(), piece.column("mate").to_pylist()
            found = []
            for i, s in enumerate(sets):
                if mates[i] != mate:
                    mate = mates[i]
                    mate_set = shingle_hashes(*hashed_words(piece.column("mate_text").slice(i, 1)), shingle)[0]
                if similar(s, mate_set, percent):
                    found.append((labels[i], mate))
            yield _links(found)

    text = texts.select("label", "text")
    mates = text.select(F.col("label").alias("mate"), F.col("text").alias("mate_text"))
    return (text.join(nearest.hint("merge"), "label").join(mates.hint("merge"), "mate")
            .select("label", "mate", "text", "mate_text").mapInArrow(run, "a long, b long"))


TILE = ["tile", "one", "other"]
MEMBER = [*TILE, "block", "label", "component", "size", "bits"]


def side_by_side(members: DataFrame) -> DataFrame:
    return members.repartition(*TILE).sortWithinPartitions(*TILE)


def in_tiles(members: DataFrame, percent: int, look: Callable[[list, Tile], list[tuple]], kinds: dict[str, pa.DataType],
             schema: str) -> DataFrame:
    """What ``look`` finds in each tile of several components, by the bitmaps of its sets.

    ``members`` has tile, one, other, block, label, component, size and bits."""
    def run(batches):
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in MEMBER)))
        pack = lambda found: pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in found], k) for n, k in enumerate(kinds.values())], list(kinds))
        found = []
        for _, tile in groupby(rows, key=lambda r: r[:3]):
            tile = list(tile)
            *_, blocks, _, groups, sizes, bits = zip(*tile)
            if len(set(groups)) > 1 and (len(tile) > 2 or pair_possible(sizes, bits, percent)):
                found += look(tile, Tile(groups, blocks, sizes, [np.frombuffer(b, np.uint64) for b in bits], percent))
            if len(found) > 10_000:
                yield pack(found)
                found = []
        yield pack(found)

    return side_by_side(members.select(*MEMBER)).mapInArrow(run, schema)


def nearest_mates(members: DataFrame, percent: int) -> DataFrame:
    """(label, mate): for each set the likeliest similar one of all its tiles.

    Pairs are looked at from their larger set.  A set that may only be similar to larger
    ones has a null mate; one that can't be similar to any has no row."""
    def look(tile, sets):
        found, smaller = [], set()
        for i, others, share in sets.pairs():
            if len(others):
                found.append((tile[sets.order[i]][4], tile[sets.order[others[0]]][4], share))
                smaller.update(others.tolist())
        return found + [(tile[sets.order[i]][4], None, None) for i in smaller]

    kinds = {"label": pa.int64(), "mate": pa.int64(), "share": pa.float64()}
    return (in_tiles(members, percent, look, kinds, "label long, mate long, share double")
            .groupBy("label").agg(F.max(F.struct("share", "mate"))["mate"].alias("mate")))


def hopeful_members(members: DataFrame, percent: int) -> DataFrame:
    """The members that may be similar to one of another component in their tile."""
    def look(tile, sets):
        return [tile[i][:6] for i in sets.hopeful()]

    kinds = dict(zip(MEMBER, [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]))
    return in_tiles(members, percent, look, kinds,
                    "tile long, one int, other int, block int, label long, component long")


def links_in_tiles(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the components that meet in a tile, from rows (tile, one, other, block,
    label, component, text)."""
    def rows(batches):
        for piece, sets in _sets(batches, "text", shingle):
            columns = [piece.column(c).to_pylist() for c in (*TILE, "block", "label", "component")]
            yield from zip(zip(*columns[:3]), *columns[3:], sets)

    def run(batches):
        found = []
        for _, tile in groupby(rows(batches), key=lambda r: r[0]):
            _, blocks, labels, groups, sets = zip(*tile)
            if len(set(groups)) > 1:
                maps = [bitmap(s) for s in sets]
                found += Tile(groups, blocks, tuple(map(len, sets)), maps, percent).links(labels, sets)
            if len(found) > 10_000:
                yield _links(found)
                found = []
        yield _links(found)

    return side_by_side(members.select(*TILE, "block", "label", "component", "text")).mapInArrow(run, "a long, b long")


def likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id may be in ``ids``: all that are, and few others.

    The ids set bits of a map of fixed size (2 MB), which every task gets.  So the texts of
    most other rows are left out before any shuffle."""
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << 24))
    word, mask = F.shiftright(bit, 6), F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))")
    bits = ids.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return (docs.withColumns({"word": word, "mask": mask}).join(F.broadcast(bits), "word")
            .filter(F.col("bits").bitwiseAND(F.col("mask")) != 0).drop("word", "bits", "mask"))


def with_bitmaps(texts: DataFrame, shingle: int) -> DataFrame:
    """(label, text) with the size and the bitmap of each set.  Rows whose text has
    another label, as when an id has several texts, are left out."""
    def run(batches):
        for piece, sets in _sets(batches, "text", shingle):
            own = [n for n, label in enumerate(piece.column("label").to_pylist()) if set_label(sets[n]) == label]
            piece, sets = piece.take(pa.array(own, pa.int64())), [sets[n] for n in own]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array([len(s) for s in sets], pa.int64()), pa.array([bitmap(s).tobytes() for s in sets], pa.binary())],
                ["label", "text", "size", "bits"])

    return texts.mapInArrow(run, "label long, text string, size long, bits binary")


def sized(texts: DataFrame) -> DataFrame:
    """The sets of ``texts`` by their bitmaps, with the length of the text in its place."""
    return texts.select("label", "size", "bits", F.length("text").alias("length"))


def dealt(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of each tile with several components, dealt into blocks that meet pairwise,
    so that a tile of any size is compared by many tasks with bounded memory each."""
    met = shared.join(sets, "label")
    tiles = (met.groupBy("tile")
             .agg(F.min("component").alias("lowest"), F.max("component").alias("highest"),
                  F.ceil(F.sum("length") / TILE_BYTES).cast("int").alias("blocks"))
             .filter("lowest <> highest").select("tile", "blocks"))
    return (met.join(tiles, "tile")
            .withColumn("block", F.pmod(F.xxhash64("label"), F.col("blocks")).cast("int"))
            .withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"one": F.least("block", "mate"), "other": F.greatest("block", "mate")}))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked when the Jaccard similarity of their sets of distinct runs
    of ``shingle`` words is ``percent`` / 100 or more; words are split at white space and
    A-Z is lower-cased.  A document with fewer words has its whole sequence as its only
    run.  One without words (null, empty or blank text) is linked with nothing.

    Returns a row for each row of ``docs``: the id column, n_shingles (size of the set) and
    component_id, the smallest id that can be reached over links, its own included.
    Repeated rows are near copies of each other.  Other columns of ``docs`` aren't read."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    labelled = written(set_labels(docs, shingle), "set-labels")

    tile = Window.partitionBy("tile")
    in_tile = (tile_members(docs, shingle, percent)
               .withColumns({"first": F.min("label").over(tile), "last": F.max("label").over(tile),
                             "all": F.bit_xor(F.xxhash64("label")).over(tile)})
               .filter("first <> last"))
    # tiles with the same members are one tile
    shared = written(in_tile.select(F.xxhash64("first", "last", "all").alias("tile"), "label").distinct(), "shared-tiles")

    chosen = labelled.groupBy("label").agg(F.min("id").alias("id"))
    wanted = written(chosen.join(shared.select("label").distinct(), "label"), "tile-labels")
    # The joins that ship texts are merge joins at every size; rows stay dealt by id for the next step.
    found = (likely(docs, wanted.select("id")).join(wanted.hint("merge"), "id")
             .withColumn("hash", F.xxhash64("text")).dropDuplicates(["id", "label", "hash"]))
    texts = written(with_bitmaps(found.select("label", "text"), shingle), "tile-texts")

    # First each set meets its likeliest mate of another group, which joins most groups; then
    # all sets that may still link two groups meet.
    grouped, joined = sized(texts).withColumn("component", F.col("label")), None
    for _ in range(ROUNDS):
        nearest = written(nearest_mates(dealt(shared, grouped), percent), "nearest")
        if joined is None:
            # Groups only grow, so a set without a possible mate now won't find one later.
            able = nearest.select("label")
            shared = written(shared.join(able, "label", "left_semi"), "shared-tiles")
            texts = written(texts.join(able, "label", "left_semi"), "tile-texts")
        links = written(links_to_nearest(texts, nearest.filter("mate is not null"), shingle, percent), "links")
        if joined is not None:
            if links.isEmpty():
                break
            links = links.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))
        joined = components(links)
        grouped = (sized(texts).join(joined.withColumnRenamed("node", "label"), "label", "left")
                   .withColumn("component", F.coalesce("component", "label")))
    hopeful = written(hopeful_members(dealt(shared, grouped), percent), "hopeful")
    more = written(links_in_tiles(hopeful.join(texts.select("label", "text").hint("merge"), "label"), shingle, percent), "links")
    if not more.isEmpty():
        joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    groups = (chosen.join(joined.withColumnRenamed("node", "label"), "label", "left")
              .select("label", "id", F.coalesce("component", "label").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(smallest, "component").select("label", "component_id")
    return (labelled.join(named, "label", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Ids are taken to be unique; rows with a null id stay.  All columns are kept."""
    groups = near_copies(docs, id_column, text_column, shingle, percent)
    gone = groups.filter(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(gone, id_column, "left_anti").select(*[quoted(c) for c in docs.columns])


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, percent=90)
