"""Aligns the tokens that two tokenizers make of the same texts.

Vocabulary A is byte-level and given as JSON text; vocabulary B is a sentence-piece model.
Both encode a text completely.  Neither has tokens that go on past a blank before a visible
character, so texts are cut there into windows.  Windows repeat, as words do, so each is encoded
and aligned once and found again by its text.

Within a window, tokens form groups: the shortest runs of A and B tokens that cover the same
bytes.  An A token and a B token are linked where they share bytes.  How often two ids are
linked is counted over all texts; tasks look the counts up in the written table, a bounded
piece of it at a time."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.annotate import annotate
from keelson.llm.byte_pairs import PATTERN
from keelson.llm.store import written
from keelson.llm.word_ids import default_vocabulary
from keelson.llm.words import slices
from keelson.session import shared_uri

REMEMBERED = 400_000  # distinct windows kept by a task before it starts afresh
TOGETHER = 20_000  # new windows aligned at once
LONGEST = 100  # characters of a window worth remembering
UNEVEN = re.compile(r"^ | (?:\s|$)").search  # texts with blanks that begin no word
CUT = re.compile(r"(?<=[^ ]) (?=\S)").split
PAIRS = 8_000_000  # counted pairs that a task holds at a time
ALIGNMENT = "struct<n_a: long, n_b: long, groups: string, links: binary>"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it is a
    visible Latin-1 character, else the next unused character from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabularies:
    """Two vocabularies as their files' contents, which every task gets."""
    a: str
    b: bytes

    def sizes(self) -> tuple[int, int]:
        """One more than the highest id of each."""
        return len(self.a_bytes()), len(self.b_bytes())

    def a_bytes(self) -> list[bytes]:
        file, byte = json.loads(self.a), byte_alphabet()
        names = file["model"]["vocab"] | {token["content"]: token["id"] for token in file["added_tokens"]}
        out = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            out[i] = bytes(byte[c] for c in name)
        return out

    def a_encoder(self, names: list[bytes]):
        """Encodes ordinary text by A.  Its ids give the order of the merges, as those of
        byte-level vocabularies do; special tokens are never made."""
        from tiktoken import Encoding
        special = {token["id"] for token in json.loads(self.a)["added_tokens"]}
        ranks = {piece: i for i, piece in enumerate(names) if piece and i not in special}
        return Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def b_model(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=self.b)

    def b_bytes(self) -> list[bytes]:
        model = self.b_model()
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes.fromhex(n[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode()
                for n in names]

    def pair_type(self) -> str:
        """The smallest type for a pair of ids, which is b * (size of A) + a."""
        a, b = self.sizes()
        return "<u4" if a * b <= 1 << 32 else "<u8"


class Aligner:
    """Aligns the tokens of many texts at a time."""

    def __init__(self, words: Vocabularies):
        names = words.a_bytes(), words.b_bytes()
        self.a, self.b, self.pair_type = words.a_encoder(names[0]), words.b_model(), words.pair_type()
        self.pieces = [pa.array(own, pa.binary()) for own in names]
        self.sizes = [np.array([*map(len, own)], np.int64) for own in names]
        # the ids as text, each twice: inside its part of a group and at the end of that
        self.ids = pa.array([f"{i}{sign}" for own, signs in zip(names, (",|", ",;")) for i in range(len(own)) for sign in signs])
        # with B tokens that go on past a blank, only whole texts can be encoded apart
        self.crossing = any(re.search(rb"[^ ] ", name) for name in names[1])
        self.windows: dict[str, tuple[str, bytes, int, int] | None] = {}

    def cut(self, text: str) -> list[str]:
        """The windows of a text, without the blank that each begins with."""
        if self.crossing:
            return [text]
        return CUT(text) if UNEVEN(text) else text.split(" ")

    def spelled(self, which: int, tokens: np.ndarray, counts: list[int]) -> list[bytes]:
        """The bytes of each window's tokens."""
        data = self.pieces[which].take(pa.array(tokens)).buffers()[2]
        ends = np.concatenate([[0], np.cumsum(self.sizes[which][tokens])])[np.cumsum([0, *counts])].tolist()
        return [*map((data.to_pybytes() if data else b"").__getitem__, map(slice, ends, ends[1:]))]

    def learn(self, windows: list[str]) -> None:
        """Align the tokens of new windows; None stands for those that the tokens don't spell."""
        for start in range(0, len(windows), TOGETHER):
            some = windows[start:start + TOGETHER]
            spaced = [f" {window}" for window in some]
            ids = [[*map(self.a, spaced)], self.b.encode(some, num_threads=1)]
            flat = [np.fromiter(chain.from_iterable(own), np.int64) for own in ids]
            counts = [[*map(len, own)] for own in ids]
            able = [x == y == text.encode() for x, y, text in zip(*map(self.spelled, (0, 1), flat, counts), spaced)]
            if not all(able):
                self.windows.update(dict.fromkeys(some))
                flat = [own[np.repeat(able, n)] for own, n in zip(flat, counts)]
                some, *counts = ([*compress(x, able)] for x in (some, *counts))
            if some:
                self.windows.update(zip(some, zip(*self.aligned(*flat, np.cumsum(counts[0]), np.cumsum(counts[1])), *counts)))

    def aligned(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[list[str], list[bytes]]:
        """Groups and links of windows whose tokens spell the same bytes; the cuts say how many
        tokens there are up to the end of each window."""
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.union1d(a_ends, b_ends)  # between two of these lies one link
        links = b[np.searchsorted(b_ends, ends)] * len(self.sizes[0]) + a[np.searchsorted(a_ends, ends)]
        packed, size = links.astype(self.pair_type).tobytes(), np.dtype(self.pair_type).itemsize
        link_cuts = [0, *(size * (np.searchsorted(ends, a_ends[a_cuts - 1]) + 1)).tolist()]

        # A group's A tokens stand before its B tokens, so each moves behind the others' earlier ones.
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        a_groups, b_groups = (np.cumsum(last) - last for last in (a_last, b_last))
        signed = np.zeros(len(a) + len(b), np.int64)
        signed[np.arange(len(a)) + np.concatenate([[0], np.flatnonzero(b_last) + 1])[a_groups]] = 2 * a + a_last
        signed[np.arange(len(b)) + (np.flatnonzero(a_last) + 1)[b_groups]] = 2 * (len(self.sizes[0]) + b) + b_last
        texts = self.ids.take(pa.array(signed))
        at = np.frombuffer(texts.buffers()[1], np.int32, len(signed) + 1)[a_cuts + b_cuts].tolist()
        groups = map(texts.buffers()[2].to_pybytes().decode().__getitem__, map(slice, [0, *at], [end - 1 for end in at]))
        return [*groups], [*map(packed.__getitem__, map(slice, link_cuts, link_cuts[1:]))]

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self.windows) > REMEMBERED:
            self.windows.clear()
        cut = [self.cut(text) if text else [] for text in texts.to_pylist()]
        new = [*set().union(*cut).difference(self.windows)]
        self.learn(new)
        rows = []
        for windows in cut:
            found = [*map(self.windows.__getitem__, windows)]
            groups, links, n_a, n_b = zip(*found) if found and None not in found else ((), (), (), ())
            rows.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
        for window in new:
            if len(window) > LONGEST:
                del self.windows[window]
        kinds = {"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string(), "links": pa.binary()}
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.values())], [*kinds])


def align_tokens(docs: DataFrame, words: Vocabularies, text_column: str = "text", new: str = "alignment") -> DataFrame:
    """``docs`` with the aligned tokens of each whole text, as ALIGNMENT.

    A encodes the text behind a blank, which B adds by itself; names of special tokens are
    ordinary text.  ``groups`` reads "a1,a2|b1;a3|b2,b3": the ids of A and B tokens that cover
    the same bytes.  ``links`` packs one pair of ids for each A and B token that share bytes.
    Null and empty texts, and texts that the tokens don't spell exactly, have no tokens.  All
    other columns stay."""
    return annotate(docs, text_column, new, ALIGNMENT, lambda: Aligner(words))


def pair_counts(links: DataFrame, words: Vocabularies, column: str = "links") -> DataFrame:
    """(pair, n, best): how often ids are linked in all texts, and whether that is the most
    that any A id has with this B id.  Tasks count their own links first."""
    kind, a_size = words.pair_type(), words.sizes()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, kind), np.zeros(0, np.int64)
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])
        for batch in batches:
            for some in slices(batch, "links", 4 << 20):
                new, n = np.unique(np.frombuffer(b"".join(some.column("links").to_pylist()), kind), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
                if len(pairs) > PAIRS:
                    yield pack()
                    pairs, counts = pairs[:0], counts[:0]
        yield pack()

    most = F.max("n").over(Window.partitionBy("b"))  # at most as many rows as A has ids
    return (links.select(F.col(column).alias("links")).mapInArrow(run, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.expr(f"pair div {a_size}"))
            .select("pair", "n", (F.col("n") == most).alias("best")))


class PairTable:
    """The counted pairs from their files, sorted, ``PAIRS`` at a time."""

    def __init__(self, files: list[str], kind: str):
        self.files, self.kind, self.whole = files, kind, None

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if self.whole:
            yield self.whole
            return
        held, size, number = [], 0, 0
        for uri in self.files:
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(1 << 20):
                    held.append([batch.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "n", "best")])
                    size += batch.num_rows
                    if size > PAIRS:
                        yield self.sorted(held)
                        held, size, number = [], 0, number + 1
        if held:
            last = self.sorted(held)
            if not number:
                self.whole = last  # all there is; no need to read it again
            yield last

    def sorted(self, held: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs, n, best = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(pairs)
        return pairs[order].astype(self.kind), n[order], best[order]


def score_links(aligned: DataFrame, counts: DataFrame, words: Vocabularies) -> DataFrame:
    """``aligned`` with, for the links of each row, ``n_best``, those whose pair is the commonest
    one of its B id, and ``count_sum``, the sum of the counts of all their pairs.

    ``counts`` is a written table of ``pair_counts``; the tasks read its files."""
    files, kind = [shared_uri(aligned.sparkSession, file) for file in sorted(counts.inputFiles())], words.pair_type()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PairTable(files, kind)
        for batch in batches:
            for some in slices(batch, "links", 4 << 20):
                packed = some.column("links").to_pylist()
                links = np.frombuffer(b"".join(packed), kind)
                ends = np.cumsum([0, *map(len, packed)]) // links.itemsize
                sums = np.zeros((2, len(packed)), np.int64)
                for pairs, n, best in table.pieces():
                    place = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                    found = pairs[place] == links
                    for k, values in enumerate((best, n)):
                        total = np.concatenate([[0], np.cumsum(np.where(found, values[place], 0), dtype=np.int64)])
                        sums[k] += total[ends[1:]] - total[ends[:-1]]
                yield pa.RecordBatch.from_arrays([*some.columns, *map(pa.array, sums)],
                                                 [*some.schema.names, "n_best", "count_sum"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(run, f"{kinds}, n_best long, count_sum long")


def alignment_digests(docs: DataFrame, words: Vocabularies) -> DataFrame:
    """Align the tokens of (doc_id, text) and sum them up, one row per document.

    Texts without tokens have zeros and an empty digest; an empty table gives no rows."""
    own = lambda name: F.col(f"alignment.{name}")
    size = np.dtype(words.pair_type()).itemsize
    aligned = written(align_tokens(docs.select("doc_id", "text"), words).select(
        "doc_id", own("n_a").alias("n_a"), own("n_b").alias("n_b"),
        F.when(own("groups") == "", 0).otherwise(F.regexp_count(own("groups"), F.lit(";")) + 1).cast("long").alias("n_groups"),
        (F.length(own("links")) / size).cast("long").alias("n_links"),
        F.when(own("groups") == "", "").otherwise(F.sha2(own("groups"), 256)).alias("groups_sha256"),
        own("links").alias("links")), "token-alignment", compression="zstd")
    counts = written(pair_counts(aligned, words), "token-pairs")
    return score_links(aligned, counts, words).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents, aligned between the installed byte-level and sentence-piece vocabularies."""
    with open(default_vocabulary(), encoding="utf-8") as a, \
            open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as b:
        words = Vocabularies(a.read(), b.read())
    return alignment_digests(spark.read.parquet(f"{root}/documents.parquet"), words)
