"""Byte-level byte-pair encoding: texts to token ids and back.

A text is split by a pattern; the bytes of each piece are folded by ranked merges, lowest
rank and leftmost first, until no neighbouring pair is in the rank table.  Decoding joins
the bytes of the ids.  Distinct pieces are merged once and remembered by each worker."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.annotate import annotate

# The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DECODED = 1 << 20  # ids decoded at a time
REMEMBERED = 400_000  # distinct pieces kept by a worker before it starts afresh


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece; a heap finds the next merge, so long pieces stay cheap."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins at each place
    rank = [ranks.get(piece[i:i + 2]) for i in range(n - 1)] + [None]  # of a part joined with the next one
    heap = [(r, i) for i, r in enumerate(rank) if r is not None]
    heapq.heapify(heap)
    while heap:
        r, i = heapq.heappop(heap)
        if rank[i] != r:
            continue  # one of the two parts has grown or gone since
        gone = end[i]
        after = end[i] = end[gone]
        rank[gone] = None
        if after < n:
            before[after] = i
        for k in (i, before[i]):
            if k >= 0:
                rank[k] = ranks.get(piece[k:end[end[k]]]) if end[k] < n else None
                if rank[k] is not None:
                    heapq.heappush(heap, (rank[k], k))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return tuple(ids)


class Pieces(dict):
    """Token ids by piece, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = ids = merge(piece.encode(), self.ranks)
        return ids


_KNOWN: dict[int, Pieces] = {}


def known_pieces(ranks: dict[bytes, int]) -> Pieces:
    """The pieces merged so far by this Python process; later tasks of a worker use them too."""
    key = hash(frozenset(ranks.items()))
    if key not in _KNOWN:
        _KNOWN.clear()  # one vocabulary at a time
        _KNOWN[key] = Pieces(ranks)
    return _KNOWN[key]


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
           ids_column: str = "token_ids", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with a column of token ids of each whole text.

    A null text counts as empty and has no ids.  There are no special tokens: their names
    are ordinary text.  All other columns stay."""
    def start():
        split, known = regex.compile(pattern).findall, known_pieces(ranks)

        def ids_of(texts: pa.Array) -> pa.Array:
            found, ends = [np.zeros(0, np.int32)], [0]
            for text in texts.to_pylist():
                found.append(np.array(list(chain.from_iterable(map(known.__getitem__, split(text or "")))), np.int32))
                ends.append(ends[-1] + len(found[-1]))
                if len(known) > REMEMBERED:
                    known.clear()
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

        return ids_of

    return annotate(docs, text_column, ids_column, "array<int>", start)


def decode(tokens: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
           ids_column: str = "token_ids") -> DataFrame:
    """(id, token_ids, decoded): the bytes that each row's ids stand for; null ids give none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces[i] = piece
        sizes, pieces = np.array([len(piece) for piece in pieces], np.int64), pa.array(pieces, pa.binary())
        for batch in batches:
            counts = np.cumsum(pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(counts // DECODED)) + 1).tolist(), batch.num_rows]
            for some in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                lists = some.column("ids")
                ids = lists.flatten()
                ends = np.cumsum(np.concatenate([[0], pc.list_value_length(lists).fill_null(0)]))
                at = np.cumsum(np.concatenate([[0], sizes[ids]]))[ends]  # where the bytes of each row begin
                texts = pa.Array.from_buffers(pa.binary(), len(lists), [
                    None, pa.py_buffer(at.astype(np.int32)), pieces.take(ids).buffers()[2] or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([some.column("id"), lists, texts], ["id", "ids", "decoded"])

    kind = tokens.schema[id_column].dataType.simpleString()
    return (tokens.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
            .mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")
            .select(F.col("id").alias(id_column), F.col("ids").alias(ids_column), "decoded"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, decode the ids again, and return the digests of both.

    Per row of ``docs``: doc_id, n_tokens, ids_sha256 (decimal ids joined by blanks) and
    decoded_sha256 (the decoded bytes)."""
    return decode(encode(docs.select("doc_id", "text"), ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, by the installed vocabulary."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), read_ranks(default_ranks()))
