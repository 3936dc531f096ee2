"""Token ids in compact binary files that give any token or range without unpacking a block.

An id is cut into bytes, lowest first.  Level 0 holds the first byte of every id, level 1 the
second byte of those ids that have one, and so on.  A bitmap beside each level marks the ids
that go on, and a directory counts the marks before every ``BLOCK`` bits, so the place of an
id's next byte is one look-up and one small count away.

A file is, in little-endian order: the magic bytes, the number of levels (4 bytes), the length
of each level (8 bytes each), then for each level its bytes, its bitmap (lowest bit first) and
its directory (8 bytes each)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.store import written
from keelson.llm.word_ids import default_vocabulary, word_ids
from keelson.llm.words import slices
from keelson.session import new_run_dir, shared_uri

MAGIC = b"TOKENS01"
BLOCK = 512  # bits counted by one directory entry
FILE_TOKENS = 16 << 20  # a task starts a new file beyond that
END_ID = 2  # closes each document


def pack_tokens(ids: np.ndarray) -> bytes:
    """The file content for an array of unsigned 32-bit ids."""
    lengths, parts = [], []
    while len(ids) or not lengths:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        lengths.append(len(ids))
        parts += [ids.astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(counts) - counts).astype("<i8").tobytes()]
        ids = ids[more] >> 8
    return b"".join([MAGIC, len(lengths).to_bytes(4, "little"), np.array(lengths, "<i8").tobytes(), *parts])


class TokenFile:
    """Reads tokens from a file's content: bytes, or a memory map that loads only what is used."""

    def __init__(self, content):
        if bytes(content[:8]) != MAGIC:
            raise ValueError("not a token file")
        count = int.from_bytes(content[8:12], "little")
        lengths, at, self.levels = np.frombuffer(content, "<i8", count, 12).tolist(), 12 + 8 * count, []
        for n in lengths:
            level = []
            for kind, size in ((np.uint8, n), (np.uint8, -(-n // 8)), ("<i8", -(-n // BLOCK))):
                level.append(np.frombuffer(content, kind, size, at))
                at += level[-1].nbytes
            self.levels.append(level)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def going_on(self, level: int, place: int) -> int:
        """How many ids before ``place`` of a level have a byte in the next one."""
        _, bits, counts = self.levels[level]
        if place // BLOCK == len(counts):  # just behind the last block
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        block = place // BLOCK * BLOCK
        return int(counts[place // BLOCK]) + int(np.unpackbits(
            bits[block // 8:-(-place // 8)], count=place - block, bitorder="little").sum())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids at places ``start`` up to, not including, ``end``."""
        out = np.zeros(end - start, np.uint32)
        whose = np.arange(end - start)
        for level, (low, bits, _) in enumerate(self.levels):
            out[whose] |= low[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start].astype(bool)
            whose = whose[more]
            if not len(whose):
                break
            start = self.going_on(level, start)
            end = start + len(whose)
        return out


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text", file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and write the ids below ``folder``, a
    URI that all executors share, in ascending order of the documents' ids.

    Returns the index, one row per document: id, file, place of the first token in the file,
    n_tokens, and part and number, which give the order of the files.  A null text is empty;
    rows with a null id come first; rows with equal ids stay apart, in the order of their texts.
    Only files that the index names count: a repeated task writes new ones."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, base) = word_ids(vocabulary, plain=False), fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        part, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], np.uint32).tobytes()
        held, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                out.write(pack_tokens(np.frombuffer(b"".join(held), np.uint32)))
            counts = np.array([len(b) // 4 for b in held], np.int64)
            same = lambda value, kind: pa.array([value] * len(held), kind)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), same(f"{folder}/{name}", pa.string()), pa.array(np.cumsum(counts) - counts),
                 pa.array(counts), same(part, pa.int32()), same(number, pa.int32())],
                ["id", "file", "place", "n_tokens", "part", "number"])

        for batch in batches:
            for some in slices(batch, "text", 1 << 20):
                held += [b + end for b in encoder.packed([t or "" for t in some.column("text").to_pylist()])]
                ids.append(some.column("id"))
                size += sum(map(len, held[-some.num_rows:]))
                if size > 4 * file_tokens:
                    yield close()
                    held, ids, size, number = [], [], 0, number + 1
        if held:
            yield close()

    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    return written(ordered.mapInArrow(
        run, f"id {id_type}, file string, place long, n_tokens long, part int, number int"), "token-index")


def read_tokens(index: DataFrame) -> DataFrame:
    """``index`` with the ids of each document, read back from the files.

    Column token_bytes holds them as little-endian unsigned 32-bit integers, one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, content = None, None
        for batch in batches:
            for some in (batch.slice(a, 1000) for a in range(0, batch.num_rows, 1000)):
                found = []
                for file, place, count in zip(*(some.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
                    if file != name:
                        store, path = fs.FileSystem.from_uri(file)
                        with store.open_input_stream(path, compression=None) as stream:
                            name, content = file, TokenFile(stream.read())
                    found.append(content.tokens(place, place + count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(found, pa.binary())],
                                                 [*some.schema.names, "token_bytes"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(run, f"{kinds}, token_bytes binary")


def file_starts(index: DataFrame) -> DataFrame:
    """(part, number, file_start): how many ids all earlier files hold together.

    The running total goes over the files, of which there is one for ``FILE_TOKENS`` ids."""
    files = index.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))


def stored_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write the tokens of (doc_id, text), read them back and report each document.

    Per row: doc_id, start (ids of all documents before it), n_tokens with the closing id, and
    the CRC-32 of the ids read.  An empty table gives no rows."""
    spark = docs.sparkSession
    index = write_token_files(docs, shared_uri(spark, new_run_dir(spark, "token-files")), vocabulary)
    read = read_tokens(index).select(
        "id", "part", "number", "place", (F.length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"))
    return read.join(file_starts(index), ["part", "number"]).select(
        F.col("id").alias("doc_id"), (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token files by the installed vocabulary, read back."""
    with open(default_vocabulary(), encoding="utf-8") as file:
        return stored_tokens(spark.read.parquet(f"{root}/documents.parquet"), file.read())
