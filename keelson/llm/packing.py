"""Rows of 64-bit numbers packed into blocks, so that Spark moves few rows of few bytes.

A block is a row (part, size, data).  Its part follows from the keys of its rows, so rows
with one key meet in one part."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.words import mix

BLOCKS = "part int, size long, data binary"
GATHERED = 1 << 20  # rows that are packed together


def pack(*columns: np.ndarray) -> bytes:
    """Compressed columns; they take least when the first one is sorted."""
    table = np.stack([np.ascontiguousarray(c).view(np.int64) for c in columns])
    table[0] = np.diff(table[0], prepend=0)
    return pa.compress(table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def unpack(size: int, data: bytes, width: int) -> np.ndarray:
    """The ``width`` columns of a block as signed numbers."""
    raw = np.frombuffer(pa.decompress(data, width * size * 8, "zstd"), np.uint8).reshape(width, 8, size)
    table = np.ascontiguousarray(raw.transpose(0, 2, 1)).view(np.int64)[..., 0]
    table[0] = np.cumsum(table[0])
    return table


class Columns(tuple):
    """Arrays of 64-bit numbers that are packed on their way to tasks, of which each machine keeps a copy."""

    def __reduce__(self) -> tuple:
        return restored, (len(self[0]), pack(*self), [c.dtype for c in self])


def restored(size: int, data: bytes, types: list[np.dtype]) -> Columns:
    return Columns(c.view(t) for c, t in zip(unpack(size, data, len(types)), types))


def blocks(rows: pa.Table | pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The part and the columns of each block."""
    for part, size, data in zip(*(rows.column(c) for c in ("part", "size", "data"))):
        if data.is_valid:
            yield part.as_py(), unpack(size.as_py(), data.as_buffer(), width)


def together(rows: pa.Table, width: int) -> np.ndarray:
    """The columns of all blocks, one after another."""
    return np.concatenate([np.zeros((width, 0), np.int64), *(columns for _, columns in blocks(rows, width))], 1)


def batch(parts: list[int], packed: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array([len(c[0]) for c in packed], pa.int64()),
         pa.array([pack(*c) for c in packed], pa.binary())], ["part", "size", "data"])


def deal(keys: np.ndarray, parts: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Blocks of the rows of each part, in their order."""
    part = (mix(keys) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    columns = [c[order] for c in columns]
    full = np.flatnonzero(np.diff(ends, prepend=0))
    return batch(full.tolist(), [tuple(c[a:b] for c in columns) for a, b in zip(np.append(0, ends)[full], ends[full])])


def finder(numbers: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that says where each number lies in ``numbers``, or their length for others.

    These are sorted, different and evenly spread, so the first bits of one tell nearly where it is."""
    bits = len(numbers).bit_length() + 1
    shift, padded = np.uint64(64 - bits), np.append(numbers, np.uint64(2**64 - 1))
    starts = np.searchsorted(numbers, np.arange(1 << bits, dtype=np.uint64) << shift).astype(np.int32)

    def find(wanted: np.ndarray) -> np.ndarray:
        at = starts[wanted >> shift]
        low = np.flatnonzero(padded[at] < wanted)
        while len(low):
            at[low] += 1
            low = low[padded[at[low]] < wanted[low]]
        return np.where(padded[at] == wanted, at, len(numbers))

    return find


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Plain rows in larger groups than Spark hands over."""
    held, rows = [], 0
    for some in batches:
        held.append(some)
        rows += some.num_rows
        if rows >= GATHERED:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def repacked(df: DataFrame, width: int, change: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """Each block after ``change(part, *columns)``, which gives columns of the same part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            for part, columns in blocks(some, width):
                yield batch([part], [change(part, *columns)])

    return df.select("part", "size", "data").mapInArrow(run, BLOCKS)
