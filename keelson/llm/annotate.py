"""A new column worked out from whole texts, batch by batch, while all other columns pass by."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import slices


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``docs`` has a column of that name in any case."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def quoted(name: str) -> str:
    """A column name as written in expressions, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def annotate(docs: DataFrame, text_column: str, new: str, kind: str, start: Callable[[], Callable[[pa.Array], pa.Array]],
             slice_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with column ``new`` of type ``kind``.

    Each task calls ``start`` once and then what it returns for every array of texts, which
    holds about ``slice_bytes`` or a single longer text.  A column called ``new`` is replaced."""
    rest = [c for c in docs.columns if c not in (text_column, new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, "text", slice_bytes):
                yield pa.RecordBatch.from_arrays([*part.columns, work(part.column("text"))], ["rest", "text", "new"])

    # numbered fields, so that no column name can clash or need quoting
    packed = docs.select(F.struct(F.lit(0).alias("f"), *[F.col(quoted(c)).alias(f"f{n}") for n, c in enumerate(rest)]).alias("rest"),
                         F.col(text_column).alias("text"))
    done = packed.mapInArrow(run, f"rest {packed.schema['rest'].dataType.simpleString()}, text string, new {kind}")
    place = {c: F.col("rest")[f"f{n}"] for n, c in enumerate(rest)} | {text_column: F.col("text")}
    return done.select(*[place[c].alias(c) for c in docs.columns if c != new], F.col("new").alias(new))
