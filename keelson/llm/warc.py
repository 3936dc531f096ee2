"""WARC archives written from and read into a table of record chunks.

A payload travels as rows of (record, chunk number), so neither writer nor reader holds a
whole record: both stream chunk after chunk and carry the SHA-256 along.  Archives are
gzip files with one member per record, as the format advises.  A payload that occurred
before is written as a revisit, which names the record that has it.

Each task writes archives under fresh names and reports them in its rows.  Only reported
archives are read, so files that a lost or repeated task left behind do no harm."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.store import written
from keelson.session import new_run_dir

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 128 << 20  # compressed; a task starts a new archive beyond that
READ_TASKS = 10_000  # at most; fewer archives than that are read by a task each
LEAST_REVISIT_BYTES = 100  # shorter payloads are cheaper to repeat than to refer to
RECORD = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, "
          "chunk int, last boolean, digest string, data binary")


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of the records to write for (page_id, url, html), in the order of their record.

    Of pages with equal payloads the one with the smallest id keeps the payload."""
    page = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    page = page.withColumn("payload_digest", F.sha2("payload", 256))
    firsts = page.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    size = F.length("payload")
    repeats = (size >= LEAST_REVISIT_BYTES) & (F.col("page_id") != F.col("first_id"))
    return (page.join(firsts, "payload_digest")
            .select("page_id", "url", "payload_digest", size.cast("long").alias("payload_bytes"),
                    F.when(repeats, F.col("first_id")).alias("refers_to"),
                    F.when(repeats, F.lit(b"")).otherwise(F.col("payload")).alias("payload"))
            .withColumn("chunks", F.greatest(F.lit(1), F.ceil(F.length("payload") / chunk_bytes)).cast("int"))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("page_id", "url", "payload_digest", "payload_bytes", "refers_to", "chunk",
                    (F.col("chunk") == F.col("chunks") - 1).alias("last"),
                    F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data")))


def record_head(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """Everything in a record that stands before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = lambda i: f"<{RECORD}{'' if i is None else i}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
              "WARC-Date": date, "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]+", "%20", url or ""),
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(http) + (size if refers_to is None else 0)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``page_chunks`` below ``folder``, a URI that all executors share.

    Returns the archives: (archive, records)."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, records, packer = None, "", 0, None
        report = lambda: pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())], ["archive", "records"])
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                if row["chunk"] == 0:
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(packer.compress(record_head(*(row[k] for k in (
                        "page_id", "url", "payload_digest", "payload_bytes", "refers_to")), date)))
                out.write(packer.compress(row["data"]))
                if row["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    records += 1
                    if out.tell() > ARCHIVE_BYTES:
                        out.close()
                        yield report()
                        out = None
        if out is not None:
            out.close()
            yield report()

    return written(chunks.mapInArrow(run, "archive string, records long"), "warc-archives")


class Unpacked:
    """The bytes of a gzip file of many members, as lines or pieces."""

    def __init__(self, stream):
        self.stream, self.gzip, self.held, self.packed = stream, zlib.decompressobj(31), bytearray(), b""

    def more(self) -> bool:
        """Unpack up to one chunk more; false at the end of the file."""
        while True:
            if self.gzip.eof:
                self.packed, self.gzip = self.gzip.unused_data + self.packed, zlib.decompressobj(31)
            self.packed = self.packed or self.stream.read(CHUNK_BYTES)
            if not self.packed:
                return False
            new = self.gzip.decompress(self.packed, CHUNK_BYTES)
            self.packed = self.gzip.unconsumed_tail
            if new:
                self.held += new
                return True

    def lines(self) -> list[str]:
        """The lines up to the next empty one; none at the end of the file."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return []
        head = self.held[:end].decode()
        del self.held[:end + 4]
        return head.split("\r\n")

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces of a chunk at most."""
        while size:
            if not self.held and not self.more():
                raise ValueError("the archive ends inside a record")
            piece = bytes(self.held[:min(size, CHUNK_BYTES)])
            del self.held[:len(piece)]
            size -= len(piece)
            yield piece


def fields(lines: list[str]) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def archive_chunks(stream) -> Iterator[dict]:
    """The records of one archive as rows of CHUNKS.  ``digest`` is that of the payload up
    to and with this chunk; a revisit has one row without data and its payload's digest."""
    archive = Unpacked(stream)
    while lines := archive.lines():
        head = fields(lines)
        http_lines = archive.lines()
        http, size = fields(http_lines), int(head["content-length"]) - len("\r\n".join(http_lines).encode()) - 4
        row = {"record_id": head["warc-record-id"], "record_type": head["warc-type"],
               "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
               "payload_bytes": int(http["content-length"]), "chunk": 0}
        expected = head["warc-payload-digest"].removeprefix("sha256:")
        if row["record_type"] == "revisit":
            yield row | {"last": True, "digest": expected, "data": b""}
        else:
            digest, left = hashlib.sha256(), size
            for piece in archive.pieces(size) if size else [b""]:
                digest.update(piece)
                left -= len(piece)
                yield row | {"last": not left, "digest": digest.hexdigest(), "data": piece}
                row["chunk"] += 1
            if digest.hexdigest() != expected:
                raise ValueError(f"the payload of {row['record_id']} differs from its digest")
        if b"".join(archive.pieces(4)) != b"\r\n\r\n":
            raise ValueError(f"{row['record_id']} does not end where its length says")


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk rows of all records in a table of archives (column archive: their URIs)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNKS.split(", ")]
        types = dict(zip(names, [pa.string()] * 4 + [pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.binary()]))
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], types[n]) for n in names], names)
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for row in archive_chunks(stream):
                        rows.append(row)
                        held += len(row["data"]) + 500
                        if held > 4 * CHUNK_BYTES:
                            yield pack(rows)
                            rows, held = [], 0
                    yield pack(rows)

    tasks = max(1, min(archives.count(), READ_TASKS))
    return archives.select("archive").repartitionByRange(tasks, "archive").mapInArrow(run, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write a record for each page, read the archives back and report each record.

    ``pages`` has page_id, url and html; a null html is an empty payload, a null url an
    empty address.  Rows that repeat the id of the record with their payload are written
    whole.  Returns page_id, payload_bytes, payload_digest (SHA-256 of the full payload),
    record_type and refers_to (the page_id of the record that has a revisit's payload)."""
    folder = new_run_dir(pages.sparkSession, "warc")
    archives = write_archives(page_chunks(pages), folder if ":" in folder else f"file://{folder}")
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, '<{RECORD}(-?[0-9]+)>', 1) as bigint)")
    return read_archives(archives).filter("last").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages as WARC records, read back from their archives."""
    return archived_pages(spark.read.parquet(f"{root}/pages.parquet"))


PAGE_ARCHIVES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
             min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
      FROM pages)
"""
