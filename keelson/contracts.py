"""Dataset contracts: the parameters of one load, read from the contracts table.

A contract is configuration, a handful of rows, so it is read to the driver as plain
values.  Enumerations are lower-cased on load so that ``WATERMARK`` means watermark mode.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import tables

DEFAULT_DELIMITER = ","
DEFAULT_TIMEOUT_SECONDS = 180

SOURCE_TYPES = ("rdbms", "flat_file")
LOAD_MODES = ("full", "watermark")
WATERMARK_TYPES = ("timestamp", "integer")
FILE_TYPES = ("json", "csv")


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    nullable: bool = True


@dataclass(frozen=True)
class Contract:
    contract_id: int
    entity_name: str
    version: str
    source_type: str
    primary_keys: tuple
    fields: tuple
    load_mode: str = "watermark"
    watermark_column: Optional[str] = None
    watermark_type: Optional[str] = None
    initial_watermark_value: Optional[str] = None
    file_path: Optional[str] = None
    file_type: Optional[str] = None
    delimiter: Optional[str] = None
    fetch_size: Optional[int] = None
    topic: Optional[str] = None
    prefix: Optional[str] = None
    flush_message_count: Optional[int] = None
    flush_interval_seconds: Optional[int] = None
    ingestion_timeout_seconds: Optional[int] = None

    @property
    def field_names(self) -> list:
        return [f.name for f in self.fields]

    @property
    def csv_delimiter(self) -> str:
        return self.delimiter or DEFAULT_DELIMITER

    @property
    def timeout_seconds(self) -> int:
        t = self.ingestion_timeout_seconds
        return DEFAULT_TIMEOUT_SECONDS if t is None else t

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @staticmethod
    def from_row(row) -> "Contract":
        d = row.asDict(recursive=True)
        def low(v):
            return v.lower() if isinstance(v, str) else v

        return Contract(
            contract_id=d["contract_id"],
            entity_name=d["entity_name"],
            version=d["version"],
            source_type=low(d["source_type"]),
            primary_keys=tuple(d.get("primary_keys") or ()),
            fields=tuple(Field(f["name"], low(f["type"]), True if f["nullable"] is None else f["nullable"])
                         for f in (d.get("fields") or ())),
            load_mode=low(d.get("load_mode")),
            watermark_column=d.get("watermark_column"),
            watermark_type=low(d.get("watermark_type")),
            initial_watermark_value=d.get("initial_watermark_value"),
            file_path=d.get("file_path"),
            file_type=low(d.get("file_type")),
            delimiter=d.get("delimiter"),
            fetch_size=d.get("fetch_size"),
            topic=d.get("topic"),
            prefix=d.get("prefix"),
            flush_message_count=d.get("flush_message_count"),
            flush_interval_seconds=d.get("flush_interval_seconds"),
            ingestion_timeout_seconds=d.get("ingestion_timeout_seconds"),
        )


def contracts_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "dataset_contracts")


def load_contract(spark: SparkSession, root: str, contract_id: int) -> Contract:
    """Read one contract version by id."""
    rows = contracts_table(spark, root).where(F.col("contract_id") == contract_id).collect()
    if not rows:
        raise KeyError(f"no contract {contract_id}")
    return Contract.from_row(rows[0])


def load_all(spark: SparkSession, root: str) -> list:
    """All contract versions, ordered by id (the table holds a few rows per dataset)."""
    return [Contract.from_row(r) for r in contracts_table(spark, root).orderBy("contract_id").collect()]
