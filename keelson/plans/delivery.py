"""Delivery of keyed messages: published to their topic, landed in the lake, counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.contracts import Contract
from keelson.plans import landing
from keelson.plans.publish import publish
from keelson.plans.transactions import Run


def deliver(messages: DataFrame, contract: Contract, run: Run, run_id: int,
            servers: str | None = None) -> tuple[DataFrame, int]:
    """Publish ``messages`` (key, value, year, month, day and more) to the contract's topic and
    land what was published as JSON lines below its prefix.

    The lines of an earlier attempt with this ``run_id`` are replaced.  Returns the delivered
    messages and their number; unequal counts of published and landed ones raise."""
    spark, log = messages.sparkSession, f"{run.dir}/topic/{contract.contract_id}"
    produced = Observation()
    publish(messages.observe(produced, F.count("*").alias("rows")), contract.topic, dump_path=log, servers=servers)
    count = produced.get["rows"]
    others = StructType([f for f in messages.schema if f.name not in ("key", "value")])
    sent = spark.read.schema(others.add("key", "binary").add("value", "binary")).parquet(log).select(
        *[F.col(c).cast("string").alias(c) if c in ("key", "value") else c for c in messages.columns])
    if not count:
        return sent, 0
    lines = run.prefix_path(contract)
    landing.land_lines(sent, lines, run_id=run_id)
    landed = landing.read_lines(spark, lines, with_run=True).filter(F.col("run_id") == run_id).count()
    if landed != count:
        raise RuntimeError(f"published {count} records but landed {landed}")
    return sent, landed
