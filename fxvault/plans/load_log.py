"""A log of what every load brought, from which later loads take their watermarks.

The log has few rows per load, so finding a source's newest load doesn't need
the satellite. Each load adds its own entries and rewrites none. An entry
counts all rows that the satellite has for its source and load time, so an entry
that a stopped load never wrote comes with its repetition, and of two entries
for the same load the fuller one holds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.operators.observations import source_watermarks
from fxvault.plans.warehouse import LOAD_LOG, Warehouse


def entries(satellite: DataFrame) -> DataFrame:
    """One entry per source and load time of some satellite rows."""
    return satellite.groupBy("record_source", "load_date").agg(
        F.count("*").alias("n_rows"), F.min("rate_timestamp").alias("first_rate_ts"),
        F.max("rate_timestamp").alias("last_rate_ts"))


def start(wh: Warehouse) -> None:
    """Make the log for a vault that has none yet; this reads the whole satellite, once."""
    if not wh.exists(LOAD_LOG):
        wh.append(LOAD_LOG, entries(wh.read("vault_rate_values")))


def add_load(wh: Warehouse, load_ts: datetime) -> None:
    """Log what the satellite holds of one load time; the filter lets the scan skip all other loads' files."""
    if wh.exists(LOAD_LOG):
        brought = wh.read("vault_rate_values").filter(F.col("load_date") == F.lit(load_ts).cast("timestamp"))
        wh.append(LOAD_LOG, entries(brought))


def read(wh: Warehouse) -> DataFrame:
    """The log, one row per source and load time."""
    return wh.read(LOAD_LOG).groupBy("record_source", "load_date").agg(
        F.max("n_rows").alias("n_rows"), F.min("first_rate_ts").alias("first_rate_ts"),
        F.max("last_rate_ts").alias("last_rate_ts"))


def watermarks(wh: Warehouse) -> DataFrame:
    """Greatest load time per source as a local table, from the log if there is one."""
    logged = wh.root and wh.exists(LOAD_LOG)
    marks = source_watermarks(wh.read(LOAD_LOG if logged else "vault_rate_values"))
    return wh.spark.createDataFrame(marks.toArrow())
