"""Appending extracted quotes and fixings to the stage, and rejected payloads to quarantine."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.operators import extract as X
from fxvault.plans.warehouse import Warehouse

RANDOM_IDS = "random"
DERIVED_IDS = "derived"


class RejectedPayloads(RuntimeError):
    """Strict staging found payloads that yield no rate; nothing was written."""


@dataclass
class StageResult:
    quotes: DataFrame      # staged quote rows with payload_id
    fixings: DataFrame     # staged fixing rows with payload_id
    rejects: DataFrame     # payload quarantine rows of this run
    counts: dict


def derived_rid(kind: str, payload_id: Column) -> Column:
    """A UUID-formatted id that one payload always gets, so replays stage nothing twice."""
    digest = F.md5(F.concat(F.lit(f"fxvault-stage-{kind}-"), payload_id.cast("string")))
    return F.lower(F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
        F.concat(F.lit("3"), F.substring(digest, 14, 3)),
        F.concat(F.lit("8"), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12)))


def random_rid() -> Column:
    """A random version-4 UUID per row, like the stage's column default."""
    return F.expr("uuid()")


def _with_rid(rows: DataFrame, kind: str, ids: str) -> DataFrame:
    rid = derived_rid(kind, F.col("payload_id")) if ids == DERIVED_IDS else random_rid()
    return rows.withColumn("rid", rid)


def _time_range(rows: DataFrame, column: str):
    bounds = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return bounds.lo, bounds.hi


def _within(df: DataFrame, column: str, bounds) -> DataFrame:
    """Existing rows in the batch's time range; a literal range that reaches the Parquet scan.

    Exact for rows keyed by payload: copies of a payload share ``fetched_at``,
    which is the staged ``timestamp``.
    """
    lo, hi = bounds
    if lo is None:
        return df.limit(0)
    return df.filter(F.col(column).between(F.lit(lo), F.lit(hi)))


def _absent(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    hit = existing.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(hit, key, "left_anti")


def stage_payloads(wh: Warehouse, readings: DataFrame, work_dir: str,
                   ids: str = RANDOM_IDS, strict: bool = False) -> StageResult:
    """Stage every payload that yields a rate; quarantine the others with their reason.

    ``readings`` is the output of :func:`fxvault.operators.extract.payload_readings`;
    it is written once, narrow (no page bodies), and every append reads that copy.
    With ``strict`` the run fails before any write if any payload is rejected.
    Derived ids make a repeated run over the same payloads add nothing; the
    check reads only existing rows in the batch's time range. Random ids are
    new by construction and are appended as they are.
    """
    wh.ensure()
    spark = readings.sparkSession
    readings_path = os.path.join(work_dir, "readings")
    readings.write.mode("overwrite").parquet(readings_path)
    readings = spark.read.schema(readings.schema).parquet(readings_path)
    if strict and readings.filter(F.col("outcome") != X.OK).limit(1).count():
        raise RejectedPayloads("some payloads yield no rate; nothing was staged")
    quotes = _with_rid(X.quote_rows(readings), "quote", ids)
    fixings = _with_rid(X.fixing_rows(readings), "fixing", ids)
    rejects = readings.filter(F.col("outcome") != X.OK).select(
        "payload_id", "source", "pair", "status", "fetched_at", F.col("outcome").alias("reason"))

    quotes_path = os.path.join(work_dir, "quotes")
    fixings_path = os.path.join(work_dir, "fixings")
    quotes.write.mode("overwrite").parquet(quotes_path)
    fixings.write.mode("overwrite").parquet(fixings_path)
    quotes = spark.read.schema(quotes.schema).parquet(quotes_path)
    fixings = spark.read.schema(fixings.schema).parquet(fixings_path)

    bounds = _time_range(readings, "fetched_at")
    if ids == DERIVED_IDS:
        quotes_new = _absent(quotes, _within(wh.read("stage_quotes"), "timestamp", bounds), "rid")
        fixings_new = _absent(fixings, _within(wh.read("stage_fixings"), "timestamp", bounds),
                              "rid")
    else:
        quotes_new, fixings_new = quotes, fixings
    counts = {
        "stage_quotes": wh.append("stage_quotes", quotes_new),
        "stage_fixings": wh.append("stage_fixings", fixings_new),
    }
    staged = quotes.select("payload_id", F.lit("quote").alias("kind"), "rid",
                           F.col("timestamp").alias("fetched_at")).unionByName(
        fixings.select("payload_id", F.lit("fixing").alias("kind"), "rid",
                       F.col("timestamp").alias("fetched_at")))
    counts["payload_log"] = wh.append("payload_log", _absent(
        staged, _within(wh.read("payload_log"), "fetched_at", bounds), "payload_id"))
    fresh_rejects = _absent(
        rejects, _within(wh.read("payload_quarantine"), "fetched_at", bounds), "payload_id")
    counts["payload_quarantine"] = wh.append("payload_quarantine", fresh_rejects)
    return StageResult(quotes=quotes, fixings=fixings, rejects=rejects, counts=counts)


def staged_payloads(wh: Warehouse) -> DataFrame:
    """Every staged payload with its stage row, tagged quote or fixing."""
    log = wh.read("payload_log")
    quotes = wh.read("stage_quotes").select(
        "rid", "timestamp", "exchange_name", "currency_code",
        F.col("purchase_rate").alias("buy"), F.col("sale_rate").alias("sell"),
        F.lit(None).cast("decimal(38,18)").alias("rate"), F.lit(None).cast("date").alias("rate_date"))
    fixings = wh.read("stage_fixings").select(
        "rid", "timestamp", "exchange_name", "currency_code",
        F.lit(None).cast("decimal(38,18)").alias("buy"),
        F.lit(None).cast("decimal(38,18)").alias("sell"), "rate", "rate_date")
    rows = quotes.unionByName(fixings)
    return log.join(rows, "rid").select("kind", "payload_id", "timestamp", "exchange_name",
                                        "currency_code", "buy", "sell", "rate", "rate_date")


def payload_lineage(log: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every staged row of a payload log with the payload it was read from."""
    requests = payloads.select("payload_id", "source", "pair", "url").dropDuplicates(["payload_id"])
    table = F.when(F.col("kind") == "quote", "stage_quotes").otherwise("stage_fixings")
    return log.join(requests, "payload_id").select(
        table.alias("table_name"), "rid", "payload_id", "source", "pair", "url", "fetched_at")


def new_work_dir(wh: Warehouse, label: str) -> str:
    return os.path.join(wh.root, "_staging", f"{label}-{uuid.uuid4().hex[:8]}")
