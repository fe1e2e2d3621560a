"""Stage tables to long-form observations, with column rules, watermarks and keys.

An observation is ``(source, pair, rate_type, rate, rate_date, rate_timestamp)``:
a quote gives a buy and a sell observation, a fixing one reference observation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.functions.dates import quote_date
from fxvault.functions.keys import (
    link_key,
    pair_key,
    rate_type_key,
    satellite_key,
    timestamp_text,
)
from fxvault.functions.numbers import fits_vault_rate
from fxvault.schemas import MAX_PAIR_CODE, MAX_SOURCE_NAME, START_WATERMARK, StageSpec

# Quarantine reasons of stage rows.
NULL_FIELD = "null_field"
LONG_CODE = "long_code"
LONG_NAME = "long_name"
OUT_OF_RANGE = "out_of_range"

# Sentinel for "take every staged row, ignore the watermark".
ALL_ROWS = None


def stage_columns(spec: StageSpec) -> list[str]:
    extra = [spec.rate_date_column] if spec.rate_date_column else []
    return ["rid", "timestamp", "exchange_name", "currency_code", *extra,
            *[column for _, column in spec.rate_columns]]


def rate_columns(spec: StageSpec) -> list[str]:
    return [column for _, column in spec.rate_columns]


def rule_breaks(spec: StageSpec) -> Column:
    """Array of the column rules a stage row breaks (empty when it may be loaded)."""
    any_null = F.lit(False)
    for column in stage_columns(spec):
        any_null = any_null | F.col(column).isNull()
    out_of_range = F.lit(False)
    for column in rate_columns(spec):
        out_of_range = out_of_range | ~fits_vault_rate(F.col(column))
    checks = [
        (any_null, NULL_FIELD),
        (F.length("currency_code") > MAX_PAIR_CODE, LONG_CODE),
        (F.length("exchange_name") > MAX_SOURCE_NAME, LONG_NAME),
        (out_of_range, OUT_OF_RANGE),
    ]
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def distinct_groups(stage: DataFrame, spec: StageSpec) -> DataFrame:
    """Stage rows counted once per group equal in every column but ``rid``."""
    return stage.select([c for c in stage_columns(spec) if c != "rid"]).distinct()


def to_observations(groups: DataFrame, spec: StageSpec) -> DataFrame:
    """One observation per rate type of each stage row; text is kept exactly."""
    sides = F.array(*[
        F.struct(F.lit(rate_type).alias("rate_type"), F.col(column).alias("rate"))
        for rate_type, column in spec.rate_columns
    ])
    rate_date = (F.col(spec.rate_date_column) if spec.rate_date_column
                 else quote_date(F.col("timestamp")))
    return groups.select(
        F.col("exchange_name").alias("source"),
        F.col("currency_code").alias("pair"),
        F.explode(sides).alias("side"),
        rate_date.alias("rate_date"),
        F.col("timestamp").alias("rate_timestamp"),
    ).select("source", "pair", "side.rate_type", "side.rate", "rate_date", "rate_timestamp")


def stage_observations(stage_quotes: DataFrame, stage_fixings: DataFrame,
                       specs: tuple[StageSpec, StageSpec]) -> DataFrame:
    quotes_spec, fixings_spec = specs
    return to_observations(distinct_groups(stage_quotes, quotes_spec), quotes_spec).unionByName(
        to_observations(distinct_groups(stage_fixings, fixings_spec), fixings_spec))


def with_keys(obs: DataFrame) -> DataFrame:
    """Add the timestamp text and the four vault hash keys."""
    return obs.withColumns({
        "ts_text": timestamp_text(F.col("rate_timestamp")),
        "currency_pair_hk": pair_key(F.col("pair")),
        "rate_type_hk": rate_type_key(F.col("rate_type")),
        "link_hk": link_key(F.col("pair"), F.col("source"), F.col("rate_type")),
        "exchange_rate_hk": satellite_key(F.col("pair"), F.col("rate_type"),
                                          F.col("rate_timestamp")),
    })


def source_watermarks(satellite: DataFrame) -> DataFrame:
    """Greatest satellite ``load_date`` per ``record_source``: one row per loaded source."""
    return satellite.groupBy("record_source").agg(F.max("load_date").alias("watermark"))


def known_watermarks(satellite: DataFrame) -> DataFrame:
    """``source_watermarks`` as a local table: computed once, and small enough to broadcast."""
    return satellite.sparkSession.createDataFrame(source_watermarks(satellite).toArrow())


def may_be_new(sources: DataFrame, watermarks: DataFrame, lookback: timedelta) -> Column:
    """Condition that every new stage row of the sources meets, in literals that reach the scan.

    Sources loaded before have new rows only after the least of their
    watermarks (minus ``lookback``); the others are taken whole.
    """
    marks = (sources.select("source").distinct()
             .join(watermarks, F.col("source") == F.col("record_source"), "left")
             .select("source", F.unix_micros("watermark").alias("micros")).collect())
    loaded = [m.micros for m in marks if m.micros is not None]
    condition = F.col("exchange_name").isin(sorted(m.source for m in marks if m.micros is None))
    if loaded:
        least = min(loaded) - lookback // timedelta(microseconds=1)
        condition = condition | (F.col("timestamp") > F.timestamp_micros(F.lit(least)))
    return condition


def watermark_or_start(watermark: Column) -> Column:
    return F.coalesce(watermark, F.lit(START_WATERMARK).cast("timestamp"))


def select_new_rows(stage: DataFrame, watermarks: DataFrame,
                    lookback: timedelta | None = timedelta(0),
                    until: datetime | None = None) -> DataFrame:
    """Stage rows after their source's watermark (minus ``lookback``).

    ``lookback=None`` takes every row. ``until`` caps the batch at a cut-off,
    inclusive. The watermark table has one row per loaded source.
    """
    rows = stage
    if until is not None:
        rows = rows.filter(F.col("timestamp") <= F.lit(until))
    if lookback is ALL_ROWS:
        return rows
    marks = watermarks.select(F.col("record_source").alias("exchange_name"), "watermark")
    bound = watermark_or_start(F.col("watermark"))
    if lookback:
        bound = bound - F.expr(f"INTERVAL {int(lookback.total_seconds() * 1_000_000)} MICROSECONDS")
    return (rows.join(marks, "exchange_name", "left")
            .filter(F.col("timestamp") > bound)
            .drop("watermark"))
