"""How far the vault lags the stage: watermarks, pending rows and rows the watermark skips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.functions.keys import link_key, satellite_key
from fxvault.functions.numbers import fits_vault_rate
from fxvault.operators import observations as O
from fxvault.operators.checks import MAX_LENGTH, NOT_NULL, PRECISION
from fxvault.operators.vault import SATELLITE_KEY
from fxvault.schemas import FIXINGS, MAX_PAIR_CODE, MAX_SOURCE_NAME, QUOTES, SPECS, StageSpec


def source_watermark(rate_sources: DataFrame, satellite: DataFrame) -> DataFrame:
    """Each configured source's watermark, and whether it was ever loaded."""
    marks = O.source_watermarks(satellite).withColumnRenamed("record_source", "source")
    return rate_sources.select("source").join(marks, "source", "left").select(
        "source", O.watermark_or_start(F.col("watermark")).alias("watermark"),
        F.col("watermark").isNotNull().alias("loaded"))


def _keyed_rows(stage: DataFrame, spec: StageSpec) -> DataFrame:
    """Stage rows with the satellite keys of each of their rate types."""
    sides = F.array(*[F.lit(rate_type) for rate_type, _ in spec.rate_columns])
    exploded = stage.withColumn("rate_type", F.explode(sides))
    return exploded.withColumns({
        "link_hk": link_key(F.col("currency_code"), F.col("exchange_name"), F.col("rate_type")),
        "exchange_rate_hk": satellite_key(F.col("currency_code"), F.col("rate_type"),
                                          F.col("timestamp")),
    })


def _late_candidates(stage: DataFrame, marks: DataFrame) -> DataFrame:
    named = marks.withColumnRenamed("record_source", "exchange_name")
    return stage.join(named, "exchange_name", "inner").filter(
        F.col("timestamp") <= F.col("watermark"))


def _missing_from_satellite(keyed: DataFrame, satellite: DataFrame) -> DataFrame:
    return keyed.join(satellite.select(*SATELLITE_KEY), SATELLITE_KEY, "left_anti")


def late_stage_rows(stage_quotes: DataFrame, stage_fixings: DataFrame,
                    satellite: DataFrame) -> DataFrame:
    """Stage groups at or before their source's watermark that the satellite lacks.

    A group counts once however many rids it has; it is late when any of its
    rate types has no satellite row.
    """
    marks = O.known_watermarks(satellite)
    parts = []
    for spec, stage in zip(SPECS, (stage_quotes, stage_fixings)):
        group_cols = [c for c in O.stage_columns(spec) if c != "rid"]
        groups = _late_candidates(O.distinct_groups(stage, spec), marks)
        missing = _missing_from_satellite(_keyed_rows(groups, spec), satellite)
        late = missing.select(*group_cols, "watermark").distinct()
        parts.append(late.select(F.lit(spec.label).alias("kind"), "exchange_name",
                                 "currency_code", "timestamp", "watermark"))
    return parts[0].unionByName(parts[1])


def _late_row_count(stage: DataFrame, spec: StageSpec, marks: DataFrame,
                    satellite: DataFrame) -> DataFrame:
    """Stage rows (every rid) belonging to late groups."""
    candidates = _late_candidates(stage, marks)
    missing = _missing_from_satellite(_keyed_rows(candidates, spec), satellite)
    return missing.select("rid").distinct().agg(F.count(F.lit(1)).alias("n_late"))


def pending_stage_rows(rate_sources: DataFrame, stage_quotes: DataFrame,
                       stage_fixings: DataFrame, satellite: DataFrame) -> DataFrame:
    """Per configured source: staged groups after its watermark, and their time range."""
    marks = O.known_watermarks(satellite)
    parts = []
    for spec, stage in zip(SPECS, (stage_quotes, stage_fixings)):
        chosen = rate_sources.filter(F.col("kind") == spec.kind).select(
            F.col("source").alias("exchange_name"))
        groups = O.distinct_groups(stage.join(chosen, "exchange_name", "left_semi"), spec)
        new = O.select_new_rows(groups, marks)
        parts.append(new.groupBy(F.col("exchange_name").alias("source")).agg(
            F.count(F.lit(1)).alias("pending"), F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts")))
    pending = parts[0].unionByName(parts[1])
    return rate_sources.select("source").join(pending, "source", "left").select(
        "source", F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
        "first_ts", "last_ts")


def source_load_status(rate_sources: DataFrame, stage_quotes: DataFrame,
                       stage_fixings: DataFrame, satellite: DataFrame) -> DataFrame:
    """Per configured source: watermark, newest staged row, pending and late groups."""
    marks = source_watermark(rate_sources, satellite)
    staged = []
    for spec, stage in zip(SPECS, (stage_quotes, stage_fixings)):
        staged.append(stage.groupBy(F.col("exchange_name").alias("source"))
                      .agg(F.max("timestamp").alias("last_staged"))
                      .withColumn("kind", F.lit(spec.kind)))
    last_staged = staged[0].unionByName(staged[1])
    pending = pending_stage_rows(rate_sources, stage_quotes, stage_fixings, satellite)
    late = (late_stage_rows(stage_quotes, stage_fixings, satellite)
            .groupBy(F.col("exchange_name").alias("source")).agg(F.count(F.lit(1)).alias("late")))
    loaded_ts = satellite.groupBy(F.col("record_source").alias("source")).agg(
        F.max("rate_timestamp").alias("last_loaded_rate_ts"))
    return (rate_sources.select("source", "kind")
            .join(marks, "source", "left")
            .join(last_staged, ["source", "kind"], "left")
            .join(pending.select("source", "pending"), "source", "left")
            .join(late, "source", "left")
            .join(loaded_ts, "source", "left")
            .select("source", "kind", "loaded", "watermark", "last_staged",
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
                    "last_loaded_rate_ts"))


def stage_integrity_report(stage_quotes: DataFrame, stage_fixings: DataFrame,
                           satellite: DataFrame) -> DataFrame:
    """Per stage table: repeats, nulls, bad lengths, out-of-range rates and late rows."""
    marks = O.known_watermarks(satellite)
    parts = []
    for spec, stage in zip(SPECS, (stage_quotes, stage_fixings)):
        any_null = F.lit(False)
        for column in O.stage_columns(spec):
            any_null = any_null | F.col(column).isNull()
        out_of_range = F.lit(False)
        for column in O.rate_columns(spec):
            out_of_range = out_of_range | ~fits_vault_rate(F.col(column))

        def flag(cond):
            return F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0))

        table = F.lit(spec.stage_table).alias("table_name")
        counts = stage.groupBy(table).agg(
            F.count(F.lit(1)).alias("n_rows"),
            flag(any_null).alias("n_null"),
            flag(F.length("currency_code") > MAX_PAIR_CODE).alias("n_long_code"),
            flag(F.length("exchange_name") > MAX_SOURCE_NAME).alias("n_long_name"),
            flag(out_of_range).alias("n_out_of_range"))
        n_groups = O.distinct_groups(stage, spec).groupBy(table).agg(
            F.count(F.lit(1)).alias("n_groups"))
        n_late = _late_row_count(stage, spec, marks, satellite).withColumn(
            "table_name", F.lit(spec.stage_table))
        joined = counts.join(n_groups, "table_name", "full").join(n_late, "table_name", "full")
        parts.append(joined.select(
            "table_name",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            (F.coalesce(F.col("n_rows"), F.lit(0))
             - F.coalesce(F.col("n_groups"), F.lit(0))).cast("bigint").alias("n_repeats"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("n_null", "n_long_code", "n_long_name", "n_out_of_range")],
            F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint").alias("n_late")))
    return parts[0].unionByName(parts[1])


def stage_quarantine_report(quarantine: DataFrame, stage_quotes: DataFrame, stage_fixings: DataFrame) -> DataFrame:
    """Rows held back from the vault per stage table and broken rule, and their distinct polls."""
    rule = {O.NULL_FIELD: NOT_NULL, O.LONG_CODE: MAX_LENGTH, O.LONG_NAME: MAX_LENGTH, O.OUT_OF_RANGE: PRECISION}
    rules = F.array_distinct(F.transform("reasons", lambda r: F.create_map(
        *(F.lit(text) for pair in rule.items() for text in pair))[r]))
    parts = []
    for spec, stage in ((QUOTES, stage_quotes), (FIXINGS, stage_fixings)):
        held = quarantine.filter(F.col("table_name") == spec.stage_table).select("rid", F.explode(rules).alias("reason"))
        poll = F.struct(*(c for c in O.stage_columns(spec) if c != "rid"))
        parts.append(stage.join(held, "rid").groupBy(F.lit(spec.stage_table).alias("table_name"), "reason").agg(
            F.count("*").alias("n_rows"), F.count_distinct(poll).alias("n_polls"),
            F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    return parts[0].unionByName(parts[1])
