"""The flat exchange-rate history over the vault, and what reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MART_COLUMNS = ["source", "currency_pair", "rate_type", "rate", "rate_date", "rate_timestamp"]


def newest_first(mart: DataFrame) -> DataFrame:
    """Newest rate date first (unknown dates before all), then newest time, then labels."""
    return mart.orderBy(
        F.col("rate_date").desc_nulls_first(),
        F.col("rate_timestamp").desc_nulls_first(),
        F.col("source").asc_nulls_last(),
        F.col("currency_pair").asc_nulls_last(),
        F.col("rate_type").asc_nulls_last(),
    )


def resolve_labels(satellite: DataFrame, links: DataFrame, pairs: DataFrame,
                   rate_types: DataFrame) -> DataFrame:
    """Satellite rows with readable labels; rows whose parents are missing keep null labels.

    Hubs and links hold one row per key and stay small, so the three left
    joins broadcast them and the satellite is never shuffled for them.
    """
    link = links.select("link_hk", "currency_pair_hk", "rate_type_hk")
    pair = pairs.select("currency_pair_hk", F.col("currency_pair_id").alias("currency_pair"))
    kind = rate_types.select("rate_type_hk", F.col("rate_type_id").alias("rate_type"))
    return (satellite.join(link, "link_hk", "left")
            .join(pair, "currency_pair_hk", "left")
            .join(kind, "rate_type_hk", "left")
            .select(F.col("record_source").alias("source"), "currency_pair", "rate_type",
                    F.col("rate_value").alias("rate"), "rate_date", "rate_timestamp"))


def rate_mart(satellite: DataFrame, links: DataFrame, pairs: DataFrame,
              rate_types: DataFrame) -> DataFrame:
    """One row per satellite row, newest first."""
    return newest_first(resolve_labels(satellite, links, pairs, rate_types))


def latest_rates(mart: DataFrame) -> DataFrame:
    """Newest rate per (source, pair, rate type): greatest time, then greatest rate, nulls last.

    ``max`` over a struct is a plain aggregate, so each task pre-aggregates and
    a hot source or pair never lands whole in one task.
    """
    labelled = mart.filter(F.col("currency_pair").isNotNull() & F.col("rate_type").isNotNull())
    newest = F.max(F.struct(
        F.col("rate_timestamp"), F.col("rate").isNotNull().alias("has_rate"),
        F.col("rate"), F.col("rate_date")))
    grouped = labelled.groupBy("source", "currency_pair", "rate_type").agg(
        newest.alias("newest"), F.count(F.lit(1)).alias("n_rows"))
    return grouped.select("source", "currency_pair", "rate_type",
                          F.col("newest.rate").alias("rate"),
                          F.col("newest.rate_date").alias("rate_date"),
                          F.col("newest.rate_timestamp").alias("rate_timestamp"), "n_rows")


def mart_view_sql(satellite: list[str], links: list[str], pairs: list[str],
                  rate_types: list[str]) -> str:
    """The mart as SQL over the files and folders of the vault tables, so a view always reads the current rows."""
    def rows(paths: list[str]) -> str:
        return "(" + " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths) + ")"

    return f"""
SELECT s.record_source AS source, p.currency_pair_id AS currency_pair,
       t.rate_type_id AS rate_type, s.rate_value AS rate, s.rate_date, s.rate_timestamp
FROM {rows(satellite)} s
LEFT JOIN {rows(links)} l ON l.link_hk = s.link_hk
LEFT JOIN {rows(pairs)} p ON p.currency_pair_hk = l.currency_pair_hk
LEFT JOIN {rows(rate_types)} t ON t.rate_type_hk = l.rate_type_hk
ORDER BY s.rate_date DESC NULLS FIRST, s.rate_timestamp DESC NULLS FIRST,
         source ASC NULLS LAST, currency_pair ASC NULLS LAST, rate_type ASC NULLS LAST
"""


def publish_view(spark: SparkSession, namespace: str, view: str, query_sql: str) -> str:
    """Create the mart namespace if absent, then create or replace the view."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    name = f"`{namespace}`.`{view}`"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query_sql}")
    return name
