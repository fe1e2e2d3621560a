"""Integrity checks that the storage does not enforce: keys, references, column rules.

Each check is an aggregate or anti join over whole tables; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.functions.numbers import fits_vault_rate
from fxvault.operators import observations as O
from fxvault.schemas import (
    FIXINGS,
    MAX_PAIR_CODE,
    MAX_PAIR_ID,
    MAX_RATE_TYPE_ID,
    MAX_RECORD_SOURCE,
    MAX_SOURCE_NAME,
    QUOTES,
)

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
PRECISION = "precision"

VAULT_TABLE_NAMES = ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values")


def _key_counts(table_name: str, df: DataFrame, key: Column, present: Column) -> DataFrame:
    return (df.filter(present).groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "n_rows"))


def duplicate_keys(stage_quotes: DataFrame, stage_fixings: DataFrame, pairs: DataFrame,
                   rate_types: DataFrame, links: DataFrame, satellite: DataFrame) -> DataFrame:
    """Primary-key values found in at least two rows of their table."""
    parts = [
        _key_counts("stage_quotes", stage_quotes, F.col("rid"), F.col("rid").isNotNull()),
        _key_counts("stage_fixings", stage_fixings, F.col("rid"), F.col("rid").isNotNull()),
        _key_counts("vault_pairs", pairs, F.col("currency_pair_hk"),
                    F.col("currency_pair_hk").isNotNull()),
        _key_counts("vault_rate_types", rate_types, F.col("rate_type_hk"),
                    F.col("rate_type_hk").isNotNull()),
        _key_counts("vault_links", links, F.col("link_hk"), F.col("link_hk").isNotNull()),
        _key_counts("vault_rate_values", satellite,
                    F.concat_ws("|", "link_hk", "exchange_rate_hk"),
                    F.col("link_hk").isNotNull() & F.col("exchange_rate_hk").isNotNull()),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _orphans(relation: str, child: DataFrame, child_key: str, parent: DataFrame,
             parent_key: str) -> DataFrame:
    counts = (child.filter(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")))
    known = parent.select(F.col(parent_key).alias("key_value")).filter(
        F.col("key_value").isNotNull())
    return counts.join(known, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), "key_value", "n_rows")


def orphan_keys(pairs: DataFrame, rate_types: DataFrame, links: DataFrame,
                satellite: DataFrame) -> DataFrame:
    """References from links to hubs and from satellite rows to links that point to nothing."""
    return (_orphans("link_pair", links, "currency_pair_hk", pairs, "currency_pair_hk")
            .unionByName(_orphans("link_rate_type", links, "rate_type_hk", rate_types,
                                  "rate_type_hk"))
            .unionByName(_orphans("satellite_link", satellite, "link_hk", links, "link_hk")))


def _violations(table_name: str, df: DataFrame, row_key: str,
                rules: list[tuple[str, str, Column]]) -> DataFrame:
    broken = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for column, rule, cond in rules
    ])
    found = df.select(F.col(row_key).cast("string").alias("row_key"),
                      F.filter(broken, lambda v: v.isNotNull()).alias("broken"))
    return found.select(F.lit(table_name).alias("table_name"), "row_key",
                        F.explode("broken").alias("v")).select(
        "table_name", "row_key", "v.column_name", "v.rule")


def _not_null(columns) -> list[tuple[str, str, Column]]:
    return [(c, NOT_NULL, F.col(c).isNull()) for c in columns]


def _too_long(column: str, limit: int) -> tuple[str, str, Column]:
    return (column, MAX_LENGTH, F.length(column) > limit)


def _imprecise(column: str) -> tuple[str, str, Column]:
    return (column, PRECISION, ~fits_vault_rate(F.col(column)))


def column_violations(stage_quotes: DataFrame, stage_fixings: DataFrame, pairs: DataFrame,
                      rate_types: DataFrame, links: DataFrame, satellite: DataFrame) -> DataFrame:
    """One row per broken not-null, length or precision rule per row."""
    quote_rules = (_not_null(O.stage_columns(QUOTES))
                   + [_too_long("exchange_name", MAX_SOURCE_NAME),
                      _too_long("currency_code", MAX_PAIR_CODE)]
                   + [_imprecise(c) for c in O.rate_columns(QUOTES)])
    fixing_rules = (_not_null(O.stage_columns(FIXINGS))
                    + [_too_long("exchange_name", MAX_SOURCE_NAME),
                       _too_long("currency_code", MAX_PAIR_CODE)]
                    + [_imprecise(c) for c in O.rate_columns(FIXINGS)])
    source_rule = _too_long("record_source", MAX_RECORD_SOURCE)
    parts = [
        _violations("stage_quotes", stage_quotes, "rid", quote_rules),
        _violations("stage_fixings", stage_fixings, "rid", fixing_rules),
        _violations("vault_pairs", pairs, "currency_pair_hk",
                    _not_null(["currency_pair_hk"])
                    + [_too_long("currency_pair_id", MAX_PAIR_ID), source_rule]),
        _violations("vault_rate_types", rate_types, "rate_type_hk",
                    _not_null(["rate_type_hk"])
                    + [_too_long("rate_type_id", MAX_RATE_TYPE_ID), source_rule]),
        _violations("vault_links", links, "link_hk", _not_null(["link_hk"]) + [source_rule]),
        _violations("vault_rate_values", satellite, "exchange_rate_hk",
                    _not_null(["exchange_rate_hk"]) + [source_rule]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def vault_integrity_report(pairs: DataFrame, rate_types: DataFrame, links: DataFrame,
                           satellite: DataFrame, duplicates: DataFrame, orphans: DataFrame,
                           violations: DataFrame) -> DataFrame:
    """Per vault table and check: the number of violations beside the table's row count."""
    dup = (duplicates.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("check_name", F.lit("duplicate_key")))
    table_of_relation = (F.when(F.col("relation") == "satellite_link", F.lit("vault_rate_values"))
                         .otherwise(F.lit("vault_links")))
    orph = (orphans.groupBy(table_of_relation.alias("table_name"))
            .agg(F.sum("n_rows").alias("n")).withColumn("check_name", F.lit("orphan")))
    col_v = (violations.filter(F.col("table_name").isin(*VAULT_TABLE_NAMES))
             .groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("check_name", F.lit("column")))
    found = dup.unionByName(orph).unionByName(col_v)
    sizes = None
    for name, df in zip(VAULT_TABLE_NAMES, (pairs, rate_types, links, satellite)):
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name))
        sizes = part if sizes is None else sizes.unionByName(part)
    grid = sizes.withColumn("check_name", F.explode(F.array(
        F.lit("duplicate_key"), F.lit("orphan"), F.lit("column"))))
    return grid.join(found, ["table_name", "check_name"], "left").select(
        "table_name", "check_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_violations"),
        F.col("n_rows").cast("bigint").alias("n_rows"))


def satellite_key_collisions(satellite: DataFrame) -> DataFrame:
    """Satellite keys shared by two or more links, with the sources involved."""
    return (satellite.groupBy("exchange_rate_hk").agg(
        F.count_distinct("link_hk").alias("n_links"),
        F.array_sort(F.collect_set("record_source")).alias("sources"))
        .filter(F.col("n_links") >= 2)
        .select("exchange_rate_hk", F.col("n_links").cast("bigint").alias("n_links"), "sources"))


def repeated_fixing_dates(stage_fixings: DataFrame) -> DataFrame:
    """Bank fixings staged more than once for one source, pair and rate date."""
    groups = O.distinct_groups(stage_fixings, FIXINGS).filter(F.col("rate_date").isNotNull())
    return (groups.groupBy("exchange_name", "currency_code", "rate_date").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_distinct("rate").alias("n_rates"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
        .filter(F.col("n_polls") >= 2)
        .select("exchange_name", "currency_code", "rate_date",
                F.col("n_polls").cast("bigint"), F.col("n_rates").cast("bigint"),
                "first_ts", "last_ts"))
