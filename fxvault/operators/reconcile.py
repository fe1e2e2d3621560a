"""Comparing the vault with the stage it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.functions.numbers import fits_vault_rate, vault_rate
from fxvault.operators.observations import with_keys

KEY = ["source", "link_hk", "exchange_rate_hk"]


def stage_against_vault(observations: DataFrame, satellite: DataFrame) -> DataFrame:
    """Per source: keys staged, stored, missing from either side, and stored with an equal or another rate.

    Both sides go through the same aggregates instead of a join, so repeated
    rows and several rates of one key never multiply, and null rates compare as
    equal.
    """
    staged = with_keys(observations).select(
        *KEY, vault_rate(F.col("rate")).alias("rate"), (~fits_vault_rate(F.col("rate"))).alias("too_large"),
        F.lit(True).alias("staged"), F.lit(False).alias("stored"))
    stored = satellite.select(
        F.col("record_source").alias("source"), "link_hk", "exchange_rate_hk", F.col("rate_value").alias("rate"),
        F.lit(False).alias("too_large"), F.lit(False).alias("staged"), F.lit(True).alias("stored"))
    rates = staged.unionByName(stored).groupBy(*KEY, "rate", "too_large").agg(
        F.bool_or("staged").alias("staged"), F.bool_or("stored").alias("stored"))
    keys = rates.groupBy(*KEY).agg(
        F.bool_or("staged").alias("staged"), F.bool_or("stored").alias("stored"),
        F.bool_or(F.col("staged") & F.col("stored")).alias("equal"))
    return keys.groupBy("source").agg(
        F.count_if("staged").alias("n_staged"), F.count_if("stored").alias("n_stored"),
        F.count_if(F.col("staged") & ~F.col("stored")).alias("n_missing"),
        F.count_if(F.col("stored") & ~F.col("staged")).alias("n_unstaged"),
        F.count_if("equal").alias("n_equal"),
        F.count_if(F.col("staged") & F.col("stored") & ~F.col("equal")).alias("n_differing"))
