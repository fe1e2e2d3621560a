"""Cash rates of exchanges beside the bank reference rates in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cash_vs_reference(mart: DataFrame) -> DataFrame:
    """Mean daily buy and sell rate of each exchange, against each bank's rate for the pair on that day.

    A bank rate holds from its date until the bank's next one. Rates are first
    reduced to one per bank, pair and day; a window over those days then finds
    the rate in force, so no join compares ranges of dates.
    """
    rows = mart.dropna().distinct()
    banks = (rows.filter("rate_type = 'reference'")
             .groupBy(F.col("source").alias("bank"), "currency_pair", "rate_date")
             .agg(F.max(F.struct("rate_timestamp", "rate")).alias("newest"))
             .select("bank", "currency_pair", "rate_date",
                     F.struct(F.col("newest.rate").alias("rate"), F.col("rate_date").alias("date")).alias("reference")))
    cash = (rows.filter("rate_type in ('buy', 'sell')")
            .groupBy("source", "currency_pair", "rate_type", "rate_date")
            .agg(F.count("*").alias("n_rates"), F.sum("rate").cast("double").alias("total")))
    asked = (cash.select("currency_pair", "rate_date").distinct()
             .join(banks.select("bank", "currency_pair").distinct(), "currency_pair")
             .withColumn("reference", F.lit(None).cast(banks.schema["reference"].dataType)))
    so_far = (Window.partitionBy("bank", "currency_pair").orderBy("rate_date")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = (banks.unionByName(asked)
                .withColumn("newest", F.max(F.struct("reference.date", "reference.rate")).over(so_far))
                .filter("reference is null and newest.date is not null"))
    cash_rate, reference = F.col("total") / F.col("n_rates"), F.col("newest.rate")
    return cash.join(in_force.drop("reference"), ["currency_pair", "rate_date"]).select(
        "source", "bank", "currency_pair", "rate_type", "rate_date", "n_rates", cash_rate.alias("cash_rate"),
        reference.alias("reference_rate"), F.col("newest.date").alias("reference_date"),
        F.try_divide(cash_rate, reference.cast("double")).alias("ratio"))
