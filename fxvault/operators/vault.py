"""Hub, link and satellite deltas of a batch of observations.

Each key is a function of the observation itself, so no delta needs a lookup
of another: pairs, rate types and links are computed straight from the batch
and anti-joined with what the vault already holds. Hubs and links stay small
(pairs x sources x rate types), so Spark broadcasts them on its own size check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.functions.keys import rate_type_key
from fxvault.functions.numbers import vault_rate
from fxvault.operators.observations import with_keys

SATELLITE_KEY = ["link_hk", "exchange_rate_hk"]
OBSERVED = ["source", "pair", "rate_type", "rate_timestamp"]
# What one poll of a source for a pair shares.
POLL = ["source", "pair", "rate_timestamp"]


def _lineage(load_ts: datetime):
    return F.lit(load_ts).cast("timestamp").alias("load_date")


def hub_pair_delta(obs: DataFrame, hub: DataFrame, load_ts: datetime) -> DataFrame:
    """Unseen pairs, each recorded from the least source name bringing it."""
    pairs = obs.groupBy("pair", "currency_pair_hk").agg(F.min("source").alias("record_source"))
    fresh = pairs.join(hub.select("currency_pair_hk"), "currency_pair_hk", "left_anti")
    return fresh.select("currency_pair_hk", F.col("pair").alias("currency_pair_id"),
                        _lineage(load_ts), "record_source")


def declared_rate_types(sources: DataFrame) -> DataFrame:
    """``(source, rate_type)`` for every rate type a source declares."""
    return sources.select("source", F.explode("rate_types").alias("rate_type"))


def hub_rate_type_delta(declared: DataFrame, hub: DataFrame, load_ts: datetime) -> DataFrame:
    """Declared rate types absent from the hub; rate types are shared by all sources."""
    types = (declared.groupBy("rate_type").agg(F.min("source").alias("record_source"))
             .withColumn("rate_type_hk", rate_type_key(F.col("rate_type"))))
    fresh = types.join(hub.select("rate_type_hk"), "rate_type_hk", "left_anti")
    return fresh.select("rate_type_hk", F.col("rate_type").alias("rate_type_id"),
                        _lineage(load_ts), "record_source")


def link_delta(obs: DataFrame, links: DataFrame, load_ts: datetime) -> DataFrame:
    """Unseen links of pair, source and rate type, one row per key.

    The key joins its texts without a separator, so two links may share one:
    pair USDRU of source Bank, and USDRUB of ank. The least source and pair then
    stand for both.
    """
    candidates = obs.select("link_hk", "source", "pair", "currency_pair_hk", "rate_type_hk").distinct()
    fresh = candidates.join(links.select("link_hk"), "link_hk", "left_anti")
    kept = fresh.groupBy("link_hk").agg(
        F.min(F.struct("source", "pair", "currency_pair_hk", "rate_type_hk")).alias("least"))
    return kept.select("link_hk", "least.currency_pair_hk", "least.rate_type_hk", _lineage(load_ts),
                       F.col("least.source").alias("record_source"))


def satellite_candidates(obs: DataFrame) -> DataFrame:
    """One row per satellite key of the batch, with its keys, least rate and greatest rate.

    Two different rates for one key must stop the load. Source, pair, rate type
    and time determine the satellite key and are determined by it, so the batch
    is grouped by them and hashed afterwards: one shuffle, without sorts or hash
    texts. Stage rows equal but for ``rid`` fall together here. Hubs and links
    derive from the result.
    """
    return with_keys(rounded(obs).groupBy(*OBSERVED).agg(
        F.min("rate_value").alias("rate_value"), F.max("rate_value").alias("greatest_rate"),
        F.min("rate_date").alias("rate_date"), F.max("rate_date").alias("greatest_date")))


def conflicting(candidates: DataFrame) -> DataFrame:
    """Candidates whose key has more than one rate."""
    return candidates.filter(F.col("rate_value") < F.col("greatest_rate"))


def conflicting_polls(candidates: DataFrame) -> DataFrame:
    """(source, pair, rate_timestamp) of every poll staged with two rates, or two rate dates, for one rate type."""
    unlike = (F.col("rate_value") < F.col("greatest_rate")) | (F.col("rate_date") < F.col("greatest_date"))
    return candidates.filter(unlike).select(*POLL).distinct()


def key_conflicts(obs: DataFrame) -> DataFrame:
    """The satellite keys with more than one rounded rate, and how many each has."""
    counted = rounded(obs).groupBy(*OBSERVED).agg(F.count_distinct("rate_value").alias("n_rates"))
    return with_keys(counted.filter(F.col("n_rates") > 1)).select(
        "link_hk", "exchange_rate_hk", *OBSERVED, "n_rates")


def rounded(obs: DataFrame) -> DataFrame:
    """Observations with the rate as the vault stores it."""
    return obs.withColumn("rate_value", vault_rate(F.col("rate")))


def absent_from(candidates: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose key the target lacks.

    The target is first narrowed to the keys the batch could hit (a semi join
    that broadcasts the batch keys when they are small), so a small batch never
    shuffles the whole target.
    """
    hit = target.select(*keys).join(candidates.select(*keys), keys, "left_semi")
    return candidates.join(hit, keys, "left_anti")


def satellite_delta(candidates: DataFrame, satellite: DataFrame, load_ts: datetime) -> DataFrame:
    """Satellite rows for the batch keys not stored yet.

    The satellite key contains the rate's time, so only rows in the batch's time
    range can match; that range reaches the Parquet scan as two literals.
    """
    times = candidates.agg(F.min("rate_timestamp").alias("first"), F.max("rate_timestamp").alias("last")).first()
    satellite = satellite.filter(F.col("rate_timestamp").between(F.lit(times["first"]), F.lit(times["last"])))
    fresh = absent_from(candidates, satellite, SATELLITE_KEY)
    return fresh.select("exchange_rate_hk", "link_hk", "rate_value", "rate_date",
                        "rate_timestamp", _lineage(load_ts),
                        F.col("source").alias("record_source"))
