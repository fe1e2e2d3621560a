"""Requests to rate sources: bank URLs by poll date, and all requests that poll schedules call for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.functions.cron import fires_on, minutes_of_day
from fxvault.functions.dates import request_date_text

DATE_SLOT = "{date}"
CURRENCY_SLOT = "{currency_id}"
# A request id is a hash of source and pair, then the minute of the poll since 1970.
SERIES_BITS, MINUTE_BITS = 37, 26


def rate_request_urls(rate_sources: DataFrame, currency_refs: DataFrame, first_poll: date,
                      last_poll: date) -> DataFrame:
    """Every active bank source and pair, for every poll date from ``first_poll`` to ``last_poll``.

    Each reference row generates its own date sequence, starting no earlier than
    the day the pair was first quoted, so no join multiplies rows.
    """
    banks = rate_sources.filter((F.col("kind") == "xml") & F.col("active")).select(
        "source", "url_template")
    refs = (currency_refs.filter(F.col("currency_id").isNotNull())
            .select("source", "pair", "currency_id", "quoted_since")
            .distinct())
    start = F.greatest(F.lit(first_poll), F.col("quoted_since"))
    dated = refs.join(banks, "source").filter(start <= F.lit(last_poll)).select(
        "source", "pair", "currency_id", "url_template",
        F.explode(F.sequence(start, F.lit(last_poll))).alias("poll_date"))
    with_dates = dated.withColumn("request_date", F.date_add(F.col("poll_date"), 1))
    url = F.replace(
        F.replace(F.col("url_template"), F.lit(DATE_SLOT), request_date_text(F.col("request_date"))),
        F.lit(CURRENCY_SLOT), F.col("currency_id"))
    return with_dates.select("source", "pair", "poll_date", "request_date", url.alias("url"))


def scheduled_requests(rate_sources: DataFrame, currency_refs: DataFrame, first: date, last: date) -> DataFrame:
    """Every request that the active sources' poll schedules call for from ``first`` to ``last``, in UTC.

    A pair is polled from the day it was first quoted. Bank pairs without a
    currency id are left out. ``payload_id`` combines a hash of source and pair
    with the minute of the poll, so a request has the same id in every run; two
    pairs with one hash would stop the job.
    """
    sources = rate_sources.filter("active").select("source", "kind", "url_template", "poll_cron")
    polled = (currency_refs.select("source", "pair", "currency_id", "quoted_since").distinct()
              .join(sources, "source")
              .filter((F.col("kind") != "xml") | F.col("currency_id").isNotNull())
              .withColumn("series", F.shiftrightunsigned(F.xxhash64("source", "pair"), 64 - SERIES_BITS)))
    if polled.groupBy("series").agg(F.count_distinct("source", "pair").alias("n")).filter("n > 1").limit(1).count():
        raise ValueError("two pairs share a request series; their requests can't be told apart")
    # Many sources share one schedule, so each expression is read once.
    days = F.filter(F.sequence(F.lit(first), F.lit(last)), lambda day: fires_on(F.col("poll_cron"), day))
    polls = (sources.select("poll_cron").distinct()
             .select("poll_cron", minutes_of_day(F.col("poll_cron")).alias("minutes"), F.explode(days).alias("day")))
    timed = (polled.join(polls, "poll_cron").filter("day >= quoted_since")
             .withColumn("minute", F.explode("minutes"))
             .withColumn("minute", F.unix_date("day").cast("long") * 1440 + F.col("minute")))
    url = F.replace(
        F.replace(F.col("url_template"), F.lit(DATE_SLOT), request_date_text(F.date_add("day", 1))),
        F.lit(CURRENCY_SLOT), F.coalesce("currency_id", F.lit(CURRENCY_SLOT)))
    return timed.select((F.shiftleft("series", MINUTE_BITS) + F.col("minute")).alias("payload_id"), "source", "pair",
                        F.timestamp_seconds(F.col("minute") * 60).alias("poll_time"), url.alias("url"))
