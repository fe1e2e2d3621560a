"""From raw HTTP responses to rates: response filters, page and document readers, rejects.

Every reader is a narrow, per-row projection, so extraction never shuffles the
large ``body`` column. Copies of one payload (equal ``payload_id``) read
identically, so they are collapsed afterwards on the small extracted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.functions.dates import effective_date
from fxvault.functions.html import (
    anchor_elements,
    anchor_href,
    anchor_text,
    href_contains,
    matching_elements,
)
from fxvault.functions.numbers import comma_decimal
from fxvault.functions.xml import xml_reading

OK_STATUS = 200

# Reasons a payload yields no rate, in the order they are tested.
HTTP_STATUS = "http_status"
MALFORMED = "malformed"
UNAVAILABLE = "unavailable"
BAD_NUMBER = "bad_number"
OK = "ok"

# A quote needs a buy anchor and a sell anchor.
MIN_QUOTE_ANCHORS = 2


def ok_responses(payloads: DataFrame) -> DataFrame:
    """Responses with HTTP status exactly 200; every row and column kept as is."""
    return payloads.filter(F.col("status") == OK_STATUS)


def source_kinds(rate_sources: DataFrame) -> DataFrame:
    return rate_sources.select("source", "kind")


def pair_hrefs(currency_refs: DataFrame) -> DataFrame:
    """One href substring per (source, pair); repeated reference rows are copies.

    Copies are equal rows, so a plain ``distinct`` (a hash aggregate) suffices.
    """
    return currency_refs.select("source", "pair", "href_part").distinct()


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read several times, evaluated once per row.

    The values pass through a generator, which the optimizer never inlines
    into the expressions that read them.
    """
    packed = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _with_kind(payloads: DataFrame, rate_sources: DataFrame) -> DataFrame:
    return payloads.join(source_kinds(rate_sources), "source", "inner")


def _ok_body(kind: str) -> Column:
    ok = (F.col("kind") == kind) & (F.col("status") == OK_STATUS)
    return F.when(ok, F.col("body"))


def _html_readings(pages: DataFrame) -> DataFrame:
    html = pages.filter(F.col("kind") == "html")
    matched = computed_once(
        html, matched=matching_elements(anchor_elements(_ok_body("html")), F.col("href_part")))
    first_two = computed_once(
        matched,
        n_anchors=F.size("matched").cast("int"),
        purchase_text=anchor_text(F.get("matched", 0)),
        sale_text=anchor_text(F.get("matched", 1)),
    )
    return first_two.select(
        *_PAYLOAD_COLUMNS, "n_anchors", "purchase_text", "sale_text",
        F.lit(None).cast("boolean").alias("well_formed"),
        F.lit(None).cast("int").alias("n_records"),
        F.lit(None).cast("string").alias("value_text"))


def _xml_readings(pages: DataFrame) -> DataFrame:
    xml = pages.filter(F.col("kind") == "xml")
    read = xml.select(*_PAYLOAD_COLUMNS, xml_reading(_ok_body("xml")).alias("xml"))
    return read.select(
        *_PAYLOAD_COLUMNS,
        F.lit(None).cast("int").alias("n_anchors"),
        F.lit(None).cast("string").alias("purchase_text"),
        F.lit(None).cast("string").alias("sale_text"),
        F.col("xml.well_formed").alias("well_formed"),
        F.col("xml.n_records").alias("n_records"),
        F.col("xml.value_text").alias("value_text"))


_PAYLOAD_COLUMNS = ["payload_id", "source", "pair", "url", "fetched_at", "status", "kind"]


def payload_readings(payloads: DataFrame, rate_sources: DataFrame,
                     currency_refs: DataFrame) -> DataFrame:
    """Everything read from each payload of a configured source, one row per payload_id.

    HTML pages give the matching anchors' count, texts and rates; XML documents
    give well-formedness, the Record count and the first Value. ``outcome`` is
    ``ok`` or the first reason the payload yields no rate. The two kinds are
    read in separate branches of a union, so a job that needs one kind never
    parses the other.
    """
    pages = _with_kind(payloads, rate_sources).join(pair_hrefs(currency_refs),
                                                   ["source", "pair"], "left")
    texts = _html_readings(pages).unionByName(_xml_readings(pages))
    rates = texts.withColumns({
        "purchase_rate": comma_decimal(F.col("purchase_text")),
        "sale_rate": comma_decimal(F.col("sale_text")),
        "rate": comma_decimal(F.col("value_text")),
        "rate_date": effective_date(F.col("fetched_at")),
    })
    html = F.col("kind") == "html"
    outcome = (
        F.when(F.col("status") != OK_STATUS, F.lit(HTTP_STATUS))
        .when(~html & ~F.col("well_formed"), F.lit(MALFORMED))
        .when(html & (F.col("n_anchors") < MIN_QUOTE_ANCHORS), F.lit(UNAVAILABLE))
        .when(~html & (F.col("n_records") == 0), F.lit(UNAVAILABLE))
        .when(~html & F.col("value_text").isNull(), F.lit(MALFORMED))
        .when(html & (F.col("purchase_rate").isNull() | F.col("sale_rate").isNull()),
              F.lit(BAD_NUMBER))
        .when(~html & F.col("rate").isNull(), F.lit(BAD_NUMBER))
        .otherwise(F.lit(OK))
    )
    # Copies of a payload read identically, so equal rows collapse with a hash aggregate.
    return rates.withColumn("outcome", outcome).distinct()


def html_quote_extract(readings: DataFrame) -> DataFrame:
    """Buy and sell texts and rates of every fetched HTML page."""
    return readings.filter((F.col("kind") == "html") & (F.col("status") == OK_STATUS)).select(
        "payload_id", "n_anchors", "purchase_text", "sale_text", "purchase_rate", "sale_rate"
    )


def xml_fixing_extract(readings: DataFrame) -> DataFrame:
    """Well-formedness, Record count, first Value and rate of every fetched XML document."""
    return readings.filter((F.col("kind") == "xml") & (F.col("status") == OK_STATUS)).select(
        "payload_id", "well_formed", "n_records", "value_text", "rate"
    )


def payload_rejects(readings: DataFrame) -> DataFrame:
    """Payloads that yield no rate, with the first reason that applies."""
    return readings.filter(F.col("outcome") != OK).select(
        "payload_id", "source", "pair", "status", F.col("outcome").alias("reason")
    )


def payload_reject_summary(readings: DataFrame) -> DataFrame:
    """Payload count and share per source and outcome (ok or a reject reason)."""
    counts = readings.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("n_payloads"))
    totals = readings.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(totals, "source").select(
        "source", "outcome", "n_payloads",
        (F.col("n_payloads") / F.col("total")).cast("double").alias("share"),
    )


def quote_rows(readings: DataFrame) -> DataFrame:
    """Staged-quote rows of the pages that gave both rates (rid not yet assigned)."""
    return readings.filter((F.col("kind") == "html") & (F.col("outcome") == OK)).select(
        "payload_id",
        F.col("fetched_at").alias("timestamp"),
        F.col("source").alias("exchange_name"),
        F.col("pair").alias("currency_code"),
        "purchase_rate", "sale_rate",
    )


def fixing_rows(readings: DataFrame) -> DataFrame:
    """Staged-fixing rows of the documents that gave a rate (rid not yet assigned)."""
    return readings.filter((F.col("kind") == "xml") & (F.col("outcome") == OK)).select(
        "payload_id",
        F.col("fetched_at").alias("timestamp"),
        F.col("source").alias("exchange_name"),
        F.col("pair").alias("currency_code"),
        "rate_date", "rate",
    )


def _html_anchor_rows(payloads: DataFrame, rate_sources: DataFrame,
                      currency_refs: DataFrame, matching_only: bool) -> DataFrame:
    pages = (_with_kind(payloads, rate_sources)
             .filter((F.col("kind") == "html") & (F.col("status") == OK_STATUS))
             .join(pair_hrefs(currency_refs), ["source", "pair"], "left"))
    found = anchor_elements(F.col("body"))
    if matching_only:
        found = matching_elements(found, F.col("href_part"))
    exploded = pages.select("payload_id", "href_part", F.posexplode(found).alias("i", "a"))
    with_href = computed_once(exploded, href=anchor_href(F.col("a")))
    columns = {
        "payload_id": F.col("payload_id"),
        "position": (F.col("i") + 1).cast("int"),
        "href": F.col("href"),
        "matches": href_contains(F.col("href"), F.col("href_part")),
    }
    if matching_only:
        columns["text"] = anchor_text(F.col("a"))
    return with_href.select(*[v.alias(k) for k, v in columns.items()]).distinct()


def anchor_texts(payloads: DataFrame, rate_sources: DataFrame,
                 currency_refs: DataFrame) -> DataFrame:
    """Cleaned text of every matching rate anchor, numbered from 1 per page."""
    return _html_anchor_rows(payloads, rate_sources, currency_refs, True).select(
        "payload_id", "position", "text")


def comma_decimal_parse(texts: DataFrame) -> DataFrame:
    """Anchor texts read as exact decimals; null for anything not a plain number."""
    return texts.select("payload_id", "position", "text",
                        comma_decimal(F.col("text")).alias("value"))


def href_match(payloads: DataFrame, rate_sources: DataFrame,
               currency_refs: DataFrame) -> DataFrame:
    """Every visible anchor of every fetched page, marked when its href holds the pair's part."""
    return _html_anchor_rows(payloads, rate_sources, currency_refs, False).select(
        "payload_id", "position", "href", "matches")


def fixing_effective_date(payloads: DataFrame, rate_sources: DataFrame) -> DataFrame:
    """The date each bank response's rate is for, and its request text."""
    xml = _with_kind(payloads.select("payload_id", "source", "fetched_at"), rate_sources)
    day = effective_date(F.col("fetched_at"))
    return (xml.filter(F.col("kind") == "xml")
            .select("payload_id", "fetched_at", day.alias("effective_date"))
            .withColumn("date_text", F.date_format("effective_date", "dd/MM/yyyy"))
            .distinct())
