"""Table schemas and the per-kind source specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STAGE_RATE = DecimalType(38, 18)   # unbounded NUMERIC of the stage, as close as Spark gets
VAULT_RATE = DecimalType(20, 6)    # satellite rate column

# Declared column limits of the warehouse tables.
MAX_PAIR_CODE = 6          # stage currency_code
MAX_SOURCE_NAME = 255      # stage exchange_name
MAX_PAIR_ID = 10           # pair hub currency_pair_id
MAX_RATE_TYPE_ID = 20      # rate-type hub rate_type_id
MAX_RECORD_SOURCE = 100    # record_source of every vault table

# First watermark, used for a source with no satellite rows yet.
START_WATERMARK = "1900-01-01 00:00:00"


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAYLOADS = _struct(
    ("payload_id", LongType()), ("source", StringType()), ("pair", StringType()),
    ("url", StringType()), ("fetched_at", TimestampType()), ("status", IntegerType()),
    ("body", StringType()),
)

# What fetching returns: payload rows, also for requests that got no answer.
RESPONSES = _struct(
    ("payload_id", LongType()), ("source", StringType()), ("pair", StringType()),
    ("url", StringType()), ("fetched_at", TimestampType()), ("answered", BooleanType()),
    ("status", IntegerType()), ("body", StringType()), ("error", StringType()),
)

STAGE_QUOTES = _struct(
    ("rid", StringType()), ("timestamp", TimestampType()), ("exchange_name", StringType()),
    ("currency_code", StringType()), ("purchase_rate", STAGE_RATE), ("sale_rate", STAGE_RATE),
)

STAGE_FIXINGS = _struct(
    ("rid", StringType()), ("timestamp", TimestampType()), ("exchange_name", StringType()),
    ("currency_code", StringType()), ("rate_date", DateType()), ("rate", STAGE_RATE),
)

RATE_SOURCES = _struct(
    ("source", StringType()), ("kind", StringType()), ("rate_types", ArrayType(StringType())),
    ("date_rule", StringType()), ("url_template", StringType()), ("poll_cron", StringType()),
    ("active", BooleanType()),
)

CURRENCY_REFS = _struct(
    ("source", StringType()), ("pair", StringType()), ("currency_id", StringType()),
    ("href_part", StringType()), ("units", IntegerType()), ("quoted_since", DateType()),
)

HUB_PAIRS = _struct(
    ("currency_pair_hk", StringType()), ("currency_pair_id", StringType()),
    ("load_date", TimestampType()), ("record_source", StringType()),
)

HUB_RATE_TYPES = _struct(
    ("rate_type_hk", StringType()), ("rate_type_id", StringType()),
    ("load_date", TimestampType()), ("record_source", StringType()),
)

LINKS = _struct(
    ("link_hk", StringType()), ("currency_pair_hk", StringType()), ("rate_type_hk", StringType()),
    ("load_date", TimestampType()), ("record_source", StringType()),
)

SATELLITE = _struct(
    ("exchange_rate_hk", StringType()), ("link_hk", StringType()), ("rate_value", VAULT_RATE),
    ("rate_date", DateType()), ("rate_timestamp", TimestampType()),
    ("load_date", TimestampType()), ("record_source", StringType()),
)

MART = _struct(
    ("source", StringType()), ("currency_pair", StringType()), ("rate_type", StringType()),
    ("rate", VAULT_RATE), ("rate_date", DateType()), ("rate_timestamp", TimestampType()),
)

# Long-form observation that both stage tables reduce to.
OBSERVATIONS = _struct(
    ("source", StringType()), ("pair", StringType()), ("rate_type", StringType()),
    ("rate", STAGE_RATE), ("rate_date", DateType()), ("rate_timestamp", TimestampType()),
)

# Stage rows held back from loading because they break a column rule.
STAGE_QUARANTINE = _struct(
    ("table_name", StringType()), ("rid", StringType()), ("timestamp", TimestampType()),
    ("exchange_name", StringType()), ("currency_code", StringType()),
    ("reasons", ArrayType(StringType())),
)

# Polls that a load set aside because they were staged with different rates; one row per rate.
POLL_QUARANTINE = _struct(
    ("source", StringType()), ("pair", StringType()), ("rate_type", StringType()),
    ("rate_timestamp", TimestampType()), ("rate_value", VAULT_RATE), ("rate_date", DateType()),
    ("load_date", TimestampType()),
)

# What each load brought: per source and load time, the satellite rows and the range of their times.
LOAD_LOG = _struct(
    ("record_source", StringType()), ("load_date", TimestampType()), ("n_rows", LongType()),
    ("first_rate_ts", TimestampType()), ("last_rate_ts", TimestampType()),
)

# Payloads that yielded no rate.
PAYLOAD_QUARANTINE = _struct(
    ("payload_id", LongType()), ("source", StringType()), ("pair", StringType()),
    ("status", IntegerType()), ("fetched_at", TimestampType()), ("reason", StringType()),
)

# Which stage row each staged payload became.
PAYLOAD_LOG = _struct(
    ("payload_id", LongType()), ("kind", StringType()), ("rid", StringType()),
    ("fetched_at", TimestampType()),
)

TABLE_SCHEMAS = {
    "payloads": PAYLOADS,
    "stage_quotes": STAGE_QUOTES,
    "stage_fixings": STAGE_FIXINGS,
    "rate_sources": RATE_SOURCES,
    "currency_refs": CURRENCY_REFS,
    "vault_pairs": HUB_PAIRS,
    "vault_rate_types": HUB_RATE_TYPES,
    "vault_links": LINKS,
    "vault_rate_values": SATELLITE,
}


@dataclass(frozen=True)
class StageSpec:
    """How one stage table turns into observations.

    ``rate_columns`` maps each rate type to the stage column holding it, and
    ``rate_date_column`` names the staged date (None: the UTC date of the poll).
    """

    kind: str
    stage_table: str
    label: str
    rate_columns: tuple[tuple[str, str], ...]
    rate_date_column: str | None


QUOTES = StageSpec(
    kind="html", stage_table="stage_quotes", label="quote",
    rate_columns=(("buy", "purchase_rate"), ("sell", "sale_rate")), rate_date_column=None,
)
FIXINGS = StageSpec(
    kind="xml", stage_table="stage_fixings", label="fixing",
    rate_columns=(("reference", "rate"),), rate_date_column="rate_date",
)
SPECS = (QUOTES, FIXINGS)
SPEC_BY_KIND = {spec.kind: spec for spec in SPECS}
