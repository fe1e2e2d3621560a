"""Vault hash keys.

Every key is the lower-case hex MD5 of its parts joined with no delimiter,
trimming or case folding. A null part gives a null key, as string
concatenation does in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: Column) -> Column:
    """Timestamp as the text embedded in satellite keys, e.g. ``2025-06-02 16:00:01.5+00``.

    Seconds come in full, the fraction only when non-zero and without trailing
    zeros, then the UTC offset. Spark's own timestamp-to-string cast gives
    exactly this form in a UTC session.
    """
    return F.concat(ts.cast("string"), F.lit("+00"))


def hash_key(*parts: Column) -> Column:
    """MD5 hex of the concatenated parts (``concat``, not ``concat_ws``, so nulls propagate)."""
    return F.md5(F.concat(*parts))


def pair_key(pair: Column) -> Column:
    return hash_key(pair)


def rate_type_key(rate_type: Column) -> Column:
    return hash_key(rate_type)


def link_key(pair: Column, source: Column, rate_type: Column) -> Column:
    return hash_key(pair, source, rate_type)


def satellite_key(pair: Column, rate_type: Column, ts: Column) -> Column:
    return hash_key(pair, rate_type, timestamp_text(ts))
