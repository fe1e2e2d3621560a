"""Exact decimal parsing and the satellite's rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxvault.schemas import STAGE_RATE, VAULT_RATE

# A plain decimal: optional sign, up to 20 integer digits, at most one point,
# up to 18 fraction digits. No spaces, group separators, exponents or words.
PLAIN_DECIMAL = r"^[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})$"


def plain_decimal(text: Column) -> Column:
    """Read text as an exact decimal(38,18); null unless it is a plain number."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(STAGE_RATE))


def comma_decimal(text: Column) -> Column:
    """Decimal-comma text (``78,50``) to an exact decimal; null for anything else."""
    return plain_decimal(F.regexp_replace(text, ",", "."))


def vault_rate(rate: Column) -> Column:
    """Round half away from zero to 6 decimals; null when it overflows decimal(20,6)."""
    return rate.try_cast(VAULT_RATE)


def fits_vault_rate(rate: Column) -> Column:
    """True when a non-null rate fits the satellite column after rounding."""
    return rate.isNull() | vault_rate(rate).isNotNull()
