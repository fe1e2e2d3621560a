"""Date rules of quotes and fixings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_date(ts: Column) -> Column:
    """A quote is dated by the UTC calendar date of its poll."""
    return F.to_date(ts)


def effective_date(ts: Column) -> Column:
    """A fixing is for the day after the poll."""
    return F.date_add(F.to_date(ts), 1)


def request_date_text(day: Column) -> Column:
    """Date as the bank API expects it: ``dd/MM/yyyy``."""
    return F.date_format(day, "dd/MM/yyyy")
