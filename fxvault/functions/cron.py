"""Poll times of five-field cron expressions: minute, hour, day of month, month, day of week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
WEEKDAYS = "sun mon tue wed thu fri sat".split()


def _field(cron: Column, place: int) -> Column:
    return F.get(F.split(F.trim(F.lower(cron)), r"\s+"), F.lit(place))


def _numbered(field: Column, names: list[str], first: int) -> Column:
    for number, name in enumerate(names, first):
        field = F.replace(field, F.lit(name), F.lit(str(number)))
    return field


def _allowed(field: Column, low: int, high: int) -> Column:
    """Array of the values a field allows: lists of ``*``, numbers and ranges, each with an optional step."""
    parts = F.split(F.replace(field, F.lit("*"), F.lit(f"{low}-{high}")), ",")

    def values(part: Column) -> Column:
        first = F.regexp_extract(part, r"^(\d+)", 1).try_cast("int")
        # A single number with a step runs on to the end.
        last = F.coalesce(F.regexp_extract(part, r"-(\d+)", 1).try_cast("int"),
                          F.when(part.contains("/"), F.lit(high)), first)
        step = F.coalesce(F.regexp_extract(part, r"/(\d+)", 1).try_cast("int"), F.lit(1))
        return F.filter(F.sequence(F.lit(low), F.lit(high)),
                        lambda v: v.between(first, last) & (F.try_mod(v - first, step) == 0))

    return F.array_distinct(F.flatten(F.transform(parts, values)))


def minutes_of_day(cron: Column) -> Column:
    """Minutes after midnight at which an expression fires on the days it allows."""
    minutes = _allowed(_field(cron, 0), 0, 59)
    return F.flatten(F.transform(_allowed(_field(cron, 1), 0, 23),
                                 lambda h: F.transform(minutes, lambda m: h * 60 + m)))


def fires_on(cron: Column, day: Column) -> Column:
    """Whether an expression fires on a date.

    If both the day of the month and the day of the week are restricted, either
    may match; otherwise both must.
    """
    month_day, week_day = _field(cron, 2), _field(cron, 4)
    in_month = F.array_contains(_allowed(_numbered(_field(cron, 3), MONTHS, 1), 1, 12), F.month(day))
    on_date = F.array_contains(_allowed(month_day, 1, 31), F.dayofmonth(day))
    # Sunday is both 0 and 7.
    weekdays = F.transform(_allowed(_numbered(week_day, WEEKDAYS, 0), 0, 7), lambda d: d % 7)
    on_weekday = F.array_contains(weekdays, F.dayofweek(day) - 1)
    either = ~month_day.startswith("*") & ~week_day.startswith("*")
    return in_month & F.when(either, on_date | on_weekday).otherwise(on_date & on_weekday)
