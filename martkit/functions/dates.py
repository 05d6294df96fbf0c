"""Day numbers counted from 1960-01-01, as statistics files store dates, and calendar parts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the day-number calendar; day 20454 is 2016-01-01.
SAS_EPOCH = _dt.date(1960, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_day_number(c: Column | str) -> Column:
    """Whole day number of a stored double: fractions round down; NULL, NaN and out-of-range give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), F.floor(c)).try_cast("int")


def day_to_date(day_number: Column | str) -> Column:
    """The date that an integer day number denotes."""
    return F.date_add(F.lit(SAS_EPOCH), _col(day_number))


def sas_date(c: Column | str) -> Column:
    """Date of a stored day number (double); NULL and NaN stay NULL."""
    return day_to_date(sas_day_number(c))


def sas_day(c: Column | str) -> Column:
    """Day of month of a stored day number; NULL and NaN stay NULL."""
    return F.dayofmonth(sas_date(c))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53 (2016-01-01 falls in week 53)."""
    return F.weekofyear(_col(d))


def day_of_week(d: Column | str) -> Column:
    """Day of week numbered 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(_col(d)) - 1


def calendar_columns(day_number: Column | str) -> list[Column]:
    """The time dimension's columns for an integer day number column."""
    n = _col(day_number)
    d = day_to_date(n)
    return [
        n.cast("int").alias("sas_timestamp"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_week(d).alias("week"),
        day_of_week(d).alias("day_of_week"),
        F.quarter(d).alias("quarter"),
    ]
