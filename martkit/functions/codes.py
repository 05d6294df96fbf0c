"""Decoding of numeric codes stored as doubles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_REPORTED = "Not Reported"

# Travel mode codes of the arrival records.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land"}

# Visa category codes of the arrival records.
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_part(c: Column | str, to: str = "int") -> Column:
    """Integer part of a double, toward zero; NULL, NaN and values out of range give NULL."""
    return _col(c).try_cast(to)


def code_text(c: Column | str) -> Column:
    """A numeric code as decimal text of its integer part: 582.0 gives '582'."""
    return integer_part(c, "bigint").cast("string")


def decode(c: Column | str, mapping: Mapping[int, str], default: str = NOT_REPORTED) -> Column:
    """Map numeric codes to labels; any other value, NULL included, gets ``default``."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        cond = c == F.lit(float(code))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def travel_mode(c: Column | str) -> Column:
    """Travel mode label of an ``i94mode`` code."""
    return decode(c, TRAVEL_MODES)


def visa_category(c: Column | str) -> Column:
    """Visa category label of an ``i94visa`` code."""
    return decode(c, VISA_CATEGORIES)
