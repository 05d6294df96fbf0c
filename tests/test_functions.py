"""Scalar expressions: day numbers, calendar parts and code decoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.plans import plan_text
from martkit.functions import calendar_columns, code_text, integer_part, sas_date, sas_day, travel_mode, visa_category

CALENDAR = [
    # day number, date, ISO week, weekday (0 = Sunday), quarter
    (-1, dt.date(1959, 12, 31), 53, 4, 4),
    (0, dt.date(1960, 1, 1), 53, 5, 1),
    (20454, dt.date(2016, 1, 1), 53, 5, 1),
    (20456, dt.date(2016, 1, 3), 53, 0, 1),
    (20457, dt.date(2016, 1, 4), 1, 1, 1),
    (20513, dt.date(2016, 2, 29), 9, 1, 1),
    (20819, dt.date(2016, 12, 31), 52, 6, 4),
    (20820, dt.date(2017, 1, 1), 52, 0, 1),
]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR], "d int")
    got = {r["sas_timestamp"]: r for r in df.select(*calendar_columns("d")).collect()}
    for n, date, week, dow, quarter in CALENDAR:
        r = got[n]
        assert (r["year"], r["month"], r["day"]) == (date.year, date.month, date.day)
        assert (r["week"], r["day_of_week"], r["quarter"]) == (week, dow, quarter)


def test_sas_date_rounds_down_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1.9,), (-0.5,), (None,), (float("nan"),), (20454.0,)], "x double")
    got = [tuple(r) for r in df.select(sas_date("x"), sas_day("x")).collect()]
    assert got == [
        (dt.date(1960, 1, 2), 2),
        (dt.date(1959, 12, 31), 31),
        (None, None),
        (None, None),
        (dt.date(2016, 1, 1), 1),
    ]


@pytest.mark.parametrize("code, mode, visa", [
    (1.0, "Air", "Business"), (2.0, "Sea", "Pleasure"), (3.0, "Land", "Student"),
    (0.0, "Not Reported", "Not Reported"), (9.0, "Not Reported", "Not Reported"),
    (None, "Not Reported", "Not Reported"),
])
def test_decoding(spark, code, mode, visa):
    row = spark.createDataFrame([(code,)], "c double").select(travel_mode("c"), visa_category("c")).first()
    assert tuple(row) == (mode, visa)


def test_code_text_and_integer_part(spark):
    df = spark.createDataFrame([(582.0,), (405.5,), (None,), (float("nan"),), (-0.5,)], "c double")
    got = [tuple(r) for r in df.select(code_text("c"), integer_part("c")).collect()]
    assert got == [("582", 582), ("405", 405), (None, None), (None, None), ("0", 0)]


def test_expressions_stay_in_generated_code(spark):
    df = spark.createDataFrame([(20454.5,)], "x double").select(sas_date("x").alias("d"), F.lit(1))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_conform_rounds_half_up_to_declared_decimals(spark):
    import decimal

    from martkit.schema import DIM_COUNTRIES, conform

    df = spark.createDataFrame([(1, "582", "X", 0.5005), (2, "583", "Y", -2.0625)],
                               "country_id long, country_code string, country string, average_temperature double")
    got = [r["average_temperature"] for r in conform(df, DIM_COUNTRIES).orderBy("country_id").collect()]
    assert got == [decimal.Decimal("0.501"), decimal.Decimal("-2.063")]
