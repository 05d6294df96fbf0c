"""Relational helpers on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from martkit.operators.relational import bounded_broadcast, latest_per_key, top_k, union_distinct


def test_latest_per_key_keeps_ties_and_skips_null_readings(spark):
    rows = [
        ("A", dt.date(2013, 9, 1), None),  # newest reading is NULL: the previous one wins
        ("A", dt.date(2013, 8, 1), 1.5),
        ("B", dt.date(2013, 9, 1), 2.0),
        ("B", dt.date(2013, 9, 1), 3.0),  # tie on the newest date: both kept
        ("B", dt.date(2013, 9, 1), 3.0),  # exact copy stays a copy
        ("C", dt.date(2013, 9, 1), None),  # only NULL readings: absent
    ]
    df = spark.createDataFrame(rows, "City string, dt date, AverageTemperature double")
    got = sorted(tuple(r) for r in latest_per_key(df, "City", "dt", "AverageTemperature").collect())
    assert got == [
        ("A", dt.date(2013, 8, 1), 1.5, 1),
        ("B", dt.date(2013, 9, 1), 2.0, 1),
        ("B", dt.date(2013, 9, 1), 3.0, 1),
        ("B", dt.date(2013, 9, 1), 3.0, 1),
    ]


def test_top_k_breaks_ties_by_keys_with_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)], "k string, n long")
    assert [tuple(r) for r in top_k(df, 3, "n", ["k"]).collect()] == [("c", 9), ("a", 5), ("b", 5)]


def test_union_distinct_and_bounded_broadcast(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "d int")
    b = spark.createDataFrame([(2,), (3,), (None,)], "d int")
    assert sorted((r[0] for r in union_distinct(a, b).collect()), key=lambda v: (v is not None, v)) == [None, 1, 2, 3]
    small = bounded_broadcast(a, limit=10)
    big = bounded_broadcast(a, limit=1)
    assert small.count() == big.count() == 3
