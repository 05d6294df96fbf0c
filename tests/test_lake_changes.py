"""Lake partitions are replaced whole: no row is lost or repeated, also after a stop in the middle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.plans import lake_changes
from martkit.plans.lake import clean_arrivals, read_lake, write_lake
from martkit.plans.lake_changes import compact_lake, data_files, finish_changes, replace_months
from martkit.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from martkit.schema import LAKE
from martkit.sources.tables import Inputs

FIRST, LAST = dt.date(2016, 1, 1), dt.date(2016, 1, 4)


@pytest.fixture(scope="module")
def lake_rows(spark, small):
    rows = clean_arrivals(Inputs(spark, small).arrival_records)
    return rows.where("(month = 1 and (arrival_day <= 4 or arrival_day is null)) or (month = 2 and arrival_day = 3)").checkpoint(eager=True)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


def test_small_files_are_merged_without_changing_a_row(spark, scratch, lake_rows, monkeypatch):
    lake = f"{scratch}/lake"
    undated = lake_rows.where("arrival_day = 4").withColumn("arrival_day", F.lit(None).cast("int"))
    deliveries = [lake_rows, lake_rows.where("arrival_day < 3"), undated]
    for rows in deliveries:
        write_lake(rows, lake, mode="append")
    before = rows_of(read_lake(spark, lake))
    assert len(before) == sum(d.count() for d in deliveries)

    # Stopped once before the lake is touched, and once after some of its partitions are gone.
    monkeypatch.setattr(lake_changes, "_enter", stop)
    with pytest.raises(RuntimeError):
        compact_lake(spark, lake, 7)
    assert rows_of(read_lake(spark, lake)) == before
    monkeypatch.undo()
    overwrite = lake_changes._overwrite

    def stop_midway(spark, path, partitions):
        rows = read_lake(spark, path).where("month = 1 and arrival_day = 1").limit(1).checkpoint(eager=True)
        write_lake(rows, path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(lake_changes, "_overwrite", stop_midway)
    with pytest.raises(RuntimeError):
        compact_lake(spark, lake, 7)
    assert rows_of(read_lake(spark, lake)) != before
    monkeypatch.setattr(lake_changes, "_overwrite", overwrite)
    finish_changes(spark, lake)
    assert rows_of(read_lake(spark, lake)) == before

    got = compact_lake(spark, lake, 5).collect()
    assert rows_of(read_lake(spark, lake)) == before
    assert sum(r.rows for r in got) == len(before) and all(r.files_after == -(-r.rows // 5) for r in got)
    assert any(r.arrival_day is None for r in got) and max(r.rows for r in got) > 5
    assert data_files(read_lake(spark, lake)).agg(F.max("rows")).first()[0] <= 5
    files = set(read_lake(spark, lake).inputFiles())
    assert all(r.files_before == r.files_after for r in compact_lake(spark, lake, 5).collect())
    assert set(read_lake(spark, lake).inputFiles()) == files


def test_revised_months_reach_lake_and_warehouse(spark, small, scratch, lake_rows, monkeypatch):
    lake = f"{scratch}/lake"
    write_lake(lake_rows, lake)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.initialize(Inputs(spark, small), report=False)
    wh.backfill(lake, FIRST, LAST)
    dimensions = {n: set(rows_of(wh.table(n))) for n in DIMENSIONS}
    kept = {f for f in wh.table(FACTS).inputFiles() if "arrdate=20454/" in f or "arrdate=20457/" in f}
    day = {d: lake_rows.where(f"month = 1 and arrival_day = {d}") for d in (1, 2, 3, 4)}

    # Day 2 is withdrawn, day 3 has as many rows as before but other ones, February isn't revised.
    other = day[3].withColumn("age", F.lit(200))
    revised = day[1].unionByName(other).unionByName(day[4]).unionByName(lake_rows.where("arrival_day is null"))
    monkeypatch.setattr(Warehouse, "load_days", stop)
    with pytest.raises(RuntimeError):
        replace_months(wh, lake, revised, 2016, [1])
    monkeypatch.undo()
    got = {r.day.day: r for r in replace_months(wh, lake, revised, 2016, [1]).collect()}
    assert set(got) == {2, 3}
    assert (got[2].staged_before, got[2].staged_after, got[2].facts_after) == (day[2].count(), 0, 0) and got[2].facts_before > 0
    assert got[3].staged_before == got[3].staged_after and got[3].facts_before == got[3].facts_after > 0
    assert rows_of(read_lake(spark, lake)) == rows_of(revised.unionByName(lake_rows.where("month = 2")))
    assert {r.age for r in wh.table(FACTS).where("arrdate = 20456").collect()} == {200}
    assert kept <= set(wh.table(FACTS).inputFiles()) and wh.table(FACTS).where("arrdate = 20455").isEmpty()
    assert all(dimensions[n] <= set(rows_of(wh.table(n))) for n in DIMENSIONS)
    assert replace_months(wh, lake, revised, 2016, [1]).isEmpty()


def test_versions_with_equal_hashes_are_compared_by_their_rows(spark):
    # Made-up rows; Spark's hash skips nulls, so a text that moves to the next column leaves it as it is.
    def version(*texts):
        rows = [(2016, 5, day, 30, "582", "P01", "Air", "Pleasure", a, b, 1986, 1.0, None, None, None) for day, a, b in texts]
        return spark.createDataFrame(rows, LAKE)

    old = version((1, "F", None), (2, "F", None), (3, "F", None), (None, "F", None))
    new = version((1, None, "F"), (2, "F", None), (3, "M", None), (None, "F", None), (None, "F", None))
    got = lake_changes._compare(new, old).select("arrival_day", "rows_before", "rows_after", "changed").collect()
    assert set(map(tuple, got)) == {(1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, True), (None, 1, 2, True)}
