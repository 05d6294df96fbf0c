"""Deliveries into a loaded warehouse: only what is new is loaded, and stopped or repeated runs end the same."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators.quality import describe_columns
from martkit.plans import warehouse as wh_module
from martkit.plans.deliveries import MissingFilesError, load_monthly_files, recover_rejected_arrivals, zero_padded_ports
from martkit.plans.lake import clean_arrivals, read_lake, write_lake
from martkit.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from martkit.schema import COUNTRY_CODES
from martkit.sources.files import read_months
from martkit.sources.tables import Inputs

FIRST = dt.date(2016, 1, 1)
TABLES = [*DIMENSIONS, FACTS]


@pytest.fixture(scope="module")
def lake_rows(spark, small):
    rows = clean_arrivals(Inputs(spark, small).arrival_records)
    return rows.where("month = 1 and arrival_day <= 4").checkpoint(eager=True)


def fresh(spark, small, scratch, name: str = "wh") -> Warehouse:
    wh = Warehouse(spark, f"{scratch}/{name}")
    wh.initialize(Inputs(spark, small), report=False)
    return wh


def files_of(wh: Warehouse, *names: str) -> dict[str, set[str]]:
    return {n: set(wh.table(n).inputFiles()) for n in names or TABLES}


def rows_of(wh: Warehouse, name: str) -> list[tuple]:
    return sorted(map(tuple, wh.table(name).collect()), key=str)


def test_stopped_fact_write_keeps_finished_days(spark, small, scratch, lake_rows, monkeypatch):
    write_lake(lake_rows, f"{scratch}/lake")
    last = FIRST + dt.timedelta(days=3)
    stopped, whole = fresh(spark, small, scratch, "stopped"), fresh(spark, small, scratch, "whole")
    write = wh_module.write_facts

    def stop_midway(facts, path, mode):
        write(facts.where("arrdate <= 20455"), path, mode)
        raise RuntimeError("stopped while writing facts")

    monkeypatch.setattr(wh_module, "write_facts", stop_midway)
    with pytest.raises(RuntimeError):
        stopped.backfill(f"{scratch}/lake", FIRST, last)
    monkeypatch.undo()
    assert stopped.finished_days() == {20160101, 20160102}
    kept = files_of(stopped, FACTS)[FACTS]
    stopped.backfill(f"{scratch}/lake", FIRST, last)
    assert kept < files_of(stopped, FACTS)[FACTS]
    assert {r.day for r in stopped.day_log().collect()} == {20160103, 20160104}

    whole.backfill(f"{scratch}/lake", FIRST, last)
    for name in TABLES:
        assert rows_of(stopped, name) == rows_of(whole, name), name
    # The day staged last is open to SQL without a copy of its rows.
    whole.register_views()
    assert spark.sql("SELECT count(*), min(arrival_day), max(arrival_day) FROM staging_immigration").first() == (lake_rows.where("arrival_day = 4").count(), 4, 4)
    assert whole.data_dictionary().where("table_name = 'staging_immigration'").count() == 15


def test_refresh_loads_only_days_that_gained_rows(spark, small, scratch, lake_rows):
    lake = f"{scratch}/lake"
    write_lake(lake_rows.where("arrival_day in (1, 2, 4)"), lake)
    wh = fresh(spark, small, scratch)
    assert wh.refresh(lake).count() == 3
    before, facts = files_of(wh, FACTS)[FACTS], {r.day: r.fact_rows for r in wh.facts_per_day([FIRST + dt.timedelta(days=i) for i in range(4)]).collect()}
    dimensions = {n: set(rows_of(wh, n)) for n in DIMENSIONS}

    write_lake(lake_rows.where("arrival_day = 2").unionByName(lake_rows.where("arrival_day = 3")), lake, mode="append")
    got = {r.day.day: r for r in wh.refresh(lake).collect()}
    assert set(got) == {2, 3} and got[3].facts_before == 0 and got[2].rows_added == lake_rows.where("arrival_day = 2").count()
    assert got[2].facts_before == facts[20160102] and got[2].facts_after == 2 * facts[20160102]
    assert all("arrdate=20455/" in f or "arrdate=20456/" in f for f in before ^ files_of(wh, FACTS)[FACTS])
    assert all(dimensions[n] <= set(rows_of(wh, n)) for n in DIMENSIONS)
    assert wh.refresh(lake).isEmpty()


def test_files_are_loaded_once(spark, small, scratch):
    files = spark.read.parquet(f"{small}/arrival_files.parquet")
    wh, lake = fresh(spark, small, scratch), f"{scratch}/lake"
    january = files.where("file_name like 'i94_jan16%'")
    first = load_monthly_files(wh, lake, january).collect()
    assert [(r.month, r.files) for r in first] == [(1, january.count())] and first[0].records == first[0].facts + first[0].rejected > 0
    before = files_of(wh)
    assert load_monthly_files(wh, lake, january).collect() == first and files_of(wh) == before

    both = load_monthly_files(wh, lake, files.where("file_name like 'i94_jan16%' or file_name like 'i94_mar16%'")).collect()
    assert {r.month for r in both} == {1, 3} and sum(r.new_ports for r in both) == wh.table("dim_ports").count()
    assert [r for r in both if r.month == 1] == first
    late = january.limit(1).withColumn("file_name", F.lit("i94_jan16_sub_99.sas7bdat"))
    with pytest.raises(MissingFilesError):
        load_monthly_files(wh, lake, late)


def test_ports_with_lost_zeros_are_recovered(spark, small, scratch, lake_rows):
    listed = spark.createDataFrame([("7", "A", "X"), ("07", "B", None), ("041", "C", "Y"), ("41", "D", "Z"), ("AB", "E", None)], "port_code string, city string, state string")
    assert [tuple(r) for r in zero_padded_ports(listed).collect()] == [("007", "B", None)]

    code = zero_padded_ports(Inputs(spark, small).port_codes).first()["port_code"]
    known = lake_rows.where(f"port_code != '{code}'")
    write_lake(known.where("arrival_day <= 2").withColumn("port_code", F.when(F.col("arrival_day") == 2, code).otherwise(F.col("port_code"))), f"{scratch}/lake")
    wh = fresh(spark, small, scratch)
    wh.backfill(f"{scratch}/lake", FIRST, FIRST + dt.timedelta(days=1))
    got = recover_rejected_arrivals(wh, f"{scratch}/lake").where("day = '2016-01-02'").first()
    assert got.facts_before == 0 < got.facts_after and got.new_ports == 1
    assert recover_rejected_arrivals(wh, f"{scratch}/lake").isEmpty()


def test_columns_are_described_exactly(spark):
    rows = [(1.0, "a", None), (float("nan"), "A", None), (float("nan"), "a ", None), (-0.0, None, None), (0.0, "a", None)]
    table = spark.createDataFrame(rows, "x double, t string, n int")
    assert [tuple(r) for r in describe_columns(table).collect()] == [("x", "double", 5, 0, 3), ("t", "string", 5, 1, 3), ("n", "int", 5, 5, 0)]
    assert [tuple(r)[2:] for r in describe_columns(table.limit(0)).collect()] == [(0, 0, 0)] * 3


def test_months_are_read_by_column_name(spark, scratch):
    """The code list rows are made up for the test."""
    spark.createDataFrame([("1", "A")], COUNTRY_CODES).write.parquet(f"{scratch}/2016-01")
    spark.createDataFrame([("x", "2")], "more string, country_code string").write.parquet(f"{scratch}/2016-02")
    with open(f"{scratch}/2016-03", "w") as unreadable:
        unreadable.write("no Parquet file")
    read = read_months(spark, scratch, 2016, [2, 1], COUNTRY_CODES)
    assert sorted(map(tuple, read.collect())) == [("1", "A"), ("2", None)]
    with pytest.raises(Exception, match="2016-04"):
        read_months(spark, scratch, 2016, [1, 4], COUNTRY_CODES)
