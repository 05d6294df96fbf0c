"""Stored loads: daily loads equal one range load, reloads change nothing, restarts converge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators.quality import check_foreign_keys
from martkit.plans import dimensions as dims
from martkit.plans.full_load import FullLoad
from martkit.plans.lake import batch_rows, clean_arrivals, read_lake, stage_day, write_lake
from martkit.plans.warehouse import DIMENSIONS, EmptyDayError, Warehouse
from martkit.sources.tables import Inputs

FIRST = dt.date(2016, 1, 1)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def setup(spark, small, scratch):
    inputs = Inputs(spark, small)
    lake = f"{scratch}/lake"
    write_lake(clean_arrivals(inputs.arrival_records), lake)

    def fresh(name):
        wh = Warehouse(spark, f"{scratch}/{name}")
        wh.initialize(inputs)
        return wh

    return inputs, lake, fresh


def test_daily_loads_equal_one_range_load(spark, setup):
    inputs, lake, fresh = setup
    last = FIRST + dt.timedelta(days=3)
    daily = fresh("daily")
    for i in range(4):
        daily.load_day(lake, FIRST + dt.timedelta(days=i))
    ranged = fresh("ranged")
    ranged.backfill(lake, FIRST, last)
    for name in list(DIMENSIONS) + ["fact_immigration"]:
        assert same_rows(daily.table(name), ranged.table(name)), name
    derived = FullLoad(inputs, first=FIRST, last=last)
    assert same_rows(ranged.table("fact_immigration"), derived.fact_immigration())
    assert same_rows(ranged.table("dim_ports"), derived.dim_ports)


def test_reload_changes_nothing_and_append_duplicates(spark, setup):
    _, lake, fresh = setup
    wh = fresh("wh")
    wh.backfill(lake, FIRST, FIRST + dt.timedelta(days=1))
    before = {n: wh.table(n).checkpoint(eager=True) for n in list(DIMENSIONS) + ["fact_immigration"]}
    wh.load_day(lake, FIRST)
    for n, df in before.items():
        assert same_rows(df, wh.table(n)), n
    day = F.col("arrdate") == 20454
    n1 = wh.table("fact_immigration").where(day).count()
    result = wh.load_day(lake, FIRST, mode="append")
    facts = wh.table("fact_immigration").where(day)
    assert facts.count() == 2 * n1
    assert facts.select("immigration_id").distinct().count() == 2 * n1
    rec = result.reconciliation.where(F.col("day") == FIRST).first()
    assert rec["difference"] == -n1 and not rec["passed"]


def test_reload_with_late_records_keeps_all_rows(spark, setup):
    """Records made up for the test arrive late: a new port, country and departure day on a loaded day."""
    inputs, lake, fresh = setup
    wh = fresh("wh")
    wh.backfill(lake, FIRST, FIRST + dt.timedelta(days=1))
    before = {n: wh.table(n).checkpoint(eager=True) for n in DIMENSIONS}
    code = inputs.port_codes.join(before["dim_ports"], "port_code", "left_anti").where("city is not null").first()["port_code"]
    late = read_lake(spark, lake).where("month = 1 and arrival_day = 1").limit(1)
    write_lake(late.withColumns({"port_code": F.lit(code), "depdate": F.lit(20800.0)}), lake, mode="append")
    wh.load_day(lake, FIRST)
    for n, df in before.items():
        assert df.exceptAll(wh.table(n)).isEmpty(), n
    assert wh.table("dim_ports").where(F.col("port_code") == code).count() == 1
    assert check_foreign_keys(wh.tables()).where(~F.col("passed")).isEmpty()


def test_reload_clears_a_day_without_facts(spark, setup):
    _, lake, fresh = setup
    wh = fresh("wh")
    wh.backfill(lake, FIRST, FIRST + dt.timedelta(days=1))
    day = read_lake(spark, lake).where("month = 1 and arrival_day = 1").limit(3).checkpoint()
    write_lake(day.withColumn("port_code", F.lit("unknown")), lake)
    wh.load_day(lake, FIRST)
    assert wh.table("fact_immigration").where("arrdate = 20454").isEmpty()
    assert not wh.table("fact_immigration").where("arrdate = 20455").isEmpty()


def test_empty_day_fails_before_writing(spark, setup):
    _, lake, fresh = setup
    wh = fresh("wh")
    with pytest.raises(EmptyDayError):
        wh.load_day(lake, dt.date(2017, 6, 1))
    assert wh.table("fact_immigration").isEmpty()
    assert wh.table("dim_ports").isEmpty()


def test_interrupted_run_converges(spark, setup):
    """A run that wrote some dimension rows and stopped before committing is redone exactly."""
    inputs, lake, fresh = setup
    last = FIRST + dt.timedelta(days=2)
    uninterrupted = fresh("uninterrupted")
    uninterrupted.backfill(lake, FIRST, last)

    crashed = fresh("crashed")
    run = f"{FIRST:%Y%m%d}-{last:%Y%m%d}"
    # Simulate a stop during the dimension writes: part of the ports of the run, no marker.
    partial = uninterrupted.table("dim_ports").where(F.col("port_id") % 2 == 0)
    crashed._write_dimension("dim_ports", partial, run)
    assert crashed.table("dim_ports").isEmpty()  # uncommitted rows are invisible
    crashed.backfill(lake, FIRST, last)
    for name in list(DIMENSIONS) + ["fact_immigration"]:
        assert same_rows(crashed.table(name), uninterrupted.table(name)), name


def test_resume_skips_finished_days(spark, setup):
    _, lake, fresh = setup
    last = FIRST + dt.timedelta(days=3)
    wh = fresh("wh")
    wh.backfill(lake, FIRST, FIRST + dt.timedelta(days=1))
    wh.backfill(lake, FIRST, last, days_per_run=1)
    uninterrupted = fresh("uninterrupted")
    uninterrupted.backfill(lake, FIRST, last)
    for name in list(DIMENSIONS) + ["fact_immigration"]:
        assert same_rows(wh.table(name), uninterrupted.table(name)), name


def test_dimension_rows_never_change(spark, setup):
    inputs, lake, fresh = setup
    wh = fresh("wh")
    wh.load_day(lake, FIRST)
    before = wh.table("dim_ports").checkpoint(eager=True)
    # A later batch whose port city changed (a change made up for the test) must not touch the
    # existing row.
    changed = inputs.port_codes.withColumn("city", F.lit("ELSEWHERE"))
    batch = batch_rows(stage_day(read_lake(spark, lake), FIRST))
    assert not dims.new_ports(batch, changed, wh.table("staging_city_temperatures"),
                              wh.table("dim_ports").limit(0)).isEmpty()
    new = dims.new_ports(batch, changed, wh.table("staging_city_temperatures"), wh.table("dim_ports"))
    assert new.isEmpty()
    assert same_rows(before, wh.table("dim_ports"))


def test_staged_rows_are_facts_plus_rejects(spark, small):
    fl = FullLoad(Inputs(spark, small))
    keys = ["year", "month", "day_key"]

    def per_partition(df, name):
        # The null-day partition gets key -1 so that it joins like any other partition.
        keyed = df.withColumn("day_key", F.coalesce("arrival_day", F.lit(-1)))
        return keyed.groupBy(*keys).count().withColumnRenamed("count", name)

    staged = per_partition(fl.lake, "staged")
    rejects = per_partition(fl.rejects, "rejects")
    facts = per_partition(
        fl.batch.join(fl.dim_countries.select("country_code"), "country_code").join(
            fl.dim_ports.select("port_code"), "port_code"
        ),
        "facts",
    )
    joined = staged.join(rejects, keys, "left").join(facts, keys, "left").fillna(0)
    assert joined.where(F.col("staged") != F.col("rejects") + F.col("facts")).isEmpty()
    assert fl.facts.count() == facts.agg(F.sum("facts")).first()[0]
