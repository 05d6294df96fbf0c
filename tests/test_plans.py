"""Physical plans: no Python in the hot path, broadcast dimension joins, pruned scans."""

from __future__ import annotations

import datetime as dt

from martkit.plans import reports
from martkit.plans.full_load import FullLoad
from martkit.plans.lake import clean_arrivals, write_lake
from martkit.plans.temperatures import latest_us_city_temperatures
from martkit.plans.warehouse import Warehouse
from martkit.sources.tables import Inputs
from tests.plans import plan_text


def test_report_joins_broadcast_dimensions_without_python(spark, small):
    fl = FullLoad(Inputs(spark, small))
    plan = plan_text(reports.top_countries_month(fl.facts, fl.dim_countries, fl.dim_time), "simple")
    # The fact side joins its dimensions by broadcast; a shuffle join may only appear inside the
    # bounded dimension inserts (anti-joins against the current dimension).
    assert "BroadcastHashJoin [country_code" in plan and "BroadcastHashJoin [port_code" in plan
    assert all("LeftAnti" in line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small):
    fl = FullLoad(Inputs(spark, small))
    plan = plan_text(reports.stay_length_by_visa_category(fl.facts))
    reads = [line for line in plan.splitlines() if "ReadSchema" in line and "i94visa" in line]
    assert reads
    assert all("admnum" not in line and "fltno" not in line for line in reads)


def test_latest_reading_limits_groups_before_the_shuffle(spark, small):
    plan = plan_text(latest_us_city_temperatures(Inputs(spark, small).city_temperatures))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_facts_prune_days(spark, small, scratch):
    inputs = Inputs(spark, small)
    write_lake(clean_arrivals(inputs.arrival_records), f"{scratch}/lake")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.initialize(inputs)
    wh.backfill(f"{scratch}/lake", dt.date(2016, 1, 1), dt.date(2016, 1, 3))
    t = wh.tables()
    plan = plan_text(reports.top_countries_month(t["fact_immigration"], t["dim_countries"], t["dim_time"]))
    facts_scan = [line for line in plan.splitlines() if "PartitionFilters" in line and "arrdate" in line]
    assert facts_scan, plan
