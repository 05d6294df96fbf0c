"""Every check passes on a correct load and fails on rows that break it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.plans.full_load import FullLoad
from martkit.sources.tables import Inputs
from tests.plans import plan_text


@pytest.fixture(scope="module")
def tables(spark, small):
    return FullLoad(Inputs(spark, small)).tables(with_ids=True)


def _all_pass(df) -> bool:
    return df.where(~F.col("passed")).isEmpty()


def test_correct_load_passes_everything(tables):
    assert _all_pass(quality.check_unique_keys(tables))
    assert _all_pass(quality.check_foreign_keys(tables))
    assert _all_pass(quality.check_not_null(tables))
    assert _all_pass(quality.check_value_bounds(tables))


def test_duplicate_key_fails(tables):
    # Each failure test adds a deliberately broken row, made up for the test.
    bad = dict(tables, dim_ports=tables["dim_ports"].unionByName(tables["dim_ports"].limit(1)))
    out = quality.check_unique_keys(bad).where(~F.col("passed")).collect()
    assert {(r["table_name"], r["key_columns"]) for r in out} == {("dim_ports", "port_id"), ("dim_ports", "port_code")}
    with pytest.raises(quality.CheckFailed):
        quality.require(quality.check_unique_keys(bad))


def test_null_primary_key_counts_as_duplicate(spark, tables):
    row = tables["dim_time"].limit(1).withColumn("sas_timestamp", F.lit(None).cast("int"))
    bad = dict(tables, dim_time=tables["dim_time"].unionByName(row))
    out = quality.check_unique_keys(bad).where(F.col("table_name") == "dim_time").first()
    assert out["duplicate_keys"] == 1 and not out["passed"]


def test_orphan_key_fails(tables):
    orphan = tables["fact_immigration"].limit(1).withColumn("port_id", F.lit(10**9).cast("long"))
    bad = dict(tables, fact_immigration=tables["fact_immigration"].unionByName(orphan))
    out = quality.check_foreign_keys(bad).where(~F.col("passed")).collect()
    assert [(r["child"], r["orphan_rows"]) for r in out] == [("fact_immigration.port_id", 1)]


def test_null_required_column_fails(tables):
    row = tables["fact_immigration"].limit(1).withColumn("arrdate", F.lit(None).cast("int"))
    bad = dict(tables, fact_immigration=tables["fact_immigration"].unionByName(row))
    out = quality.check_not_null(bad).where(~F.col("passed")).collect()
    assert [(r["table_name"], r["column_name"], r["null_rows"]) for r in out] == [("fact_immigration", "arrdate", 1)]


def test_over_long_code_fails(tables):
    row = tables["dim_countries"].limit(1).withColumn("country_code", F.lit("1234"))
    bad = dict(tables, dim_countries=tables["dim_countries"].unionByName(row))
    out = quality.check_value_bounds(bad).where(~F.col("passed")).collect()
    assert [(r["table_name"], r["column_name"], r["violations"]) for r in out] == [("dim_countries", "country_code", 1)]


def test_run_check(spark):
    ok = quality.run_check(spark, "SELECT 3 AS n", lambda n: n > 0, name="positive")
    assert ok.first()["passed"]
    with pytest.raises(ValueError):
        quality.run_check(spark, "SELECT 0 AS n", lambda n: n > 0)
    with pytest.raises(ValueError):
        quality.run_check(spark, "SELECT 1 AS n WHERE false", lambda n: True)


def test_columns_are_described_without_copies_of_whole_rows(spark):
    table = spark.createDataFrame([(1, "a"), (2, None), (2, "a")], "n int, t string")
    described = quality.describe_columns(table)
    assert "Expand" not in plan_text(described)
    assert {tuple(r) for r in described.collect()} == {("n", "int", 3, 0, 2), ("t", "string", 3, 1, 1)}
