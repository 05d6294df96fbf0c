"""Delimited staging and Parquet sinks, checked by exact round trips."""

from __future__ import annotations

import decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.plans.lake import clean_arrivals, read_lake, write_lake
from martkit.schema import STAGING_DEMOGRAPHICS, struct
from martkit.sources import sas
from martkit.sources.files import stage_delimited
from martkit.sources.tables import Inputs

# Made-up rows for the test: a leading space, an accent, doubled quotes and empty fields.
HEADER = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;" \
         "Foreign-born;Average Household Size;State Code;Race;Count"
LINES = [
    'Springfield;" Ohio";33.456;100;110;210;;5;2.505;OH;White;40',
    '"Café ""North"", Side";Maine;41.0;1;2;3;4;5;2.0;ME;;7',
]


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER] + lines) + "\n")


def test_stage_delimited_binds_by_position(spark, scratch):
    src = f"{scratch}/demo.csv"
    _write(src, LINES)
    staged = stage_delimited(spark, src, f"{scratch}/staged", STAGING_DEMOGRAPHICS, delimiter=";", truncate=True)
    rows = {r["city"]: r for r in staged.collect()}
    assert set(rows) == {"Springfield", 'Café "North", Side'}
    a = rows["Springfield"]
    assert a["state"] == " Ohio" and a["number_of_veterans"] is None
    assert a["median_age"] == decimal.Decimal("33.46") and a["avg_household_size"] == decimal.Decimal("2.51")
    assert rows['Café "North", Side']["race"] is None
    # Without truncate, rows are added to earlier contents.
    again = stage_delimited(spark, src, f"{scratch}/staged", STAGING_DEMOGRAPHICS, delimiter=";")
    assert again.count() == 4


def test_malformed_row_stages_nothing(spark, scratch):
    src = f"{scratch}/bad.csv"
    _write(src, LINES + ["Nowhere;Utah;not-a-number;1;2;3;4;5;2.0;UT;X;1"])
    with pytest.raises(Exception):
        stage_delimited(spark, src, f"{scratch}/staged", STAGING_DEMOGRAPHICS, delimiter=";", truncate=True)
    import os
    assert not os.path.exists(f"{scratch}/staged") or not any(
        n.endswith(".parquet") for n in os.listdir(f"{scratch}/staged")
    )


def test_lake_round_trip_and_day_replace(spark, small, scratch):
    raw = Inputs(spark, small).arrival_records
    rows = clean_arrivals(raw)
    write_lake(rows, f"{scratch}/lake")
    lake = read_lake(spark, f"{scratch}/lake")
    assert lake.exceptAll(rows).isEmpty() and rows.exceptAll(lake).isEmpty()
    # Replacing one day rewrites only that day.
    day = (F.col("year") == 2016) & (F.col("month") == 1) & (F.col("arrival_day") == 1)
    write_lake(rows.where(day).limit(1), f"{scratch}/lake")
    lake = read_lake(spark, f"{scratch}/lake")
    assert lake.where(day).count() == 1
    assert lake.where(~day | F.col("arrival_day").isNull()).count() == rows.where(~day | F.col("arrival_day").isNull()).count()


def test_day_scan_prunes_partitions(spark, small, scratch):
    from tests.plans import plan_text
    from martkit.plans.lake import stage_day
    import datetime as dt
    write_lake(clean_arrivals(Inputs(spark, small).arrival_records), f"{scratch}/lake")
    staged = stage_day(read_lake(spark, f"{scratch}/lake"), dt.date(2016, 1, 1))
    plan = plan_text(staged)
    assert "PartitionFilters" in plan and "arrival_day" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_inferred_csv_and_bulk_formats(spark, scratch):
    from martkit.schema import COUNTRY_CODES
    from martkit.sources.files import bulk_stage, read_csv_inferred, stage_parquet

    # Made-up code list rows for the test.
    rows = [("582", "ALPHA LAND"), ("060", "NA"), ("7", " SPACED")]
    src = spark.createDataFrame(rows, "country_code string, country string")
    src.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/csv")
    src.write.json(f"{scratch}/json")
    src.write.parquet(f"{scratch}/parquet")

    inferred = read_csv_inferred(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["country_code"] == "int"  # inference turns codes into numbers

    from_json = bulk_stage(spark, f"{scratch}/json", f"{scratch}/t1", COUNTRY_CODES, fmt="json", truncate=True)
    from_csv = bulk_stage(spark, f"{scratch}/csv", f"{scratch}/t2", COUNTRY_CODES, fmt="csv",
                          options={"header": "true"}, truncate=True)
    from_parquet = stage_parquet(spark, f"{scratch}/parquet", f"{scratch}/t3", COUNTRY_CODES, truncate=True)
    for staged in (from_json, from_csv, from_parquet):
        assert sorted(tuple(r) for r in staged.collect()) == sorted(rows)
    assert stage_parquet(spark, f"{scratch}/parquet", f"{scratch}/t3", COUNTRY_CODES).count() == 6


def test_lake_write_splits_one_heavily_repeated_record(spark, scratch):
    import os
    from martkit.plans.lake import LAKE
    from martkit.sources.files import write_partitioned

    # Made-up rows: one record repeated 20,000 times, all on one day.
    row = (2016, 1, 1, 30, "582", "P01", "Air", "Pleasure", "B2", "F", 1986, 20454.0, None, None, None)
    df = spark.createDataFrame([row] * 20000, LAKE).repartition(4)
    write_partitioned(df, f"{scratch}/lake", ["year", "month", "arrival_day"], num_partitions=4)
    day = f"{scratch}/lake/year=2016/month=1/arrival_day=1"
    files = [f for f in os.listdir(day) if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(f"{scratch}/lake").count() == 20000


def test_decoders_get_slices_of_binary_files(spark, small, monkeypatch):
    files = spark.read.parquet(f"{small}/arrival_files.parquet").where("file_name like '%jan%'")
    whole = sas.read_sas_contents(files)
    with monkeypatch.context() as m:
        m.setattr(sas, "SLICE_BYTES", 1000)
        twice = sas.read_sas_contents(files.unionAll(files))
    assert not whole.isEmpty() and twice.exceptAll(whole.unionAll(whole)).isEmpty() and whole.unionAll(whole).exceptAll(twice).isEmpty()

    def sizes(*_, **__):
        def decode(batches):
            for batch in batches:
                yield pd.DataFrame({"cicid": [float(batch.iloc[:, 0].map(len).max())]})

        return decode

    monkeypatch.setattr(sas, "_decoder", sizes)
    got = [r[0] for r in sas.read_sas_contents(files, schema=struct("cicid double")).collect()]
    assert max(got) == sas.SLICE_BYTES


def test_lake_write_takes_more_tasks_for_more_rows(spark, small, scratch, monkeypatch):
    from martkit import session
    from martkit.plans.lake import clean_to_lake

    raw = Inputs(spark, small).arrival_records.where("i94mon = 1 and dayofmonth(date_add(date'1960-01-01', int(arrdate))) = 1")
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    assert len(clean_to_lake(raw, f"{scratch}/lake").inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_are_computed_once_for_a_partitioned_write(spark, scratch):
    from martkit.sources.files import write_partitioned

    # Made-up rows in four folders, one without a name; a pass that looks for ranges would compute every value a second time.
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return x

    rows = spark.range(400).select(F.expr("nullif(id % 4, 0) AS part"), F.udf(count, "bigint")("id").alias("x"))
    write_partitioned(rows, f"{scratch}/t", ["part"])
    assert computed.value == 400
    assert spark.read.parquet(f"{scratch}/t").where("coalesce(part, 0) = x % 4").count() == 400
