"""Streaming jobs: restarts neither lose nor repeat rows, and the results equal the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from martkit.plans.full_load import FullLoad
from martkit.plans.lake import batch_rows, clean_arrivals
from martkit.schema import LAKE
from martkit.sources.tables import Inputs
from martkit.streaming import arrivals as streams


def _write_months(df, folder, months, month_col):
    """Write one Parquet file per month, in month order (the stream reads files in that order)."""
    os.makedirs(folder, exist_ok=True)
    for m in months:
        pq.write_table(df.where(F.col(month_col) == m).toArrow(), f"{folder}/part-{m:02d}.parquet")


def test_lake_stream_survives_restart(spark, small, scratch):
    raw = Inputs(spark, small).arrival_records
    src, lake, ck = f"{scratch}/raw", f"{scratch}/lake", f"{scratch}/ck"
    _write_months(raw, src, range(1, 7), "i94mon")
    streams.stream_to_lake(streams.read_raw_stream(spark, src, 1), lake, ck).awaitTermination()
    _write_months(raw, src, range(7, 13), "i94mon")
    streams.stream_to_lake(streams.read_raw_stream(spark, src, 1), lake, ck).awaitTermination()
    streams.stream_to_lake(streams.read_raw_stream(spark, src, 1), lake, ck).awaitTermination()
    got = streams.read_stream_lake(spark, lake)
    want = clean_arrivals(raw).select(*LAKE.fieldNames())
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_port_counts_stream_counts_late_records(spark, small, scratch):
    raw = Inputs(spark, small).arrival_records
    src, out, ck = f"{scratch}/raw", f"{scratch}/counts", f"{scratch}/ck"
    # Later months first: records of earlier dates arrive late and must still count.
    _write_months(raw, src, [12, 6, 1], "i94mon")
    streams.stream_daily_port_counts(streams.read_raw_stream(spark, src, 1), out, ck, batches_per_era=4).awaitTermination()
    _write_months(raw, src, [m for m in range(1, 13) if m not in (12, 6, 1)], "i94mon")
    streams.stream_daily_port_counts(streams.read_raw_stream(spark, src, 1), out, ck, batches_per_era=4).awaitTermination()
    got = streams.read_port_counts(spark, out)
    want = clean_arrivals(raw).where(F.col("arrival_date").isNotNull()).groupBy("arrival_date", "port_code").count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_new_ports_stream_equals_batch_dimension(spark, small, scratch):
    inputs = Inputs(spark, small)
    fl = FullLoad(inputs)
    src, dim, ck = f"{scratch}/lake-rows", f"{scratch}/dim", f"{scratch}/ck"
    _write_months(batch_rows(clean_arrivals(inputs.arrival_records)), src, range(1, 13), "month")
    streams.initialize_port_dimension(spark, dim)
    lake_stream = spark.readStream.schema(LAKE).option("maxFilesPerTrigger", 1).parquet(src)
    streams.stream_new_ports(lake_stream, inputs.port_codes, fl.city_latest, dim, ck).awaitTermination()
    got = streams.read_port_dimension(spark, dim)
    assert got.exceptAll(fl.dim_ports).isEmpty() and fl.dim_ports.exceptAll(got).isEmpty()


def _batches(query):
    query.awaitTermination()
    return sum(1 for p in query.recentProgress if p.numInputRows)


def test_small_files_share_a_batch(spark, small, scratch):
    raw = Inputs(spark, small).arrival_records
    src = f"{scratch}/raw"
    _write_months(raw, src, range(1, 7), "i94mon")
    stream = streams.read_raw_stream(spark, src)
    assert _batches(streams.stream_daily_port_counts(stream, f"{scratch}/counts", f"{scratch}/counts-ck")) == 1
    assert _batches(streams.stream_to_lake(stream, f"{scratch}/lake", f"{scratch}/lake-ck")) == 1
    # A limit below the size of any file still takes one at a time.
    stream = streams.read_raw_stream(spark, src, bytes_per_batch=1)
    assert _batches(streams.stream_daily_port_counts(stream, f"{scratch}/single", f"{scratch}/single-ck")) == 6
    got, want = (streams.read_port_counts(spark, f"{scratch}/{n}") for n in ("single", "counts"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
