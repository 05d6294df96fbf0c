"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet dataset per table (``arrival_records.parquet``,
``country_codes.parquet`` ...). Jobs that write (lake, snapshots, warehouse, streams) use fresh
folders under the session's shared scratch root (``spark.checkpoint.dir``) and return the
result read back. Reports over "all 2016 days loaded" use ``FullLoad``, which equals a stored
backfill of the year; jobs about loading itself use a stored ``Warehouse``.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.plans import deliveries, estimates, models, raw_profiles, reports
from martkit.plans.facts import read_facts, write_facts
from martkit.plans.full_load import YEAR_FIRST, YEAR_LAST, FullLoad
from martkit.plans.lake import (
    batch_rows,
    clean_arrivals,
    clean_to_lake,
    partition_inventory,
    raw_reconciliation,
    read_lake,
    stage_day,
    write_lake,
)
from martkit.plans.temperatures import city_temperature_ties, write_city_snapshot, write_country_snapshot
from martkit.plans.warehouse import Warehouse, reconcile
from martkit.schema import LAKE
from martkit.session import ensure_checkpoint_dir, scratch_path
from martkit.sources.sas import read_sas_contents
from martkit.sources.tables import Inputs
from martkit.streaming import arrivals as streams

_LOCK = threading.Lock()
_FULL_LOADS: dict[tuple[str, int, str], FullLoad] = {}
_STORED_YEARS: dict[tuple[str, int, str], tuple[Warehouse, str]] = {}


def full_load(spark: SparkSession, folder: str) -> FullLoad:
    """The full-year load of ``folder``, shared by the jobs of one session.

    Its dimensions are bounded by the code lists and the calendar, so they are cached once
    and reused; facts stay lazy and are recomputed from the inputs by each job.
    """
    key = (spark.sparkContext.applicationId, id(spark), folder.rstrip("/"))
    with _LOCK:
        fl = _FULL_LOADS.get(key)
        if fl is None or fl.spark is not spark:
            ensure_checkpoint_dir(spark)
            fl = FullLoad(Inputs(spark, folder), cache_dimensions=True)
            _FULL_LOADS[key] = fl
    return fl


# ----- lake and raw records -------------------------------------------------------------------
def clean_arrivals_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the raw records into a fresh day-partitioned lake; returns the lake."""
    return clean_to_lake(Inputs(spark, folder).arrival_records, scratch_path(spark, "lake"))


def append_arrivals_to_lake(spark: SparkSession, folder: str, times: int = 2) -> DataFrame:
    """Append all raw records ``times`` times to an empty lake; returns the lake."""
    raw = Inputs(spark, folder).arrival_records
    path = scratch_path(spark, "lake")
    for _ in range(times):
        clean_to_lake(raw, path, mode="append")
    return read_lake(spark, path)


def lake_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return partition_inventory(clean_arrivals_to_lake(spark, folder))


def lake_raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).arrival_records
    return raw_reconciliation(raw, clean_arrivals_to_lake(spark, folder))


def late_arrival_records(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.late_arrival_records(Inputs(spark, folder).arrival_records)


def duplicate_raw_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.duplicate_raw_arrivals(Inputs(spark, folder).arrival_records)


def raw_arrival_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.raw_null_profile(Inputs(spark, folder).arrival_records)


def age_birth_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.age_birth_year_mismatch(Inputs(spark, folder).arrival_records)


def departures_before_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.departures_before_arrival(Inputs(spark, folder).arrival_records)


def arrivals_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.arrivals_by_airline_month(Inputs(spark, folder).arrival_records)


def overstays_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.overstays_by_country(Inputs(spark, folder).arrival_records)


def repeat_admission_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return raw_profiles.repeat_admission_numbers(Inputs(spark, folder).arrival_records)


def unknown_code_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return raw_profiles.unknown_code_arrivals(
        clean_arrivals(inputs.arrival_records), inputs.country_codes, inputs.port_codes
    )


def approx_distinct_admissions_per_port(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_admissions_per_port(Inputs(spark, folder).arrival_records)


def approx_top_ports(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.heavy_hitter_ports(clean_arrivals(Inputs(spark, folder).arrival_records))


def sample_arrivals_by_day(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return estimates.sample_rows(clean_arrivals_to_lake(spark, folder), fraction, seed)


def read_sas_arrival_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the monthly binary files as delivered, one task per file."""
    return read_sas_contents(spark.read.parquet(f"{folder}/arrival_files.parquet"))


# ----- temperatures ---------------------------------------------------------------------------
def latest_us_city_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the US city temperature snapshot to a fresh folder; returns it."""
    return write_city_snapshot(Inputs(spark, folder).city_temperatures, scratch_path(spark, "city-snapshot"))


def latest_country_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country temperature snapshot to a fresh folder; returns it."""
    return write_country_snapshot(Inputs(spark, folder).country_temperatures, scratch_path(spark, "country-snapshot"))


def city_temperature_ties_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_temperature_ties(Inputs(spark, folder).city_temperatures)


def foreign_born_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.foreign_born_by_state(Inputs(spark, folder).city_demographics)


# ----- dimensions and facts of a full-year load -----------------------------------------------
def build_dim_countries(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).dim_countries


def build_dim_countries_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).countries_by_code()


def build_dim_ports(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).dim_ports


def build_dim_ports_keep_batch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).ports_keeping_batch_duplicates()


def build_dim_airports(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).dim_airports


def build_dim_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).dim_demographics


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).dim_time


def build_fact_immigration(spark: SparkSession, folder: str) -> DataFrame:
    """Number the full-year facts, write them partitioned by day to a fresh folder, read back."""
    path = scratch_path(spark, "facts")
    write_facts(full_load(spark, folder).fact_immigration(), path)
    return read_facts(spark, path)


def fact_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return full_load(spark, folder).rejects


def reject_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.reject_summary_by_day(fl.rejects, fl.loaded_partitions)


def country_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return raw_profiles.country_name_collisions(fl.inputs.country_codes, fl.batch, fl.dim_countries)


# ----- reports over the full-year load ---------------------------------------------------------
def report_top_countries_month(spark: SparkSession, folder: str, year: int = 2016, month: int = 1) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.top_countries_month(fl.month_facts(year, month), fl.dim_countries, fl.dim_time, year, month)


def report_top_ports_month(spark: SparkSession, folder: str, year: int = 2016, month: int = 1) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.top_ports_month(fl.month_facts(year, month), fl.dim_ports, fl.dim_time, year, month)


def report_arrivals_by_weekday(spark: SparkSession, folder: str, year: int = 2016, month: int = 1) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_weekday(fl.month_facts(year, month), fl.dim_ports, fl.dim_time, year, month)


def arrivals_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_country_month(fl.facts, fl.dim_countries, fl.dim_time)


def arrivals_by_port_state_month(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_port_state_month(fl.facts, fl.dim_ports, fl.dim_time)


def arrivals_by_travel_mode_month(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_travel_mode_month(fl.facts, fl.dim_time)


def arrivals_by_visa_category_month(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_visa_category_month(fl.facts, fl.dim_time)


def daily_arrivals_per_port(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.daily_arrivals_per_port(fl.facts, fl.dim_ports)


def rolling_7day_arrivals_per_port(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.rolling_7day_arrivals_per_port(fl.facts, fl.dim_ports)


def month_over_month_country_change(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.month_over_month_country_change(fl.facts, fl.dim_countries, fl.dim_time)


def port_share_of_state_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.port_share_of_state_arrivals(fl.facts, fl.dim_ports)


def stay_length_by_visa_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stay_length_by_visa_category(full_load(spark, folder).facts)


def arrivals_vs_departures_per_day(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_vs_departures_per_day(fl.facts, fl.dim_time)


def visitors_present_per_day(spark: SparkSession, folder: str, first: dt.date = YEAR_FIRST, last: dt.date = YEAR_LAST) -> DataFrame:
    return reports.visitors_present_per_day(full_load(spark, folder).facts, first, last)


def age_band_gender_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_band_gender_profile(full_load(spark, folder).facts)


def arrivals_by_country_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_country_temperature_band(fl.facts, fl.dim_countries)


def seasonal_temperature_contrast(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.seasonal_temperature_contrast(fl.facts, fl.dim_countries, fl.dim_ports, fl.inputs.country_temperatures, fl.inputs.city_temperatures)


def arrivals_by_airport_type(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.arrivals_by_airport_type(fl.facts, fl.dim_airports)


def port_arrivals_with_demographics(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.port_arrivals_with_demographics(fl.facts, fl.dim_ports, fl.dim_demographics)


def ports_without_airport(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.ports_without_airport(fl.facts, fl.dim_ports, fl.dim_airports)


def ports_without_temperature(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.ports_without_temperature(fl.facts, fl.dim_ports)


def countries_without_temperature(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.countries_without_temperature(fl.facts, fl.dim_countries)


def top_visatype_per_country(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.top_visatype_per_country(fl.facts, fl.dim_countries)


def weekly_arrivals_iso(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.weekly_arrivals_iso(fl.facts, fl.dim_time)


def quarterly_arrivals_by_country(spark: SparkSession, folder: str) -> DataFrame:
    fl = full_load(spark, folder)
    return reports.quarterly_arrivals_by_country(fl.facts, fl.dim_countries, fl.dim_time)


def approx_stay_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_stay_quantiles(full_load(spark, folder).facts)


def no_departure_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.no_departure_classifier(full_load(spark, folder).fact_immigration())


def daily_arrivals_forecast(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    fl = full_load(spark, folder)
    return models.daily_arrivals_forecast(fl.facts, fl.dim_ports, horizon=horizon)


# ----- checks over the loaded warehouse ---------------------------------------------------------
def stored_year(spark: SparkSession, folder: str) -> tuple[Warehouse, str]:
    """A warehouse with all days of the year loaded, and its lake; shared by the checks of one session."""
    key = (spark.sparkContext.applicationId, id(spark), folder.rstrip("/"))
    with _LOCK:
        if key not in _STORED_YEARS:
            wh, lake_path, _ = _fresh_warehouse(spark, folder)
            wh.backfill(lake_path, YEAR_FIRST, YEAR_LAST)
            _STORED_YEARS[key] = wh, lake_path
        return _STORED_YEARS[key]


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(stored_year(spark, folder)[0].tables())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(stored_year(spark, folder)[0].tables())


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(stored_year(spark, folder)[0].tables())


def check_value_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_value_bounds(stored_year(spark, folder)[0].tables())


def check_staging_not_empty(
    spark: SparkSession, folder: str, first: dt.date = YEAR_FIRST, last: dt.date = YEAR_LAST
) -> DataFrame:
    fl = full_load(spark, folder)
    return fl.staged_day_counts(first, last)


def check_staging_fact_reconciliation(
    spark: SparkSession, folder: str, first: dt.date = YEAR_FIRST, last: dt.date = YEAR_LAST
) -> DataFrame:
    """Lake rows that match the stored dimensions against the stored facts, per day."""
    wh, lake_path = stored_year(spark, folder)
    t = wh.tables()
    return reconcile(batch_rows(read_lake(spark, lake_path)), t["dim_countries"], t["dim_ports"], t["fact_immigration"], first, last)


STAGED_DAYS_SQL = """
SELECT min(rows) FROM (
    SELECT count(l.year) AS rows
    FROM (SELECT explode(sequence(DATE '2016-01-01', DATE '2016-12-31')) AS day) d
    LEFT JOIN lake l ON l.year = year(d.day) AND l.month = month(d.day) AND l.arrival_day = day(d.day)
    GROUP BY d.day) t
"""


def run_quality_check(
    spark: SparkSession, folder: str, query: str = STAGED_DAYS_SQL, predicate: Callable[[Any], bool] = bool,
    name: str = "every staged day has rows",
) -> DataFrame:
    """Run a check query over the warehouse tables and the lake; fail when ``predicate`` rejects its first value."""
    fl = full_load(spark, folder)
    for table, df in {**fl.tables(), "lake": fl.lake}.items():
        df.createOrReplaceTempView(table)
    return quality.run_check(spark, query, predicate, name=name)


# ----- the stored warehouse -------------------------------------------------------------------
def _fresh_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, str, Inputs]:
    inputs = Inputs(spark, folder)
    lake_path = scratch_path(spark, "lake")
    clean_to_lake(inputs.arrival_records, lake_path)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.initialize(inputs, report=False)
    return wh, lake_path, inputs


def initialize_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse, load a day into it, set it up again; returns the table row counts."""
    wh, lake_path, inputs = _fresh_warehouse(spark, folder)
    wh.load_day(lake_path, YEAR_FIRST)
    return wh.initialize(inputs)


def stage_arrival_day(spark: SparkSession, folder: str, day: dt.date = YEAR_FIRST) -> DataFrame:
    lake = clean_arrivals_to_lake(spark, folder)
    return stage_day(lake, day)


def load_arrival_day(spark: SparkSession, folder: str, day: dt.date = YEAR_FIRST) -> DataFrame:
    wh, lake_path, _ = _fresh_warehouse(spark, folder)
    return wh.load_day(lake_path, day).facts


def load_arrival_day_append(spark: SparkSession, folder: str, day: dt.date = YEAR_FIRST, times: int = 2) -> DataFrame:
    wh, lake_path, _ = _fresh_warehouse(spark, folder)
    result = None
    for _ in range(times):
        result = wh.load_day(lake_path, day, mode="append")
    return result.facts


def backfill_arrival_range(
    spark: SparkSession, folder: str, first: dt.date = YEAR_FIRST, last: dt.date = YEAR_LAST
) -> DataFrame:
    wh, lake_path, _ = _fresh_warehouse(spark, folder)
    return wh.backfill(lake_path, first, last)


def resume_backfill_after_stop(
    spark: SparkSession, folder: str, first: dt.date = YEAR_FIRST, last: dt.date = YEAR_LAST,
    stop_after_days: int = 45,
) -> DataFrame:
    """Load the first ``stop_after_days`` days, then run the whole range again with resume."""
    wh, lake_path, _ = _fresh_warehouse(spark, folder)
    wh.backfill(lake_path, first, first + dt.timedelta(days=stop_after_days - 1))
    return wh.backfill(lake_path, first, last)


def reload_arrival_day(spark: SparkSession, folder: str, day: dt.date = YEAR_FIRST) -> DataFrame:
    """Backfill the year, load ``day`` again and report per table whether anything changed."""
    wh, lake_path, _ = _fresh_warehouse(spark, folder)
    wh.backfill(lake_path, YEAR_FIRST, YEAR_LAST)
    return wh.reload_check(lake_path, day)


def load_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered binary files into an empty lake and warehouse; returns what each month brought."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.initialize(Inputs(spark, folder), report=False)
    files = spark.read.parquet(f"{folder.rstrip('/')}/arrival_files.parquet")
    return deliveries.load_monthly_files(wh, scratch_path(spark, "lake"), files)


def recover_rejected_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the year, correct port codes that lost their zeros and load the days again that hold them."""
    wh, lake_path, _ = _fresh_warehouse(spark, folder)
    wh.backfill(lake_path, YEAR_FIRST, YEAR_LAST)
    return deliveries.recover_rejected_arrivals(wh, lake_path)


def warehouse_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the columns that SQL can query after a load of the year."""
    wh = stored_year(spark, folder)[0]
    wh.register_views()
    return wh.data_dictionary()


ARRIVALS_BY_COUNTRY_AND_CITY_SQL = """
SELECT c.country, p.port_city, count(*) AS arrivals, avg(f.age) AS average_age,
       max(t.average_temperature) AS city_temperature
FROM fact_immigration f
JOIN dim_countries c ON c.country_id = f.country_id
JOIN dim_ports p ON p.port_id = f.port_id
LEFT JOIN (SELECT upper(City) AS city_key, max(AverageTemperature) AS average_temperature
           FROM staging_city_temperatures GROUP BY upper(City)) t ON t.city_key = upper(p.port_city)
GROUP BY c.country, p.port_city
"""


def warehouse_sql_access(spark: SparkSession, folder: str, query: str = ARRIVALS_BY_COUNTRY_AND_CITY_SQL) -> DataFrame:
    """Run an analyst's query over the stored tables of the whole year, registered as views."""
    stored_year(spark, folder)[0].register_views()
    return spark.sql(query)


# ----- streams --------------------------------------------------------------------------------
def _raw_files(folder: str) -> str:
    return f"{folder.rstrip('/')}/arrival_records*.parquet"


def stream_arrivals_to_lake(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Stream the raw files through the cleaning job into a fresh lake; returns the lake."""
    lake_path, ck = scratch_path(spark, "stream-lake"), scratch_path(spark, "stream-lake-ck")
    query = streams.stream_to_lake(streams.read_raw_stream(spark, source or _raw_files(folder)), lake_path, ck)
    query.awaitTermination()
    return streams.read_stream_lake(spark, lake_path)


def stream_daily_port_counts(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    out, ck = scratch_path(spark, "stream-counts"), scratch_path(spark, "stream-counts-ck")
    query = streams.stream_daily_port_counts(streams.read_raw_stream(spark, source or _raw_files(folder)), out, ck)
    query.awaitTermination()
    return streams.read_port_counts(spark, out)


def stream_new_ports_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lake into a fresh port dimension as its months are delivered; returns the dimension.

    Each month is added to the lake in turn, and the stream, restarted from its saved progress, takes the new
    files. Ports are thus numbered by first-seen day, although a stream orders files by their age only.
    """
    inputs = Inputs(spark, folder)
    raw = inputs.arrival_records
    lake_path, dim_path, ck = (scratch_path(spark, n) for n in ("lake", "stream-ports", "stream-ports-ck"))
    streams.initialize_port_dimension(spark, dim_path)
    city_latest = full_load(spark, folder).city_latest
    months = clean_arrivals(raw).where("year is not null and month is not null").select("year", "month").distinct()
    for year, month in sorted(tuple(m) for m in months.collect()):
        # Comparisons of the raw columns reach the Parquet scan.
        of_month = (F.col("i94yr") >= year) & (F.col("i94yr") < year + 1) & (F.col("i94mon") >= month) & (F.col("i94mon") < month + 1)
        write_lake(clean_arrivals(raw.where(of_month)), lake_path, mode="append")
        lake_stream = spark.readStream.schema(LAKE).parquet(lake_path)
        streams.stream_new_ports(lake_stream, inputs.port_codes, city_latest, dim_path, ck).awaitTermination()
    return streams.read_port_dimension(spark, dim_path)
