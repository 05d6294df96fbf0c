"""Each query against equivalent SQL, run by DuckDB over the same tables.

Runs over the smallest scale and over the table copies with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from martkit.plans import full_load, jobs, lake, raw_profiles, reports, warehouse
from tests.sql_equivalence import compare, duckdb_connection

CASES = {
    "clean_arrivals_to_lake": (jobs.clean_arrivals_to_lake, lake.CLEAN_ARRIVALS_SQL),
    "append_arrivals_to_lake": (jobs.append_arrivals_to_lake, lake.APPEND_TWICE_SQL),
    "stage_arrival_day": (jobs.stage_arrival_day, lake.STAGE_FIRST_DAY_SQL),
    "lake_partition_inventory": (jobs.lake_partition_inventory, lake.PARTITION_INVENTORY_SQL),
    "lake_raw_reconciliation": (jobs.lake_raw_reconciliation, lake.RAW_RECONCILIATION_SQL),
    "latest_us_city_temperatures": (jobs.latest_us_city_temperatures, full_load.LATEST_US_CITY_TEMPERATURES_SQL),
    "latest_country_temperatures": (jobs.latest_country_temperatures, full_load.LATEST_COUNTRY_TEMPERATURES_SQL),
    "city_temperature_ties": (jobs.city_temperature_ties_job, full_load.CITY_TEMPERATURE_TIES_SQL),
    "build_dim_countries": (jobs.build_dim_countries, full_load.DIM_COUNTRIES_SQL),
    "build_dim_countries_by_code": (jobs.build_dim_countries_by_code, full_load.DIM_COUNTRIES_BY_CODE_SQL),
    "build_dim_ports": (jobs.build_dim_ports, full_load.DIM_PORTS_SQL),
    "build_dim_ports_keep_batch_duplicates": (jobs.build_dim_ports_keep_batch_duplicates,
                                              full_load.DIM_PORTS_KEEP_BATCH_DUPLICATES_SQL),
    "build_dim_airports": (jobs.build_dim_airports, full_load.DIM_AIRPORTS_SQL),
    "build_dim_demographics": (jobs.build_dim_demographics, full_load.DIM_DEMOGRAPHICS_SQL),
    "build_dim_time": (jobs.build_dim_time, full_load.DIM_TIME_SQL),
    "build_fact_immigration": (jobs.build_fact_immigration, full_load.FACT_IMMIGRATION_SQL),
    "fact_load_rejects": (jobs.fact_load_rejects, full_load.FACT_LOAD_REJECTS_SQL),
    "check_staging_not_empty": (jobs.check_staging_not_empty, full_load.STAGING_NOT_EMPTY_SQL),
    "check_staging_fact_reconciliation": (jobs.check_staging_fact_reconciliation,
                                          full_load.STAGING_FACT_RECONCILIATION_SQL),
    "late_arrival_records": (jobs.late_arrival_records, raw_profiles.LATE_ARRIVAL_RECORDS_SQL),
    "duplicate_raw_arrivals": (jobs.duplicate_raw_arrivals, raw_profiles.DUPLICATE_RAW_ARRIVALS_SQL),
    "raw_arrival_null_profile": (jobs.raw_arrival_null_profile, raw_profiles.RAW_NULL_PROFILE_SQL),
    "age_birth_year_mismatch": (jobs.age_birth_year_mismatch, raw_profiles.AGE_BIRTH_YEAR_MISMATCH_SQL),
    "arrivals_by_airline_month": (jobs.arrivals_by_airline_month, raw_profiles.ARRIVALS_BY_AIRLINE_MONTH_SQL),
    "departures_before_arrival": (jobs.departures_before_arrival, raw_profiles.DEPARTURES_BEFORE_ARRIVAL_SQL),
    "overstays_by_country": (jobs.overstays_by_country, raw_profiles.OVERSTAYS_BY_COUNTRY_SQL),
    "repeat_admission_numbers": (jobs.repeat_admission_numbers, raw_profiles.REPEAT_ADMISSION_NUMBERS_SQL),
    "unknown_code_arrivals": (jobs.unknown_code_arrivals, raw_profiles.UNKNOWN_CODE_ARRIVALS_SQL),
    "country_name_collisions": (jobs.country_name_collisions, raw_profiles.COUNTRY_NAME_COLLISIONS_SQL),
    "foreign_born_by_state": (jobs.foreign_born_by_state, reports.FOREIGN_BORN_BY_STATE_SQL),
    "reject_summary_by_day": (jobs.reject_summary_by_day, reports.REJECT_SUMMARY_BY_DAY_SQL),
    "report_top_countries_month": (jobs.report_top_countries_month, reports.TOP_COUNTRIES_MONTH_SQL),
    "report_top_ports_month": (jobs.report_top_ports_month, reports.TOP_PORTS_MONTH_SQL),
    "report_arrivals_by_weekday": (jobs.report_arrivals_by_weekday, reports.ARRIVALS_BY_WEEKDAY_SQL),
    "arrivals_by_country_month": (jobs.arrivals_by_country_month, reports.ARRIVALS_BY_COUNTRY_MONTH_SQL),
    "arrivals_by_port_state_month": (jobs.arrivals_by_port_state_month, reports.ARRIVALS_BY_PORT_STATE_MONTH_SQL),
    "arrivals_by_travel_mode_month": (jobs.arrivals_by_travel_mode_month,
                                      reports.ARRIVALS_BY_TRAVEL_MODE_MONTH_SQL),
    "arrivals_by_visa_category_month": (jobs.arrivals_by_visa_category_month,
                                        reports.ARRIVALS_BY_VISA_CATEGORY_MONTH_SQL),
    "visitors_present_per_day": (jobs.visitors_present_per_day, reports.VISITORS_PRESENT_PER_DAY_SQL),
    "daily_arrivals_per_port": (jobs.daily_arrivals_per_port, reports.DAILY_ARRIVALS_PER_PORT_SQL),
    "rolling_7day_arrivals_per_port": (jobs.rolling_7day_arrivals_per_port,
                                       reports.ROLLING_7DAY_ARRIVALS_PER_PORT_SQL),
    "month_over_month_country_change": (jobs.month_over_month_country_change,
                                        reports.MONTH_OVER_MONTH_COUNTRY_CHANGE_SQL),
    "port_share_of_state_arrivals": (jobs.port_share_of_state_arrivals, reports.PORT_SHARE_OF_STATE_ARRIVALS_SQL),
    "stay_length_by_visa_category": (jobs.stay_length_by_visa_category, reports.STAY_LENGTH_BY_VISA_CATEGORY_SQL),
    "arrivals_vs_departures_per_day": (jobs.arrivals_vs_departures_per_day,
                                       reports.ARRIVALS_VS_DEPARTURES_PER_DAY_SQL),
    "age_band_gender_profile": (jobs.age_band_gender_profile, reports.AGE_BAND_GENDER_PROFILE_SQL),
    "arrivals_by_country_temperature_band": (jobs.arrivals_by_country_temperature_band,
                                             reports.ARRIVALS_BY_COUNTRY_TEMPERATURE_BAND_SQL),
    "seasonal_temperature_contrast": (jobs.seasonal_temperature_contrast, reports.SEASONAL_TEMPERATURE_CONTRAST_SQL),
    "arrivals_by_airport_type": (jobs.arrivals_by_airport_type, reports.ARRIVALS_BY_AIRPORT_TYPE_SQL),
    "port_arrivals_with_demographics": (jobs.port_arrivals_with_demographics,
                                        reports.PORT_ARRIVALS_WITH_DEMOGRAPHICS_SQL),
    "ports_without_airport": (jobs.ports_without_airport, reports.PORTS_WITHOUT_AIRPORT_SQL),
    "ports_without_temperature": (jobs.ports_without_temperature, reports.PORTS_WITHOUT_TEMPERATURE_SQL),
    "countries_without_temperature": (jobs.countries_without_temperature, reports.COUNTRIES_WITHOUT_TEMPERATURE_SQL),
    "top_visatype_per_country": (jobs.top_visatype_per_country, reports.TOP_VISATYPE_PER_COUNTRY_SQL),
    "weekly_arrivals_iso": (jobs.weekly_arrivals_iso, reports.WEEKLY_ARRIVALS_ISO_SQL),
    "quarterly_arrivals_by_country": (jobs.quarterly_arrivals_by_country, reports.QUARTERLY_ARRIVALS_BY_COUNTRY_SQL),
    "initialize_warehouse": (jobs.initialize_warehouse, warehouse.INITIALIZE_COUNTS_SQL),
    "check_unique_keys": (jobs.check_unique_keys, warehouse.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, warehouse.CHECK_FOREIGN_KEYS_SQL),
    "check_required_columns": (jobs.check_required_columns, warehouse.CHECK_REQUIRED_COLUMNS_SQL),
    "check_value_bounds": (jobs.check_value_bounds, warehouse.CHECK_VALUE_BOUNDS_SQL),
    "load_arrival_day": (jobs.load_arrival_day, warehouse.LOAD_FIRST_DAY_SQL),
    "load_arrival_day_append": (jobs.load_arrival_day_append, warehouse.LOAD_FIRST_DAY_TWICE_SQL),
    "backfill_arrival_range": (jobs.backfill_arrival_range, full_load.FACT_IMMIGRATION_SQL),
    "resume_backfill_after_stop": (jobs.resume_backfill_after_stop, full_load.FACT_IMMIGRATION_SQL),
    "reload_arrival_day": (jobs.reload_arrival_day, warehouse.RELOAD_UNCHANGED_SQL),
    "stream_arrivals_to_lake": (jobs.stream_arrivals_to_lake, lake.CLEAN_ARRIVALS_SQL),
    "stream_daily_port_counts": (jobs.stream_daily_port_counts, lake.DAILY_PORT_COUNTS_SQL),
    "stream_new_ports_dimension": (jobs.stream_new_ports_dimension, full_load.DIM_PORTS_SQL),
}

# Loading jobs write a lake and a warehouse; they run on the smallest scale only.
WRITERS = {"initialize_warehouse", "load_arrival_day", "load_arrival_day_append", "backfill_arrival_range",
           "resume_backfill_after_stop", "reload_arrival_day"}


@pytest.fixture(scope="module")
def connections(small, odd):
    return {small: duckdb_connection(small), odd: duckdb_connection(odd)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql_small(spark, small, connections, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, small).collect(), connections[small].execute(sql).fetchall())
    assert ok, msg


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITERS))
def test_query_matches_equivalent_sql_odd_rows(spark, odd, connections, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, odd).collect(), connections[odd].execute(sql).fetchall())
    assert ok, msg
