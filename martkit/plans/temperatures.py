"""Latest temperature snapshots per United States city name and per country name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import latest_per_key
from martkit.sources.files import write_snapshot

US_COUNTRY = "United States"


def latest_us_city_temperatures(city_temperatures: DataFrame) -> DataFrame:
    """Newest non-null reading per US city name (exact text), all ties kept, ordered by city.

    The country must equal 'United States' exactly; coordinates are ignored, so one name at
    several places forms one group.
    """
    us = city_temperatures.where(F.col("Country") == US_COUNTRY)
    latest = latest_per_key(us, "City", order_col="dt", value_col="AverageTemperature")
    return latest.orderBy("City")


def latest_country_temperatures(country_temperatures: DataFrame) -> DataFrame:
    """Newest non-null reading per country name (exact text), all ties kept, ordered by country."""
    latest = latest_per_key(country_temperatures, "Country", order_col="dt", value_col="AverageTemperature")
    return latest.orderBy("Country")


def write_city_snapshot(city_temperatures: DataFrame, path: str) -> DataFrame:
    """Replace the city temperature snapshot dataset at ``path``."""
    snap = latest_us_city_temperatures(city_temperatures)
    write_snapshot(snap, path)
    return city_temperatures.sparkSession.read.schema(snap.schema).parquet(path).orderBy("City")


def write_country_snapshot(country_temperatures: DataFrame, path: str) -> DataFrame:
    """Replace the country temperature snapshot dataset at ``path``."""
    snap = latest_country_temperatures(country_temperatures)
    write_snapshot(snap, path)
    return country_temperatures.sparkSession.read.schema(snap.schema).parquet(path).orderBy("Country")


def city_temperature_ties(city_temperatures: DataFrame) -> DataFrame:
    """US city names whose newest reading date carries more than one reading."""
    latest = latest_us_city_temperatures(city_temperatures)
    return (
        latest.groupBy("City")
        .agg(
            F.max("dt").alias("dt"),
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("Latitude", "Longitude").alias("places"),
            F.min("AverageTemperature").alias("min_temperature"),
            F.max("AverageTemperature").alias("max_temperature"),
        )
        .where(F.col("readings") > 1)
    )
