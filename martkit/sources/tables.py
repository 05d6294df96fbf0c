"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martkit.schema import INPUT_SCHEMAS


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """The raw and lookup tables of one input folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def arrival_records(self) -> DataFrame:
        return self.table("arrival_records")

    @cached_property
    def city_temperatures(self) -> DataFrame:
        return self.table("city_temperatures")

    @cached_property
    def country_temperatures(self) -> DataFrame:
        return self.table("country_temperatures")

    @cached_property
    def country_codes(self) -> DataFrame:
        return self.table("country_codes")

    @cached_property
    def port_codes(self) -> DataFrame:
        return self.table("port_codes")

    @cached_property
    def airport_list(self) -> DataFrame:
        return self.table("airport_list")

    @cached_property
    def city_demographics(self) -> DataFrame:
        return self.table("city_demographics")
