"""Declared schemas, keys and bounds of every table the jobs read or write.

Inputs are read with these schemas instead of inferring them, and outputs are conformed to them
before they are written, so that a table always keeps its declared column types.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}
_COLUMN = re.compile(r"\s*(\w+)\s+(decimal\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def struct(spec: str) -> T.StructType:
    """Build a StructType from a column list such as ``"a int, b decimal(16,3)"``.

    Needs no Spark session, so schemas can be module constants.
    """
    fields = []
    for m in _COLUMN.finditer(spec):
        name, kind, precision, scale = m.groups()
        dtype = T.DecimalType(int(precision), int(scale)) if precision else _TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# Raw monthly arrival records, as delivered (numbers are stored as doubles).
RAW_ARRIVALS = struct(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, fltno string, admnum double, visatype string"
)

# The cleaned arrival lake; year, month and arrival_day are the partition columns.
LAKE = struct(
    "year int, month int, arrival_day int, age int, country_code string, port_code string, "
    "mode string, visa_category string, visatype string, gender string, birth_year int, "
    "arrdate double, arrival_date date, depdate double, departure_date date"
)
LAKE_PARTITIONS = ("year", "month", "arrival_day")

CITY_TEMPERATURES = struct(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, "
    "Country string, Latitude string, Longitude string"
)
COUNTRY_TEMPERATURES = struct(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, Country string"
)
COUNTRY_CODES = struct("country_code string, country string")
PORT_CODES = struct("port_code string, city string, state string")
AIRPORTS = struct(
    "ident string, type string, name string, elevation_ft int, continent string, iso_country string, "
    "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
    "coordinates string"
)
DEMOGRAPHICS_RAW = struct(
    "city string, state string, median_age double, male_population int, female_population int, "
    "total_population bigint, number_of_veterans int, foreign_born int, avg_household_size double, "
    "state_code string, race string, demo_count int"
)

INPUT_SCHEMAS = {
    "arrival_records": RAW_ARRIVALS,
    "city_temperatures": CITY_TEMPERATURES,
    "country_temperatures": COUNTRY_TEMPERATURES,
    "country_codes": COUNTRY_CODES,
    "port_codes": PORT_CODES,
    "airport_list": AIRPORTS,
    "city_demographics": DEMOGRAPHICS_RAW,
}

# Staging tables of the warehouse.
STAGING_DEMOGRAPHICS = struct(
    "city string, state string, median_age decimal(18,2), male_population int, "
    "female_population int, total_population bigint, number_of_veterans int, foreign_born int, "
    "avg_household_size decimal(18,2), state_code string, race string, demo_count int"
)
STAGING_CITY_TEMPERATURES = T.StructType(CITY_TEMPERATURES.fields + [T.StructField("rank", T.IntegerType())])
STAGING_COUNTRY_TEMPERATURES = T.StructType(
    COUNTRY_TEMPERATURES.fields + [T.StructField("rank", T.IntegerType())]
)

# Warehouse dimensions and fact.
DIM_COUNTRIES = struct(
    "country_id bigint, country_code string, country string, average_temperature decimal(16,3)"
)
DIM_PORTS = struct(
    "port_id bigint, port_code string, port_city string, port_state string, "
    "average_temperature decimal(16,3)"
)
DIM_AIRPORTS = struct(
    "airport_id bigint, port_id bigint, airport_type string, airport_name string, elevation_ft int, "
    "municipality string, gps_code string, iata_code string, local_code string, coordinates string"
)
DIM_DEMOGRAPHICS = struct(
    "demographics_id bigint, port_id bigint, median_age decimal(18,2), male_population int, "
    "female_population int, total_population bigint, number_of_veterans int, foreign_born int, "
    "avg_household_size decimal(18,2), race string, demo_count int"
)
DIM_TIME = struct(
    "sas_timestamp int, year int, month int, day int, week int, day_of_week int, quarter int"
)
FACT_IMMIGRATION = struct(
    "immigration_id bigint, country_id bigint, port_id bigint, age int, travel_mode string, "
    "visa_category string, visa_type string, gender string, birth_year int, arrdate int, depdate int"
)

WAREHOUSE_SCHEMAS = {
    "dim_countries": DIM_COUNTRIES,
    "dim_ports": DIM_PORTS,
    "dim_airports": DIM_AIRPORTS,
    "dim_demographics": DIM_DEMOGRAPHICS,
    "dim_time": DIM_TIME,
    "fact_immigration": FACT_IMMIGRATION,
}

STAGING_SCHEMAS = {
    "staging_immigration": LAKE,
    "staging_countries": COUNTRY_CODES,
    "staging_ports": PORT_CODES,
    "staging_airports": AIRPORTS,
    "staging_demographics": STAGING_DEMOGRAPHICS,
    "staging_city_temperatures": STAGING_CITY_TEMPERATURES,
    "staging_country_temperatures": STAGING_COUNTRY_TEMPERATURES,
}

ALL_TABLE_SCHEMAS = {**WAREHOUSE_SCHEMAS, **STAGING_SCHEMAS}


@dataclass(frozen=True)
class TableConstraints:
    """Declared constraints of a warehouse table, checked after loads."""

    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    text_limits: dict[str, int] = field(default_factory=dict)
    decimal_limits: dict[str, tuple[int, int]] = field(default_factory=dict)
    int_columns: tuple[str, ...] = ()


_AIRPORT_TEXT = ("airport_type", "airport_name", "municipality", "gps_code", "iata_code", "local_code",
                 "coordinates")

CONSTRAINTS = {
    "dim_countries": TableConstraints(
        primary_key=("country_id",),
        unique_keys=(("country_code",), ("country",)),
        not_null=("country_id", "country_code", "country"),
        text_limits={"country_code": 3, "country": 256},
        decimal_limits={"average_temperature": (16, 3)},
    ),
    "dim_ports": TableConstraints(
        primary_key=("port_id",),
        unique_keys=(("port_code",),),
        not_null=("port_id",),
        text_limits={"port_code": 3, "port_city": 256, "port_state": 50},
        decimal_limits={"average_temperature": (16, 3)},
    ),
    "dim_airports": TableConstraints(
        primary_key=("airport_id",),
        unique_keys=(("port_id",),),
        not_null=("airport_id",),
        text_limits={c: 256 for c in _AIRPORT_TEXT},
        int_columns=("elevation_ft",),
    ),
    "dim_demographics": TableConstraints(
        primary_key=("demographics_id",),
        not_null=("demographics_id",),
        text_limits={"race": 100},
        decimal_limits={"median_age": (18, 2), "avg_household_size": (18, 2)},
        int_columns=("male_population", "female_population", "number_of_veterans", "foreign_born",
                     "demo_count"),
    ),
    "dim_time": TableConstraints(
        primary_key=("sas_timestamp",),
        not_null=("sas_timestamp", "year", "month", "day", "week", "day_of_week", "quarter"),
        int_columns=("sas_timestamp", "year", "month", "day", "week", "day_of_week", "quarter"),
    ),
    "fact_immigration": TableConstraints(
        primary_key=("immigration_id",),
        not_null=("immigration_id", "arrdate"),
        text_limits={"travel_mode": 100, "visa_category": 100, "visa_type": 100, "gender": 10},
        int_columns=("age", "birth_year", "arrdate", "depdate"),
    ),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("fact_immigration", "country_id", "dim_countries", "country_id"),
    ("fact_immigration", "port_id", "dim_ports", "port_id"),
    ("fact_immigration", "arrdate", "dim_time", "sas_timestamp"),
    ("fact_immigration", "depdate", "dim_time", "sas_timestamp"),
    ("dim_airports", "port_id", "dim_ports", "port_id"),
    ("dim_demographics", "port_id", "dim_ports", "port_id"),
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Decimal targets round half-up, as an insert into a ``numeric(p, s)`` column does.
    """
    cols: list[Column] = []
    for f in schema.fields:
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def empty(spark, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
