"""Dimension builders: new rows for the five dimensions from one load's batch.

Each builder takes the batch (lake rows filed under their own arrival date), the lookup inputs
and the dimension's current contents (None for an empty dimension), and returns only the rows
to add, with IDs continuing after the current maximum. Existing rows and IDs never change.

A value's *first-seen day* is its earliest arrival date in the batch. Ordering new IDs by it
makes one load of a date range give the same IDs as one load per day in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import calendar_columns, integer_part
from martkit.operators.keys import anti_join_keys, assign_ids, current_max, insert_if_absent
from martkit.operators.relational import fold
from martkit.plans.lake import in_own_partition, partition_key
from martkit.schema import DIM_AIRPORTS, DIM_COUNTRIES, DIM_DEMOGRAPHICS, DIM_PORTS, DIM_TIME, conform


def batch_keys(batch: DataFrame) -> DataFrame:
    """Every key a load needs from its batch, in one scan and one map-side combined aggregate.

    Rows (kind, code, first_seen): kind 'country_code' and 'port_code' give each non-null code
    with its earliest arrival date; kind 'day' gives each day number (as text) of an arrival or
    a non-null, non-NaN departure. The result is bounded by the code lists and the calendar.
    """
    arr, dep = integer_part("arrdate").cast("string"), integer_part("depdate").cast("string")
    entries = F.array(
        F.struct(F.lit("country_code").alias("kind"), F.col("country_code").alias("code")),
        F.struct(F.lit("port_code").alias("kind"), F.col("port_code").alias("code")),
        F.struct(F.lit("day").alias("kind"), arr.alias("code")),
        F.struct(F.lit("day").alias("kind"), dep.alias("code")),
    )
    keys = batch.select(F.explode(entries).alias("k"), "arrival_date").select("k.kind", "k.code", "arrival_date")
    return keys.where(F.col("code").isNotNull()).groupBy("kind", "code").agg(
        F.min("arrival_date").alias("first_seen")
    )


def load_keys(staged: DataFrame) -> DataFrame:
    """``batch_keys`` of the staged rows filed under their own date, plus the rows per partition.

    One scan and one map-side combined aggregate serve both the empty-day gate and every
    dimension: kind 'partition' rows carry ``rows``, the number of staged rows of the partition
    whose key (year * 10000 + month * 100 + day, as text) is ``code``.
    """
    own = in_own_partition()
    arr, dep = integer_part("arrdate").cast("string"), integer_part("depdate").cast("string")

    def entry(kind: str, code):
        return F.struct(F.lit(kind).alias("kind"), code.alias("code"), own.alias("counted"))

    entries = F.array(
        F.struct(F.lit("partition").alias("kind"), partition_key().cast("string").alias("code"),
                 F.lit(True).alias("counted")),
        entry("country_code", F.col("country_code")),
        entry("port_code", F.col("port_code")),
        entry("day", arr),
        entry("day", dep),
    )
    keys = staged.select(F.explode(entries).alias("k"), "arrival_date").select("k.*", "arrival_date")
    return keys.where(F.col("counted") & F.col("code").isNotNull()).groupBy("kind", "code").agg(
        F.min("arrival_date").alias("first_seen"), F.count(F.lit(1)).alias("rows")
    )


def first_seen(batch: DataFrame, key: str, seen: DataFrame | None = None) -> DataFrame:
    """Distinct non-null values of ``key`` with their earliest arrival date (map-side combined).

    ``seen``, the output of ``batch_keys``, answers this without another scan of the batch.
    """
    if seen is not None:
        return seen.where(F.col("kind") == key).select(F.col("code").alias(key), "first_seen")
    return (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("arrival_date").alias("first_seen"))
    )


def country_candidates(
    batch: DataFrame, country_codes: DataFrame, country_latest: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Batch country codes found in the code list, each with every matching latest temperature.

    Temperatures match the country name ignoring case, without trimming; none gives NULL.
    """
    codes = first_seen(batch, "country_code", seen).join(country_codes, "country_code")
    temps = country_latest.select(
        fold("Country").alias("_name_key"), F.col("AverageTemperature").alias("_temperature")
    )
    return codes.join(temps, fold(codes["country"]) == temps["_name_key"], "left").drop("_name_key")


def new_countries(
    batch: DataFrame,
    country_codes: DataFrame,
    country_latest: DataFrame,
    existing: DataFrame | None,
    conflict: str = "country",
    seen: DataFrame | None = None,
) -> DataFrame:
    """Rows to add to ``dim_countries``.

    ``conflict='country'`` keeps one row per country name: the code seen first wins, then the
    lowest code, then the lowest temperature (NULLs last). ``conflict='country_code'`` keeps one
    row per code instead, so two codes sharing a name both get a row.
    """
    cand = country_candidates(batch, country_codes, country_latest, seen)
    temp = F.col("_temperature").asc_nulls_last()
    if conflict == "country":
        keys, winner = ["country"], [F.col("first_seen"), F.col("country_code"), temp]
        id_order = [F.col("first_seen"), F.col("country")]
    elif conflict == "country_code":
        keys, winner = ["country_code"], [temp]
        id_order = [F.col("first_seen"), F.col("country_code")]
    else:
        raise ValueError(f"unknown conflict key {conflict!r}")
    new = insert_if_absent(cand, existing, keys, winner_order=winner)
    new = assign_ids(new, "country_id", id_order, current_max(existing, "country_id"))
    return conform(new.withColumnRenamed("_temperature", "average_temperature"), DIM_COUNTRIES)


def port_candidates(
    batch: DataFrame, port_codes: DataFrame, city_latest: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Batch port codes found in the code list (exact text), with every latest city temperature.

    Temperatures match the port city ignoring case; the state is not compared.
    """
    codes = first_seen(batch, "port_code", seen).join(port_codes, "port_code")
    temps = city_latest.select(fold("City").alias("_city_key"), F.col("AverageTemperature").alias("_temperature"))
    return codes.join(temps, fold(codes["city"]) == temps["_city_key"], "left").drop("_city_key")


def new_ports(
    batch: DataFrame,
    port_codes: DataFrame,
    city_latest: DataFrame,
    existing: DataFrame | None,
    keep_batch_duplicates: bool = False,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Rows to add to ``dim_ports``: one per new port code, the lowest temperature winning.

    With ``keep_batch_duplicates`` every candidate of a new code is inserted (one per matching
    temperature), as a plain anti-join insert does.
    """
    cand = port_candidates(batch, port_codes, city_latest, seen)
    temp = F.col("_temperature").asc_nulls_last()
    new = insert_if_absent(
        cand, existing, ["port_code"], winner_order=[temp], keep_batch_duplicates=keep_batch_duplicates
    )
    new = assign_ids(new, "port_id", [F.col("first_seen"), F.col("port_code"), temp],
                     current_max(existing, "port_id"))
    renamed = new.select(
        "port_id",
        "port_code",
        F.col("city").alias("port_city"),
        F.col("state").alias("port_state"),
        F.col("_temperature").alias("average_temperature"),
    )
    return conform(renamed, DIM_PORTS)


def new_airports(ports: DataFrame, airports: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows to add to ``dim_airports``: the airport whose ``ident`` equals a port code exactly.

    ``ports`` is the port dimension after its own update. Port IDs follow first-seen day and
    then code, so airport IDs are given in port ID order.
    """
    cand = ports.select("port_id", "port_code").join(airports, F.col("port_code") == F.col("ident"))
    new = insert_if_absent(cand, existing, ["port_id"], winner_order=[F.col("ident")])
    new = assign_ids(new, "airport_id", [F.col("port_id")], current_max(existing, "airport_id"))
    renamed = new.select(
        "airport_id",
        "port_id",
        F.col("type").alias("airport_type"),
        F.col("name").alias("airport_name"),
        "elevation_ft",
        "municipality",
        "gps_code",
        "iata_code",
        "local_code",
        "coordinates",
    )
    return conform(renamed, DIM_AIRPORTS)


_DEMOGRAPHIC_VALUES = ("median_age", "male_population", "female_population", "total_population",
                       "number_of_veterans", "foreign_born", "avg_household_size", "race", "demo_count")


def new_demographics(ports: DataFrame, demographics: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows to add to ``dim_demographics``: one per port and race group of the port's city.

    Cities match on city name and state code, both ignoring case and without trimming. Exact
    repeated rows count once; NULL race is a group of its own, and the (port, race) conflict is
    NULL-safe so reloading adds nothing.
    """
    p = ports.select("port_id", "port_city", "port_state")
    cond = (fold(p["port_city"]) == fold(demographics["city"])) & (
        fold(p["port_state"]) == fold(demographics["state_code"])
    )
    cand = p.join(demographics, cond).select("port_id", *_DEMOGRAPHIC_VALUES).distinct()
    winner = [F.col(c).asc_nulls_last() for c in _DEMOGRAPHIC_VALUES]
    new = insert_if_absent(cand, existing, ["port_id", "race"], winner_order=winner, null_safe=True)
    new = assign_ids(new, "demographics_id", [F.col("port_id"), F.col("race").asc_nulls_last()],
                     current_max(existing, "demographics_id"))
    return conform(new, DIM_DEMOGRAPHICS)


def batch_days(batch: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Distinct day numbers of batch arrivals and of non-null, non-NaN departures (one scan)."""
    if seen is not None:
        return seen.where(F.col("kind") == "day").select(F.col("code").cast("int").alias("day_number"))
    days = F.explode(F.array(integer_part("arrdate"), integer_part("depdate"))).alias("day_number")
    return batch.select(days).where(F.col("day_number").isNotNull()).distinct()


def new_days(batch: DataFrame, existing: DataFrame | None, seen: DataFrame | None = None) -> DataFrame:
    """Rows to add to ``dim_time``: calendar attributes of each observed day not yet present."""
    days = batch_days(batch, seen)
    if existing is not None:
        days = anti_join_keys(days, existing.select(F.col("sas_timestamp").alias("day_number")), ["day_number"])
    return conform(days.select(*calendar_columns("day_number")), DIM_TIME)
