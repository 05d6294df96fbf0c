"""Arrival facts: batch rows with codes swapped for dimension IDs, and the rows that give none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import integer_part
from martkit.operators.keys import number_within_groups
from martkit.plans.lake import in_own_partition
from martkit.schema import FACT_IMMIGRATION, LAKE

# immigration_id = arrdate * 2^32 + n, n numbering the day's facts from 1.
DAY_SHIFT = 1 << 32

FACT_VALUE_COLUMNS = [f.name for f in FACT_IMMIGRATION.fields if f.name != "immigration_id"]
# Order of a day's facts when numbering them: every other column, in table order.
FACT_ORDER_COLUMNS = [c for c in FACT_VALUE_COLUMNS if c != "arrdate"]

REASON_PARTITION = "partition_mismatch"
REASON_COUNTRY = "unknown_country"
REASON_PORT = "unknown_port"


def _code_maps(dim_countries: DataFrame, dim_ports: DataFrame, broadcast_dims: bool):
    countries = dim_countries.select("country_code", "country_id")
    ports = dim_ports.select("port_code", "port_id")
    if broadcast_dims:
        countries, ports = F.broadcast(countries), F.broadcast(ports)
    return countries, ports


def fact_rows(
    batch: DataFrame,
    dim_countries: DataFrame,
    dim_ports: DataFrame,
    broadcast_dims: bool = True,
) -> DataFrame:
    """One fact per batch row whose country and port codes resolve, without its ID.

    Repeated rows give repeated facts. The dimensions are bounded by the code lists, which the
    caller checks before asking for a broadcast; the batch side is never shuffled.
    """
    countries, ports = _code_maps(dim_countries, dim_ports, broadcast_dims)
    joined = batch.join(countries, "country_code").join(ports, "port_code")
    return joined.select(
        "country_id",
        "port_id",
        "age",
        F.col("mode").alias("travel_mode"),
        "visa_category",
        F.col("visatype").alias("visa_type"),
        "gender",
        "birth_year",
        integer_part("arrdate").alias("arrdate"),
        integer_part("depdate").alias("depdate"),
    )


def with_fact_ids(
    facts: DataFrame, day_bases: DataFrame | None = None, max_days: int | None = None, with_totals: bool = False
):
    """Give facts their IDs: ``arrdate * 2^32 + n``, n numbering each day's facts by all other
    columns ascending (NULLs first), identical facts taking consecutive numbers.

    ``day_bases`` (arrdate, base) continues a day's numbering after ``base``, for appends;
    ``max_days`` bounds the number of distinct days (the length of the loaded range). With
    ``with_totals`` a second frame (arrdate, rows) gives the facts per day.
    """
    result = number_within_groups(
        facts, "arrdate", FACT_ORDER_COLUMNS, "_n", start=day_bases, group_bound=max_days, with_totals=with_totals
    )
    numbered, totals = result if with_totals else (result, None)
    ident = (F.col("arrdate").cast("long") * F.lit(DAY_SHIFT) + F.col("_n")).alias("immigration_id")
    out = numbered.select(ident, *FACT_VALUE_COLUMNS)
    return (out, totals) if with_totals else out


def fact_rejects(
    staged: DataFrame,
    dim_countries: DataFrame,
    dim_ports: DataFrame,
    broadcast_dims: bool = True,
) -> DataFrame:
    """Staged lake rows that yield no fact, each with its reason.

    'partition_mismatch' when the arrival date is NULL or differs from the partition's date;
    else 'unknown_country' when the country code has no dimension row (the losing code of a
    shared name included); else 'unknown_port'.
    """
    countries, ports = _code_maps(dim_countries, dim_ports, broadcast_dims)
    flagged = staged.join(countries, "country_code", "left").join(ports, "port_code", "left")
    reason = (
        F.when(~in_own_partition(), F.lit(REASON_PARTITION))
        .when(F.col("country_id").isNull(), F.lit(REASON_COUNTRY))
        .when(F.col("port_id").isNull(), F.lit(REASON_PORT))
    )
    return flagged.select(*LAKE.fieldNames(), reason.alias("reason")).where(F.col("reason").isNotNull())


def write_facts(facts: DataFrame, path: str, mode: str = "replace") -> None:
    """Write facts partitioned by arrival day.

    ``replace`` overwrites only the days present in ``facts`` (dynamic partition overwrite);
    ``append`` adds files; so does ``first``, for days without any, where a finished task's files stay even if the
    write stops later. Numbered facts arrive range-partitioned by day, so each task writes
    few day folders and no further shuffle is needed.
    """
    writer = facts.select(*FACT_IMMIGRATION.fieldNames()).write.partitionBy("arrdate")
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "first":
        writer.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def read_facts(spark, path: str) -> DataFrame:
    """Read a fact table written by ``write_facts``."""
    return spark.read.schema(FACT_IMMIGRATION).option("basePath", path).parquet(path).select(
        *FACT_IMMIGRATION.fieldNames()
    )
