"""The arrival lake: raw monthly records decoded into day partitions.

Every raw record gives exactly one lake row. ``year`` and ``month`` come from the file
(``i94yr``, ``i94mon``) and ``arrival_day`` from the arrival day number, so a record filed in a
later month lands in a partition whose date differs from its own arrival date; loads detect
those rows instead of trusting the partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import code_text, integer_part, sas_date, travel_mode, visa_category
from martkit.schema import LAKE, LAKE_PARTITIONS
from martkit.sources.files import read_partitioned, write_partitioned


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Decode raw arrival records into the 15 lake columns; drops no rows."""
    arrival_date = sas_date("arrdate")
    return raw.select(
        integer_part("i94yr").alias("year"),
        integer_part("i94mon").alias("month"),
        F.dayofmonth(arrival_date).alias("arrival_day"),
        integer_part("i94bir").alias("age"),
        code_text("i94cit").alias("country_code"),
        F.col("i94port").alias("port_code"),
        travel_mode("i94mode").alias("mode"),
        visa_category("i94visa").alias("visa_category"),
        F.col("visatype"),
        F.col("gender"),
        integer_part("biryear").alias("birth_year"),
        F.col("arrdate"),
        arrival_date.alias("arrival_date"),
        F.col("depdate"),
        sas_date("depdate").alias("departure_date"),
    )


def partition_date() -> F.Column:
    """The date a lake row's partition stands for.

    NULL for the null-day partition, and for a day that does not exist in the file's month
    (records filed late can give, for instance, month 2 and day 30).
    """
    zero = F.lit(0)
    stamp = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("arrival_day"), zero, zero, zero)
    return stamp.cast("date")


def partition_key() -> F.Column:
    """year * 10000 + month * 100 + arrival_day: orders partitions like their dates."""
    return F.col("year") * 10000 + F.col("month") * 100 + F.col("arrival_day")


def in_own_partition() -> F.Column:
    """True when a row's arrival date equals its partition's date."""
    d = F.col("arrival_date")
    same = (F.year(d) == F.col("year")) & (F.month(d) == F.col("month")) & (F.dayofmonth(d) == F.col("arrival_day"))
    return F.coalesce(same, F.lit(False))


def batch_rows(lake: DataFrame) -> DataFrame:
    """Lake rows that a load may turn into facts: those filed under their own arrival date."""
    return lake.where(in_own_partition())


def write_lake(lake_rows: DataFrame, path: str, mode: str = "replace", num_partitions: int | None = None) -> None:
    """Write lake rows partitioned by year, month and arrival day.

    ``replace`` rewrites only the days present in ``lake_rows``; ``append`` adds to them.
    ``num_partitions`` is the number of tasks that write, by default as many as the rows need.
    """
    write_partitioned(lake_rows.select(*LAKE.fieldNames()), path, LAKE_PARTITIONS, mode=mode, num_partitions=num_partitions)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake with its declared schema."""
    return read_partitioned(spark, path, LAKE)


def clean_to_lake(raw: DataFrame, path: str, mode: str = "replace") -> DataFrame:
    """Decode raw records and write them to the lake; returns the lake read back."""
    write_lake(clean_arrivals(raw), path, mode=mode)
    return read_lake(raw.sparkSession, path)


def day_filter(day: dt.date) -> F.Column:
    """Partition filter for one run date (partition values are not zero-padded integers)."""
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("arrival_day") == day.day)


def _key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def range_filter(first: dt.date, last: dt.date) -> F.Column:
    """Partition filter for all run dates in an inclusive range (partition columns only)."""
    return partition_key().between(_key(first), _key(last))


def days_filter(days: list[dt.date]) -> F.Column:
    """Partition filter for some run dates, given in order."""
    if (days[-1] - days[0]).days + 1 == len(days):
        return range_filter(days[0], days[-1])
    return partition_key().isin([_key(d) for d in days])


def undated_filter(first: dt.date, last: dt.date) -> F.Column:
    """Partition filter for rows without an arrival day in the files of a range's months."""
    month = F.col("year") * 100 + F.col("month")
    return F.col("arrival_day").isNull() & month.between(first.year * 100 + first.month, last.year * 100 + last.month)


def stage_day(lake: DataFrame, day: dt.date, allow_empty: bool = False) -> DataFrame:
    """The lake partition of one run date; fails when it holds no rows.

    The filter is on partition columns only, so the scan reads just that day's directory.
    """
    staged = lake.where(day_filter(day))
    if not allow_empty and staged.isEmpty():
        raise ValueError(f"staged day {day.isoformat()} has no rows")
    return staged


def partition_inventory(lake: DataFrame) -> DataFrame:
    """Rows per lake partition and how many disagree with the partition's date."""
    mismatched = F.col("arrival_date").isNull() | (F.year("arrival_date") != F.col("year")) | (
        F.month("arrival_date") != F.col("month")
    )
    return lake.groupBy(*LAKE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(mismatched).alias("mismatched"),
    )


def raw_reconciliation(raw: DataFrame, lake: DataFrame) -> DataFrame:
    """Raw rows against lake rows per file year and month."""
    raw_counts = raw.groupBy(
        integer_part("i94yr").alias("file_year"), integer_part("i94mon").alias("file_month")
    ).agg(F.count(F.lit(1)).alias("raw_rows"))
    lake_counts = lake.groupBy(
        F.col("year").alias("file_year"), F.col("month").alias("file_month")
    ).agg(F.count(F.lit(1)).alias("lake_rows"))
    joined = raw_counts.join(lake_counts, ["file_year", "file_month"], "full")
    return joined.select(
        "file_year",
        "file_month",
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
    ).select(
        "*",
        (F.col("raw_rows") - F.col("lake_rows")).alias("difference"),
        (F.col("raw_rows") == F.col("lake_rows")).alias("passed"),
    )


# The lake derivation in portable SQL: ``lake`` holds one cleaned row per raw record. Queries'
# equivalent SQL continues this ``WITH`` clause.
LAKE_SQL = """
WITH lake AS (
    SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
           TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
           dayofmonth(arr_d) AS arrival_day,
           TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
           CAST(TRY_CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS country_code,
           i94port AS port_code,
           CASE WHEN i94mode = 1 THEN 'Air' WHEN i94mode = 2 THEN 'Sea' WHEN i94mode = 3 THEN 'Land'
                ELSE 'Not Reported' END AS mode,
           CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure'
                WHEN i94visa = 3 THEN 'Student' ELSE 'Not Reported' END AS visa_category,
           visatype, gender,
           TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
           arrdate, arr_d AS arrival_date, depdate, dep_d AS departure_date
    FROM (SELECT *,
                 DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arr_d,
                 DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) AS dep_d
          FROM arrival_records) r
)
"""

CLEAN_ARRIVALS_SQL = LAKE_SQL + "SELECT * FROM lake"

APPEND_TWICE_SQL = LAKE_SQL + "SELECT * FROM lake UNION ALL SELECT * FROM lake"

STAGE_FIRST_DAY_SQL = LAKE_SQL + "SELECT * FROM lake WHERE year = 2016 AND month = 1 AND arrival_day = 1"

PARTITION_INVENTORY_SQL = LAKE_SQL + """
SELECT year, month, arrival_day, count(*) AS rows,
       count(*) FILTER (WHERE arrival_date IS NULL OR year(arrival_date) <> year
                        OR month(arrival_date) <> month) AS mismatched
FROM lake GROUP BY year, month, arrival_day
"""

RAW_RECONCILIATION_SQL = LAKE_SQL + """
, raw AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
                 count(*) AS n FROM arrival_records GROUP BY 1, 2),
cleaned AS (SELECT year AS file_year, month AS file_month, count(*) AS n FROM lake GROUP BY 1, 2)
SELECT raw.file_year, raw.file_month, raw.n AS raw_rows, coalesce(cleaned.n, 0) AS lake_rows,
       raw.n - coalesce(cleaned.n, 0) AS difference, raw.n = coalesce(cleaned.n, 0) AS passed
FROM raw LEFT JOIN cleaned USING (file_year, file_month)
"""

DAILY_PORT_COUNTS_SQL = LAKE_SQL + """
SELECT arrival_date, port_code, count(*) AS arrivals FROM lake
WHERE arrival_date IS NOT NULL GROUP BY arrival_date, port_code
"""
