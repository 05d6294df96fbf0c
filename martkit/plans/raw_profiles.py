"""Profiles of the raw arrival records and of the lake: data quality as the files deliver it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions import code_text, integer_part, sas_date
from martkit.operators.relational import bounded_broadcast
from martkit.plans.full_load import FULL_LOAD_SQL
from martkit.plans.lake import LAKE_SQL
from martkit.schema import RAW_ARRIVALS


def age_birth_year_mismatch(raw: DataFrame) -> DataFrame:
    """Per file month: rows, rows with year, age and birth year, and those that disagree.

    A row disagrees when ``i94yr - biryear - i94bir`` is neither 0 nor 1 (1 when the birthday
    falls later in the year).
    """
    checked = F.col("i94yr").isNotNull() & F.col("i94bir").isNotNull() & F.col("biryear").isNotNull()
    gap = F.col("i94yr") - F.col("biryear") - F.col("i94bir")
    return raw.groupBy(integer_part("i94mon").alias("file_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & ~gap.isin(0.0, 1.0)).alias("mismatched"),
    )


def late_arrival_records(raw: DataFrame) -> DataFrame:
    """Records filed in a month other than their arrival month, per file and arrival month.

    ``max_days_early`` is the largest number of days an arrival precedes the first day of its
    file month (NULL when every arrival of the group falls after that month).
    """
    arrival = sas_date("arrdate")
    file_year, file_month = integer_part("i94yr"), integer_part("i94mon")
    rows = raw.select(
        file_year.alias("file_year"),
        file_month.alias("file_month"),
        arrival.alias("arrival"),
    ).where(F.col("arrival").isNotNull())
    file_start = F.make_date("file_year", "file_month", F.lit(1))
    late = rows.where((F.year("arrival") != F.col("file_year")) | (F.month("arrival") != F.col("file_month")))
    early = F.when(F.col("arrival") < file_start, F.datediff(file_start, F.col("arrival")))
    return late.groupBy(
        "file_year", "file_month", F.year("arrival").alias("arrival_year"), F.month("arrival").alias("arrival_month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.max(early).cast("int").alias("max_days_early"))


def duplicate_raw_arrivals(raw: DataFrame) -> DataFrame:
    """Records delivered more than once (equal in every column), with their number of copies.

    Rows are grouped by their identifying columns and two hashes of all values, so only narrow rows are shuffled.
    """
    marked = [F.concat_ws(",", *(F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(raw.columns)))]
    values = [F.xxhash64(*marked, *raw.columns).alias("_a"), F.xxhash64(F.lit(1), *marked, *raw.columns).alias("_b")]
    groups = raw.select("cicid", "i94yr", "i94mon", *values).groupBy("cicid", "i94yr", "i94mon", "_a", "_b")
    groups = groups.agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return groups.select("cicid", "i94yr", "i94mon", "copies")


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per column: all rows, NULL values and NaN values (text columns have no NaN). One scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = {f.name for f in raw.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    for name in raw.columns:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{name}"))
        aggs.append((F.count_if(F.isnan(c)) if name in numeric else F.lit(0).cast("long")).alias(f"nan_{name}"))
    wide = raw.agg(*aggs)
    entries = ", ".join(f"'{n}', `n_{n}`, `nan_{n}`" for n in raw.columns)
    return wide.selectExpr(
        f"stack({len(raw.columns)}, {entries}) AS (column_name, null_rows, nan_rows)", "_rows AS rows"
    ).select("column_name", "rows", F.col("null_rows").cast("long"), F.col("nan_rows").cast("long"))


def departures_before_arrival(raw: DataFrame) -> DataFrame:
    """Per file month: rows with both days, and rows whose departure day precedes the arrival day."""
    arrival, departure = sas_date("arrdate"), sas_date("depdate")
    both = arrival.isNotNull() & departure.isNotNull()
    return raw.groupBy(integer_part("i94mon").alias("file_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both).alias("with_both_days"),
        F.count_if(both & (departure < arrival)).alias("departures_before_arrival"),
        F.min(F.when(both & (departure < arrival), F.datediff(departure, arrival))).alias("most_days_before"),
    )


def arrivals_by_airline_month(raw: DataFrame) -> DataFrame:
    """Air arrivals per airline and file month, with distinct flight numbers."""
    air = raw.where(F.col("i94mode") == 1.0)
    return air.groupBy("airline", integer_part("i94mon").alias("file_month")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("fltno").alias("flights")
    )


def admitted_until(c: str = "dtaddto") -> F.Column:
    """The admitted-until date of ``MMDDYYYY`` text; anything else ('D/S', blanks) gives NULL."""
    text = F.col(c)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))


def overstays_by_country(raw: DataFrame) -> DataFrame:
    """Per citizenship code: rows, rows with a departure and a valid admitted-until date, overstays."""
    until = admitted_until()
    departure = sas_date("depdate")
    checked = departure.isNotNull() & until.isNotNull()
    return raw.groupBy(code_text("i94cit").alias("country_code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (departure > until)).alias("overstays"),
    )


def repeat_admission_numbers(raw: DataFrame) -> DataFrame:
    """Admission numbers found on two or more distinct records, with first and last arrival."""
    records = raw.where(F.col("admnum").isNotNull()).groupBy("admnum", "cicid", "i94yr", "i94mon").agg(
        F.min(sas_date("arrdate")).alias("arrival")
    )
    return (
        records.groupBy("admnum")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .where(F.col("records") >= 2)
    )


def unknown_code_arrivals(lake: DataFrame, country_codes: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Lake rows whose country or port code is missing from the code lists, counted per code."""
    known_c = bounded_broadcast(country_codes.select("country_code").distinct())
    known_p = bounded_broadcast(port_codes.select("port_code").distinct())
    countries = lake.join(known_c, "country_code", "left_anti").groupBy(
        F.lit("country").alias("code_kind"), F.col("country_code").alias("code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    ports = lake.join(known_p, "port_code", "left_anti").groupBy(
        F.lit("port").alias("code_kind"), F.col("port_code").alias("code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    return countries.unionByName(ports)


def country_name_collisions(country_codes: DataFrame, batch: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Codes that share a name with another code, their batch arrivals and whether the dimension kept them."""
    shared = country_codes.groupBy("country").agg(F.count(F.lit(1)).alias("_codes")).where(F.col("_codes") > 1)
    codes = country_codes.join(shared.select("country"), "country")
    arrivals = batch.groupBy("country_code").agg(F.count(F.lit(1)).alias("batch_arrivals"))
    kept = dim_countries.select("country_code", F.lit(True).alias("kept"))
    out = codes.join(arrivals, "country_code", "left").join(kept, "country_code", "left")
    return out.select(
        "country",
        "country_code",
        F.coalesce("batch_arrivals", F.lit(0)).cast("long").alias("batch_arrivals"),
        F.coalesce("kept", F.lit(False)).alias("kept"),
    )


# Equivalent SQL over the raw table and the lake.
AGE_BIRTH_YEAR_MISMATCH_SQL = """
SELECT CAST(trunc(i94mon) AS INTEGER) AS file_month, count(*) AS rows,
       count(*) FILTER (WHERE i94yr IS NOT NULL AND i94bir IS NOT NULL AND biryear IS NOT NULL) AS checked,
       count(*) FILTER (WHERE i94yr IS NOT NULL AND i94bir IS NOT NULL AND biryear IS NOT NULL
                        AND i94yr - biryear - i94bir NOT IN (0, 1)) AS mismatched
FROM arrival_records GROUP BY 1
"""

LATE_ARRIVAL_RECORDS_SQL = """
WITH r AS (
    SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
           DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arrival
    FROM arrival_records
)
SELECT file_year, file_month, CAST(year(arrival) AS INTEGER) AS arrival_year,
       CAST(month(arrival) AS INTEGER) AS arrival_month, count(*) AS rows,
       CAST(max(CASE WHEN arrival < make_date(file_year, file_month, 1)
                     THEN make_date(file_year, file_month, 1) - arrival END) AS INTEGER) AS max_days_early
FROM r
WHERE arrival IS NOT NULL AND (year(arrival) <> file_year OR month(arrival) <> file_month)
GROUP BY 1, 2, 3, 4
"""

DUPLICATE_RAW_ARRIVALS_SQL = (
    "SELECT cicid, i94yr, i94mon, copies FROM (SELECT cicid, i94yr, i94mon, count(*) AS copies "
    "FROM arrival_records GROUP BY " + ", ".join(RAW_ARRIVALS.fieldNames()) + ") g WHERE copies > 1"
)

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows, "
    + (f"count(*) FILTER (WHERE isnan({f.name})) AS nan_rows" if isinstance(f.dataType, T.DoubleType)
       else "CAST(0 AS BIGINT) AS nan_rows")
    + " FROM arrival_records"
    for f in RAW_ARRIVALS.fields
)

ARRIVALS_BY_AIRLINE_MONTH_SQL = """
SELECT airline, CAST(trunc(i94mon) AS INTEGER) AS file_month, count(*) AS arrivals,
       count(DISTINCT fltno) AS flights
FROM arrival_records WHERE i94mode = 1 GROUP BY 1, 2
"""

OVERSTAYS_BY_COUNTRY_SQL = """
WITH r AS (
    SELECT CAST(TRY_CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS country_code,
           DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) AS departure,
           CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
                THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
    FROM arrival_records
)
SELECT country_code, count(*) AS rows,
       count(*) FILTER (WHERE departure IS NOT NULL AND until IS NOT NULL) AS checked,
       count(*) FILTER (WHERE departure IS NOT NULL AND until IS NOT NULL AND departure > until) AS overstays
FROM r GROUP BY country_code
"""

REPEAT_ADMISSION_NUMBERS_SQL = """
WITH rec AS (
    SELECT admnum, cicid, i94yr, i94mon, min(DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER)) AS arrival
    FROM arrival_records WHERE admnum IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT admnum, count(*) AS records, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM rec GROUP BY admnum HAVING count(*) >= 2
"""

UNKNOWN_CODE_ARRIVALS_SQL = LAKE_SQL + """
SELECT 'country' AS code_kind, country_code AS code, count(*) AS arrivals FROM lake
WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code FROM country_codes)
GROUP BY country_code
UNION ALL
SELECT 'port' AS code_kind, port_code AS code, count(*) AS arrivals FROM lake
WHERE port_code IS NULL OR port_code NOT IN (SELECT port_code FROM port_codes)
GROUP BY port_code
"""

COUNTRY_NAME_COLLISIONS_SQL = FULL_LOAD_SQL + """
, shared AS (SELECT country FROM country_codes GROUP BY country HAVING count(*) > 1),
arrivals AS (SELECT country_code, count(*) AS n FROM batch GROUP BY country_code)
SELECT c.country, c.country_code, coalesce(a.n, 0) AS batch_arrivals,
       c.country_code IN (SELECT country_code FROM dim_countries) AS kept
FROM country_codes c JOIN shared s ON s.country = c.country
LEFT JOIN arrivals a ON a.country_code = c.country_code
"""

DEPARTURES_BEFORE_ARRIVAL_SQL = """
WITH r AS (
    SELECT CAST(trunc(i94mon) AS INTEGER) AS file_month,
           DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arrival,
           DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) AS departure
    FROM arrival_records
)
SELECT file_month, count(*) AS rows,
       count(*) FILTER (WHERE arrival IS NOT NULL AND departure IS NOT NULL) AS with_both_days,
       count(*) FILTER (WHERE departure < arrival) AS departures_before_arrival,
       CAST(min(CASE WHEN departure < arrival THEN departure - arrival END) AS INTEGER) AS most_days_before
FROM r GROUP BY file_month
"""
