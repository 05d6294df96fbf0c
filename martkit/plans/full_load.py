"""The warehouse that loading a range of lake days into an empty warehouse produces, as lazy frames.

``FullLoad`` derives all six tables in one set-based pass over the inputs, without writing
anything: it is the state ``Warehouse.backfill`` stores, and the starting point of reports and
analyses that do not need a stored warehouse. Because new IDs follow first-seen day, this one
pass equals loading the days one after another in ascending order.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import BROADCAST_ROW_LIMIT
from martkit.plans import dimensions as dims
from martkit.plans.facts import fact_rejects, fact_rows, with_fact_ids
from martkit.plans.lake import LAKE_SQL, batch_rows, clean_arrivals, partition_date, range_filter, undated_filter
from martkit.plans.temperatures import latest_country_temperatures, latest_us_city_temperatures
from martkit.sources.tables import Inputs

YEAR_FIRST = dt.date(2016, 1, 1)
YEAR_LAST = dt.date(2016, 12, 31)


class FullLoad:
    """All warehouse tables after loading the lake days ``first``..``last`` into an empty warehouse."""

    def __init__(
        self,
        inputs: Inputs,
        lake: DataFrame | None = None,
        first: dt.date = YEAR_FIRST,
        last: dt.date = YEAR_LAST,
        cache_dimensions: bool = False,
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.first, self.last = first, last
        self._lake = lake
        self._cache = cache_dimensions

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache a bounded table (dimensions, batch keys, latest readings) when asked to."""
        return df.cache() if self._cache else df

    @cached_property
    def lake(self) -> DataFrame:
        """Lake rows: the given lake, or the raw records decoded on the fly."""
        return self._lake if self._lake is not None else clean_arrivals(self.inputs.arrival_records)

    @cached_property
    def staged(self) -> DataFrame:
        """Lake rows of every partition in the range."""
        return self.lake.where(range_filter(self.first, self.last))

    @cached_property
    def loaded_partitions(self) -> DataFrame:
        """Lake rows of every partition that the range's months hold, those without an arrival day included."""
        return self.lake.where(range_filter(self.first, self.last) | undated_filter(self.first, self.last))

    @cached_property
    def batch(self) -> DataFrame:
        """Staged rows filed under their own arrival date."""
        return batch_rows(self.staged)

    @cached_property
    def seen(self) -> DataFrame:
        """First-seen days of the batch's codes and its day numbers (one aggregate, bounded)."""
        return self._keep(dims.batch_keys(self.batch))

    @cached_property
    def city_latest(self) -> DataFrame:
        return self._keep(latest_us_city_temperatures(self.inputs.city_temperatures))

    @cached_property
    def country_latest(self) -> DataFrame:
        return self._keep(latest_country_temperatures(self.inputs.country_temperatures))

    @cached_property
    def dim_countries(self) -> DataFrame:
        return self._keep(dims.new_countries(
            self.batch, self.inputs.country_codes, self.country_latest, None, seen=self.seen
        ))

    @cached_property
    def dim_ports(self) -> DataFrame:
        return self._keep(
            dims.new_ports(self.batch, self.inputs.port_codes, self.city_latest, None, seen=self.seen)
        )

    @cached_property
    def dim_airports(self) -> DataFrame:
        return self._keep(dims.new_airports(self.dim_ports, self.inputs.airport_list, None))

    @cached_property
    def dim_demographics(self) -> DataFrame:
        return self._keep(dims.new_demographics(self.dim_ports, self.inputs.city_demographics, None))

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._keep(dims.new_days(self.batch, None, seen=self.seen))

    @cached_property
    def _dims_broadcastable(self) -> bool:
        """Dimension sizes are bounded by the code lists; broadcast them when those are small."""
        bound = self.inputs.country_codes.count() + self.inputs.port_codes.count()
        return bound <= BROADCAST_ROW_LIMIT

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows without their ID (enough for counts and groupings)."""
        return fact_rows(self.batch, self.dim_countries, self.dim_ports, self._dims_broadcastable)

    def month_facts(self, year: int, month: int) -> DataFrame:
        """Facts of one month without their ID.

        A fact's arrival month is its file's month, so the filter is on plain file columns and reaches the scan.
        """
        if self._lake is not None:
            lake = self._lake.where((F.col("year") == year) & (F.col("month") == month))
        else:
            raw = self.inputs.arrival_records
            lake = clean_arrivals(raw.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month))))
        return fact_rows(batch_rows(lake), self.dim_countries, self.dim_ports, self._dims_broadcastable)

    def fact_immigration(self) -> DataFrame:
        """Facts with their IDs (numbers each day's facts; runs a job and checkpoints)."""
        return with_fact_ids(self.facts, max_days=(self.last - self.first).days + 1)

    @cached_property
    def rejects(self) -> DataFrame:
        """Rows of all loaded partitions that yield no fact, each with its reason."""
        return fact_rejects(self.loaded_partitions, self.dim_countries, self.dim_ports, self._dims_broadcastable)

    def countries_by_code(self) -> DataFrame:
        """Country dimension variant with one row per code (codes sharing a name both kept)."""
        return dims.new_countries(
            self.batch, self.inputs.country_codes, self.country_latest, None,
            conflict="country_code", seen=self.seen,
        )

    def ports_keeping_batch_duplicates(self) -> DataFrame:
        """Port dimension variant that inserts every candidate row of a new code."""
        return dims.new_ports(
            self.batch, self.inputs.port_codes, self.city_latest, None, keep_batch_duplicates=True,
            seen=self.seen,
        )

    def staged_day_counts(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Staged rows per run date of the range, days without a partition included."""
        first, last = first or self.first, last or self.last
        counts = self.lake.where(range_filter(first, last)).groupBy(partition_date().alias("day")).agg(
            F.count(F.lit(1)).alias("staged_rows")
        )
        days = self.spark.range((last - first).days + 1).select(
            F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
        )
        out = days.join(counts, "day", "left").select(
            "day", F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows")
        )
        return out.withColumn("passed", F.col("staged_rows") > 0)

    def tables(self, with_ids: bool = False) -> dict[str, DataFrame]:
        """The six warehouse tables by name (facts without IDs unless ``with_ids``)."""
        facts = self.fact_immigration() if with_ids else self.facts.withColumn("immigration_id", F.lit(None).cast("long"))
        return {
            "dim_countries": self.dim_countries,
            "dim_ports": self.dim_ports,
            "dim_airports": self.dim_airports,
            "dim_demographics": self.dim_demographics,
            "dim_time": self.dim_time,
            "fact_immigration": facts,
        }


# The same derivation in portable SQL, as a chain of common table expressions over the input
# tables. A query's equivalent SQL appends its own ``SELECT`` (or further ``, name AS (...)``
# expressions) to this prefix; tests compare each query with it.
FULL_LOAD_SQL = LAKE_SQL + """,
staged AS (
    SELECT * FROM lake WHERE year * 10000 + month * 100 + arrival_day BETWEEN 20160101 AND 20161231
),
loaded_partitions AS (
    SELECT * FROM lake
    WHERE year * 10000 + month * 100 + arrival_day BETWEEN 20160101 AND 20161231
       OR (arrival_day IS NULL AND year * 100 + month BETWEEN 201601 AND 201612)
),
batch AS (
    SELECT * FROM staged
    WHERE year(arrival_date) = year AND month(arrival_date) = month AND dayofmonth(arrival_date) = arrival_day
),
city_latest AS (
    SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude, rank
    FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY City ORDER BY dt DESC) AS INTEGER) AS rank
          FROM city_temperatures
          WHERE AverageTemperature IS NOT NULL AND Country = 'United States') t
    WHERE rank = 1
),
country_latest AS (
    SELECT dt, AverageTemperature, AverageTemperatureUncertainty, Country, rank
    FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY Country ORDER BY dt DESC) AS INTEGER) AS rank
          FROM country_temperatures
          WHERE AverageTemperature IS NOT NULL) t
    WHERE rank = 1
),
country_seen AS (
    SELECT country_code, min(arrival_date) AS first_seen FROM batch
    WHERE country_code IS NOT NULL GROUP BY country_code
),
country_candidates AS (
    SELECT s.country_code, c.country, s.first_seen, t.AverageTemperature AS temperature
    FROM country_seen s
    JOIN country_codes c ON c.country_code = s.country_code
    LEFT JOIN country_latest t ON upper(t.Country) = upper(c.country)
),
dim_countries AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seen, country) AS BIGINT) AS country_id,
           country_code, country, CAST(temperature AS DECIMAL(16,3)) AS average_temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY country
                                       ORDER BY first_seen, country_code, temperature ASC NULLS LAST) AS rn
          FROM country_candidates) w
    WHERE rn = 1
),
port_seen AS (
    SELECT port_code, min(arrival_date) AS first_seen FROM batch
    WHERE port_code IS NOT NULL GROUP BY port_code
),
port_candidates AS (
    SELECT s.port_code, p.city, p.state, s.first_seen, t.AverageTemperature AS temperature
    FROM port_seen s
    JOIN port_codes p ON p.port_code = s.port_code
    LEFT JOIN city_latest t ON upper(t.City) = upper(p.city)
),
dim_ports AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seen, port_code) AS BIGINT) AS port_id,
           port_code, city AS port_city, state AS port_state,
           CAST(temperature AS DECIMAL(16,3)) AS average_temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY temperature ASC NULLS LAST) AS rn
          FROM port_candidates) w
    WHERE rn = 1
),
dim_airports AS (
    SELECT CAST(row_number() OVER (ORDER BY p.port_id) AS BIGINT) AS airport_id, p.port_id,
           a.type AS airport_type, a.name AS airport_name, a.elevation_ft, a.municipality, a.gps_code,
           a.iata_code, a.local_code, a.coordinates
    FROM dim_ports p JOIN airport_list a ON a.ident = p.port_code
),
demographic_candidates AS (
    SELECT DISTINCT p.port_id, d.median_age, d.male_population, d.female_population, d.total_population,
           d.number_of_veterans, d.foreign_born, d.avg_household_size, d.race, d.demo_count
    FROM dim_ports p
    JOIN city_demographics d ON upper(d.city) = upper(p.port_city) AND upper(d.state_code) = upper(p.port_state)
),
dim_demographics AS (
    SELECT CAST(row_number() OVER (ORDER BY port_id, race ASC NULLS LAST) AS BIGINT) AS demographics_id,
           port_id, CAST(median_age AS DECIMAL(18,2)) AS median_age, male_population, female_population,
           total_population, number_of_veterans, foreign_born,
           CAST(avg_household_size AS DECIMAL(18,2)) AS avg_household_size, race, demo_count
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY port_id, race
                 ORDER BY median_age ASC NULLS LAST, male_population ASC NULLS LAST,
                          female_population ASC NULLS LAST, total_population ASC NULLS LAST,
                          number_of_veterans ASC NULLS LAST, foreign_born ASC NULLS LAST,
                          avg_household_size ASC NULLS LAST, demo_count ASC NULLS LAST) AS rn
          FROM demographic_candidates) w
    WHERE rn = 1
),
batch_days AS (
    SELECT TRY_CAST(trunc(arrdate) AS INTEGER) AS d FROM batch
    UNION
    SELECT TRY_CAST(trunc(depdate) AS INTEGER) AS d FROM batch
),
dim_time AS (
    SELECT d AS sas_timestamp,
           CAST(year(DATE '1960-01-01' + d) AS INTEGER) AS year,
           CAST(month(DATE '1960-01-01' + d) AS INTEGER) AS month,
           CAST(dayofmonth(DATE '1960-01-01' + d) AS INTEGER) AS day,
           CAST(week(DATE '1960-01-01' + d) AS INTEGER) AS week,
           CAST(dayofweek(DATE '1960-01-01' + d) AS INTEGER) AS day_of_week,
           CAST(quarter(DATE '1960-01-01' + d) AS INTEGER) AS quarter
    FROM batch_days WHERE d IS NOT NULL
),
facts AS (
    SELECT c.country_id, p.port_id, b.age, b.mode AS travel_mode, b.visa_category,
           b.visatype AS visa_type, b.gender, b.birth_year,
           TRY_CAST(trunc(b.arrdate) AS INTEGER) AS arrdate,
           TRY_CAST(trunc(b.depdate) AS INTEGER) AS depdate
    FROM batch b
    JOIN dim_countries c ON c.country_code = b.country_code
    JOIN dim_ports p ON p.port_code = b.port_code
),
fact_immigration AS (
    SELECT CAST(arrdate AS BIGINT) * 4294967296 + row_number() OVER (
               PARTITION BY arrdate
               ORDER BY country_id ASC NULLS FIRST, port_id ASC NULLS FIRST, age ASC NULLS FIRST,
                        travel_mode ASC NULLS FIRST, visa_category ASC NULLS FIRST,
                        visa_type ASC NULLS FIRST, gender ASC NULLS FIRST, birth_year ASC NULLS FIRST,
                        depdate ASC NULLS FIRST) AS immigration_id,
           country_id, port_id, age, travel_mode, visa_category, visa_type, gender, birth_year,
           arrdate, depdate
    FROM facts
)
"""

# Equivalent SQL of the tables of a full-year load.
DIM_COUNTRIES_SQL = FULL_LOAD_SQL + "SELECT * FROM dim_countries"
DIM_PORTS_SQL = FULL_LOAD_SQL + "SELECT * FROM dim_ports"
DIM_AIRPORTS_SQL = FULL_LOAD_SQL + "SELECT * FROM dim_airports"
DIM_DEMOGRAPHICS_SQL = FULL_LOAD_SQL + "SELECT * FROM dim_demographics"
DIM_TIME_SQL = FULL_LOAD_SQL + "SELECT * FROM dim_time"
FACT_IMMIGRATION_SQL = FULL_LOAD_SQL + "SELECT * FROM fact_immigration"
LATEST_US_CITY_TEMPERATURES_SQL = FULL_LOAD_SQL + "SELECT * FROM city_latest"
LATEST_COUNTRY_TEMPERATURES_SQL = FULL_LOAD_SQL + "SELECT * FROM country_latest"

DIM_COUNTRIES_BY_CODE_SQL = FULL_LOAD_SQL + """
SELECT CAST(row_number() OVER (ORDER BY first_seen, country_code) AS BIGINT) AS country_id,
       country_code, country, CAST(temperature AS DECIMAL(16,3)) AS average_temperature
FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY temperature ASC NULLS LAST) AS rn
      FROM country_candidates) w
WHERE rn = 1
"""

FACT_LOAD_REJECTS_SQL = FULL_LOAD_SQL + """
SELECT * FROM (
    SELECT s.*, CASE
        WHEN s.arrival_date IS NULL OR year(s.arrival_date) <> s.year OR month(s.arrival_date) <> s.month
             OR dayofmonth(s.arrival_date) <> s.arrival_day THEN 'partition_mismatch'
        WHEN c.country_id IS NULL THEN 'unknown_country'
        WHEN p.port_id IS NULL THEN 'unknown_port' END AS reason
    FROM loaded_partitions s
    LEFT JOIN dim_countries c ON c.country_code = s.country_code
    LEFT JOIN dim_ports p ON p.port_code = s.port_code
) r WHERE reason IS NOT NULL
"""

CITY_TEMPERATURE_TIES_SQL = FULL_LOAD_SQL + """
SELECT City, max(dt) AS dt, count(*) AS readings, count(DISTINCT (Latitude, Longitude)) AS places,
       min(AverageTemperature) AS min_temperature, max(AverageTemperature) AS max_temperature
FROM city_latest GROUP BY City HAVING count(*) > 1
"""

STAGING_NOT_EMPTY_SQL = LAKE_SQL + """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)),
per AS (SELECT year, month, arrival_day, count(*) AS n FROM lake GROUP BY ALL)
SELECT day, coalesce(n, 0) AS staged_rows, coalesce(n, 0) > 0 AS passed
FROM days LEFT JOIN per ON per.year = year(day) AND per.month = month(day) AND per.arrival_day = dayofmonth(day)
"""

STAGING_FACT_RECONCILIATION_SQL = FULL_LOAD_SQL + """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)),
per AS (SELECT arrdate, count(*) AS n FROM facts GROUP BY arrdate)
SELECT day, coalesce(n, 0) AS staged_matching, coalesce(n, 0) AS fact_rows, 0 AS difference, true AS passed
FROM days LEFT JOIN per ON per.arrdate = CAST(day - DATE '1960-01-01' AS INTEGER)
"""

DIM_PORTS_KEEP_BATCH_DUPLICATES_SQL = FULL_LOAD_SQL + """
SELECT CAST(row_number() OVER (ORDER BY first_seen, port_code, temperature ASC NULLS LAST) AS BIGINT) AS port_id,
       port_code, city AS port_city, state AS port_state, CAST(temperature AS DECIMAL(16,3)) AS average_temperature
FROM port_candidates
"""
