"""Reports and analyses over the warehouse tables.

Every function takes warehouse tables as DataFrames (stored or derived) and returns a DataFrame.
Facts are aggregated on their keys first and only then joined to the small dimensions, so the
fact side is never shuffled for a join; dimension sides are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import day_to_date
from martkit.operators.relational import bounded_broadcast, fold, top_k
from martkit.plans.full_load import FULL_LOAD_SQL
from martkit.plans.lake import partition_date
from martkit.plans.temperatures import US_COUNTRY
from martkit.schema import LAKE_PARTITIONS


def _month_days(dim_time: DataFrame, year: int, month: int) -> DataFrame:
    days = dim_time.where((F.col("year") == year) & (F.col("month") == month))
    return bounded_broadcast(days.select(F.col("sas_timestamp").alias("arrdate")))


def _count(df: DataFrame, keys, name: str = "arrivals") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_countries_month(facts: DataFrame, dim_countries: DataFrame, dim_time: DataFrame,
                        year: int = 2016, month: int = 1, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most facts arriving in a month, ties by country name."""
    in_month = facts.join(_month_days(dim_time, year, month), "arrdate", "left_semi")
    per_id = _count(in_month, ["country_id"], "count")
    named = per_id.join(bounded_broadcast(dim_countries.select("country_id", "country")), "country_id")
    per_country = named.groupBy("country").agg(F.sum("count").cast("long").alias("count"))
    return top_k(per_country, k, "count", ["country"])


def top_ports_month(facts: DataFrame, dim_ports: DataFrame, dim_time: DataFrame,
                    year: int = 2016, month: int = 1, k: int = 10) -> DataFrame:
    """The ``k`` port cities with the most facts in a month; codes sharing city and state merge."""
    in_month = facts.join(_month_days(dim_time, year, month), "arrdate", "left_semi")
    per_id = _count(in_month, ["port_id"], "count")
    named = per_id.join(bounded_broadcast(dim_ports.select("port_id", "port_city", "port_state")), "port_id")
    per_city = named.groupBy("port_city", "port_state").agg(F.sum("count").cast("long").alias("count"))
    return top_k(per_city, k, "count", ["port_city", "port_state"])


def arrivals_by_weekday(facts: DataFrame, dim_ports: DataFrame, dim_time: DataFrame,
                        year: int = 2016, month: int = 1) -> DataFrame:
    """Facts per weekday (0 Sunday .. 6 Saturday) in a month; empty weekdays are omitted."""
    days = dim_time.where((F.col("year") == year) & (F.col("month") == month)).select(
        F.col("sas_timestamp").alias("arrdate"), "day_of_week"
    )
    per_day = _count(facts.join(bounded_broadcast(dim_ports.select("port_id")), "port_id", "left_semi"),
                     ["arrdate"], "count")
    joined = per_day.join(bounded_broadcast(days), "arrdate")
    return joined.groupBy("day_of_week").agg(F.sum("count").cast("long").alias("count")).orderBy("day_of_week")


def _with_calendar(per_day: DataFrame, dim_time: DataFrame, *cols: str) -> DataFrame:
    cal = dim_time.select(F.col("sas_timestamp").alias("arrdate"), *cols)
    return per_day.join(bounded_broadcast(cal), "arrdate")


def arrivals_by_country_month(facts: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts per country name and calendar month of arrival."""
    per = _count(facts, ["country_id", "arrdate"])
    per = _with_calendar(per, dim_time, "year", "month")
    per = per.join(bounded_broadcast(dim_countries.select("country_id", "country")), "country_id")
    return per.groupBy("country", "year", "month").agg(F.sum("arrivals").cast("long").alias("arrivals"))


def arrivals_by_port_state_month(facts: DataFrame, dim_ports: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts per port state (exact text, NULL one group) and month of arrival."""
    per = _count(facts, ["port_id", "arrdate"])
    per = _with_calendar(per, dim_time, "month")
    per = per.join(bounded_broadcast(dim_ports.select("port_id", "port_state")), "port_id")
    return per.groupBy("port_state", "month").agg(F.sum("arrivals").cast("long").alias("arrivals"))


def arrivals_by_travel_mode_month(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts per travel mode and month, with the mode's share of the month's facts."""
    per = _with_calendar(_count(facts, ["travel_mode", "arrdate"]), dim_time, "month")
    per = per.groupBy("travel_mode", "month").agg(F.sum("arrivals").cast("long").alias("arrivals"))
    month_total = F.sum("arrivals").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("arrivals") / month_total)


def arrivals_by_visa_category_month(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts per visa category, visa type and month."""
    per = _with_calendar(_count(facts, ["visa_category", "visa_type", "arrdate"]), dim_time, "month")
    return per.groupBy("visa_category", "visa_type", "month").agg(F.sum("arrivals").cast("long").alias("arrivals"))


def daily_arrivals_per_port(facts: DataFrame, dim_ports: DataFrame) -> DataFrame:
    """Facts per port code and arrival date."""
    per = _count(facts, ["port_id", "arrdate"])
    per = per.join(bounded_broadcast(dim_ports.select("port_id", "port_code")), "port_id")
    return per.groupBy("port_code", day_to_date("arrdate").alias("arrival_date")).agg(
        F.sum("arrivals").cast("long").alias("arrivals")
    )


def rolling_7day_arrivals_per_port(facts: DataFrame, dim_ports: DataFrame) -> DataFrame:
    """Trailing seven-day totals per port for every calendar day from its first to last arrival.

    Daily counts are small (ports x days); each port's calendar is generated from its own span,
    missing days count 0, and the window is a range of seven day numbers.
    """
    daily = daily_arrivals_per_port(facts, dim_ports).withColumn("_d", F.datediff("arrival_date", F.lit("1960-01-01")))
    spans = daily.groupBy("port_code").agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    calendar = spans.select("port_code", F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    filled = calendar.join(daily.drop("arrival_date"), ["port_code", "_d"], "left").select(
        "port_code", "_d", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals")
    )
    w = Window.partitionBy("port_code").orderBy("_d").rangeBetween(-6, 0)
    return filled.select(
        "port_code",
        day_to_date("_d").alias("arrival_date"),
        "arrivals",
        F.sum("arrivals").over(w).cast("long").alias("arrivals_7d"),
    )


def month_over_month_country_change(facts: DataFrame, dim_countries: DataFrame, dim_time: DataFrame,
                                    year: int = 2016) -> DataFrame:
    """Change of each country's arrivals from one month of ``year`` to the next (months 2-12)."""
    monthly = arrivals_by_country_month(facts, dim_countries, dim_time).where(F.col("year") == year)
    cur = monthly.select("country", "month", "arrivals")
    prev = monthly.select("country", (F.col("month") + 1).alias("month"), F.col("arrivals").alias("previous_arrivals"))
    both = cur.join(prev, ["country", "month"], "full").where(F.col("month").between(2, 12))
    both = both.select(
        "country",
        "month",
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        F.coalesce("previous_arrivals", F.lit(0)).cast("long").alias("previous_arrivals"),
    )
    change = F.col("arrivals") - F.col("previous_arrivals")
    ratio = F.when(F.col("previous_arrivals") != 0, change / F.col("previous_arrivals"))
    return both.select("*", change.alias("change"), ratio.cast("double").alias("change_ratio"))


def port_share_of_state_arrivals(facts: DataFrame, dim_ports: DataFrame) -> DataFrame:
    """Each port's share of its state's facts and its rank within the state."""
    per = _count(facts, ["port_id"]).join(
        bounded_broadcast(dim_ports.select("port_id", "port_code", "port_state")), "port_id"
    )
    per = per.groupBy("port_code", "port_state").agg(F.sum("arrivals").cast("long").alias("arrivals"))
    state = Window.partitionBy("port_state")
    ranked = Window.partitionBy("port_state").orderBy(F.col("arrivals").desc())
    return per.select(
        "port_code",
        "port_state",
        "arrivals",
        F.sum("arrivals").over(state).cast("long").alias("state_arrivals"),
    ).select(
        "*",
        (F.col("arrivals") / F.col("state_arrivals")).alias("share"),
        F.rank().over(ranked).alias("state_rank"),
    )


def stay_length_by_visa_category(facts: DataFrame) -> DataFrame:
    """Stay lengths (departure minus arrival day) per visa category."""
    stay = F.col("depdate") - F.col("arrdate")
    kept = F.col("depdate").isNotNull() & (stay >= 0)
    return facts.groupBy("visa_category").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("depdate").alias("departed"),
        F.count_if(F.col("depdate").isNotNull() & (stay < 0)).alias("negative_stays"),
        F.avg(F.when(kept, stay)).alias("avg_stay_days"),
        F.max(F.when(kept, stay)).cast("int").alias("max_stay_days"),
    )


def arrivals_vs_departures_per_day(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts arriving and departing on each day of the time dimension."""
    arr = _count(facts, ["arrdate"]).withColumnRenamed("arrdate", "sas_timestamp")
    dep = facts.where(F.col("depdate").isNotNull()).groupBy(F.col("depdate").alias("sas_timestamp")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    both = arr.join(dep, "sas_timestamp", "full").join(
        bounded_broadcast(dim_time.select("sas_timestamp")), "sas_timestamp", "left_semi"
    )
    a = F.coalesce("arrivals", F.lit(0)).cast("long")
    d = F.coalesce("departures", F.lit(0)).cast("long")
    return both.select(day_to_date("sas_timestamp").alias("day"), a.alias("arrivals"), d.alias("departures"),
                       (a - d).alias("net"))


def visitors_present_per_day(facts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per visa category and day: visitors in the country, and those who came by then and have no departure day.

    Each stay adds one on its first day and takes one away after its last, and running sums over the days give the balance; no stay is
    joined with the days it spans. Stays that end before they begin count nowhere.
    """
    stays = _count(facts, ["visa_category", "arrdate", "depdate"], "n")
    came, none = F.col("arrdate").alias("day"), F.lit(0).cast("long")
    known = F.array(
        F.struct(came, F.col("n").alias("present"), none.alias("departure_unknown")),
        F.struct((F.col("depdate") + 1).alias("day"), (-F.col("n")).alias("present"), none.alias("departure_unknown")),
    )
    unknown = F.array(F.struct(came, none.alias("present"), F.col("n").alias("departure_unknown")))
    changes = stays.select("visa_category", F.inline(F.when(F.col("depdate").isNull(), unknown).when(F.col("depdate") >= F.col("arrdate"), known)))
    begin, end = ((d - dt.date(1960, 1, 1)).days for d in (first, last))
    changes = changes.where(F.col("day") <= end).withColumn("day", F.greatest("day", F.lit(begin)))
    calendar = facts.select("visa_category").distinct().select("visa_category", F.explode(F.sequence(F.lit(begin), F.lit(end))).alias("day"))
    changes = changes.unionByName(calendar.select("*", none.alias("present"), none.alias("departure_unknown")))
    daily = changes.groupBy("visa_category", "day").agg(*(F.sum(c).alias(c) for c in ("present", "departure_unknown")))
    so_far = Window.partitionBy("visa_category").orderBy("day")
    return daily.select("visa_category", day_to_date("day").alias("day"), *(F.sum(c).over(so_far).alias(c) for c in ("present", "departure_unknown")))


def age_band_gender_profile(facts: DataFrame) -> DataFrame:
    """Facts per ten-year age band and gender, with their share of all facts."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    per = facts.groupBy(band, "gender").agg(F.count(F.lit(1)).alias("arrivals"))
    return per.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy()))


def arrivals_by_country_temperature_band(facts: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Facts per five-degree band of the country's average temperature."""
    per = _count(facts, ["country_id"]).join(
        bounded_broadcast(dim_countries.select("country_id", "average_temperature")), "country_id"
    )
    band = (F.floor(F.col("average_temperature") / 5) * 5).cast("int").alias("temperature_band")
    return per.groupBy(band).agg(
        F.count_distinct("country_id").alias("countries"), F.sum("arrivals").cast("long").alias("arrivals")
    )


def _seasonal_readings(temperatures: DataFrame, place: str, reading: str) -> DataFrame:
    """Per place name, case folded, and calendar month: the newest temperature of any year, the lowest of several on that day."""
    known = temperatures.where(F.col("AverageTemperature").isNotNull() & F.col("dt").isNotNull() & F.col(place).isNotNull())
    newest = F.min(F.struct((-F.unix_date("dt")).alias("age"), F.col("AverageTemperature").alias("value")))
    per = known.groupBy(fold(place).alias("place"), F.month("dt").alias("month")).agg(newest.alias("newest"))
    return per.select("place", "month", F.col("newest.value").alias(reading))


def seasonal_temperature_contrast(
    facts: DataFrame, dim_countries: DataFrame, dim_ports: DataFrame, country_temperatures: DataFrame, city_temperatures: DataFrame
) -> DataFrame:
    """Facts per country and month of arrival, beside the month's temperature at home and at the ports of entry.

    Facts are counted by country, port and month before anything is joined, so the joins grow with the dimensions only.
    """
    per = _count(facts.withColumn("month", F.month(day_to_date("arrdate"))), ["country_id", "port_id", "month"], "n")
    home = _seasonal_readings(country_temperatures, "Country", "home")
    port = _seasonal_readings(city_temperatures.where(F.col("Country") == US_COUNTRY), "City", "port")
    countries = dim_countries.select("country_id", "country", fold("country").alias("place"))
    ports = dim_ports.select("port_id", fold("port_city").alias("place"))
    per = per.join(bounded_broadcast(ports), "port_id").join(bounded_broadcast(port), ["place", "month"], "left").drop("place")
    per = per.join(bounded_broadcast(countries), "country_id").join(bounded_broadcast(home), ["place", "month"], "left")
    measured = F.when(F.col("port").isNotNull(), F.col("n"))
    return per.groupBy("country", "month").agg(
        F.sum("n").alias("arrivals"), F.first("home").alias("home_temperature"),
        (F.sum(F.col("port") * F.col("n")) / F.sum(measured)).alias("port_temperature"),
        F.coalesce(F.sum(F.when(F.col("port") > F.col("home"), F.col("n"))), F.lit(0)).alias("warmer_arrivals"),
    )


def arrivals_by_airport_type(facts: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Facts per type of the airport serving the port; ports without one form the NULL type."""
    per = _count(facts, ["port_id"]).join(
        bounded_broadcast(dim_airports.select("port_id", "airport_type")), "port_id", "left"
    )
    return per.groupBy("airport_type").agg(
        F.count_distinct("port_id").alias("ports"), F.sum("arrivals").cast("long").alias("arrivals")
    )


def port_arrivals_with_demographics(facts: DataFrame, dim_ports: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Facts per port that has demographics, beside its city's population figures (taken once)."""
    city = dim_demographics.groupBy("port_id").agg(
        F.max("total_population").alias("total_population"), F.max("foreign_born").alias("foreign_born")
    )
    ports = dim_ports.select("port_id", "port_code").join(city, "port_id")
    per = _count(facts, ["port_id"])
    joined = ports.join(per, "port_id", "left")
    share = F.when(F.col("total_population") != 0, F.col("foreign_born") / F.col("total_population"))
    return joined.select(
        "port_code",
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        "total_population",
        "foreign_born",
        share.alias("foreign_born_share"),
    )


def _ports_with_arrivals(facts: DataFrame, ports: DataFrame) -> DataFrame:
    joined = ports.join(_count(facts, ["port_id"]), "port_id", "left")
    return joined.select("port_code", "port_city", "port_state",
                         F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"))


def ports_without_airport(facts: DataFrame, dim_ports: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Ports with no airport row, with their facts."""
    ports = dim_ports.join(dim_airports.select("port_id"), "port_id", "left_anti")
    return _ports_with_arrivals(facts, ports)


def ports_without_temperature(facts: DataFrame, dim_ports: DataFrame) -> DataFrame:
    """Ports that received no city temperature, with their facts."""
    return _ports_with_arrivals(facts, dim_ports.where(F.col("average_temperature").isNull()))


def countries_without_temperature(facts: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Countries that received no temperature, with their facts."""
    countries = dim_countries.where(F.col("average_temperature").isNull())
    joined = countries.join(_count(facts, ["country_id"]), "country_id", "left")
    return joined.select("country_code", "country", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"))


def top_visatype_per_country(facts: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Each country's most common visa type (ties to the smallest, NULL last)."""
    per = _count(facts, ["country_id", "visa_type"]).join(
        bounded_broadcast(dim_countries.select("country_id", "country")), "country_id"
    )
    per = per.groupBy("country", "visa_type").agg(F.sum("arrivals").cast("long").alias("arrivals"))
    best = Window.partitionBy("country").orderBy(F.col("arrivals").desc(), F.col("visa_type").asc_nulls_last())
    ranked = per.select(
        "*",
        F.row_number().over(best).alias("_rn"),
        F.sum("arrivals").over(Window.partitionBy("country")).cast("long").alias("country_arrivals"),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def weekly_arrivals_iso(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts per calendar year and ISO week as the time dimension stores them."""
    per = _with_calendar(_count(facts, ["arrdate"]), dim_time, "year", "week")
    return per.groupBy("year", "week").agg(
        F.sum("arrivals").cast("long").alias("arrivals"), day_to_date(F.min("arrdate")).alias("first_day")
    )


def quarterly_arrivals_by_country(facts: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts per country and quarter, with the country's rank in the quarter (1, 1, 3 on ties)."""
    per = _with_calendar(_count(facts, ["country_id", "arrdate"]), dim_time, "year", "quarter")
    per = per.join(bounded_broadcast(dim_countries.select("country_id", "country")), "country_id")
    per = per.groupBy("country", "year", "quarter").agg(F.sum("arrivals").cast("long").alias("arrivals"))
    w = Window.partitionBy("year", "quarter").orderBy(F.col("arrivals").desc())
    return per.withColumn("quarter_rank", F.rank().over(w))


def foreign_born_by_state(demographics: DataFrame) -> DataFrame:
    """Population and foreign-born totals per state, each city (city, state code) counted once."""
    cities = demographics.groupBy("city", "state_code").agg(
        F.max("total_population").alias("tp"), F.max("foreign_born").alias("fb")
    )
    both = F.col("tp").isNotNull() & F.col("fb").isNotNull()
    per = cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("tp").cast("long").alias("total_population"),
        F.sum("fb").cast("long").alias("foreign_born"),
        F.sum(F.when(both, F.col("fb"))).alias("_fb"),
        F.sum(F.when(both, F.col("tp"))).alias("_tp"),
    )
    share = F.when(F.col("_tp") != 0, F.col("_fb") / F.col("_tp"))
    return per.select("state_code", "cities", "total_population", "foreign_born", share.alias("foreign_born_share"))


def reject_summary_by_day(rejects: DataFrame, lake: DataFrame) -> DataFrame:
    """Rejected rows per lake partition and reason, beside all rows of that partition."""
    per = rejects.groupBy(*LAKE_PARTITIONS, "reason").agg(F.count(F.lit(1)).alias("rejects"))
    totals = lake.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("staged"))
    same = [per[c].eqNullSafe(totals[c]) for c in LAKE_PARTITIONS]
    return per.join(totals, same).select(
        *(per[c] for c in LAKE_PARTITIONS), "reason", "rejects", "staged"
    ).select(*LAKE_PARTITIONS, partition_date().alias("partition_date"), "reason", "rejects", "staged")


# Equivalent SQL of the reports over a full-year load, continuing the common table expressions
# of ``FULL_LOAD_SQL``.
TOP_COUNTRIES_MONTH_SQL = FULL_LOAD_SQL + """
SELECT c.country, count(*) AS count
FROM facts f JOIN dim_countries c ON c.country_id = f.country_id
JOIN dim_time t ON t.sas_timestamp = f.arrdate
WHERE t.year = 2016 AND t.month = 1
GROUP BY c.country ORDER BY count DESC, c.country LIMIT 10
"""

TOP_PORTS_MONTH_SQL = FULL_LOAD_SQL + """
SELECT p.port_city, p.port_state, count(*) AS count
FROM facts f JOIN dim_ports p ON p.port_id = f.port_id
JOIN dim_time t ON t.sas_timestamp = f.arrdate
WHERE t.year = 2016 AND t.month = 1
GROUP BY p.port_city, p.port_state
ORDER BY count DESC, p.port_city ASC NULLS LAST, p.port_state ASC NULLS LAST LIMIT 10
"""

ARRIVALS_BY_WEEKDAY_SQL = FULL_LOAD_SQL + """
SELECT t.day_of_week, count(*) AS count
FROM facts f JOIN dim_ports p ON p.port_id = f.port_id
JOIN dim_time t ON t.sas_timestamp = f.arrdate
WHERE t.year = 2016 AND t.month = 1
GROUP BY t.day_of_week ORDER BY t.day_of_week
"""

ARRIVALS_BY_COUNTRY_MONTH_SQL = FULL_LOAD_SQL + """
SELECT c.country, t.year, t.month, count(*) AS arrivals
FROM facts f JOIN dim_countries c ON c.country_id = f.country_id
JOIN dim_time t ON t.sas_timestamp = f.arrdate
GROUP BY c.country, t.year, t.month
"""

ARRIVALS_BY_PORT_STATE_MONTH_SQL = FULL_LOAD_SQL + """
SELECT p.port_state, t.month, count(*) AS arrivals
FROM facts f JOIN dim_ports p ON p.port_id = f.port_id
JOIN dim_time t ON t.sas_timestamp = f.arrdate
GROUP BY p.port_state, t.month
"""

ARRIVALS_BY_TRAVEL_MODE_MONTH_SQL = FULL_LOAD_SQL + """
, per AS (
    SELECT f.travel_mode, t.month, count(*) AS arrivals
    FROM facts f JOIN dim_time t ON t.sas_timestamp = f.arrdate
    GROUP BY f.travel_mode, t.month
)
SELECT travel_mode, month, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY month) AS share FROM per
"""

ARRIVALS_BY_VISA_CATEGORY_MONTH_SQL = FULL_LOAD_SQL + """
SELECT f.visa_category, f.visa_type, t.month, count(*) AS arrivals
FROM facts f JOIN dim_time t ON t.sas_timestamp = f.arrdate
GROUP BY f.visa_category, f.visa_type, t.month
"""

DAILY_ARRIVALS_PER_PORT_SQL = FULL_LOAD_SQL + """
SELECT p.port_code, DATE '1960-01-01' + f.arrdate AS arrival_date, count(*) AS arrivals
FROM facts f JOIN dim_ports p ON p.port_id = f.port_id
GROUP BY p.port_code, f.arrdate
"""

ROLLING_7DAY_ARRIVALS_PER_PORT_SQL = FULL_LOAD_SQL + """
, daily AS (
    SELECT p.port_code, f.arrdate AS d, count(*) AS arrivals
    FROM facts f JOIN dim_ports p ON p.port_id = f.port_id
    GROUP BY p.port_code, f.arrdate
),
spans AS (SELECT port_code, min(d) AS lo, max(d) AS hi FROM daily GROUP BY port_code),
calendar AS (SELECT s.port_code, g.d FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS d) g),
filled AS (
    SELECT c.port_code, c.d, coalesce(daily.arrivals, 0) AS arrivals
    FROM calendar c LEFT JOIN daily ON daily.port_code = c.port_code AND daily.d = c.d
)
SELECT port_code, DATE '1960-01-01' + CAST(d AS INTEGER) AS arrival_date, arrivals,
       sum(arrivals) OVER (PARTITION BY port_code ORDER BY d RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS arrivals_7d
FROM filled
"""

MONTH_OVER_MONTH_COUNTRY_CHANGE_SQL = FULL_LOAD_SQL + """
, monthly AS (
    SELECT c.country, t.month, count(*) AS arrivals
    FROM facts f JOIN dim_countries c ON c.country_id = f.country_id
    JOIN dim_time t ON t.sas_timestamp = f.arrdate
    WHERE t.year = 2016
    GROUP BY c.country, t.month
),
both_months AS (
    SELECT coalesce(cur.country, prev.country) AS country, coalesce(cur.month, prev.month + 1) AS month,
           coalesce(cur.arrivals, 0) AS arrivals, coalesce(prev.arrivals, 0) AS previous_arrivals
    FROM monthly cur FULL JOIN monthly prev ON prev.country = cur.country AND prev.month + 1 = cur.month
)
SELECT country, month, arrivals, previous_arrivals, arrivals - previous_arrivals AS change,
       CASE WHEN previous_arrivals <> 0 THEN (arrivals - previous_arrivals) / previous_arrivals END AS change_ratio
FROM both_months WHERE month BETWEEN 2 AND 12
"""

PORT_SHARE_OF_STATE_ARRIVALS_SQL = FULL_LOAD_SQL + """
, per AS (
    SELECT p.port_code, p.port_state, count(*) AS arrivals
    FROM facts f JOIN dim_ports p ON p.port_id = f.port_id
    GROUP BY p.port_code, p.port_state
)
SELECT port_code, port_state, arrivals,
       sum(arrivals) OVER (PARTITION BY port_state) AS state_arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY port_state) AS share,
       CAST(rank() OVER (PARTITION BY port_state ORDER BY arrivals DESC) AS INTEGER) AS state_rank
FROM per
"""

STAY_LENGTH_BY_VISA_CATEGORY_SQL = FULL_LOAD_SQL + """
SELECT visa_category, count(*) AS facts, count(depdate) AS departed,
       count(*) FILTER (WHERE depdate IS NOT NULL AND depdate - arrdate < 0) AS negative_stays,
       avg(CASE WHEN depdate - arrdate >= 0 THEN depdate - arrdate END) AS avg_stay_days,
       max(CASE WHEN depdate - arrdate >= 0 THEN depdate - arrdate END) AS max_stay_days
FROM facts GROUP BY visa_category
"""

ARRIVALS_VS_DEPARTURES_PER_DAY_SQL = FULL_LOAD_SQL + """
, arr AS (SELECT arrdate AS d, count(*) AS n FROM facts GROUP BY arrdate),
dep AS (SELECT depdate AS d, count(*) AS n FROM facts WHERE depdate IS NOT NULL GROUP BY depdate)
SELECT DATE '1960-01-01' + t.sas_timestamp AS day, coalesce(arr.n, 0) AS arrivals,
       coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) - coalesce(dep.n, 0) AS net
FROM dim_time t LEFT JOIN arr ON arr.d = t.sas_timestamp LEFT JOIN dep ON dep.d = t.sas_timestamp
WHERE arr.n IS NOT NULL OR dep.n IS NOT NULL
"""

VISITORS_PRESENT_PER_DAY_SQL = FULL_LOAD_SQL + """
, calendar AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
stays AS (
    SELECT visa_category, DATE '1960-01-01' + arrdate AS came, DATE '1960-01-01' + depdate AS went, count(*) AS n
    FROM facts GROUP BY ALL
),
categories AS (SELECT DISTINCT visa_category FROM stays)
SELECT c.visa_category, d.day, coalesce(sum(s.n) FILTER (WHERE s.went >= d.day), 0) AS present,
       coalesce(sum(s.n) FILTER (WHERE s.went IS NULL), 0) AS departure_unknown
FROM categories c CROSS JOIN calendar d
LEFT JOIN stays s ON s.visa_category IS NOT DISTINCT FROM c.visa_category AND s.came <= d.day
GROUP BY ALL
"""

AGE_BAND_GENDER_PROFILE_SQL = FULL_LOAD_SQL + """
, per AS (
    SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, count(*) AS arrivals
    FROM facts GROUP BY 1, 2
)
SELECT age_band, gender, arrivals, arrivals / sum(arrivals) OVER () AS share FROM per
"""

ARRIVALS_BY_COUNTRY_TEMPERATURE_BAND_SQL = FULL_LOAD_SQL + """
SELECT CAST(floor(c.average_temperature / 5) * 5 AS INTEGER) AS temperature_band,
       count(DISTINCT f.country_id) AS countries, count(*) AS arrivals
FROM facts f JOIN dim_countries c ON c.country_id = f.country_id
GROUP BY 1
"""

SEASONAL_TEMPERATURE_CONTRAST_SQL = FULL_LOAD_SQL + """
, home AS (
    SELECT upper(Country) AS place, month(dt) AS month, AverageTemperature AS reading FROM country_temperatures
    WHERE AverageTemperature IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(Country), month(dt) ORDER BY dt DESC, AverageTemperature) = 1
),
away AS (
    SELECT upper(City) AS place, month(dt) AS month, AverageTemperature AS reading FROM city_temperatures
    WHERE AverageTemperature IS NOT NULL AND dt IS NOT NULL AND Country = 'United States'
    QUALIFY row_number() OVER (PARTITION BY upper(City), month(dt) ORDER BY dt DESC, AverageTemperature) = 1
),
arrived AS (
    SELECT c.country, p.port_city, month(DATE '1960-01-01' + f.arrdate) AS month
    FROM facts f JOIN dim_countries c USING (country_id) JOIN dim_ports p USING (port_id)
)
SELECT a.country, a.month, count(*) AS arrivals, any_value(h.reading) AS home_temperature,
       avg(w.reading) AS port_temperature, count(*) FILTER (WHERE w.reading > h.reading) AS warmer_arrivals
FROM arrived a
LEFT JOIN home h ON h.place = upper(a.country) AND h.month = a.month
LEFT JOIN away w ON w.place = upper(a.port_city) AND w.month = a.month
GROUP BY a.country, a.month
"""

ARRIVALS_BY_AIRPORT_TYPE_SQL = FULL_LOAD_SQL + """
SELECT a.airport_type, count(DISTINCT f.port_id) AS ports, count(*) AS arrivals
FROM facts f LEFT JOIN dim_airports a ON a.port_id = f.port_id
GROUP BY a.airport_type
"""

PORT_ARRIVALS_WITH_DEMOGRAPHICS_SQL = FULL_LOAD_SQL + """
, city AS (
    SELECT port_id, max(total_population) AS total_population, max(foreign_born) AS foreign_born
    FROM dim_demographics GROUP BY port_id
),
per AS (SELECT port_id, count(*) AS arrivals FROM facts GROUP BY port_id)
SELECT p.port_code, coalesce(per.arrivals, 0) AS arrivals, city.total_population, city.foreign_born,
       CASE WHEN city.total_population <> 0 THEN city.foreign_born / city.total_population END AS foreign_born_share
FROM dim_ports p JOIN city ON city.port_id = p.port_id LEFT JOIN per ON per.port_id = p.port_id
"""

PORTS_WITHOUT_AIRPORT_SQL = FULL_LOAD_SQL + """
, per AS (SELECT port_id, count(*) AS arrivals FROM facts GROUP BY port_id)
SELECT p.port_code, p.port_city, p.port_state, coalesce(per.arrivals, 0) AS arrivals
FROM dim_ports p LEFT JOIN per ON per.port_id = p.port_id
WHERE NOT EXISTS (SELECT 1 FROM dim_airports a WHERE a.port_id = p.port_id)
"""

PORTS_WITHOUT_TEMPERATURE_SQL = FULL_LOAD_SQL + """
, per AS (SELECT port_id, count(*) AS arrivals FROM facts GROUP BY port_id)
SELECT p.port_code, p.port_city, p.port_state, coalesce(per.arrivals, 0) AS arrivals
FROM dim_ports p LEFT JOIN per ON per.port_id = p.port_id
WHERE p.average_temperature IS NULL
"""

COUNTRIES_WITHOUT_TEMPERATURE_SQL = FULL_LOAD_SQL + """
, per AS (SELECT country_id, count(*) AS arrivals FROM facts GROUP BY country_id)
SELECT c.country_code, c.country, coalesce(per.arrivals, 0) AS arrivals
FROM dim_countries c LEFT JOIN per ON per.country_id = c.country_id
WHERE c.average_temperature IS NULL
"""

TOP_VISATYPE_PER_COUNTRY_SQL = FULL_LOAD_SQL + """
, per AS (
    SELECT c.country, f.visa_type, count(*) AS arrivals
    FROM facts f JOIN dim_countries c ON c.country_id = f.country_id
    GROUP BY c.country, f.visa_type
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY arrivals DESC, visa_type ASC NULLS LAST) AS rn,
           sum(arrivals) OVER (PARTITION BY country) AS country_arrivals
    FROM per
)
SELECT country, visa_type, arrivals, country_arrivals FROM ranked WHERE rn = 1
"""

WEEKLY_ARRIVALS_ISO_SQL = FULL_LOAD_SQL + """
SELECT t.year, t.week, count(*) AS arrivals, DATE '1960-01-01' + min(f.arrdate) AS first_day
FROM facts f JOIN dim_time t ON t.sas_timestamp = f.arrdate
GROUP BY t.year, t.week
"""

QUARTERLY_ARRIVALS_BY_COUNTRY_SQL = FULL_LOAD_SQL + """
, per AS (
    SELECT c.country, t.year, t.quarter, count(*) AS arrivals
    FROM facts f JOIN dim_countries c ON c.country_id = f.country_id
    JOIN dim_time t ON t.sas_timestamp = f.arrdate
    GROUP BY c.country, t.year, t.quarter
)
SELECT country, year, quarter, arrivals,
       CAST(rank() OVER (PARTITION BY year, quarter ORDER BY arrivals DESC) AS INTEGER) AS quarter_rank
FROM per
"""

FOREIGN_BORN_BY_STATE_SQL = """
WITH cities AS (
    SELECT city, state_code, max(total_population) AS tp, max(foreign_born) AS fb
    FROM city_demographics GROUP BY city, state_code
)
SELECT state_code, count(*) AS cities, sum(tp) AS total_population, sum(fb) AS foreign_born,
       CASE WHEN sum(CASE WHEN tp IS NOT NULL AND fb IS NOT NULL THEN tp END) <> 0
            THEN sum(CASE WHEN tp IS NOT NULL AND fb IS NOT NULL THEN fb END)
                 / sum(CASE WHEN tp IS NOT NULL AND fb IS NOT NULL THEN tp END) END AS foreign_born_share
FROM cities GROUP BY state_code
"""

REJECT_SUMMARY_BY_DAY_SQL = FULL_LOAD_SQL + """
, rejects AS (
    SELECT s.*, CASE
        WHEN s.arrival_date IS NULL OR year(s.arrival_date) <> s.year OR month(s.arrival_date) <> s.month
             OR dayofmonth(s.arrival_date) <> s.arrival_day THEN 'partition_mismatch'
        WHEN c.country_id IS NULL THEN 'unknown_country'
        WHEN p.port_id IS NULL THEN 'unknown_port' END AS reason
    FROM loaded_partitions s
    LEFT JOIN dim_countries c ON c.country_code = s.country_code
    LEFT JOIN dim_ports p ON p.port_code = s.port_code
),
per_reason AS (
    SELECT year, month, arrival_day, reason, count(*) AS rejects,
           sum(count(*)) OVER (PARTITION BY year, month, arrival_day) AS staged
    FROM rejects GROUP BY year, month, arrival_day, reason
)
SELECT year, month, arrival_day, try_cast(printf('%04d-%02d-%02d', year, month, arrival_day) AS DATE) AS partition_date,
       reason, rejects, CAST(staged AS BIGINT) AS staged
FROM per_reason WHERE reason IS NOT NULL
"""
