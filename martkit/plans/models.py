"""Predictive jobs over the facts: missing-departure scores and daily arrival forecasts.

Both are built from grouped aggregates, so training is a handful of map-side combined
aggregations and scoring is a join with small rate tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import day_to_date
from martkit.operators.relational import bounded_broadcast
from martkit.session import ensure_checkpoint_dir

# Feature groups of the missing-departure model; each contributes its smoothed log-odds.
NO_DEPARTURE_FEATURES = (
    ("travel_mode", "visa_category", "visa_type"),
    ("port_id",),
    ("country_id",),
    ("gender",),
    ("_age_band",),
)
# Strength of the prior when smoothing a group's rate towards the overall rate.
PRIOR_WEIGHT = 20.0


def _logit(p: F.Column) -> F.Column:
    return F.log(p / (F.lit(1.0) - p))


def _features(facts: DataFrame) -> DataFrame:
    return facts.withColumn("_age_band", F.floor(F.col("age") / 10))


def no_departure_scores(train: DataFrame, score: DataFrame, id_col: str = "immigration_id") -> DataFrame:
    """Score rows of ``score`` with their chance of having no recorded departure.

    The model is naive Bayes in log-odds form: the overall rate plus, per feature group, the
    group's smoothed log-odds minus the overall log-odds. Rates come from ``train``, all of them
    from one pass. A missing value is a value like any other; one never seen in ``train`` adds nothing.
    """
    ensure_checkpoint_dir(train.sparkSession)
    train = _features(train).withColumn("_label", F.col("depdate").isNull().cast("double"))
    score = _features(score)
    names = [c for group in NO_DEPARTURE_FEATURES for c in group]
    absent = [F.grouping(group[0]).alias(f"_absent{i}") for i, group in enumerate(NO_DEPARTURE_FEATURES)]
    counts = train.groupingSets([[F.col(c) for c in group] for group in NO_DEPARTURE_FEATURES], *names).agg(
        F.sum("_label").alias("_pos"), F.count(F.lit(1)).alias("_n"), *absent
    ).checkpoint()
    overall = counts.where("_absent0 = 0").agg((F.sum("_pos") / F.sum("_n")).alias("_p")).first()["_p"] or 0.0
    base = F.lit(min(max(overall, 1e-6), 1 - 1e-6))
    logit = _logit(base)
    smoothed = (F.col("_pos") + base * PRIOR_WEIGHT) / (F.col("_n") + PRIOR_WEIGHT)
    for i, group in enumerate(NO_DEPARTURE_FEATURES):
        rates = counts.where(F.col(f"_absent{i}") == 0).select(
            *[F.col(c).alias(f"_rate_{c}") for c in group], (_logit(smoothed) - _logit(base)).alias(f"_w{i}")
        )
        same = [F.col(c).eqNullSafe(F.col(f"_rate_{c}")) for c in group]
        score = score.join(bounded_broadcast(rates), same, "left")
        logit = logit + F.coalesce(F.col(f"_w{i}"), F.lit(0.0))
    return score.select(id_col, (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p_no_departure"))


def day_number(day: dt.date) -> int:
    return (day - dt.date(1960, 1, 1)).days


def no_departure_classifier(facts: DataFrame, year: int = 2016, train_months=(1, 10), score_months=(11, 12)) -> DataFrame:
    """Train on facts arriving in months ``train_months`` of ``year``; score ``score_months``."""
    def months(lo, hi):
        end = dt.date(year + 1, 1, 1) if hi == 12 else dt.date(year, hi + 1, 1)
        return F.col("arrdate").between(day_number(dt.date(year, lo, 1)), day_number(end) - 1)

    return no_departure_scores(facts.where(months(*train_months)), facts.where(months(*score_months)))


def daily_arrivals_forecast(facts: DataFrame, dim_ports: DataFrame, horizon: int = 14, weeks: int = 4) -> DataFrame:
    """Forecast each port's daily arrivals for ``horizon`` days after the last loaded day.

    The forecast for a day is the port's mean arrivals on the same weekday over the last
    ``weeks`` weeks of the loaded range (days without arrivals count 0).
    """
    daily = facts.groupBy("port_id", "arrdate").agg(F.count(F.lit(1)).alias("n"))
    last = daily.agg(F.max("arrdate")).first()[0]
    if last is None:
        return facts.sparkSession.createDataFrame([], "port_code string, forecast_date date, predicted_arrivals double")
    window_days = weeks * 7
    recent = daily.where(F.col("arrdate") > last - window_days)
    # Day number 0 (1960-01-01) is a Friday, so (day + 5) % 7 is the weekday with 0 = Sunday.
    per_dow = recent.groupBy("port_id", ((F.col("arrdate") + 5) % 7).alias("_dow")).agg(
        (F.sum("n") / F.lit(float(weeks))).alias("predicted_arrivals")
    )
    ports = recent.select("port_id").distinct()
    future = ports.select("port_id", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("_d"))
    future = future.withColumn("_dow", (F.col("_d") + 5) % 7)
    out = future.join(per_dow, ["port_id", "_dow"], "left").join(
        bounded_broadcast(dim_ports.select("port_id", "port_code")), "port_id"
    )
    return out.select(
        "port_code",
        day_to_date("_d").alias("forecast_date"),
        F.coalesce("predicted_arrivals", F.lit(0.0)).alias("predicted_arrivals"),
    )
