"""Estimates within their stated error, sampling bounds, and the classifier's held-out AUC."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from martkit.plans import estimates, models
from martkit.plans.full_load import FullLoad
from martkit.plans.lake import clean_arrivals
from martkit.sources.tables import Inputs


def test_distinct_admissions_within_five_percent(spark, small):
    raw = Inputs(spark, small).arrival_records
    est = estimates.approx_distinct_admissions_per_port(raw)
    exact = raw.groupBy("i94port").agg(F.count_distinct("admnum").alias("exact"))
    joined = est.join(exact, est["i94port"].eqNullSafe(exact["i94port"]), "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r["distinct_admissions"] - r["exact"]) <= 0.05 * r["exact"]


def test_stay_quantiles_within_rank_error(spark, small):
    facts = FullLoad(Inputs(spark, small)).facts
    est = {r["visa_category"]: r for r in estimates.approx_stay_quantiles(facts).collect()}
    ranks = estimates.stay_quantile_check(facts).collect()
    for cat, r in est.items():
        rows = {x["stay"]: x for x in ranks if x["visa_category"] == cat}
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = rows[int(r[col])]
            assert x["at_most"] >= (q - 0.01) * r["trips"] and x["below"] <= (q + 0.01) * r["trips"]


def test_heavy_hitters(spark, small):
    lake = clean_arrivals(Inputs(spark, small).arrival_records)
    n = lake.count()
    got = {r["port_code"]: r["est_arrivals"] for r in estimates.heavy_hitter_ports(lake).collect()}
    exact = {r["port_code"]: r["count"] for r in lake.groupBy("port_code").count().collect() if r["port_code"]}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert abs(got[code] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert code not in got


def test_sample_is_per_day_bernoulli(spark, small):
    lake = clean_arrivals(Inputs(spark, small).arrival_records)
    a = estimates.sample_rows(lake, 0.01, seed=5)
    assert a.exceptAll(estimates.sample_rows(lake, 0.01, seed=5)).isEmpty()
    assert a.exceptAll(lake).isEmpty()
    sizes = {tuple(r[:3]): r["count"] for r in a.groupBy("year", "month", "arrival_day").count().collect()}
    for r in lake.groupBy("year", "month", "arrival_day").count().collect():
        n = r["count"]
        k = sizes.get(tuple(r[:3]), 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1


def test_classifier_auc_on_later_months(spark):
    import os
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.01"
    facts = FullLoad(Inputs(spark, folder)).fact_immigration()
    scored = models.no_departure_classifier(facts)
    labels = facts.select("immigration_id", F.col("depdate").isNull().alias("label"))
    labelled = scored.join(labels, "immigration_id").toPandas()
    assert len(labelled) == scored.count() > 0
    # Area under the ROC curve from ranks; ties count half.
    ranks, positive = labelled["p_no_departure"].rank(), labelled["label"]
    n = positive.sum()
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(ranks) - n)) >= 0.65


def test_missing_values_carry_weight(spark):
    facts = "immigration_id long, travel_mode string, visa_category string, visa_type string, port_id long, country_id long, gender string, age int, depdate double"
    rows = [(i, "Air", "Student", None, 1, 1, None if i % 2 else "F", None, None if i % 2 else 20500.0) for i in range(200)]
    df = spark.createDataFrame(rows, facts)
    p = {r.immigration_id: r.p_no_departure for r in models.no_departure_scores(df, df).collect()}
    assert p[1] > 0.8 and p[0] < 0.2
