"""The daily forecast equals the weekday mean of the last four loaded weeks, computed by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from martkit.plans import models
from martkit.plans.full_load import FullLoad
from martkit.sources.tables import Inputs


def test_forecast_is_weekday_mean_of_last_four_weeks(spark, small):
    fl = FullLoad(Inputs(spark, small))
    forecast = models.daily_arrivals_forecast(fl.facts, fl.dim_ports, horizon=14, weeks=4).collect()
    daily = defaultdict(int)
    ports = {r["port_id"]: r["port_code"] for r in fl.dim_ports.collect()}
    for r in fl.facts.select("port_id", "arrdate").collect():
        daily[(ports[r["port_id"]], r["arrdate"])] += 1
    last = max(d for _, d in daily)
    active = {p for (p, d) in daily if d > last - 28}
    assert {r["port_code"] for r in forecast} == active
    assert len(forecast) == 14 * len(active)
    epoch = dt.date(1960, 1, 1)
    for r in forecast:
        target = (r["forecast_date"] - epoch).days
        assert last < target <= last + 14
        same_weekday = [d for d in range(last - 27, last + 1) if (d - target) % 7 == 0]
        expected = sum(daily.get((r["port_code"], d), 0) for d in same_weekday) / 4
        assert abs(r["predicted_arrivals"] - expected) < 1e-9
