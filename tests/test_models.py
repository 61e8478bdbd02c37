"""Forecasts and user models are judged on days and users that they have not seen."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.plans import forecast


@pytest.mark.parametrize("cut", [dt.date(2025, 7, 1), dt.date(2025, 12, 3)])
def test_forecast_beats_zero_and_the_mean_on_four_week_totals(spark, data_root, cut):
    visits = spark.read.parquet(os.path.join(data_root, "sf0.1", "visit_events.parquet"))
    daily = forecast.daily_purchases(visits).toPandas()
    daily["day"] = daily["day"].astype(str)
    end = str(cut + dt.timedelta(days=28))
    before, after = daily[daily.day <= str(cut)], daily[(daily.day > str(cut)) & (daily.day <= end)]
    found = forecast.revenue_forecast(forecast.daily_purchases(visits), until=cut).groupBy("merchant_id").agg(F.sum("forecast_revenue")).collect()
    merchants = [m for m, _ in found]
    actual = after.groupby("merchant_id").revenue.sum().reindex(merchants).fillna(0).to_numpy()
    days = (cut - dt.date.fromisoformat(before.day.min())).days + 1
    mean = before.groupby("merchant_id").revenue.sum().reindex(merchants).to_numpy() * 28 / days
    error = np.abs(np.array([r for _, r in found]) - actual).mean()
    assert len(found) > 20 and error < 0.8 * np.abs(mean - actual).mean() and error < 0.8 * actual.mean()


def test_forecast_follows_trend_and_weekdays(spark):
    first = dt.date(2025, 1, 6)
    days = [first + dt.timedelta(days=i) for i in range(140)]
    rows = [(1, d, 100.0 + i) for i, d in enumerate(days) if d.weekday() != 6] + [(2, days[-1], 5.0)]
    got = {(r.merchant_id, r.date_id): r.forecast_revenue for r in
           forecast.revenue_forecast(spark.createDataFrame(rows, "merchant_id long, day date, revenue double"), 7).collect()}
    assert len(got) == 14 and got[1, 20250601] < 1 and got[1, 20250526] == pytest.approx(240, rel=0.1)
    assert forecast.revenue_forecast(spark.createDataFrame([], "merchant_id long, day date, revenue double")).isEmpty()
