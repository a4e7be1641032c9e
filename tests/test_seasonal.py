"""Known-answer checks of the seasonal forecast kernel on series built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from uapace.functions import seasonal
from uapace.operators import curve
from uapace.session import work_dir


def _forecast(values, series="spend", as_of=dt.date(2028, 2, 10)):
    """Days and values from the day after ``as_of`` to the end of February."""
    row = {"account_id": 7, "series": series, "history": 1, "values": np.asarray(values, float)}
    (model,) = seasonal.fit_models([pd.DataFrame([row])])
    parts = list(seasonal.forecast_months([model.assign(as_of=as_of, month_end=dt.date(2028, 2, 29))]))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


@pytest.mark.parametrize("series", ["spend", "or_price", "ad_price"])
def test_constant_series_forecasts_the_constant(series):
    out = _forecast(np.full(120, 42.5), series)
    assert len(out) == 19
    assert out["model"].iloc[0] == seasonal.SERIES_MODEL[series]
    np.testing.assert_allclose(out["raw_value"], 42.5, rtol=1e-6)


@pytest.mark.parametrize("series", ["spend", "or_price", "ad_price"])
def test_exact_cycle_is_continued(series):
    rng = np.random.default_rng(3)
    cycle = rng.uniform(50, 150, seasonal.PERIOD)
    n = 4 * seasonal.PERIOD + 5
    values = cycle[np.arange(n) % seasonal.PERIOD]
    out = _forecast(values, series)
    expected = cycle[np.arange(n, n + 19) % seasonal.PERIOD]
    np.testing.assert_allclose(out["raw_value"], expected, rtol=1e-6)


def test_short_history_uses_last_value():
    values = np.arange(61, dtype=float)
    out = _forecast(values, "or_price")
    assert set(out["model"]) == {"last_value"}
    np.testing.assert_allclose(out["raw_value"], 60.0)


def test_month_end_has_no_forecast_days():
    out = _forecast(np.ones(90), as_of=dt.date(2028, 2, 29))
    assert len(out) == 0


def test_forecast_dates_follow_as_of():
    out = _forecast(np.ones(90))
    assert list(out["dates"]) == [dt.date(2028, 2, d) for d in range(11, 30)]


def test_arma_coefficients_are_recovered():
    rng = np.random.default_rng(11)
    phi, theta, n = 0.6, 0.3, 4000
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(1, n):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 1]
    x = 5.0 + z

    for x, lag in ((5.0 + z, 1), (5.0 + np.repeat(z[:600], 7), 7)):
        fit = seasonal.fit_arma(x, lag)
        assert abs(fit["ar"] - phi) < 0.08 and abs(fit["ma"] - theta) < 0.08
        assert abs(fit["mean"] - 5) < 0.3 and abs(fit["variance"] - 1) < 0.1


@pytest.mark.parametrize("lag", [1, 5])
def test_likelihood_is_exact_and_at_its_maximum(lag):
    def density(x, mean, ar, ma, variance):
        """Log-density of all values together, from their covariance."""
        apart = np.abs(np.subtract.outer(np.arange(x.size), np.arange(x.size)))
        first = (1 + ar * ma) * (ar + ma) / (1 - ar**2)
        own = np.where(apart == 0, (1 + 2 * ar * ma + ma**2) / (1 - ar**2), first * ar ** np.maximum(apart // lag - 1, 0))
        cov = variance * np.where(apart % lag == 0, own, 0)
        z = x - mean
        return -0.5 * (x.size * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + z @ np.linalg.solve(cov, z))

    rng = np.random.default_rng(lag)
    for x in (rng.normal(size=68), rng.normal(size=68).cumsum(), np.tile([3.0, -3.0], 34) + rng.normal(size=68)):
        fit = seasonal.fit_arma(x, lag)
        own = [fit[k] for k in ("mean", "ar", "ma", "variance")]
        assert fit["log_likelihood"] == pytest.approx(density(x, *own), abs=1e-6)
        near = [np.array(own) + step * np.array([0.1, 0.02, 0.02, 0.05]) for step in rng.normal(size=(200, 4))]
        inside = [v for v in near if np.abs(v[1:3]).max() <= 0.99 and v[3] > 0]
        far = [(own[0], *rng.uniform(-0.99, 0.99, 2), own[3]) for _ in range(200)]
        assert max(density(x, *v) for v in [*inside, *far]) <= fit["log_likelihood"] + 0.01


def test_forecast_is_the_expected_value():
    z = np.array([1.0, -2, 0.5, 3, -1, 2])
    # An autoregression alone forgets all but the last value of each phase.
    np.testing.assert_allclose(seasonal.arma_forecast(z + 4, 3, 1, 4.0, 0.5, 0.0), [5, 4.5, 4.25])
    np.testing.assert_allclose(seasonal.arma_forecast(z + 4, 3, 4, 4.0, 0.5, 0.0), [4.25, 5.5, 3.5])


def test_stl_separates_season_from_trend():
    n = 5 * seasonal.PERIOD
    t = np.arange(n)
    season = 10 * np.sin(2 * np.pi * t / seasonal.PERIOD)
    trend = 0.5 * t
    s, tr = seasonal.stl(trend + season, seasonal.PERIOD, 31)
    middle = slice(seasonal.PERIOD, n - seasonal.PERIOD)
    assert np.max(np.abs(s[middle] - season[middle])) < 0.5
    assert np.max(np.abs(tr[middle] - trend[middle])) < 0.5


def test_only_changed_histories_are_fitted_again(spark):
    days = [(a, x, dt.date(2028, 1, 1) + dt.timedelta(d), float(a * d % 17)) for a in (1, 2) for x in ("spend", "or_price") for d in range(70)]
    spine = spark.createDataFrame(days, "account_id long, series string, dates date, value double")
    folder = work_dir(spark, "test_models")
    first = curve.stored_models(curve.histories(spine), folder)
    assert first.filter("refitted").count() == 4
    changed = spine.withColumn("value", F.when(F.expr("account_id = 1 AND series = 'spend'"), F.col("value") + 1).otherwise(F.col("value")))
    second = curve.stored_models(curve.histories(changed), folder)
    assert [(r.account_id, r.series) for r in second.filter("refitted").collect()] == [(1, "spend")]
    assert second.count() == 4 and curve.stored_models(curve.histories(spine), folder).filter("refitted").count() == 0


def test_smoothing_a_long_history_equals_smoothing_it_whole():
    values = np.random.default_rng(5).normal(size=(2, 400)).cumsum(axis=1)
    for span, beyond in [(7, 1), (33, 0), (61, 0)]:
        whole = values @ seasonal._loess_weights(400, span, beyond).T
        np.testing.assert_allclose(seasonal._loess(values, span, beyond), whole, atol=1e-9)


def test_weights_do_not_grow_with_the_history():
    days = np.arange(3660)
    y = 100 + 0.01 * days + np.tile(np.arange(seasonal.PERIOD), 119)[: days.size]
    seasonal._WEIGHTS.clear()
    season, trend = seasonal.stl(y, seasonal.PERIOD, 7)
    assert sum(w.nbytes for w in seasonal._WEIGHTS.values()) < 1_000_000
    np.testing.assert_allclose(season + trend, y, atol=0.5)
