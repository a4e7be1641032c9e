"""Seasonal decomposition and ARMA models of short daily series, and forecasts from them.

This module runs inside Spark's ``mapInPandas`` tasks, one row for each series, and therefore
imports nothing but NumPy and pandas (it is shipped to the Python workers by value).

* STL follows Cleveland, Cleveland, McRae and Terpenning, "STL: A Seasonal-Trend
  Decomposition Procedure Based on Loess" (1990): inner loop only (no robustness weights),
  degree-1 loess everywhere, low-pass window the next odd number above the period, and the
  trend window the next odd integer above ``1.5 * period / (1 - 1.5 / seasonal)``.
* The adjusted series (data minus season) is forecast by a random walk, an ARMA(1,1) with a
  mean, or a seasonal ARMA(1,1) at the season's lag (Box and Jenkins). Mean, coefficients and
  variance maximise the exact Gaussian likelihood. It is worked out for many pairs of coefficients
  at once, from a coarse grid to finer ones around the best.
* The season is continued by repeating the last fitted cycle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

PERIOD = 31
MIN_CYCLES = 2
INNER_PASSES = 5
DAYS_AT_ONCE = 1 << 15  # of all series that are decomposed together

# model name -> (STL seasonal window, forecaster of the adjusted series)
MODELS = {
    "stl_random_walk": 7,
    "stl_arma": 31,
    "stl_seasonal_arma": 31,
}
SERIES_MODEL = {
    "spend": "stl_random_walk",
    "or_price": "stl_arma",
    "ad_price": "stl_seasonal_arma",
}
FALLBACK = "last_value"
LAGS = {"stl_arma": 1, "stl_seasonal_arma": PERIOD}


def _next_odd(x: float) -> int:
    n = int(np.ceil(x))
    return n if n % 2 == 1 else n + 1


# Loess weights depend only on lengths and windows, so each task computes each once.
# A plain dict (not functools.lru_cache) keeps the module picklable by value.
_WEIGHTS: dict = {}


def _loess_weights(n: int, span: int, beyond: int) -> np.ndarray:
    """Degree-1 loess of ``n`` evenly spaced values as a matrix: ``fitted = W @ y``.

    Fits every position and ``beyond`` further ones at each end. The neighbourhood is the
    ``span`` nearest values, widened as in Cleveland et al. when there are fewer.
    """
    key = (n, span, beyond)
    if key not in _WEIGHTS:
        x = np.arange(n, dtype=float)
        at = np.arange(-beyond, n + beyond, dtype=float)
        dist = np.abs(at[:, None] - x)
        if span < n:
            h = np.partition(dist, span - 1, axis=1)[:, span - 1]
        else:
            h = dist.max(axis=1) + (span - n) // 2
        r = np.minimum(dist / np.maximum(h, 1e-12)[:, None], 1.0)
        w = (1.0 - r**3) ** 3
        w[r <= 0.001] = 1.0
        w[r > 0.999] = 0.0
        w /= w.sum(axis=1, keepdims=True)
        mean_x = w @ x
        var_x = w @ x**2 - mean_x**2
        sloped = np.sqrt(np.maximum(var_x, 0.0)) > 0.001 * max(n - 1, 1)
        slope = np.where(sloped, (at - mean_x) / np.where(var_x > 0, var_x, 1.0), 0.0)
        _WEIGHTS[key] = w * (1.0 + slope[:, None] * (x - mean_x[:, None]))
    return _WEIGHTS[key]


def _loess(values: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    """Smooth each row of ``values``, ``beyond`` positions past both ends included.

    Away from the ends all positions of a long row have the same weights, so no matrix larger
    than twice the (odd) ``span`` is ever made, however long the history.
    """
    n = values.shape[-1]
    if n <= 2 * span:
        return values @ _loess_weights(n, span, beyond).T
    weights = _loess_weights(2 * span, span, beyond)
    edge = span // 2 + beyond
    inner = np.lib.stride_tricks.sliding_window_view(values, span, axis=-1) @ weights[edge, :span]
    first = values[..., :span] @ weights[:edge, :span].T
    last = values[..., -span:] @ weights[-edge:, -span:].T
    return np.concatenate([first, inner, last], axis=-1)


def _smooth_cycles(y: np.ndarray, period: int, span: int) -> np.ndarray:
    """Each row of ``y`` smoothed along each phase of the cycle, with one more cycle at both ends."""
    n = y.shape[-1]
    out = np.empty((*y.shape[:-1], n + 2 * period))
    longer = n % period  # phases that have one value more than the others
    for phases in (np.arange(longer), np.arange(longer, period)):
        if phases.size:
            rows = -(-(n - phases[0]) // period)
            place = phases[:, None] + period * np.arange(rows + 2)
            out[..., place] = _loess(y[..., place[:, :rows]], span, beyond=1)
    return out


def _moving_average(v: np.ndarray, width: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([np.zeros((*v.shape[:-1], 1)), v], axis=-1), axis=-1)
    return (c[..., width:] - c[..., :-width]) / width


def stl(y: np.ndarray, period: int, seasonal: int) -> tuple[np.ndarray, np.ndarray]:
    """Seasonal and trend components of each row of ``y`` (inner loop of STL, no robustness weights)."""
    n = y.shape[-1]
    low_pass = _next_odd(period + 1) if period % 2 == 1 else _next_odd(period)
    trend_span = _next_odd(1.5 * period / (1.0 - 1.5 / seasonal))
    trend = np.zeros(y.shape)
    for _ in range(INNER_PASSES):
        cycle = _smooth_cycles(y - trend, period, seasonal)
        low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        season = cycle[..., period : period + n] - _loess(low, low_pass)
        trend = _loess(y - season, trend_span)
    return season, trend


LARGEST = 0.99  # of either coefficient
FIELDS = ["mean", "ar", "ma", "variance", "log_likelihood"]
AT_ONCE = 1 << 20  # filtered values that are held, or those of four series


def _filter(series: list[np.ndarray], lag: int, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-likelihood, mean and variance of each series for every ``ar`` with every ``ma`` of the same group.

    ``series`` come longest first; ``ar`` and ``ma`` have the axes series (or one for all), group and
    value, the results series, group, ``ar`` and ``ma``. Values ``lag`` days apart form a series of their
    own, a phase, and all of those share their coefficients.

    The moving average is undone once for each ``ma``. Shocks are then differences of what is left, so their
    squares are a polynomial in ``ar``. What came before the first value adds one unknown to each phase,
    whose variance, over that of a shock, is ``before``. The best mean and variance follow from the same sums.
    """
    n = np.array([x.size for x in series])
    steps = -(-n // lag)
    level = np.array([x.mean() for x in series])
    rows = np.zeros((n.size, steps[0] * lag))
    for row, x, mean in zip(rows, series, level, strict=True):
        row[: x.size] = x - mean
    there = (np.arange(rows.shape[1]) < n[:, None]).reshape(n.size, steps[0], lag)
    rows, length = rows.reshape(there.shape), there.sum(1)
    groups, tried = ma.shape[1:]
    back = -np.broadcast_to(ma, (n.size, groups, tried)).reshape(n.size, -1)

    # What is left of the values, and the weight of what came before; both start a step early.
    left, fade = np.zeros((steps[0] + 1, n.size, lag, back.shape[1])), np.ones((steps[0] + 1, *back.shape))
    for step in range(steps[0]):
        np.multiply(left[step], back[:, None], out=left[step + 1])
        left[step + 1] += rows[:, step, :, None]
        if not there[:, step].all():
            left[step + 1] *= there[:, step, :, None]
        np.multiply(fade[step], back, out=fade[step + 1])

    # Sums over each phase; those of what is left of a constant 1, (1 - back^t) / (1 - back), have closed forms.
    own, phase, back = np.arange(n.size)[:, None], np.arange(lag), back[:, None]
    end, end_fade = left[length, own, phase], fade[length, own]
    total, x_now = left.sum(0), np.einsum("tslk,tsk->slk", left[1:], fade[:-1])
    x_before = back * x_now - end * end_fade
    one_end, squares = (1 - end_fade) / (1 - back), (1 - end_fade**2) / (1 - back**2)
    one_now = (one_end - back * squares) / (1 - back)
    one_before = back * one_now - one_end * end_fade
    xx = np.einsum("tslk,tslk->sk", left, left)
    xx = xx, 2 * np.einsum("tslk,tslk->sk", left[1:], left[:-1]), xx - (end**2).sum(1)
    both = (total - back * x_now) / (1 - back)
    apart = (2 * total - end - x_now - back * x_before) / (1 - back)
    xo = both.sum(1), apart.sum(1), (both - end * one_end).sum(1)
    both = (length[..., None] - 2 * back * one_end + back**2 * squares) / (1 - back) ** 2
    apart = (length[..., None] - (1 + back) * one_end + back * squares) / (1 - back) ** 2
    oo = both.sum(1), 2 * apart.sum(1), (both - one_end**2).sum(1)

    def grid(v: np.ndarray) -> np.ndarray:
        return v.reshape(n.size, groups, 1, tried)

    ar, ma = ar[..., None], ma[:, :, None]
    xx, xo, oo = (grid(a) - ar * grid(b) + ar**2 * grid(c) for a, b, c in (xx, xo, oo))
    before = (ar + ma) ** 2 / (1 - ar**2)
    logs = 0.0
    for longer in (True, False):  # a series' last phases may have one value less
        among = (length == steps[:, None]) == longer
        if among.any():
            at, count = among.argmax(1), among.sum(1)[:, None, None, None]
            spread = 1 + before * (1 - ma ** (2 * (steps - (not longer)))[:, None, None, None]) / (1 - ma**2)
            logs = logs + count * np.log(spread)
            share = before / spread
            one = grid(one_now[own[:, 0], at]) - ar * grid(one_before[own[:, 0], at])
            now, earlier = x_now * among[..., None], x_before * among[..., None]
            both = [grid(v.sum(1)) for v in (now * now, 2 * now * earlier, earlier * earlier)]
            xx = xx - share * (both[0] - ar * both[1] + ar**2 * both[2])
            xo = xo - share * one * (grid(now.sum(1)) - ar * grid(earlier.sum(1)))
            oo = oo - share * count * one**2
    mean, n = xo / oo, n[:, None, None, None]
    variance = np.maximum(xx - xo * mean, 1e-300) / n
    likelihood = -0.5 * (n * (np.log(2 * np.pi * variance) + 1) + logs)
    return likelihood, level[:, None, None, None] + mean, variance


def _likeliest(series: list[np.ndarray], lag: int) -> list[dict[str, float]]:
    """The fits of series that come longest first."""
    axis = np.concatenate([[-LARGEST, -0.97], np.linspace(-0.94, 0.94, 37), [0.97, LARGEST]])
    ar, ma = (v.ravel() for v in np.meshgrid(axis, axis, indexing="ij"))
    starts = []
    for likelihood in _filter(series, lag, axis[None, None], axis[None, None])[0].reshape(len(series), -1):
        own: list[int] = []  # the best places that are apart from one another
        order = np.argsort(-likelihood, kind="stable")
        while order.size and len(own) < 6:
            own.append(int(order[0]))
            order = order[np.maximum(np.abs(ar[order] - ar[own[-1]]), np.abs(ma[order] - ma[own[-1]])) > 0.12]
        starts.append(own + own[:1] * (6 - len(own)))
    at, width = np.stack([ar[starts], ma[starts]], -1), 0.06
    around = np.linspace(-1, 1, 9)
    for left in (3, 2, 1, 1, 1, 1):  # places that are worth a closer look
        tried = np.clip(at[..., None] + width * around, -LARGEST, LARGEST)
        likelihood = _filter(series, lag, tried[:, :, 0], tried[:, :, 1])[0].reshape(*at.shape[:2], -1)
        best = np.stack(np.unravel_index(likelihood.argmax(2), (around.size, around.size)), -1)
        at = np.take_along_axis(tried, best[..., None], 3)[..., 0]
        at = np.take_along_axis(at, np.argsort(-likelihood.max(2), kind="stable")[:, :left, None], 1)
        width *= 0.3
    best = at[:, 0]
    likelihood, mean, variance = (v[:, 0, 0, 0] for v in _filter(series, lag, best[:, None, :1], best[:, None, 1:]))
    return [dict(zip(FIELDS, map(float, row), strict=True)) for row in zip(mean, *best.T, variance, likelihood, strict=True)]


def fit_armas(series: list[np.ndarray], lag: int) -> list[dict[str, float | None]]:
    """Mean, coefficients and variance of the likeliest ARMA(1,1) at ``lag`` (1: from day to day) of each series.

    Series of about the same length are filtered together, which takes a fraction of the time.
    """
    found: list[dict[str, float | None]] = [dict(zip(FIELDS, (float(x.mean()), 0.0, 0.0, 0.0, None), strict=True)) for x in series]
    varied = [k for k, x in enumerate(series) if np.ptp(x) > 1e-9 * max(1.0, float(np.abs(x).max()))]
    varied.sort(key=lambda k: -series[k].size)
    while varied:
        together = max(4, AT_ONCE // (54 * series[varied[0]].size))
        own, varied = varied[:together], varied[together:]
        for k, fit in zip(own, _likeliest([series[k] for k in own], lag), strict=True):
            found[k] = fit
    return found


def fit_arma(x: np.ndarray, lag: int) -> dict[str, float | None]:
    """The fit of a single series, see :func:`fit_armas`."""
    return fit_armas([x], lag)[0]


def arma_forecast(x: np.ndarray, horizon: int, lag: int, mean: float, ar: float, ma: float) -> np.ndarray:
    """Expected further values of ``x`` under an ARMA(1,1) at ``lag``."""
    z = x - mean
    expected, spread = np.zeros(lag), (1 + 2 * ar * ma + ma**2) / (1 - ar**2)
    for start in range(0, z.size, lag):
        now = z[start : start + lag]
        expected[: now.size] = ar * now + ma / spread * (now - expected[: now.size])
        spread = 1 + ma**2 - ma**2 / spread
    ahead = np.arange(horizon)
    return mean + expected[(z.size + ahead) % lag] * ar ** (ahead // lag)


def fit_series(histories: list[np.ndarray], series: list[str]) -> list[dict]:
    """The model of each gap-free history: what it takes to forecast it, and how it was fitted.

    A history shorter than two seasons is forecast by its last value.
    """
    found, alike = [], {}
    for y, name in zip(histories, series, strict=True):
        out = dict.fromkeys(["adjusted", "cycle", *FIELDS]) | {"model": FALLBACK, "n_days": y.size, "last": float(y[-1])}
        if y.size >= MIN_CYCLES * PERIOD and np.isfinite(y).all():
            out["model"] = SERIES_MODEL[name]
            alike.setdefault((y.size, MODELS[SERIES_MODEL[name]]), []).append((out, y))
        found.append(out)
    for (n, window), own in alike.items():  # those of one length are decomposed together
        together = max(1, DAYS_AT_ONCE // n)
        for some in (own[k : k + together] for k in range(0, len(own), together)):
            values = np.stack([y for _, y in some])
            seasons, _ = stl(values, PERIOD, window)
            for (out, _), season, adjusted in zip(some, seasons, values - seasons, strict=True):
                out |= {"adjusted": adjusted, "cycle": season[-PERIOD:], "last": float(adjusted[-1])}
    for model, lag in LAGS.items():
        own = [out for out in found if out["model"] == model]
        for out, fit in zip(own, fit_armas([out["adjusted"] for out in own], lag), strict=True):
            out |= fit
    return found


def forecast_values(model: dict, horizon: int) -> np.ndarray:
    """``horizon`` further values of the series that ``model`` was fitted to."""
    if model["model"] in LAGS:
        own = [model[k] for k in ("mean", "ar", "ma")]
        base = arma_forecast(np.asarray(model["adjusted"]), horizon, LAGS[model["model"]], *own)
    else:
        base = np.full(horizon, model["last"])
    if model["model"] == FALLBACK:
        return base
    return base + np.asarray(model["cycle"])[np.arange(horizon) % PERIOD]


def fit_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One model for each row of ``account_id, series, history, values``."""
    for batch in batches:
        found = fit_series([np.asarray(y, float) for y in batch["values"]], list(batch["series"]))
        models = pd.DataFrame(found, columns=["model", "n_days", "adjusted", "cycle", "last", *FIELDS])
        yield pd.concat([batch[["account_id", "series", "history"]].reset_index(drop=True), models], axis=1)


def forecast_months(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Forecast each model's series from the day after ``as_of`` to ``month_end``."""
    for batch in batches:
        ahead = [(end - day).days for day, end in zip(batch["as_of"], batch["month_end"], strict=True)]
        batch, ahead = batch[np.array(ahead, int) > 0], [days for days in ahead if days > 0]
        if ahead:
            out = batch[["account_id", "series", "model", "as_of"]].loc[batch.index.repeat(ahead)].reset_index(drop=True)
            after = np.concatenate([np.arange(1, days + 1) for days in ahead])
            out["dates"] = (out.pop("as_of").to_numpy("datetime64[D]") + after).astype(object)
            out["raw_value"] = np.concatenate([forecast_values(row, days) for row, days in zip(batch.to_dict("records"), ahead, strict=True)])
            yield out
