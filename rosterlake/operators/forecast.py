"""Forecasting every segment's monthly series in one job, and scoring forecasts.

Series are projected into one long table ``(keys..., metric, month, y)``.
Error metrics are plain aggregations.  Model fits run per series with
``groupBy(...).applyInPandas``: Spark shuffles each series to one Python
worker (a series is a few hundred months), and the worker solves a small
penalised least-squares problem with NumPy.

The model is additive: a piecewise-linear trend with changepoints (the
changepoint slope changes are shrunk towards zero with a prior scale) plus
yearly seasonality as Fourier terms of the calendar month (shrunk with its
own prior scale), after Taylor and Letham, "Forecasting at Scale" (2018).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import

FORECAST_METRICS = ["hires", "departures", "net_hires", "headcount"]
ALL_METRICS = FORECAST_METRICS + ["turnover_rate"]
# Plan metric names as finance writes them, and the series column each stands for.
PLAN_METRICS = {"Hires": "hires", "Departures": "departures", "NetHires": "net_hires", "Headcount": "headcount"}
# z value of a central 80% normal interval.
Z80 = 1.2815515655446004


def to_long(series: DataFrame, keys: Sequence[str], metrics: Sequence[str] = ALL_METRICS) -> DataFrame:
    """One row per segment, metric and month with the value as double ``y``."""
    wide = series.select(*keys, "month", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot([*keys, "month"], list(metrics), "metric", "y")


def forecastable(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Series with at least 3 non-NULL values whose sum is not 0."""
    per_series = Window.partitionBy(*keys, "metric")
    return long.withColumn("_n", F.count("y").over(per_series)).withColumn("_s", F.sum("y").over(per_series)).filter(
        (F.col("_n") >= 3) & (F.col("_s") != 0)
    ).drop("_n", "_s")


def latest_plan(plan: DataFrame) -> DataFrame:
    """Finance plan per company, metric and month: latest submission, ties by highest plan_id."""
    mapping = F.create_map(*[x for k, v in PLAN_METRICS.items() for x in (F.lit(k), F.lit(v))])
    latest = plan.groupBy("company", "metric", "month").agg(
        F.max(F.struct("submitted_at", "plan_id", "value")).alias("_l")
    )
    return latest.select(
        "company", mapping[F.col("metric")].alias("metric"), "month", F.col("_l.value").alias("plan")
    ).filter(F.col("metric").isNotNull())


def _errors(pairs: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    e = F.col(predicted) - F.col(actual)
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(F.col(actual) != 0, F.abs(e) / F.abs(F.col(actual)))) * 100.0).alias("mape"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
    )


def plan_errors(long: DataFrame, plan: DataFrame) -> DataFrame:
    """MAE, MAPE, RMSE and bias of the plan against actual months, per company and metric."""
    actual = long.filter(F.col("metric").isin(FORECAST_METRICS) & F.col("y").isNotNull())
    pairs = actual.join(latest_plan(plan).filter(F.col("plan").isNotNull()), ["company", "metric", "month"], "inner")
    return _errors(pairs, ["company", "metric"], "y", "plan").select(
        "company", "metric", F.col("pairs").cast("bigint"), "mae", "mape", "rmse", "bias"
    )


def seasonal_naive(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Errors of predicting each month by the value 12 rows earlier in the series."""
    order = Window.partitionBy(*keys, "metric").orderBy("month")
    lagged = long.select(
        *keys, "metric", "y", F.lag("y", 12).over(order).alias("naive"),
        F.count("y").over(Window.partitionBy(*keys, "metric")).alias("_n"),
    ).filter(F.col("_n") >= 13)
    pairs = lagged.filter(F.col("y").isNotNull() & F.col("naive").isNotNull())
    return _errors(pairs, [*keys, "metric"], "y", "naive").select(
        *keys, "metric", F.col("pairs").cast("bigint"), "mae", "mape"
    )


def compare(plan_err: DataFrame, baseline: DataFrame) -> DataFrame:
    """Plan and baseline errors side by side for keys present in both."""
    both = plan_err.select("company", "metric").join(baseline.select("company", "metric"), ["company", "metric"], "inner")
    p = plan_err.join(both, ["company", "metric"], "left_semi").select("company", "metric", F.lit("plan").alias("method"), "mae", "mape")
    b = baseline.join(both, ["company", "metric"], "left_semi").select("company", "metric", F.lit("baseline").alias("method"), "mae", "mape")
    return p.unionByName(b)


def summary(long: DataFrame, plan: DataFrame, horizon: int = 12) -> DataFrame:
    """Span, historical totals, planned total ahead, plan errors and a good-fit flag per series."""
    hist = long.filter(F.col("metric").isin(FORECAST_METRICS)).groupBy("company", "metric").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.sum("y").alias("hist_sum"), F.avg("y").alias("hist_mean"),
    )
    latest = latest_plan(plan)
    planned = latest.select("company", "metric").distinct()
    keyed = hist.join(planned, ["company", "metric"], "inner")
    ahead = keyed.join(latest, ["company", "metric"], "inner").filter(
        (F.col("month") > F.col("last_month")) & (F.col("month") <= F.add_months(F.col("last_month"), horizon))
    ).groupBy("company", "metric").agg(F.sum("plan").alias("ahead_sum"))
    errors = plan_errors(long, plan).select("company", "metric", "mae", "mape")
    return keyed.join(ahead, ["company", "metric"], "left").join(errors, ["company", "metric"], "left").select(
        "company", "metric", "first_month", "last_month", "hist_sum", "hist_mean", "ahead_sum", "mae", "mape",
        (F.col("mape").isNotNull() & (F.col("mape") < 50)).alias("good_fit"),
    )


# ---------------------------------------------------------------- model fits

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 6
NOISE_VAR = 0.01  # assumed noise variance of the scaled series when turning prior scales into penalties


def _design(month_index: np.ndarray, t: np.ndarray, changepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and yearly design matrices for months ``month_index`` at scaled times ``t``."""
    trend = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in changepoints]
    season = []
    for k in range(1, YEARLY_ORDER + 1):
        angle = 2.0 * np.pi * k * month_index / 12.0
        season.append(np.cos(angle))
        if k < YEARLY_ORDER:  # sin(pi * m) vanishes on whole months
            season.append(np.sin(angle))
    return np.column_stack(trend), np.column_stack(season)


def fit_additive(months: np.ndarray, y: np.ndarray, periods: int, changepoint_prior_scale: float = 0.05,
                 seasonality_prior_scale: float = 10.0) -> dict:
    """Fit the additive model to monthly values and extend it ``periods`` months.

    ``months`` are absolute month numbers (year * 12 + month - 1).  Returns
    arrays over history plus future months: value, trend, yearly, lower,
    upper, and the in-sample mean squared error.
    """
    ok = ~np.isnan(y)
    m_hist, y_fit = months[ok], y[ok]
    start, span = months.min(), max(months.max() - months.min(), 1)
    scale = float(np.max(np.abs(y_fit))) or 1.0
    ys = y_fit / scale
    t_fit = (m_hist - start) / span
    n_cp = int(min(N_CHANGEPOINTS, max(len(m_hist) * CHANGEPOINT_RANGE - 1, 0)))
    changepoints = np.linspace(0, CHANGEPOINT_RANGE, n_cp + 2)[1:-1] if n_cp > 0 else np.array([])
    xt, xs = _design(m_hist.astype(float), t_fit, changepoints)
    x = np.hstack([xt, xs])
    penalty = np.concatenate([
        [1e-8, 1e-8],
        np.full(len(changepoints), NOISE_VAR / (2 * changepoint_prior_scale ** 2)),
        np.full(xs.shape[1], NOISE_VAR / (2 * seasonality_prior_scale ** 2)),
    ])
    a = x.T @ x + np.diag(penalty)
    beta = np.linalg.solve(a, x.T @ ys)
    resid = ys - x @ beta
    sigma = float(np.sqrt(np.mean(resid ** 2))) if len(resid) else 0.0
    all_months = np.concatenate([months.astype(float), months.max() + np.arange(1, periods + 1, dtype=float)])
    t_all = (all_months - start) / span
    xt_all, xs_all = _design(all_months, t_all, changepoints)
    trend = xt_all @ beta[: xt.shape[1]] * scale
    yearly = xs_all @ beta[xt.shape[1]:] * scale
    value = trend + yearly
    steps = np.maximum(all_months - months.max(), 0.0)
    width = Z80 * sigma * scale * np.sqrt(1.0 + steps / 12.0)
    return {
        "month": all_months, "value": value, "trend": trend, "yearly": yearly,
        "lower": value - width, "upper": value + width, "is_future": steps > 0,
        "mse": float(np.mean((resid * scale) ** 2)) if len(resid) else float("nan"),
    }


def _month_number(dates: pd.Series) -> np.ndarray:
    d = pd.to_datetime(dates)
    return (d.dt.year * 12 + d.dt.month - 1).to_numpy()


def _from_month_number(m: np.ndarray) -> list:
    import datetime as dt

    return [dt.date(int(v) // 12, int(v) % 12 + 1, 1) for v in m]


FORECAST_SCHEMA = ("company string, metric string, month date, value double, lower double, upper double, "
                   "trend double, yearly double, is_future boolean")


def forecast(long: DataFrame, periods: int = 12, changepoint_prior_scale: float = 0.05,
             seasonality_prior_scale: float = 10.0) -> DataFrame:
    """Fitted values, 80% intervals and trend / yearly parts for every company series, plus ``periods`` months."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        try:
            r = fit_additive(_month_number(pdf["month"]), pdf["y"].to_numpy(dtype=float), periods,
                             changepoint_prior_scale, seasonality_prior_scale)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            return pd.DataFrame(columns=[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])
        n = len(r["month"])
        return pd.DataFrame({
            "company": [pdf["company"].iloc[0]] * n, "metric": [pdf["metric"].iloc[0]] * n,
            "month": _from_month_number(r["month"]), "value": r["value"], "lower": r["lower"], "upper": r["upper"],
            "trend": r["trend"], "yearly": r["yearly"], "is_future": r["is_future"],
        })

    ensure_workers_import(long.sparkSession)
    return long.select("company", "metric", "month", "y").groupBy("company", "metric").applyInPandas(fit, FORECAST_SCHEMA)


def hiring_need(roster: DataFrame, plan: DataFrame, start: Column, periods: int) -> DataFrame:
    """Hires that each company needs per month from ``start`` on to reach its planned headcount, given forecast departures.

    The forecast learns from the company's monthly departures before
    ``start``, from its first hire month on; later exits do not count.
    Without any departure it is 0, with too few to forecast NULL.
    """
    month = F.col("month")
    planned = latest_plan(plan).filter((F.col("metric") == "headcount") & (month >= start)).select("company", "month", F.col("plan").alias("_plan"))
    following = planned.select("company", F.add_months("month", -1).alias("month"), F.col("_plan").alias("target"))
    hire, left = F.col("hire_date"), F.col("departure_date")
    on_first_day = roster.filter((hire <= start) & (left.isNull() | (left > start))).groupBy("company").agg(F.count("*").cast("double").alias("_staff"))

    # One row per company and month before the start, with its departures.
    first = roster.groupBy("company").agg(F.trunc(F.min("hire_date"), "MM").alias("_first")).filter(F.col("_first") < start)
    months = first.select("company", F.explode(F.sequence("_first", F.add_months(start, -1), F.expr("INTERVAL 1 MONTH"))).alias("month"), F.lit(0.0).alias("y"))
    exits = roster.filter(left < start).select("company", F.trunc("departure_date", "MM").alias("month"), F.lit(1.0).alias("y"))
    past = (
        months.unionByName(exits.join(first, "company").filter(month >= F.col("_first")).drop("_first"))
        .groupBy("company", F.lit("departures").alias("metric"), "month").agg(F.sum("y").alias("y")))
    quiet = past.groupBy("company").agg((F.sum("y") == 0).alias("_quiet"))
    ahead = forecast(forecastable(past, ["company"]), periods).filter("is_future").select("company", "month", F.greatest("value", F.lit(0.0)).alias("_forecast"))

    rows = planned.join(following, ["company", "month"]).join(on_first_day, "company", "left").join(quiet, "company", "left").join(ahead, ["company", "month"], "left")
    opening = F.when(month == start, F.coalesce("_staff", F.lit(0.0))).otherwise(F.col("_plan"))
    departures = F.when(F.coalesce("_quiet", F.lit(True)), 0.0).otherwise(F.col("_forecast"))
    return rows.select("company", "month", opening.alias("opening"), "target", departures.alias("departures")).withColumn(
        "hires_needed", F.when(F.col("departures").isNotNull(), F.greatest(F.col("target") - F.col("opening") + F.col("departures"), F.lit(0.0))))


def backtest(long: DataFrame, held_out: int = 12, least_months: int = 36, changepoint_prior_scale: float = 0.05,
             seasonality_prior_scale: float = 10.0) -> DataFrame:
    """Forecasts of each company series' last ``held_out`` months from the months before them.

    One row per held-out month: ``actual``, ``forecast`` (NULL if the fit
    failed) and ``naive``, the value a year before.  Series shorter than
    ``least_months``, or with earlier months that sum to 0, are left out.
    """
    series = ["company", "metric"]
    by_month = Window.partitionBy(*series).orderBy("month")
    whole = Window.partitionBy(*series)
    numbered = (
        long.select(*series, "month", "y", F.lag("y", 12).over(by_month).alias("naive"),
                    F.row_number().over(by_month).alias("_at"), F.count("*").over(whole).alias("_months"))
        .withColumn("_held", F.col("_at") > F.col("_months") - held_out)
        .withColumn("_earlier", F.sum(F.when(~F.col("_held"), F.col("y"))).over(whole))
        .filter((F.col("_months") >= least_months) & (F.col("_earlier") != 0)))
    ahead = forecast(numbered.filter(~F.col("_held")), held_out, changepoint_prior_scale, seasonality_prior_scale).filter("is_future")
    ahead = ahead.select(F.col("company").alias("_company"), F.col("metric").alias("_metric"), F.col("month").alias("_month"), F.col("value").alias("forecast"))
    actual = numbered.filter("_held").select(*series, "month", F.col("y").alias("actual"), "naive")
    same = F.col("company").eqNullSafe(F.col("_company")) & (F.col("metric") == F.col("_metric")) & (F.col("month") == F.col("_month"))
    return actual.join(ahead, same, "left").select(*series, "month", "actual", "forecast", "naive")


def backtest_errors(held: DataFrame) -> DataFrame:
    """Mean absolute errors of forecast and same-month-last-year value per series, and whether the forecast was better."""
    error = lambda predicted: F.avg(F.abs(F.col(predicted) - F.col("actual")))
    return held.groupBy("company", "metric").agg(
        F.min("month").alias("first_month"), error("forecast").alias("model_mae"), error("naive").alias("naive_mae"),
    ).withColumn("better", F.coalesce(F.col("model_mae") < F.col("naive_mae"), F.lit(False)))


TRIAL_SCHEMA = "company string, metric string, trial int, changepoint_prior_scale double, seasonality_prior_scale double, mse double"


def tune(long: DataFrame, n_trials: int = 30, recent_months: int = 36, seed: int = 42) -> DataFrame:
    """Per series, the prior scales minimising in-sample squared error on its recent months.

    Trial settings are drawn once with a fixed seed (changepoint prior
    log-uniform on [0.001, 0.5], seasonality prior log-uniform on [0.1, 30])
    and every series tries the same list; a failed trial scores infinity.
    A series travels as one row, repeated for each trial, so the trials of
    one series spread over all cores; the first of the best trials wins.
    """
    rng = np.random.default_rng(seed)
    cps = np.exp(rng.uniform(np.log(0.001), np.log(0.5), n_trials))
    sps = np.exp(rng.uniform(np.log(0.1), np.log(30.0), n_trials))
    point = F.struct((F.year("month") * 12 + F.month("month") - 1).alias("month"), "y")
    series = long.groupBy("company", "metric").agg(F.slice(F.reverse(F.array_sort(F.collect_list(point))), 1, recent_months).alias("points")).select(
        "company", "metric", F.transform("points", lambda p: p["month"]).alias("months"), F.transform("points", lambda p: p["y"]).alias("y"))
    known = F.filter("y", lambda y: y.isNotNull() & ~F.isnan(y))
    signal = (F.size(known) >= 3) & (F.aggregate(known, F.lit(0.0), lambda total, y: total + y) != 0)
    trials = series.filter(signal).withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1)))).repartition("company", "metric", "trial")

    def run(batches):
        for batch in batches:
            errors = []
            for months, y, trial in zip(batch["months"], batch["y"], batch["trial"]):
                try:
                    errors.append(fit_additive(np.array(months)[::-1], np.array(y, dtype=float)[::-1], 0, cps[trial], sps[trial])["mse"])
                except (np.linalg.LinAlgError, ValueError):
                    errors.append(np.inf)
            yield batch[["company", "metric", "trial"]].assign(
                changepoint_prior_scale=cps[batch["trial"]], seasonality_prior_scale=sps[batch["trial"]], mse=errors)

    ensure_workers_import(long.sparkSession)
    best = F.min_by(F.struct("changepoint_prior_scale", "seasonality_prior_scale", "mse"), F.struct("mse", "trial")).alias("best")
    return trials.mapInPandas(run, TRIAL_SCHEMA).groupBy("company", "metric").agg(best).select("company", "metric", "best.*", F.lit(n_trials).alias("trials"))
