"""Forecast jobs over every company's monthly workforce series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..sources.tables import read_table, write_table
from .history import last_export_day
from .roster import load_roster
from .workforce import company_series


def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.to_long(company_series(spark, tables_dir), ["company"])


def forecastable_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's monthly series in long form, keeping series with enough signal."""
    return fc.forecastable(_long(spark, tables_dir), ["company"]).select("company", "metric", "month", "y")


def segment_forecast(spark: SparkSession, tables_dir: str, periods: int = 12, changepoint_prior_scale: float = 0.05,
                     seasonality_prior_scale: float = 10.0, output_dir: str | None = None) -> DataFrame:
    """Forecast every company's hires, departures, net hires and headcount; written by company and metric."""
    kept = fc.forecastable(_long(spark, tables_dir), ["company"]).filter(F.col("metric").isin(fc.FORECAST_METRICS))
    result = fc.forecast(kept, periods, changepoint_prior_scale, seasonality_prior_scale)
    return write_table(result, spark, "segment_forecast", partition_by=["company", "metric"], root=output_dir)


def tune_forecast(spark: SparkSession, tables_dir: str, n_trials: int = 30, recent_months: int = 36, seed: int = 42) -> DataFrame:
    """Best prior scales per series by in-sample squared error on recent months."""
    kept = fc.forecastable(_long(spark, tables_dir), ["company"]).filter(F.col("metric").isin(fc.FORECAST_METRICS))
    return fc.tune(kept, n_trials, recent_months, seed)


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of the finance workforce plan from actual monthly figures."""
    return fc.plan_errors(_long(spark, tables_dir), read_table(spark, tables_dir, "workforce_plan"))


def seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-month-last-year baseline errors per company series."""
    return fc.seasonal_naive(_long(spark, tables_dir), ["company"])


def compare_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan errors beside the seasonal baseline's, where both exist."""
    long = _long(spark, tables_dir)
    return fc.compare(fc.plan_errors(long, read_table(spark, tables_dir, "workforce_plan")), fc.seasonal_naive(long, ["company"]))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, totals, planned total ahead, errors and good-fit flag per series and plan."""
    return fc.summary(_long(spark, tables_dir), read_table(spark, tables_dir, "workforce_plan"))


def forecast_backtest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Errors of the workforce forecast on each series' last 12 whole months, beside the same-month-last-year baseline.

    Months from the latest export's on are not over and are left out.
    Forecast and actual value of every held-out month are written as a table.
    """
    over = _long(spark, tables_dir).filter(F.col("metric").isin(fc.FORECAST_METRICS)).filter(
        F.col("month") < F.trunc(last_export_day(spark, tables_dir), "MM"))
    return fc.backtest_errors(write_table(fc.backtest(over), spark, "forecast_backtest", root=output_dir))


def hiring_need(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many people each company must hire in every coming month to reach finance's planned headcount; written as a table."""
    plan = read_table(spark, tables_dir, "workforce_plan")
    start, last = spark.range(1).select(F.trunc(last_export_day(spark, tables_dir), "MM"), plan.agg(F.max("month")).scalar()).first()
    periods = max(1, (last.year - start.year) * 12 + last.month - start.month + 1) if last else 1
    roster = load_roster(spark, tables_dir, ["company", "hire_date", "departure_date"])
    return write_table(fc.hiring_need(roster, plan, F.lit(start), periods), spark, "hiring_need", root=output_dir)
