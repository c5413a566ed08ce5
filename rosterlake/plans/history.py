"""Jobs on the full history of employees, which the one-row roster loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hist
from ..operators import series
from ..sources.tables import read_table, write_table
from .evaluation import latest_risk_scores
from .roster import load_roster


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's versions, built lazily from the export lines."""
    return hist.versions(hist.employee_states(*(read_table(spark, tables_dir, t) for t in ("staff_rows", "extract_files", "company_rules"))))


def last_export_day(spark: SparkSession, tables_dir: str) -> Column:
    """The day of the latest export, up to which the data speak."""
    return F.to_date(read_table(spark, tables_dir, "extract_files").agg(F.max("exported_at")).scalar())


def employee_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hires, rehires, departures and pay changes of every employee; written as the history table."""
    return write_table(load_history(spark, tables_dir), spark, "employee_history", root=output_dir)


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each company's hires still employed after each month of service."""
    return series.retention_curve(load_roster(spark, tables_dir, ["company", "hire_date", "departure_date"]), last_export_day(spark, tables_dir))


def payroll_bridge(spark: SparkSession, tables_dir: str, first: str = "2025-07-01", last: str = "2026-06-01") -> DataFrame:
    """Each company's monthly wage bill, from opening to closing by joiners, leavers and pay changes."""
    return hist.payroll_bridge(load_history(spark, tables_dir), load_roster(spark, tables_dir, ["company"]), first, last)


def flight_risk_backtest(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    """How well delivered risk scores foretold who left in the ``horizon`` months after."""
    return hist.risk_backtest(load_history(spark, tables_dir), latest_risk_scores(spark, tables_dir), last_export_day(spark, tables_dir), horizon)
