"""Workforce series jobs: monthly hires, departures, headcount and KPIs per company."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import filters, series
from ..sources.tables import write_table
from .roster import load_roster

# Roster columns the series jobs read.
SERIES_COLUMNS = ["company", "hire_date", "departure_date", "departure_type"]


def company_series(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = None, start_year: int | None = None) -> DataFrame:
    """The per-company monthly series, built lazily from the roster."""
    return series.monthly_workforce(load_roster(spark, tables_dir, SERIES_COLUMNS), ["company"], types, start_year)


def monthly_workforce(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = None,
                      output_dir: str | None = None, start_year: int | None = None) -> DataFrame:
    """Monthly hires, departures, net hires, headcount and turnover per company; written by company."""
    table = company_series(spark, tables_dir, types, start_year).repartition("company")
    return write_table(table, spark, "monthly_workforce", partition_by=["company"], root=output_dir)


def monthly_workforce_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly series for every company, division and department at once."""
    return series.monthly_workforce(load_roster(spark, tables_dir, SERIES_COLUMNS + ["division", "department"]), ["company", "division", "department"])


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each metric per company and month of year."""
    return series.seasonality(company_series(spark, tables_dir))


def recent_months(spark: SparkSession, tables_dir: str, n: int = 36) -> DataFrame:
    """The latest ``n`` months of each company's series."""
    return series.recent(company_series(spark, tables_dir), n)


def departure_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's peak departure month and mean monthly departures."""
    return series.departure_peak(company_series(spark, tables_dir))


def voluntary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers per company, departure month and voluntary category."""
    return series.voluntary_by_month(load_roster(spark, tables_dir, SERIES_COLUMNS))


def early_leavers(spark: SparkSession, tables_dir: str, n_months: int = 12) -> DataFrame:
    """Leavers within ``n_months`` of hire, and their share, per company."""
    return series.early_leavers(load_roster(spark, tables_dir, SERIES_COLUMNS), n_months)


def workforce_kpis(spark: SparkSession, tables_dir: str, first: str = "2025-07-01", last: str = "2026-06-01") -> DataFrame:
    """Period turnover, voluntary split and stability per company."""
    return series.workforce_kpis(load_roster(spark, tables_dir, SERIES_COLUMNS), first, last)


def filter_org(spark: SparkSession, tables_dir: str, company: str = filters.ALL, division: str = filters.ALL,
               department: str = filters.ALL, job_title: str = filters.ALL, job_property: str = filters.ALL) -> DataFrame:
    """Roster rows matching an organisation choice."""
    return filters.filter_org(load_roster(spark, tables_dir), company, division, department, job_title, job_property)


def filter_options(spark: SparkSession, tables_dir: str, company: str = filters.ALL, division: str = filters.ALL,
                   department: str = filters.ALL, job_title: str = filters.ALL) -> DataFrame:
    """Choices at each level of the cascading organisation filter."""
    return filters.filter_options(load_roster(spark, tables_dir, filters.ORG_LEVELS + ["departure_type", "departure_date"]), company, division, department, job_title)
