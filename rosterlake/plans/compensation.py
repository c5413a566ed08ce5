"""Salary, job-profile and pay-range jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compensation as comp
from ..operators import pay_ranges as pay
from ..sources.tables import export_csv, export_path, read_table, write_table
from .roster import load_roster

# Roster columns the salary and profile jobs read.
PAY_COLUMNS = ["company", "job_title", "job_property", "hire_date", "departure_date", "departure_type", "nominal_salary", "grade"]
PERIOD_FIRST = "2025-07-01"
PERIOD_LAST = "2026-06-30"


def _population(spark: SparkSession, tables_dir: str, population: str, first: str, last: str) -> DataFrame:
    return load_roster(spark, tables_dir, PAY_COLUMNS).filter(comp.in_period(population, first, last))


def salary_by_job(spark: SparkSession, tables_dir: str, population: str = "leavers",
                  first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """Box-plot statistics of salary per job title for the period's leavers or hires."""
    rows = _population(spark, tables_dir, population, first, last).filter(F.col("job_title").isNotNull())
    return comp.box_stats(rows, ["job_title"])


def salary_by_grade(spark: SparkSession, tables_dir: str, population: str = "leavers",
                    first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """Mean salary per grade for the period's leavers or hires."""
    return comp.salary_by_grade(_population(spark, tables_dir, population, first, last))


def salary_by_population(spark: SparkSession, tables_dir: str, first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """Salary distributions of hires, leavers and active staff per job property."""
    tagged = comp.populations(load_roster(spark, tables_dir, PAY_COLUMNS), first, last)
    return comp.box_stats(tagged, ["population", "job_property"])


def approx_salary_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate salary percentiles per company from mergeable sketches."""
    return comp.approx_quantiles(load_roster(spark, tables_dir, ["company", "nominal_salary"]), ["company"], accuracy=accuracy)


def leaver_profile(spark: SparkSession, tables_dir: str, first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """Per job title profile of the period's leavers."""
    rows = _population(spark, tables_dir, "leavers", first, last)
    return comp.job_profile(rows, comp.period_months(first, last), "departure_type", "modal_departure_type")


def hire_profile(spark: SparkSession, tables_dir: str, first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """Per job title profile of the period's hires."""
    rows = _population(spark, tables_dir, "hires", first, last)
    return comp.job_profile(rows, comp.period_months(first, last), "job_property", "modal_job_property")


def top_jobs_by_count(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` job titles with the most leavers in the period."""
    return comp.top_by(leaver_profile(spark, tables_dir), "count", n)


def top_jobs_by_cost(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten job titles with the highest leaver cost index in the period."""
    return comp.top_by(leaver_profile(spark, tables_dir), "cost_index", n)


def profile_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None, top_n: int = 15) -> DataFrame:
    """Display text of the leaver and hire profiles; each is exported as CSV with its top views."""
    leavers = write_table(leaver_profile(spark, tables_dir), spark, "profiles/leavers", root=output_dir)
    hires = write_table(hire_profile(spark, tables_dir), spark, "profiles/hires", root=output_dir)
    formatted_leavers = comp.format_profile(leavers, "leavers", "modal_departure_type")
    formatted_hires = comp.format_profile(hires, "hires", "modal_job_property")
    export_csv(formatted_leavers, export_path(spark, "leaver_profile", output_dir))
    export_csv(formatted_hires, export_path(spark, "hire_profile", output_dir))
    export_csv(comp.top_by(leavers, "count", top_n), export_path(spark, "leaver_profile_top_count", output_dir))
    export_csv(comp.top_by(leavers, "cost_index", 10), export_path(spark, "leaver_profile_top_cost", output_dir))
    return formatted_leavers.unionByName(formatted_hires)


def numeric_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary and age ranges of the roster, with fixed fallbacks."""
    return comp.numeric_ranges(load_roster(spark, tables_dir, ["nominal_salary", "age"]))


def category_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed values of each categorical scoring input, from the roster."""
    return comp.category_domains(load_roster(spark, tables_dir, ["grade", "tax_category", "gender", *comp.TEXT_DOMAINS]))


def peer_median_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median salary of same-grade peers per grade group."""
    return comp.peer_median_salary(load_roster(spark, tables_dir, ["grade", "nominal_salary"]))


def _pay(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None, zones: Sequence[str] | None) -> DataFrame:
    return pay.filter_ranges(read_table(spark, tables_dir, "market_pay"), locations, zones)


def pay_ranges_report(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None = None,
                      zones: Sequence[str] | None = None, output_dir: str | None = None) -> DataFrame:
    """Market pay ranges with the level sort key, filtered, in display order; exported as CSV."""
    result = pay.report(_pay(spark, tables_dir, locations, zones))
    export_csv(result.orderBy("position"), export_path(spark, "pay_ranges", output_dir))
    return result


def pay_range_counts(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None = None,
                     zones: Sequence[str] | None = None) -> DataFrame:
    """Counts of pay rows, locations, zones and levels after the filter."""
    return pay.counts(_pay(spark, tables_dir, locations, zones))


def pay_bands(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None = None,
              zones: Sequence[str] | None = None) -> DataFrame:
    """Quartile bands per zone in level order, location by location."""
    return pay.bands(_pay(spark, tables_dir, locations, zones))


def pay_spread(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None = None,
               zones: Sequence[str] | None = None) -> DataFrame:
    """Mean p75 - p25 spread per zone and level."""
    return pay.spread(_pay(spark, tables_dir, locations, zones))


def pay_spread_pivot(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None = None,
                     zones: Sequence[str] | None = None) -> DataFrame:
    """The spread as a zone-by-level matrix."""
    return pay.spread_pivot(_pay(spark, tables_dir, locations, zones))


def pay_range_lookup(spark: SparkSession, tables_dir: str, keys: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Pay range and width for requested (level, location, zone) keys; default every distinct key."""
    key_df = None
    if keys is not None:
        key_df = spark.createDataFrame(keys, "ref_level string, location string, pay_zone string")
    return pay.lookup(read_table(spark, tables_dir, "market_pay"), key_df)


def market_pay_gap(spark: SparkSession, tables_dir: str, locations: Sequence[str] | None = None, zones: Sequence[str] | None = None) -> DataFrame:
    """Active employees' pay against the market range of their grade, per company, with the cost of closing the gap."""
    staff = load_roster(spark, tables_dir, ["company", "departure_date", "grade", "nominal_salary"]).filter("departure_date IS NULL")
    return pay.market_gap(staff, _pay(spark, tables_dir, locations, zones))
