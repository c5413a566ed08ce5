"""Roster ingest jobs: from export lines to the canonical roster table.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, where
``tables_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import (
    classify_departure as classify_departure_expr,
    clean_text,
    parse_day_first_date,
    parse_grade as parse_grade_expr,
    parse_money_lenient as parse_money_lenient_expr,
    parse_salary_strict,
)
from ..operators import headers, roster as roster_ops
from ..sources import csv
from ..sources.tables import export_csv, export_path, read_table, write_table


def load_roster(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The canonical roster, built lazily from the export lines.

    ``columns`` narrows the result (and the dedupe shuffle) to what a job reads.
    """
    return roster_ops.build_roster(
        read_table(spark, tables_dir, "staff_rows"),
        read_table(spark, tables_dir, "extract_files"),
        read_table(spark, tables_dir, "company_rules"),
        columns,
    )


def stored_roster(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, output_dir: str | None = None) -> DataFrame:
    """The canonical roster, built once and kept as a table, for jobs that read it several times."""
    return write_table(load_roster(spark, tables_dir, columns), spark, "roster_inputs", root=output_dir)


def roster_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  export: bool = True, source: str = "staff_rows") -> DataFrame:
    """Build and write the roster table, the quarantine of rejected lines and a CSV export.

    ``source`` is 'staff_rows', the lines that were already read, or
    'raw_exports', whole export files that are decoded and mapped first.
    Returns the written roster (one row per employee_id).
    """
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}")
    lines, files = SOURCES[source](spark, tables_dir)
    rules = read_table(spark, tables_dir, "company_rules")
    written = write_table(roster_ops.build_roster(lines, files, rules), spark, "roster", root=output_dir)
    write_table(roster_ops.quarantined_lines(lines, rules), spark, "roster_quarantine", root=output_dir)
    if export:
        export_csv(written, export_path(spark, "roster", output_dir))
    return written


def read_roster_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of the raw export files, as text columns of the roster."""
    return csv.read_roster_export(read_table(spark, tables_dir, "raw_exports"), read_table(spark, tables_dir, "column_aliases"))


def _read_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "staff_rows"), read_table(spark, tables_dir, "extract_files")


def _raw_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, tables_dir, "raw_exports").drop("content").withColumnRenamed("file_id", "extract_id")
    return read_roster_export(spark, tables_dir).withColumnRenamed("file_id", "extract_id"), files


# Lines and file table of each source that the roster can be built from.
SOURCES = {"staff_rows": _read_lines, "raw_exports": _raw_lines}


def roster_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical roster of the raw export files: decoded, mapped, cleaned and one row per employee."""
    return roster_ops.build_roster(*_raw_lines(spark, tables_dir), read_table(spark, tables_dir, "company_rules"))


def _distinct_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per distinct (extract_id, line_no) with the given raw columns.

    Copies of a line are identical, so a distinct over the narrow projection
    is a hash aggregation that combines map-side.
    """
    return read_table(spark, tables_dir, "staff_rows").select("extract_id", "line_no", *columns).distinct()


def parse_roster_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire and departure dates of every distinct export line."""
    hire = parse_day_first_date("hire_date")
    return _distinct_lines(spark, tables_dir, "hire_date", "departure_date").select(
        "extract_id", "line_no",
        hire.alias("hire_date"),
        parse_day_first_date("departure_date").alias("departure_date"),
        hire.isNotNull().alias("hire_ok"),
    )


def parse_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text under the strict rule (dot = thousands mark), no rescaling."""
    return _distinct_lines(spark, tables_dir, "nominal_salary").select(
        "extract_id", "line_no",
        F.col("nominal_salary").alias("salary_text"),
        parse_salary_strict("nominal_salary").alias("nominal_salary"),
    )


def parse_money_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text under the lenient money rule."""
    return _distinct_lines(spark, tables_dir, "nominal_salary").select(
        "extract_id", "line_no",
        F.col("nominal_salary").alias("salary_text"),
        parse_money_lenient_expr("nominal_salary").alias("amount"),
    )


def rescale_daily_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict salary per line, converted to monthly pay where the company reports daily wages."""
    rules = F.broadcast(roster_ops.daily_wage_rules(read_table(spark, tables_dir, "company_rules")))
    lines = _distinct_lines(spark, tables_dir, "company", "nominal_salary").select(
        "extract_id", "line_no",
        clean_text("company").alias("company"),
        parse_salary_strict("nominal_salary").alias("_salary"),
    )
    joined = lines.join(rules, lines["company"] == rules["_rule_company"], "left")
    salary, rescaled = roster_ops.rescale_daily_wage("_salary", "_rule_company", "_threshold", "_multiplier")
    return joined.select("extract_id", "line_no", "company", salary.alias("nominal_salary"), rescaled.alias("rescaled"))


def parse_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade text to numbers, honouring the 99999 code for grade 0.1."""
    return _distinct_lines(spark, tables_dir, "grade").select(
        "extract_id", "line_no",
        F.col("grade").alias("grade_text"),
        parse_grade_expr("grade").alias("grade"),
    )


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header names mapped to canonical roster columns."""
    return headers.map_headers(read_table(spark, tables_dir, "extract_files"), read_table(spark, tables_dir, "column_aliases"))


def roster_validation_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per export file, line and defect counts; written beside the roster table."""
    report = headers.validation_report(read_table(spark, tables_dir, "staff_rows"), read_table(spark, tables_dir, "extract_files"))
    return write_table(report, spark, "roster_validation_report", root=output_dir)


def classify_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows per distinct departure type, with the type's voluntary category."""
    return load_roster(spark, tables_dir, ["departure_type"]).groupBy("departure_type").agg(F.count(F.lit(1)).alias("employees")).select(
        "departure_type", classify_departure_expr("departure_type").alias("category"), "employees"
    )


def approx_distinct_employees(spark: SparkSession, tables_dir: str, log2_size: int = 14) -> DataFrame:
    """Lines and estimated distinct employee numbers per company, straight from export lines."""
    return roster_ops.distinct_employees(read_table(spark, tables_dir, "staff_rows"), log2_size)
