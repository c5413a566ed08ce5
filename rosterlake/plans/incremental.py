"""Incremental roster ingest: merge export files as they arrive.

A run selects the files received up to its cut-off that no commit names,
cleans only their lines and keeps each employee's first line among them in
file order.  ``sources.roster_state`` compares these with the stored roster,
keeps what changed, revises the monthly counts and commits the run.  The
roster is a minimum over all merged lines, so merging a file twice, or files
in any order, gives the same roster and the same months.  State lies under
``<output root>/incremental_roster/<source key>/``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import roster as roster_ops
from ..operators.series import series_from_events
from ..session import output_root
from ..sources import roster_state
from ..sources.tables import read_table, write_table


def _state_dir(spark: SparkSession, tables_dir: str, output_dir: str | None) -> str:
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark, output_dir)}/incremental_roster/{key}"


def merge_run(spark: SparkSession, tables_dir: str, cutoff, output_dir: str | None = None) -> int:
    """One incremental run up to ``cutoff`` (a timestamp); returns the number of files merged."""
    folder = _state_dir(spark, tables_dir, output_dir)
    files = read_table(spark, tables_dir, "extract_files")
    merged = roster_state.commits(spark, folder).select(F.col("source").alias("extract_id"))
    new_files = files.filter(F.col("received_at") <= F.lit(cutoff)).join(merged, "extract_id", "left_anti").select("extract_id")
    count = new_files.count()
    if count:
        lines = read_table(spark, tables_dir, "staff_rows").join(new_files, "extract_id", "left_semi")
        cleaned = roster_ops.clean_lines(lines, read_table(spark, tables_dir, "company_rules")).filter(F.col("hire_date").isNotNull())
        winners = roster_ops.first_line_per_employee(roster_ops.with_file_order(cleaned, files), keep_exported_at=True)
        roster_state.merge(spark, folder, winners, new_files.withColumnRenamed("extract_id", "source"))
    return count


def default_cutoffs(spark: SparkSession, tables_dir: str) -> list:
    """Quarter ends of the receiving history, ending with the last receipt."""
    files = read_table(spark, tables_dir, "extract_files")
    quarter_end = F.last_day(F.add_months(F.trunc(F.to_date("received_at"), "quarter"), 2))
    months = [r["m"] for r in files.select(quarter_end.alias("m")).distinct().orderBy("m").collect()]
    last = files.agg(F.max("received_at")).first()[0]
    cutoffs = [_dt.datetime.combine(m, _dt.time(23, 59, 59)) for m in months]
    return cutoffs + [last]


def incremental_roster_ingest(spark: SparkSession, tables_dir: str, cutoffs: list | None = None,
                              output_dir: str | None = None) -> DataFrame:
    """Run the incremental merge for each cut-off in turn and return the stored roster.

    By default one run per quarter of receipts and a final run covering all
    files.  Calling it again resumes from the log: already merged files
    are skipped.
    """
    for cutoff in cutoffs if cutoffs is not None else default_cutoffs(spark, tables_dir):
        merge_run(spark, tables_dir, cutoff, output_dir)
    return stored_roster(spark, tables_dir, output_dir)


def stored_roster(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The roster as of the latest committed run."""
    return roster_state.read_state(spark, _state_dir(spark, tables_dir, output_dir)).roster().drop("exported_at")


def incremental_monthly_workforce(spark: SparkSession, tables_dir: str, cutoffs: list | None = None,
                                  output_dir: str | None = None) -> DataFrame:
    """Run the incremental merge for each cut-off in turn; returns and writes the monthly series per company.

    Each run revises the stored monthly counts by the lines that changed;
    the series, headcount and turnover included, follows from the counts.
    """
    for cutoff in cutoffs if cutoffs is not None else default_cutoffs(spark, tables_dir):
        merge_run(spark, tables_dir, cutoff, output_dir)
    months = roster_state.read_state(spark, _state_dir(spark, tables_dir, output_dir)).months
    return write_table(series_from_events(months), spark, "incremental_monthly_workforce", root=output_dir)
