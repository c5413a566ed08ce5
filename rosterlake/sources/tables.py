"""Reading the input tables and writing job outputs."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import output_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning pushed into the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_version_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    """A fresh, never-used folder for one write of ``table``.

    Jobs never overwrite or delete earlier outputs: each run writes a new
    ``version=...`` folder and readers pick the newest committed one.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark, root)}/{table}/version={stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, spark: SparkSession, table: str, partition_by: list[str] | None = None,
                root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written data.

    Reading the written files back cuts the lineage of everything upstream,
    so later actions on the result do not recompute the job.
    """
    path = new_version_path(spark, table, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; other failures are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def export_csv(df: DataFrame, path: str) -> str:
    """Comma CSV with header, UTF-8 with a byte-order mark, to a new folder ``path``.

    The mark is written by prefixing U+FEFF to the first column name, so
    each part file starts with it.  Values are written as they are.
    """
    first, *rest = df.columns
    marked = df.withColumnRenamed(first, "\ufeff" + first)
    marked.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def export_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one CSV export named ``name``."""
    return new_version_path(spark, os.path.join("exports", name), root)
