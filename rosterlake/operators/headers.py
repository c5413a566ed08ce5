"""Export header mapping and per-file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import (
    normalize_header,
    parse_day_first_date,
    parse_grade,
    parse_salary_strict,
    strip_ws,
)


def map_headers(extract_files: DataFrame, column_aliases: DataFrame) -> DataFrame:
    """One row per file and header position with its canonical roster column.

    Headers are split on the file's own separator (taken literally).  Known
    spellings come from the alias table (fixed size, broadcast).  Unknown
    spellings fall back to name heuristics: the file's first header naming
    both 'nominal' and 'sal' is the salary, its first naming 'grade' the grade.
    """
    headers = extract_files.select(
        "extract_id",
        F.posexplode(F.expr(r"split(header_line, concat('\\Q', separator, '\\E'), -1)")).alias("pos", "raw_header"),
    ).select("extract_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_header")
    return map_header_names(headers, column_aliases)


def map_header_names(headers: DataFrame, column_aliases: DataFrame) -> DataFrame:
    """Add normalized and canonical_name to header names given as extract_id, position and raw_header."""
    exploded = headers.withColumn("normalized", normalize_header("raw_header"))
    aliases = F.broadcast(column_aliases.select(F.col("raw_header").alias("_alias"), F.col("canonical_name").alias("_canonical")))
    matched = exploded.join(aliases, exploded["normalized"] == aliases["_alias"], "left")
    per_file = Window.partitionBy("extract_id")
    is_salary = F.col("normalized").contains("nominal") & F.col("normalized").contains("sal")
    is_grade = F.col("normalized").contains("grade")
    first_salary = F.min(F.when(is_salary, F.col("position"))).over(per_file)
    first_grade = F.min(F.when(is_grade, F.col("position"))).over(per_file)
    canonical = (
        F.when(F.col("_canonical").isNotNull(), F.col("_canonical"))
        .when(F.col("position") == first_salary, F.lit("nominal_salary"))
        .when(F.col("position") == first_grade, F.lit("grade"))
    )
    return matched.select("extract_id", "position", "raw_header", "normalized", canonical.alias("canonical_name"))


def _present(c: str):
    return F.col(c).isNotNull() & (strip_ws(c) != "")


def validation_report(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Per export file: line count, repeated lines and counts of each defect.

    Copies of a line are identical, so grouping by the line key and the
    checked columns finds distinct lines and counts copies in one hash
    aggregation; the per-file totals are a second,
    much smaller aggregation.  Files without lines report zeros.
    """
    per_line = lines.groupBy(
        "extract_id", "line_no", "registry_number",
        F.col("hire_date").alias("hire_text"),
        F.col("departure_date").alias("departure_text"),
        F.col("nominal_salary").alias("salary_text"),
        F.col("grade").alias("grade_text"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    hire = parse_day_first_date("hire_text")
    departure = parse_day_first_date("departure_text")
    per_file = per_line.groupBy("extract_id").agg(
        F.sum("copies").alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.count_if(hire.isNull()).alias("no_hire_date"),
        F.count_if(_present("salary_text") & parse_salary_strict("salary_text").isNull()).alias("bad_salary"),
        F.count_if(_present("grade_text") & parse_grade("grade_text").isNull()).alias("bad_grade"),
        F.count_if(hire.isNotNull() & departure.isNotNull() & (departure < hire)).alias("reversed"),
        F.count_if(~_present("registry_number")).alias("no_registry"),
    )
    files = extract_files.select(
        "extract_id",
        "file_name",
        (F.col("received_at") > F.col("exported_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
    )
    counts = ["lines", "repeated_lines", "no_hire_date", "bad_salary", "bad_grade", "reversed", "no_registry"]
    return files.join(per_file, "extract_id", "left").select(
        "extract_id", "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], "late"
    )
