"""Roster cleaning and deduplication.

Export files arrive as lines already split into text columns
(``staff_rows``), one row per line, with file metadata in
``extract_files``.  The canonical roster keeps one typed row per employee:
the first line in file order (exported_at, extract_id, line_no) among the
lines that carry a valid hire date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (
    clean_text,
    parse_day_first_date,
    parse_grade,
    parse_salary_strict,
    parse_whole_number,
    strip_ws,
)

# Free-text roster columns: stripped, blank to NULL, otherwise unchanged.
TEXT_COLUMNS = [
    "first_name", "last_name", "company", "division", "department", "job_title",
    "job_property", "departure_type", "city", "marital_status", "education_level",
    "contract_type",
]

# Output column order of the canonical roster.
ROSTER_COLUMNS = [
    "employee_id", "first_name", "last_name", "company", "division", "department",
    "job_title", "job_property", "hire_date", "departure_date", "departure_type",
    "nominal_salary", "grade", "age", "gender", "tax_category", "city",
    "marital_status", "education_level", "contract_type", "extract_id", "line_no",
]

# Columns that give file order; the first line in this order wins.
FILE_ORDER = ["exported_at", "extract_id", "line_no"]


def roster_schema() -> str:
    """DDL schema of the canonical roster."""
    types = {"hire_date": "date", "departure_date": "date", "nominal_salary": "double", "grade": "double",
             "age": "int", "gender": "int", "tax_category": "int", "extract_id": "bigint", "line_no": "bigint"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in ROSTER_COLUMNS)


def daily_wage_rules(company_rules: DataFrame) -> DataFrame:
    """Companies that report daily wages, with their threshold and multiplier."""
    return company_rules.filter(F.col("daily_wage_rule")).select(
        F.col("company").alias("_rule_company"),
        F.col("salary_threshold").alias("_threshold"),
        F.col("salary_multiplier").alias("_multiplier"),
    )


def rescale_daily_wage(salary: str, rule_company: str, threshold: str, multiplier: str):
    """Salary below the company's threshold (zero and negatives included) times its multiplier."""
    applies = F.col(rule_company).isNotNull() & F.col(salary).isNotNull() & (F.col(salary) < F.col(threshold))
    return F.when(applies, F.col(salary) * F.col(multiplier)).otherwise(F.col(salary)), F.coalesce(applies, F.lit(False))


def clean_lines(lines: DataFrame, company_rules: DataFrame) -> DataFrame:
    """Type and clean every export line (copies kept, nothing dropped).

    ``company_rules`` is a fixed-size dimension, so it is broadcast.  Each
    column is stripped once, before anything is read from it.
    """
    parsers = {"hire_date": parse_day_first_date, "departure_date": parse_day_first_date, "nominal_salary": parse_salary_strict,
               "grade": parse_grade, "age": parse_whole_number, "gender": parse_whole_number, "tax_category": parse_whole_number}
    stripped = lines.select(
        "extract_id", "line_no", clean_text("registry_number").alias("employee_id"),
        *[clean_text(c).alias(c) for c in TEXT_COLUMNS], *[strip_ws(c).alias(c) for c in parsers])
    typed = stripped.select(
        "extract_id", "line_no", "employee_id", *TEXT_COLUMNS, *[parse(c, stripped=True).alias(c) for c, parse in parsers.items()])
    rules = F.broadcast(daily_wage_rules(company_rules))
    joined = typed.join(rules, typed["company"] == rules["_rule_company"], "left")
    salary, _ = rescale_daily_wage("nominal_salary", "_rule_company", "_threshold", "_multiplier")
    return joined.withColumn("nominal_salary", salary).drop("_rule_company", "_threshold", "_multiplier")


def with_file_order(cleaned: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Attach each line's file export time, the leading file-order key.

    The file table is small next to the lines (one row per ~4,000 lines);
    the planner broadcasts it while it fits the broadcast threshold and
    falls back to a shuffle join beyond it.
    """
    files = extract_files.select("extract_id", "exported_at")
    return cleaned.join(files, "extract_id", "left")


def first_line_per_employee(ordered: DataFrame, keep_exported_at: bool = False) -> DataFrame:
    """Keep, per employee_id, the first of the cleaned lines in file order.

    Written as ``min(struct(order keys, row))`` grouped by employee: the
    aggregate combines map-side, so a hot key (all blank ids form one NULL
    group) is reduced before the shuffle instead of landing in one task.
    Exact copies of a line are equal structs and collapse to one.
    """
    payload = [c for c in ROSTER_COLUMNS if c not in ("employee_id", "extract_id", "line_no")]
    out = ROSTER_COLUMNS + (["exported_at"] if keep_exported_at else [])
    return ordered.groupBy("employee_id").agg(F.min(F.struct(*FILE_ORDER, *payload)).alias("_w")).select(
        "employee_id", *[F.col(f"_w.{c}").alias(c) for c in FILE_ORDER + payload]
    ).select(*out)


def build_roster(lines: DataFrame, extract_files: DataFrame, company_rules: DataFrame,
                 columns: list[str] | None = None) -> DataFrame:
    """The canonical roster: drop lines without a hire date, first line per employee, cleaned.

    Only the id and the hire date decide which line wins, so the other values
    stay raw until then: cleaning touches one line per employee and runs
    spread over the shuffle partitions, however few splits the input has.
    With ``columns``, only those roster columns (plus the id and the
    winning line's extract_id and line_no) are carried and cleaned.
    """
    keys = ["employee_id", "extract_id", "line_no"]
    out = ROSTER_COLUMNS if columns is None else [c for c in ROSTER_COLUMNS if c in {*columns, *keys}]
    # The daily-wage rule of a salary depends on the company.
    carried = [c for c in ROSTER_COLUMNS if c not in keys and (c in out or (c == "company" and "nominal_salary" in out))]
    dated = lines.filter(parse_day_first_date("hire_date").isNotNull()).select(
        clean_text("registry_number").alias("employee_id"), "extract_id", "line_no", *carried)
    first = with_file_order(dated, extract_files).groupBy("employee_id").agg(
        F.min(F.struct(*FILE_ORDER, *carried)).alias("_w"))
    absent = [c for c in ROSTER_COLUMNS if c not in keys and c not in carried]
    winners = first.select(F.col("employee_id").alias("registry_number"), "_w.extract_id", "_w.line_no",
                           *[F.col(f"_w.{c}") for c in carried], *[F.lit(None).cast("string").alias(c) for c in absent])
    return clean_lines(winners, company_rules).select(*out)


def quarantined_lines(lines: DataFrame, company_rules: DataFrame) -> DataFrame:
    """Lines held back from the roster because their hire date does not parse."""
    return clean_lines(lines, company_rules).filter(F.col("hire_date").isNull()).select(
        "extract_id", "line_no", "employee_id", F.lit("no_hire_date").alias("reason")
    ).dropDuplicates(["extract_id", "line_no"])


def distinct_employees(lines: DataFrame, log2_size: int = 14) -> DataFrame:
    """Lines and distinct employee numbers per company from one theta sketch each.

    A sketch of 2^``log2_size`` hashes counts exactly until it is full and
    estimates beyond that (about 1 % off at the default size).  Sketches merge
    map-side, so the lines are read once and never shuffled.  An empty number
    is a value like any other, NULL is not counted; the sketch passes over
    empty text, hence the character put before each number.
    """
    number = F.concat(F.lit("#"), strip_ws("registry_number"))
    return lines.groupBy(strip_ws("company").alias("company")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(number, log2_size)), F.lit(0)).cast("bigint").alias("employees"),
    )
