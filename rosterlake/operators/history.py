"""Employee history: what every export file said about an employee, as versions with validity ranges.

The roster keeps one line per employee.  The history keeps each change of
hire date, departure date, pay or grade, so that rehires and raises stay
visible.  Versions that share a hire date form a spell of employment; it
ends with the departure date of its last version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import clean_text, parse_day_first_date
from . import roster as roster_ops
from .evaluation import roc_auc

TRACKED = ["hire_date", "departure_date", "nominal_salary", "grade"]
HISTORY_COLUMNS = ["employee_id", "version", "valid_from", "valid_to", "change", *TRACKED, "extract_id"]


def employee_states(lines: DataFrame, extract_files: DataFrame, company_rules: DataFrame) -> DataFrame:
    """One row per employee and export file: the employee's last line there, cleaned.

    Lines without a hire date or an employee number have no part in it.
    Values stay raw until the last line is known, so only that one is cleaned.
    """
    carried = ["company", *TRACKED]
    last = (
        lines.filter(parse_day_first_date("hire_date").isNotNull() & clean_text("registry_number").isNotNull())
        .groupBy(clean_text("registry_number").alias("registry_number"), "extract_id")
        .agg(F.max(F.struct("line_no", *carried)).alias("_last")).select("registry_number", "extract_id", "_last.*"))
    absent = [F.lit(None).cast("string").alias(c) for c in lines.columns if c not in last.columns]
    cleaned = roster_ops.clean_lines(last.select("*", *absent), company_rules)
    return roster_ops.with_file_order(cleaned, extract_files).select("employee_id", "exported_at", "extract_id", *TRACKED)


def versions(states: DataFrame) -> DataFrame:
    """The states that differ from the one before, numbered per employee in file order."""
    in_order = Window.partitionBy("employee_id").orderBy("exported_at", "extract_id")
    before = F.lag(F.struct(*TRACKED)).over(in_order)
    same = lambda c: F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    change = (
        F.when(F.col("_before").isNull(), "first").when(~same("hire_date"), "rehire").when(~same("departure_date"), "departure")
        .when(~(same("nominal_salary") & same("grade")), "pay"))
    return (
        states.withColumn("_before", before).withColumn("change", change).filter("change IS NOT NULL")
        .withColumn("version", F.row_number().over(in_order)).withColumnRenamed("exported_at", "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("employee_id").orderBy("version")))
        .select(*HISTORY_COLUMNS))


def spells(history: DataFrame) -> DataFrame:
    """One row per employee with ``spells``: hire, end and pays (day from which known, salary) of each, by hire date."""
    pay = F.struct(F.to_date("valid_from").alias("since"), "version", "nominal_salary")
    spell = (
        history.groupBy("employee_id", "hire_date")
        .agg(F.max_by("departure_date", "version").alias("end"), F.sort_array(F.collect_list(pay)).alias("pays")))
    return spell.groupBy("employee_id").agg(F.sort_array(F.collect_list(F.struct(F.col("hire_date").alias("hire"), "end", "pays"))).alias("spells"))


def spell_on(day: Column) -> Column:
    """The spell that counts on a day: the one with the latest hire date not after it; NULL before the first."""
    return F.try_element_at(F.filter("spells", lambda s: s["hire"] <= day), F.lit(-1))


def lasts_beyond(spell: Column, day: Column) -> Column:
    """Whether the spell exists and has not ended by ``day``."""
    return spell.isNotNull() & (spell["end"].isNull() | (spell["end"] > day))


def pay_on(spell: Column, day: Column) -> Column:
    """Salary of the spell's last version known by ``day``, else of its first; NULL counts as 0."""
    known = F.filter(spell["pays"], lambda p: p["since"] <= day)
    pay = F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at(spell["pays"], F.lit(1)))
    return F.coalesce(pay["nominal_salary"], F.lit(0.0))


def payroll_bridge(history: DataFrame, roster: DataFrame, first: str, last: str) -> DataFrame:
    """Monthly wage bill per company, from opening to closing by joiners, leavers and pay changes.

    Each employee's pay on two neighbouring first days is worked out within
    the employee's own row; one aggregation adds up companies and months.
    """
    people = spells(history).join(roster.select("employee_id", "company"), "employee_id", "left")
    months = F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH"))
    monthly = people.select("company", "spells", F.explode(months).alias("month")).withColumn("_next", F.add_months("month", 1))
    for name, day in (("_open", "month"), ("_close", "_next")):
        monthly = monthly.withColumn(name, spell_on(F.col(day)))
        monthly = monthly.withColumn(name, F.when(lasts_beyond(F.col(name), F.col(day)), pay_on(F.col(name), F.col(day))))
    opened, closed = F.col("_open"), F.col("_close")
    total = lambda amount: F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2)
    return monthly.groupBy("month", "company").agg(
        total(opened).alias("opening"), total(F.when(opened.isNull(), closed)).alias("joined_pay"),
        total(F.when(closed.isNull(), opened)).alias("left_pay"), total(closed - opened).alias("changed_pay"),
        total(closed).alias("closing")).select("company", "month", "opening", "joined_pay", "left_pay", "changed_pay", "closing")


def risk_backtest(history: DataFrame, scores: DataFrame, last_day: Column, horizon: int) -> DataFrame:
    """How well scores foretold who left within ``horizon`` months, per model version and month of scoring.

    Scores whose horizon reaches beyond ``last_day`` are left out: their outcome is not known yet.
    """
    deadline = F.add_months("scored_on", horizon)
    spell = spell_on(F.col("scored_on"))
    judged = (
        scores.filter(F.col("score").isNotNull() & (deadline <= last_day))
        .join(spells(history), F.col("registry_number") == F.col("employee_id"))
        .withColumn("_spell", spell).filter(lasts_beyond(F.col("_spell"), F.col("scored_on")))
        .select("model_version", F.trunc("scored_on", "MM").alias("month"), "score",
                F.coalesce(F.col("_spell.end") <= deadline, F.lit(False)).cast("int").alias("label")))
    keys = ["model_version", "month"]
    totals = judged.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("leavers"), F.avg("score").alias("mean_score"))
    return totals.join(roc_auc(judged, keys), keys).select(
        *keys, "rows", "leavers", "mean_score", (F.col("leavers") / F.col("rows")).alias("leaver_rate"), "auc")
