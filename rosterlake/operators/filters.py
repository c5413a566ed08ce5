"""Organisation filters over the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "(All)"

# Levels of the cascading organisation filter, outermost first.
ORG_LEVELS = ["company", "division", "department", "job_title", "job_property"]


def org_condition(choices: dict[str, str | None]) -> Column:
    """AND of exact equalities for every chosen level; '(All)' or None skips a level."""
    cond = F.lit(True)
    for column, value in choices.items():
        if value is not None and value != ALL:
            cond = cond & (F.col(column) == F.lit(value))
    return cond


def filter_org(roster: DataFrame, company: str = ALL, division: str = ALL, department: str = ALL,
               job_title: str = ALL, job_property: str = ALL) -> DataFrame:
    """Roster rows matching an organisation choice; NULL never equals a chosen value."""
    choices = dict(company=company, division=division, department=department, job_title=job_title,
                   job_property=job_property)
    return roster.filter(org_condition(choices))


def filter_options(roster: DataFrame, company: str = ALL, division: str = ALL, department: str = ALL,
                   job_title: str = ALL) -> DataFrame:
    """Choices at each level given the choices above it, from one scan of the roster.

    Every row emits a (level, value) pair for each level whose outer
    choices it satisfies; departure types come only from rows with a
    departure date.  Values are ranked by code point within a level.
    """
    chosen = [company, division, department, job_title]
    pairs = []
    for i, level in enumerate(ORG_LEVELS):
        outer = dict(zip(ORG_LEVELS[: min(i, 4)], chosen[: min(i, 4)]))
        pairs.append(F.when(org_condition(outer), F.struct(F.lit(level).alias("level"), F.col(level).alias("value"))))
    leaver_outer = dict(zip(ORG_LEVELS[:4], chosen))
    pairs.append(
        F.when(
            org_condition(leaver_outer) & F.col("departure_date").isNotNull(),
            F.struct(F.lit("departure_type").alias("level"), F.col("departure_type").alias("value")),
        )
    )
    values = (
        roster.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.level", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    by_level = Window.partitionBy("level").orderBy("value")
    return values.select("level", "value", F.row_number().over(by_level).cast("int").alias("rank"))
