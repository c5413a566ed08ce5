"""Market pay-range queries.

The market pay table is a fixed-size dimension (a few hundred rows), so
joins against it are broadcast and its distinct levels may be listed on
the driver to shape a pivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import PLAIN_NUMBER, ref_level_num, strip_ws

PAY_COLUMNS = ["ref_level", "location", "pay_zone", "p25", "p50", "p75", "rfl", "group_min", "group_max", "diff_min_max"]


def with_level_order(pay: DataFrame) -> DataFrame:
    """Adds ``ref_level_num``: 'S' is 14.5, a numbered level its number, else NULL."""
    return pay.withColumn("ref_level_num", ref_level_num("ref_level"))


def filter_ranges(pay: DataFrame, locations: Sequence[str] | None = None, zones: Sequence[str] | None = None) -> DataFrame:
    """Rows whose location and zone are in the lists (None keeps all; an empty list keeps none)."""
    cond = F.lit(True)
    if locations is not None:
        cond = cond & F.col("location").isin(list(locations)) if locations else F.lit(False)
    if zones is not None:
        cond = cond & F.col("pay_zone").isin(list(zones)) if zones else F.lit(False)
    return pay.filter(cond)


def display_order():
    return [F.col("ref_level_num").asc_nulls_last(), F.col("pay_zone").asc(), F.col("location").asc()]


def report(pay: DataFrame) -> DataFrame:
    """Pay rows with the level sort key, numbered in display order."""
    ordered = with_level_order(pay)
    return ordered.select(
        *PAY_COLUMNS, "ref_level_num",
        F.row_number().over(Window.orderBy(*display_order())).cast("int").alias("position"),
    )


def counts(pay: DataFrame) -> DataFrame:
    """Rows and distinct locations, zones and levels (levels as stored)."""
    return pay.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("location").alias("locations"),
        F.countDistinct("pay_zone").alias("zones"),
        F.countDistinct("ref_level").alias("levels"),
    )


def bands(pay: DataFrame) -> DataFrame:
    """p25, p50 and p75 per row, ranked within zone by level order then location."""
    ordered = with_level_order(pay)
    by_zone = Window.partitionBy("pay_zone").orderBy(F.col("ref_level_num").asc_nulls_last(), F.col("location").asc())
    return ordered.select(
        "pay_zone", "ref_level", "ref_level_num", "location", "p25", "p50", "p75",
        F.row_number().over(by_zone).cast("int").alias("rank"),
    )


def spread(pay: DataFrame) -> DataFrame:
    """Mean of p75 - p25 per zone and stored level text."""
    return pay.groupBy("pay_zone", "ref_level").agg(F.avg(F.col("p75") - F.col("p25")).alias("spread")).select(
        "pay_zone", "ref_level", ref_level_num("ref_level").alias("ref_level_num"), "spread"
    )


def spread_pivot(pay: DataFrame) -> DataFrame:
    """Spread as a zone x level matrix; level columns in sort-key order, all-NULL columns dropped.

    The column set depends on the data, so the (bounded) list of levels
    with any spread is read first and passed to ``pivot``.
    """
    spreads = spread(pay)
    levels = [
        r["ref_level"]
        for r in spreads.filter(F.col("spread").isNotNull())
        .groupBy("ref_level").agg(F.first("ref_level_num").alias("k"))
        .orderBy(F.col("k").asc_nulls_last(), F.col("ref_level")).collect()
    ]
    return spreads.groupBy("pay_zone").pivot("ref_level", levels).agg(F.first("spread")).orderBy("pay_zone")


def lookup(pay: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Pay range and width for requested (ref_level, location, pay_zone) keys.

    Levels match after stripping and upper-casing both sides; location and
    zone match exactly.  Each matching row answers, so a repeated row
    answers twice; keys without a match give no row.
    """
    if keys is None:
        keys = pay.select("ref_level", "location", "pay_zone").distinct()
    k = keys.select(
        F.col("ref_level").alias("ref_level"), F.col("location").alias("location"), F.col("pay_zone").alias("pay_zone"),
        F.upper(strip_ws("ref_level")).alias("_k_level"),
    )
    p = pay.select(
        F.upper(strip_ws("ref_level")).alias("_p_level"), F.col("location").alias("_p_location"),
        F.col("pay_zone").alias("_p_zone"), "p25", "p50", "p75",
    )
    joined = k.join(
        F.broadcast(p),
        (k["_k_level"] == p["_p_level"]) & (k["location"] == p["_p_location"]) & (k["pay_zone"] == p["_p_zone"]),
        "inner",
    )
    return joined.select("ref_level", "location", "pay_zone", "p25", "p50", "p75", (F.col("p75") - F.col("p25")).alias("width"))


def market_gap(staff: DataFrame, pay: DataFrame) -> DataFrame:
    """Pay of staff against the market range of their grade, per company and level, with the cost of closing the gap.

    ``staff`` has company, grade and nominal_salary.  Market figures are the
    means over a level's distinct complete rows; levels that are no plain
    number, such as 'S', are no grade.
    """
    quartiles = ["p25", "p50", "p75"]
    level = F.when(strip_ws("ref_level").rlike(PLAIN_NUMBER), strip_ws("ref_level").try_cast("double"))
    market = (
        pay.distinct().dropna(subset=quartiles).withColumn("level", level).filter("level IS NOT NULL")
        .groupBy("level").agg(*[F.avg(q).alias(f"market_{q}") for q in quartiles]))
    paid = staff.dropna(subset=["grade", "nominal_salary"]).join(F.broadcast(market), F.col("grade") == F.col("level"))
    salary, low = F.col("nominal_salary"), F.col("market_p25")
    return paid.groupBy("company", "level").agg(
        F.count("*").alias("employees"), *[F.first(f"market_{q}").alias(f"market_{q}") for q in quartiles],
        F.count_if(salary < low).alias("below"), F.count_if(salary > F.col("market_p75")).alias("above"),
        F.median(F.try_divide(salary, F.col("market_p50"))).alias("median_ratio"),
        F.coalesce(F.sum(F.when(salary < low, low - salary)), F.lit(0.0)).alias("raise_cost"))
