"""Salary distributions, job profiles and roster-derived value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_period(population: str, first: str, last: str) -> Column:
    """Leavers departed in [first, last] or hires hired in it, both ends inclusive."""
    column = "hire_date" if population == "hires" else "departure_date"
    return F.col(column).between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))


def period_months(first: str, last: str) -> Column:
    """Number of calendar months the period touches."""
    return F.months_between(F.trunc(F.to_date(F.lit(last)), "MM"), F.trunc(F.to_date(F.lit(first)), "MM")).cast("int") + 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.join(right, how="inner", on=F.lit(True))
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner").select(left["*"], *[right[c] for c in right.columns if c not in keys])


def box_stats(rows: DataFrame, keys: Sequence[str], value: str = "nominal_salary") -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    n counts non-NULL values; quartiles interpolate linearly at (n-1)p
    (exact ``percentile``, whose state is a value -> count map, so memory
    follows the number of distinct salaries, not rows).  Whiskers are the
    extreme values within 1.5 IQR of the quartiles; outliers lie beyond.
    The per-group quartiles are joined back to the rows for a second pass.
    """
    keys = list(keys)
    quart = rows.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile(F.col(value), [0.25, 0.5, 0.75]).alias("_q"),
    ).select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    joined = _null_safe_join(rows.select(*keys, value), quart, keys)
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    v = F.col(value)
    return joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    ).select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
             F.col("outliers").cast("bigint"))


def salary_by_grade(population: DataFrame) -> DataFrame:
    """Rows and mean salary per non-NULL grade."""
    return population.filter(F.col("grade").isNotNull()).groupBy("grade").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("nominal_salary").alias("mean_salary")
    )


def populations(roster: DataFrame, first: str, last: str) -> DataFrame:
    """Roster rows tagged with every population they belong to (hires, leavers, active)."""
    last_d = F.to_date(F.lit(last))
    active = (F.col("hire_date") <= last_d) & (F.col("departure_date").isNull() | (F.col("departure_date") > last_d))
    tags = F.array(
        F.when(in_period("hires", first, last), F.lit("hires")),
        F.when(in_period("leavers", first, last), F.lit("leavers")),
        F.when(active, F.lit("active")),
    )
    return roster.select("*", F.explode(tags).alias("population")).filter(F.col("population").isNotNull())


def approx_quantiles(rows: DataFrame, keys: Sequence[str], value: str = "nominal_salary",
                     probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per group from mergeable quantile sketches.

    Each returned value is an observed value whose rank is within n /
    ``accuracy`` of the exact rank; sketches merge map-side, so a huge
    group costs memory bounded by the accuracy, not by its row count.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    agg = rows.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value), list(probs), accuracy).alias("_p"),
    )
    return agg.select(*keys, "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(names)])


def job_profile(population: DataFrame, total_months: Column, modal_column: str, modal_alias: str) -> DataFrame:
    """Per non-NULL job title: count, monthly rate, mean pay, modes, share and cost index.

    Modes skip NULLs and take the smallest value on ties.  The share's
    denominator is a scalar subquery over the profile itself.
    """
    grouped = population.filter(F.col("job_title").isNotNull()).groupBy("job_title").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("nominal_salary").alias("mean_salary"),
        F.mode("grade", True).alias("modal_grade"),
        F.mode(modal_column, True).alias(modal_alias),
    )
    total = grouped.agg(F.sum("count")).scalar()
    return grouped.select(
        "job_title",
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / total_months).alias("monthly_rate"),
        "mean_salary",
        "modal_grade",
        modal_alias,
        (F.col("count") / total * 100.0).alias("share_pct"),
        (F.col("count") * F.coalesce(F.col("mean_salary"), F.lit(0.0))).alias("cost_index"),
    )


def top_by(profile: DataFrame, metric: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest ``metric`` (ties by job title), ranked from 1."""
    order = [F.col(metric).desc(), F.col("job_title").asc()]
    top = profile.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def format_profile(profile: DataFrame, profile_name: str, modal_column: str) -> DataFrame:
    """Display text of a profile: separators, fixed decimals, '%' on the share, 'N/A' for NULL."""

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit("N/A"))

    return profile.select(
        F.lit(profile_name).alias("profile"),
        "job_title",
        text(F.col("count").cast("string")).alias("count"),
        text(F.format_number("monthly_rate", 2)).alias("monthly_rate"),
        text(F.format_number("mean_salary", 0)).alias("mean_salary"),
        text(F.col("modal_grade").cast("string")).alias("modal_grade"),
        text(F.col(modal_column)).alias("modal_category"),
        text(F.concat(F.format_number("share_pct", 1), F.lit("%"))).alias("share"),
        text(F.format_number("cost_index", 0)).alias("cost_index"),
    )


def _truncated(c: Column) -> Column:
    return F.when(c.isNotNull(), F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))).cast("bigint")


# Fallback ranges when the roster has no usable values: (low, high, mid).
SALARY_FALLBACK = (800, 4000, 1500)
AGE_FALLBACK = (20, 60, 35)
# Daily wages below this are scaled by the multiplier before ranges are taken.
RANGE_DAILY_THRESHOLD = 90.0
RANGE_DAILY_MULTIPLIER = 26.0
# Floors of the salary range.
SALARY_LOW_FLOOR = 600.0
SALARY_HIGH_FLOOR = 4000.0
MIN_WORKING_AGE = 16


def numeric_ranges(roster: DataFrame) -> DataFrame:
    """Salary and age ranges (low, high, median) with fixed fallbacks, truncated to integers."""
    s = F.col("nominal_salary")
    monthly = F.when(s < RANGE_DAILY_THRESHOLD, s * RANGE_DAILY_MULTIPLIER).otherwise(s)
    salary = F.when(monthly > 0, monthly)
    age = F.when(F.col("age") > MIN_WORKING_AGE, F.col("age").cast("double"))
    stats = roster.select(salary.alias("salary"), age.alias("age")).agg(
        F.count("salary").alias("ns"),
        F.percentile("salary", [0.05, 0.95, 0.5]).alias("ps"),
        F.count("age").alias("na"),
        F.percentile("age", [0.05, 0.95, 0.5]).alias("pa"),
    )
    rows = F.array(
        F.struct(
            F.lit("salary").alias("measure"),
            F.when(F.col("ns") > 0, _truncated(F.greatest(F.lit(SALARY_LOW_FLOOR), F.col("ps")[0]))).otherwise(SALARY_FALLBACK[0]).alias("low"),
            F.when(F.col("ns") > 0, _truncated(F.greatest(F.lit(SALARY_HIGH_FLOOR), F.col("ps")[1]))).otherwise(SALARY_FALLBACK[1]).alias("high"),
            F.when(F.col("ns") > 0, _truncated(F.col("ps")[2])).otherwise(SALARY_FALLBACK[2]).alias("mid"),
        ),
        F.struct(
            F.lit("age").alias("measure"),
            F.when(F.col("na") > 0, _truncated(F.col("pa")[0])).otherwise(AGE_FALLBACK[0]).alias("low"),
            F.when(F.col("na") > 0, _truncated(F.col("pa")[1])).otherwise(AGE_FALLBACK[1]).alias("high"),
            F.when(F.col("na") > 0, _truncated(F.col("pa")[2])).otherwise(AGE_FALLBACK[2]).alias("mid"),
        ),
    )
    return stats.select(F.inline(rows)).select(
        "measure", F.col("low").cast("bigint"), F.col("high").cast("bigint"), F.col("mid").cast("bigint")
    )


# Values offered when the roster has none for a numeric domain.
GRADE_FALLBACK = [0.1, 1.0, 2.0, 3.0, 4.0, 5.0]
TAX_CATEGORY_FALLBACK = [1, 2, 3, 4, 5]
GENDER_FALLBACK = [1, 2]
TEXT_DOMAINS = ["division", "department", "job_title", "city", "marital_status"]


def category_domains(roster: DataFrame) -> DataFrame:
    """Allowed values per categorical input, from the roster, with fallbacks for numeric domains."""
    from ..functions.cleaning import strip_ws

    numeric_pairs = [
        F.when(F.col("grade") > 0, F.struct(F.lit("grade").alias("domain"), F.col("grade").cast("double").alias("num"))),
        F.when(F.col("tax_category").isNotNull(), F.struct(F.lit("tax_category").alias("domain"), F.col("tax_category").cast("double").alias("num"))),
        F.when(F.col("gender").isNotNull(), F.struct(F.lit("gender").alias("domain"), F.col("gender").cast("double").alias("num"))),
    ]
    numeric = roster.select(F.explode(F.array(*numeric_pairs)).alias("p")).filter(F.col("p").isNotNull()).select("p.domain", "p.num").distinct()
    spark = roster.sparkSession
    fallback = spark.createDataFrame(
        [("grade", v) for v in GRADE_FALLBACK]
        + [("tax_category", float(v)) for v in TAX_CATEGORY_FALLBACK]
        + [("gender", float(v)) for v in GENDER_FALLBACK],
        "domain string, num double",
    )
    numeric_all = numeric.unionByName(fallback.join(numeric.select("domain").distinct(), "domain", "left_anti"))
    as_text = F.when(F.col("domain") == "grade", F.col("num").cast("string")).otherwise(F.col("num").cast("bigint").cast("string"))
    numeric_ranked = numeric_all.select(
        "domain", as_text.alias("value"),
        F.row_number().over(Window.partitionBy("domain").orderBy("num")).cast("int").alias("rank"),
    )
    text_pairs = [F.struct(F.lit(c).alias("domain"), strip_ws(F.col(c)).alias("value")) for c in TEXT_DOMAINS]
    text = (
        roster.select(F.explode(F.array(*text_pairs)).alias("p")).select("p.domain", "p.value")
        .filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    )
    text_ranked = text.select("domain", "value", F.row_number().over(Window.partitionBy("domain").orderBy("value")).cast("int").alias("rank"))
    return numeric_ranked.unionByName(text_ranked)


# Same-grade peer groups need at least this many rows for a median.
MIN_PEERS = 5


def peer_median_salary(rows: DataFrame) -> DataFrame:
    """Median salary per grade rounded half to even; NULL below ``MIN_PEERS`` rows."""
    return rows.filter(F.col("grade").isNotNull()).groupBy(F.bround("grade", 0).alias("grade_group")).agg(
        F.count(F.lit(1)).alias("peers"), F.percentile("nominal_salary", 0.5).alias("_median")
    ).select(
        "grade_group", F.col("peers").cast("bigint"),
        F.when(F.col("peers") >= MIN_PEERS, F.col("_median")).alias("median_salary"),
    )
