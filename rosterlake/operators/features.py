"""Attrition cohort and model inputs.

Everything learned from data (peer medians, category vocabulary, scaling
statistics) is computed from training rows only and kept as small tables,
so new rows are transformed exactly as training rows were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .compensation import peer_median_salary

CATEGORICAL = ["division", "department", "job_title", "city", "marital_status", "education_level"]
NUMERIC_BASE = ["age", "gender", "tax_category", "grade", "tenure_years"]
DERIVED = ["log_salary", "log_tenure", "age_at_hire"]
OTHER_CATEGORY = "__OTHER__"
RARE_SHARE = 0.01
DAYS_PER_YEAR = 365.25

COHORT_COLUMNS = [
    "employee_id", "company", "contract_type", "hire_date", "snapshot_date", "label", "tenure_years", "age", "gender",
    "tax_category", "nominal_salary", "grade", "job_property", "division", "department", "job_title", "city",
    "marital_status", "education_level",
]

# Cohort columns that are taken from the roster as they are.
ROSTER_INPUTS = [c for c in COHORT_COLUMNS if c not in ("employee_id", "hire_date", "snapshot_date", "label", "tenure_years")]


def snapshot_date(roster: DataFrame, snapshot: str | None = None) -> Column:
    """The given day, else the roster's latest departure date."""
    return F.to_date(F.lit(snapshot)) if snapshot else roster.agg(F.max("departure_date")).scalar()


def attrition_cohort(roster: DataFrame, companies: Sequence[str] | None = None,
                     contract_types: Sequence[str] | None = None, snapshot: str | None = None) -> DataFrame:
    """Modelling cohort with label, snapshot date and tenure; departure columns removed.

    ``snapshot`` is the day (yyyy-mm-dd) as of which employees have left or
    not, by default the roster's latest departure date; rows hired after it
    are excluded, and departures after it change nothing.
    """
    snapshot = snapshot_date(roster, snapshot)
    rows = roster
    if companies is not None:
        rows = rows.filter(F.col("company").isin(list(companies)))
    if contract_types is not None:
        rows = rows.filter(F.col("contract_type").isin(list(contract_types)))
    rows = rows.filter(F.col("hire_date") <= snapshot)
    dep = F.col("departure_date")
    end = F.when(dep.isNotNull() & (dep < snapshot), dep).otherwise(snapshot)
    return rows.select(
        "employee_id", "company", "contract_type", "hire_date",
        snapshot.alias("snapshot_date"),
        (dep.isNotNull() & (dep <= snapshot)).cast("int").alias("label"),
        (F.datediff(end, F.col("hire_date")) / DAYS_PER_YEAR).alias("tenure_years"),
        "age", "gender", "tax_category", "nominal_salary", "grade", "job_property", "division", "department",
        "job_title", "city", "marital_status", "education_level",
    )


def derived_columns() -> list[Column]:
    """log_salary, log_tenure, age_at_hire and is_admin from cohort columns."""
    s = F.col("nominal_salary")
    t = F.col("tenure_years")
    return [
        F.when(s > -1, F.log1p(s)).alias("log_salary"),
        F.log1p(F.when(t > 0, t).otherwise(F.when(t.isNotNull(), F.lit(0.0)))).alias("log_tenure"),
        (F.col("age") - t).alias("age_at_hire"),
        F.when(F.col("job_property") == "ADMINISTRATIVE", 1).otherwise(0).alias("is_admin"),
    ]


def derived_features(cohort: DataFrame) -> DataFrame:
    """Engineered numeric inputs per cohort employee; missing values stay NULL."""
    return cohort.select("employee_id", *derived_columns())


def temporal_split(cohort: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Earlier hires train, later hires test, cut at a hire date so equal dates stay together.

    ``cut`` is the earliest hire date at or below which at least
    ``train_share`` of rows were hired: the discrete percentile of hire dates.
    """
    cut_days = cohort.agg(
        F.expr(f"percentile_disc({float(train_share)}) WITHIN GROUP (ORDER BY unix_date(hire_date))").alias("c")
    ).scalar()
    cut = F.date_from_unix_date(cut_days.cast("int"))
    return cohort.select(
        "*",
        F.when(F.col("hire_date") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        cut.alias("cut"),
    )


def random_split(cohort: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Random rows of each label train and the rest test, so that both parts hold an equal share of leavers.

    Rows are drawn by a hash of the employee id, cut at its quantile within
    each label; the same employees train on every run.  ``cut`` is NULL.
    """
    key = F.xxhash64("employee_id", F.lit(seed))
    limits = cohort.groupBy(F.col("label").alias("_label")).agg(F.percentile_approx(key, train_share, 10000).alias("_limit"))
    joined = cohort.join(F.broadcast(limits), F.col("label") == F.col("_label"))
    return joined.select(
        cohort["*"],
        F.when(key <= F.col("_limit"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.lit(None).cast("date").alias("cut"),
    )


def cohort_summary(split_cohort: DataFrame) -> DataFrame:
    """Rows and positive rate overall and per split, with the snapshot and a usability flag."""
    per_split = split_cohort.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives"))
    overall = split_cohort.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives"), F.max("snapshot_date").alias("snapshot"),
        F.countDistinct("label").alias("_classes"),
    )
    splits = split_cohort.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    filled = splits.join(per_split, "split", "left")
    stacked = overall.select(F.lit("all").alias("split"), "rows", "positives").unionByName(filled.select("split", "rows", "positives"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    info = overall.select(F.struct("snapshot", (F.col("_classes") == 2).alias("usable"))).scalar()
    return stacked.select(
        "split", rows.alias("rows"), positives.alias("positives"),
        F.when(rows > 0, positives / rows).alias("positive_rate"), info["snapshot"].alias("snapshot"),
        F.coalesce(info["usable"], F.lit(False)).alias("usable"),
    )


def train_peer_medians(split_cohort: DataFrame) -> DataFrame:
    """Same-grade peer medians learned from training rows only."""
    return peer_median_salary(split_cohort.filter(F.col("split") == "train"))


def ratio_column(peers: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``ratio`` = salary / peer median of the row's grade group (median must be above 0)."""
    p = peers.select(F.col("grade_group").alias("_gg"), F.col("median_salary").alias("_median"))
    joined = rows.join(F.broadcast(p), F.bround(rows["grade"], 0) == p["_gg"], "left")
    ratio = F.when((F.col("_median") > 0) & F.col("nominal_salary").isNotNull(), F.col("nominal_salary") / F.col("_median"))
    return joined.withColumn("ratio", ratio).drop("_gg", "_median")


def fold_rare_categories(split_cohort: DataFrame, columns: Sequence[str] = CATEGORICAL, rare_share: float = RARE_SHARE) -> DataFrame:
    """Vocabulary of each categorical column from training rows; rare values fold to '__OTHER__'."""
    train = split_cohort.filter(F.col("split") == "train")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = train.select(F.explode(pairs).alias("p")).select("p.column", "p.value").filter(F.col("value").isNotNull()).groupBy(
        "column", "value"
    ).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / n_train
    return counts.select(
        "column", "value", "rows", share.alias("share"), (share >= rare_share).alias("kept"),
        F.when(share >= rare_share, F.col("value")).otherwise(F.lit(OTHER_CATEGORY)).alias("folded_value"),
    )


def encode_long(rows: DataFrame, vocabulary: DataFrame, id_column: str = "employee_id",
                columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Long-form one-hot indicators '<column>_<folded value>' for values in the vocabulary."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    long = rows.select(id_column, F.explode(pairs).alias("p")).select(id_column, "p.column", "p.value").filter(F.col("value").isNotNull())
    vocab = vocabulary.select(F.col("column").alias("_c"), F.col("value").alias("_v"), "folded_value")
    joined = long.join(vocab, (long["column"] == vocab["_c"]) & (long["value"] == vocab["_v"]), "inner")
    return joined.select(id_column, F.concat(F.col("column"), F.lit("_"), F.col("folded_value")).alias("feature"), F.lit(1).alias("indicator"))


def feature_names(vocabulary: DataFrame) -> DataFrame:
    """Distinct indicator names of a vocabulary."""
    return vocabulary.select(F.concat(F.col("column"), F.lit("_"), F.col("folded_value")).alias("feature")).distinct()


NORMALIZED = NUMERIC_BASE + DERIVED


def normalize_long(rows: DataFrame, train_rows: DataFrame, columns: Sequence[str] = NORMALIZED) -> DataFrame:
    """z-scores per employee and numeric input with training mean and population sd (0 when sd is 0)."""
    stats = train_rows.select(F.struct(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    )).scalar()
    # One column holds the statistics, so that the plan computes them once and not per input.
    rows = rows.withColumn("_stats", stats)
    pairs = []
    for c in columns:
        x = F.col(c).cast("double")
        mean, sd = F.col(f"_stats.m_{c}"), F.col(f"_stats.s_{c}")
        z = F.when(x.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)
        pairs.append(F.struct(F.lit(c).alias("feature"), z.alias("z")))
    return rows.select("employee_id", F.explode(F.array(*pairs)).alias("p")).select("employee_id", "p.feature", "p.z")
