"""Attrition cohort and feature jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compensation as comp
from ..operators import features as feat
from ..sources.tables import read_table
from .roster import load_roster


def _cohort(spark: SparkSession, tables_dir: str, companies: Sequence[str] | None = None,
            contract_types: Sequence[str] | None = None, snapshot: str | None = None,
            inputs: Sequence[str] = feat.COHORT_COLUMNS) -> DataFrame:
    """The cohort; of its columns that come straight from the roster, only ``inputs`` are filled, the others are NULL."""
    roster = load_roster(spark, tables_dir, [*inputs, "hire_date", "departure_date"])
    absent = [F.lit(None).cast("string").alias(c) for c in feat.ROSTER_INPUTS if c not in roster.columns]
    return feat.attrition_cohort(roster.select("*", *absent), companies, contract_types, snapshot)


SPLITS = {"temporal": feat.temporal_split, "random": feat.random_split}


def _split(spark: SparkSession, tables_dir: str, train_share: float = 0.8, strategy: str = "temporal",
           snapshot: str | None = None, inputs: Sequence[str] = feat.COHORT_COLUMNS) -> DataFrame:
    return SPLITS[strategy](_cohort(spark, tables_dir, snapshot=snapshot, inputs=inputs), train_share)


def attrition_cohort(spark: SparkSession, tables_dir: str, companies: Sequence[str] | None = None,
                     contract_types: Sequence[str] | None = None, snapshot: str | None = None) -> DataFrame:
    """Modelling cohort: label by the snapshot date, tenure, inputs known before departure."""
    return _cohort(spark, tables_dir, companies, contract_types, snapshot)


def derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineered numeric inputs per cohort employee."""
    return feat.derived_features(_cohort(spark, tables_dir, inputs=["nominal_salary", "age", "job_property"]))


def train_test_split(spark: SparkSession, tables_dir: str, train_share: float = 0.8) -> DataFrame:
    """Temporal split of the cohort at a hire-date cut."""
    return _split(spark, tables_dir, train_share, inputs=[]).select("employee_id", "hire_date", "label", "split", "cut")


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort size and positive rate overall and per split."""
    return feat.cohort_summary(_split(spark, tables_dir, inputs=[]))


def salary_to_grade_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary over the training-row median of same-grade peers."""
    split = _split(spark, tables_dir, inputs=["nominal_salary", "grade"])
    return feat.ratio_column(feat.train_peer_medians(split), split).select("employee_id", "split", "ratio")


def fold_rare_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training vocabulary of the categorical inputs with rare values folded."""
    return feat.fold_rare_categories(_split(spark, tables_dir, inputs=feat.CATEGORICAL))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form one-hot indicators of every cohort employee against the training vocabulary."""
    split = _split(spark, tables_dir, inputs=feat.CATEGORICAL)
    return feat.encode_long(split, feat.fold_rare_categories(split))


def normalize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the numeric inputs with training-row statistics."""
    split = _split(spark, tables_dir, inputs=["age", "gender", "tax_category", "grade", "nominal_salary", "job_property"]).select("*", *feat.derived_columns())
    return feat.normalize_long(split, split.filter(F.col("split") == "train"))


def candidate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer candidates as cohort-shaped rows (tenure from the candidate record)."""
    from ..functions.cleaning import strip_ws

    cands = read_table(spark, tables_dir, "offer_candidates")

    def unset(c: str):
        return F.when(~strip_ws(F.col(c)).isin("", "(none)"), F.col(c))

    return cands.select(
        "candidate_id", "age", "gender", "tax_category", "nominal_salary", "grade", "tenure_years", "job_property",
        *[unset(c).alias(c) for c in feat.CATEGORICAL],
    )


CANDIDATE_NUMERIC = ["age", "tax_category", "grade", "gender", "tenure_years", "log_salary", "log_tenure", "age_at_hire",
                     "is_admin", "salary_to_grade_ratio"]


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form model inputs per offer candidate: every numeric input and every vocabulary indicator.

    Peer medians come from the whole roster; indicators use the training
    vocabulary; anything unset, NULL, blank, '(none)' or unseen is 0.
    """
    cands = candidate_table(spark, tables_dir)
    peers = comp.peer_median_salary(load_roster(spark, tables_dir, ["grade", "nominal_salary"]))
    withratio = feat.ratio_column(peers, cands).withColumnRenamed("ratio", "salary_to_grade_ratio")
    numeric = withratio.select("*", *feat.derived_columns()).select(
        "candidate_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"))
            for c in CANDIDATE_NUMERIC
        ])).alias("p"),
    ).select("candidate_id", "p.feature", "p.value")
    vocab = feat.fold_rare_categories(_split(spark, tables_dir, inputs=feat.CATEGORICAL))
    hits = feat.encode_long(cands, vocab, id_column="candidate_id").select("candidate_id", "feature", F.lit(1.0).alias("hit"))
    # The vocabulary is bounded (at most 1 / rare share kept values per column, plus one
    # fold bucket), so its names travel as one array from a scalar subquery.
    names = feat.feature_names(vocab).agg(F.sort_array(F.collect_list("feature"))).scalar()
    grid = cands.select("candidate_id", F.explode(names).alias("feature"))
    indicators = grid.join(hits, ["candidate_id", "feature"], "left").select(
        "candidate_id", "feature", F.coalesce(F.col("hit"), F.lit(0.0)).alias("value")
    )
    return numeric.unionByName(indicators)
