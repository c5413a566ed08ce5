"""Jobs that evaluate delivered flight-risk scores against observed leaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import risk_band
from ..operators import evaluation as ev
from ..sources.tables import read_table
from .roster import load_roster

MODEL_VERSION = "fr-2.4"


def latest_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivered score per employee, day and model version; re-deliveries superseded."""
    return ev.latest_scores(read_table(spark, tables_dir, "risk_scores"))


def risk_bands(spark: SparkSession, tables_dir: str, low: float = 0.3, medium: float = 0.6) -> DataFrame:
    """Low / Medium / High risk label of every latest delivered score."""
    return latest_risk_scores(spark, tables_dir).select(
        "score_id", "registry_number", "score", risk_band("score", low, medium).alias("risk_band")
    )


def _labelled(spark: SparkSession, tables_dir: str, model_version: str | None = MODEL_VERSION) -> DataFrame:
    return ev.labelled(latest_risk_scores(spark, tables_dir),
                       load_roster(spark, tables_dir, ["departure_date", "job_property", "division", "department"]), model_version)


def labelled_scores(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Scores of one model version paired with whether the employee has left."""
    return _labelled(spark, tables_dir, model_version).drop("model_version")


def threshold_sweep(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Precision, recall, F1 and F2 at every distinct score used as threshold."""
    return ev.threshold_sweep(_labelled(spark, tables_dir, model_version)).drop("_pos")


def best_threshold(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Thresholds maximising F1 and F2."""
    return ev.best_threshold(ev.threshold_sweep(_labelled(spark, tables_dir, model_version)))


def roc_auc(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """ROC AUC of the risk scores."""
    return ev.roc_auc(_labelled(spark, tables_dir, model_version))


def average_precision(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Step-wise average precision of the risk scores."""
    return ev.average_precision(ev.threshold_sweep(_labelled(spark, tables_dir, model_version)))


def score_by_metric(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """ROC AUC, average precision, and F1, F2, precision and recall at the F1-best threshold."""
    rows = _labelled(spark, tables_dir, model_version)
    sweep = ev.threshold_sweep(rows)
    best = ev.best_threshold(sweep)
    at_best = sweep.join(best, sweep["threshold"] == best["f1_threshold"], "inner").select("f1", "f2", "precision", "recall")
    point = best.select(F.lit(1).alias("_one")).join(at_best.withColumn("_one", F.lit(1)), "_one", "left")
    metrics = point.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0.0)).alias("value")) for m in ("f1", "f2", "precision", "recall")
    ])))
    auc = ev.roc_auc(rows).select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    ap = ev.average_precision(sweep).select(F.lit("average_precision").alias("metric"), F.col("ap").alias("value"))
    return auc.unionByName(ap).unionByName(metrics)


def _default_threshold(rows: DataFrame, threshold: float | None):
    if threshold is not None:
        return F.lit(float(threshold))
    return ev.best_threshold(ev.threshold_sweep(rows)).select("f1_threshold").scalar()


def confusion_metrics(spark: SparkSession, tables_dir: str, threshold: float | None = None,
                      model_version: str = MODEL_VERSION) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC at one threshold (default: F1-best)."""
    rows = _labelled(spark, tables_dir, model_version)
    thr = _default_threshold(rows, threshold)
    conf = ev.confusion(rows, thr)
    auc = ev.roc_auc(rows).select("auc")
    return conf.withColumn("_one", F.lit(1)).join(auc.withColumn("_one", F.lit(1)), "_one", "left").select(
        thr.alias("threshold"), "tn", "fp", "fn", "tp", "precision", "recall", "f1", "auc"
    )


def classification_report(spark: SparkSession, tables_dir: str, threshold: float | None = None,
                          model_version: str = MODEL_VERSION) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    rows = _labelled(spark, tables_dir, model_version)
    return ev.classification_report(ev.confusion(rows, _default_threshold(rows, threshold)))


def bootstrap_ci(spark: SparkSession, tables_dir: str, replicates: int = 200, threshold: float | None = None,
                 seed: int = 42, model_version: str = MODEL_VERSION) -> DataFrame:
    """Bootstrap intervals for AUC and F1 with an unstable-AUC flag."""
    rows = _labelled(spark, tables_dir, model_version)
    return ev.bootstrap(rows, _default_threshold(rows, threshold), replicates, seed)


def reliability_bins(spark: SparkSession, tables_dir: str, bins: int = 10, model_version: str = MODEL_VERSION) -> DataFrame:
    """Mean score and observed leaving rate per score-quantile bin."""
    return ev.reliability_bins(_labelled(spark, tables_dir, model_version), bins)


def brier_score(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Mean squared difference between score and outcome."""
    return ev.brier(_labelled(spark, tables_dir, model_version))


def segment_metrics(spark: SparkSession, tables_dir: str, threshold: float | None = None, min_rows: int = 20,
                    model_version: str = MODEL_VERSION) -> DataFrame:
    """Score quality per workforce segment, largest segments first."""
    rows = _labelled(spark, tables_dir, model_version)
    return ev.segment_metrics(rows, _default_threshold(rows, threshold), min_rows)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per model version over the whole score history, on a fine score grid."""
    rows = _labelled(spark, tables_dir, None)
    return ev.approx_roc_auc(rows, ["model_version"]).filter(F.col("auc").isNotNull())


def calibrate_scores(spark: SparkSession, tables_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Monotone (isotonic) calibration of the scores to observed leaving."""
    table, _ = ev.isotonic_calibration(_labelled(spark, tables_dir, model_version))
    return table
