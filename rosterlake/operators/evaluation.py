"""Evaluation of risk scores against observed leaving.

Inputs are tables of ``(label, score)`` rows (plus optional keys).  Every
metric starts from per-score counts, an aggregation that combines
map-side, so the rows themselves are scanned once.  Running sums over the
distinct scores are done in two levels: scores are cut into fixed-width
buckets, each bucket runs its own window, and bucket offsets come from a
small table of bucket totals.  No step puts all scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the score buckets used for two-level running sums.
SCORE_BUCKETS = 1024


def latest_scores(risk_scores: DataFrame) -> DataFrame:
    """One score per (registry_number, scored_on, model_version): latest delivery, then highest score_id."""
    keys = ["registry_number", "scored_on", "model_version"]
    latest = F.max(F.struct("delivered_at", "score_id", "score")).alias("_l")
    return risk_scores.groupBy(*keys).agg(latest).select(
        F.col("_l.score_id").alias("score_id"), *keys, F.col("_l.score").alias("score"), F.col("_l.delivered_at").alias("delivered_at")
    )


def labelled(latest: DataFrame, roster: DataFrame, model_version: str | None = "fr-2.4") -> DataFrame:
    """Scores of one model version paired with whether the scored employee has left."""
    scores = latest.filter(F.col("score").isNotNull())
    if model_version is not None:
        scores = scores.filter(F.col("model_version") == model_version)
    people = roster.filter(F.col("employee_id").isNotNull()).select(
        "employee_id", "departure_date", "job_property", "division", "department"
    )
    joined = scores.join(people, scores["registry_number"] == people["employee_id"], "inner")
    return joined.select(
        "score_id", "employee_id",
        F.col("departure_date").isNotNull().cast("int").alias("label"),
        "score", "job_property", "division", "department", "model_version",
    )


def score_counts(rows: DataFrame, keys: Sequence[str] = (), weight: Column | None = None) -> DataFrame:
    """Positives and negatives per distinct score (and keys)."""
    w = weight if weight is not None else F.lit(1)
    return rows.groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("label") == 1, w).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(w)).alias("neg"),
    )


def _bucket(score: Column) -> Column:
    return F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * SCORE_BUCKETS).cast("int")


def cumulative_from_top(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``cum_pos``/``cum_neg``, counts at scores >= each score, and ``all_pos``, all positives, within keys.

    Two-level prefix sum: a window inside each (keys, bucket) plus the
    totals of all higher buckets, taken from a table with one row per bucket.
    """
    keys = list(keys)
    b = counts.withColumn("_bucket", _bucket(F.col("score")))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
        F.sum("_bp").over(Window.partitionBy(*keys)).alias("_all"),
    )
    join_cond = [b["_bucket"] == offsets["_bucket"]] + [b[k].eqNullSafe(offsets[k]) for k in keys]
    cond = join_cond[0]
    for c in join_cond[1:]:
        cond = cond & c
    withoff = b.join(offsets, cond, "inner").select(b["*"], offsets["_op"], offsets["_on"], offsets["_all"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return withoff.select(
        *keys, "score", "pos", "neg",
        (F.sum("pos").over(within) + F.col("_op")).alias("cum_pos"),
        (F.sum("neg").over(within) + F.col("_on")).alias("cum_neg"),
        F.col("_all").alias("all_pos"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    return _ratio((1 + b2) * p * r, b2 * p + r)


def threshold_sweep(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """At every distinct score t (predict 1 when score >= t): tp, fp, precision, recall, F1, F2."""
    keys = list(keys)
    cum = cumulative_from_top(score_counts(rows, keys), keys)
    p = _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    r = _ratio(F.col("cum_pos"), F.col("all_pos"))
    return cum.select(
        *keys,
        F.col("score").alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"),
        F.col("cum_neg").cast("bigint").alias("fp"),
        p.alias("precision"), r.alias("recall"),
        f_beta(p, r, 1.0).alias("f1"), f_beta(p, r, 2.0).alias("f2"),
        F.col("pos").alias("_pos"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Thresholds with the highest F1 and F2; ties take the lowest threshold; 0.5 and 0 with none."""
    agg = sweep.agg(
        F.min(F.struct(-F.col("f1"), F.col("threshold"))).alias("_b1"),
        F.min(F.struct(-F.col("f2"), F.col("threshold"))).alias("_b2"),
    )
    return agg.select(
        F.coalesce(F.col("_b1.threshold"), F.lit(0.5)).alias("f1_threshold"),
        F.coalesce(-F.col("_b1.col1"), F.lit(0.0)).alias("best_f1"),
        F.coalesce(F.col("_b2.threshold"), F.lit(0.5)).alias("f2_threshold"),
        F.coalesce(-F.col("_b2.col1"), F.lit(0.0)).alias("best_f2"),
    )


def _selection(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    at_threshold = ["f1", "f2", "precision", "recall"]
    best = F.min(F.struct(-F.col("f1"), "threshold", *[F.col(m).alias(f"at_{m}") for m in at_threshold]))
    found = threshold_sweep(rows, keys).groupBy(*keys).agg(
        best.alias("best"), F.sum("_pos").alias("positives"), F.sum(F.col("_pos") * F.col("precision")).alias("area"))
    return found.select(*keys, *[F.coalesce(F.col(f"best.at_{m}"), F.lit(0.0)).alias(m) for m in at_threshold],
                        F.when(F.col("positives") > 0, F.col("area") / F.col("positives")).otherwise(0.0).alias("average_precision"))


def selection_metrics(rows: DataFrame) -> dict[str, float]:
    """Average precision, and F1, F2, precision and recall at the F1-best threshold, of (label, score) rows.

    One aggregation over the distinct scores; 0 without a leaver.
    """
    return _selection(rows).first().asDict()


def selection_metrics_by(rows: DataFrame, key: str) -> dict:
    """``selection_metrics`` of the rows of each value of ``key``, all measured together."""
    return {found.pop(key): found for found in (r.asDict() for r in _selection(rows, [key]).collect())}


def roc_auc(rows: DataFrame, keys: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half; NULL with one class."""
    keys = list(keys)
    cum = cumulative_from_top(counts if counts is not None else score_counts(rows, keys), keys)
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        # negatives strictly below a score = all negatives - those at or above it
        F.sum(F.col("pos").cast("double") * (-F.col("cum_neg") + F.col("neg") / 2.0)).alias("_partial"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = (F.col("_partial") + pairs) / pairs
    return agg.select(
        *keys,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc.cast("double")).alias("auc"),
    )


def average_precision(sweep: DataFrame) -> DataFrame:
    """Step-wise area under the precision-recall curve: sum of recall gains times precision."""
    agg = sweep.agg(F.sum("_pos").alias("_p"), F.sum(F.col("_pos") * F.col("precision")).alias("_s"))
    return agg.select(F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).cast("double").alias("ap"))


def confusion(rows: DataFrame, threshold: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Confusion counts at ``threshold`` with precision, recall and F1 (0 on zero denominators)."""
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    agg = rows.groupBy(*keys).agg(
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(pred & pos).alias("tp"),
    )
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(*keys, "tn", "fp", "fn", "tp", p.alias("precision"), r.alias("recall"), f_beta(p, r, 1.0).alias("f1"))


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = f_beta(p0, r0, 1.0), f_beta(p1, r1, 1.0)
    s0, s1 = tn + fp, tp + fn

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n), _ratio(f0 * s0 + f1 * s1, n), n),
    )
    return conf.select(F.inline(rows))


# Means from which a Poisson draw uses the normal expansion; its error is below one count there.
LARGE_MEAN = 100


def _poisson_counts(mean, key):
    """One Poisson draw per row, made from the row's 64-bit ``key`` alone (the same under any partitioning).

    Small means invert the distribution function at a uniform number, all rows
    of the batch at once; large means shift and scale a normal number, with a
    correction for skewness.
    """
    import numpy as np
    import pandas as pd

    mean = mean.to_numpy(dtype=float)
    bits = key.to_numpy(dtype=np.int64).view(np.uint64)
    draws = np.zeros(len(mean), dtype=np.int64)

    small = np.flatnonzero((mean > 0) & (mean < LARGE_MEAN))
    uniform = ((bits[small] >> np.uint64(11)) + 0.5) / 2.0**53
    chance = np.exp(-mean[small])
    below = chance.copy()
    count = 0
    while len(small):
        # A chance this small past the mean no longer moves the sum.
        above = (uniform > below) & ((count < mean[small]) | (chance > 1e-17))
        small, uniform, chance, below = small[above], uniform[above], chance[above], below[above]
        count += 1
        draws[small] = count
        chance = chance * mean[small] / count
        below = below + chance

    large = np.flatnonzero(mean >= LARGE_MEAN)
    first = ((bits[large] >> np.uint64(32)) + 0.5) / 2.0**32
    second = (bits[large] & np.uint64(0xFFFFFFFF)) / 2.0**32
    normal = np.sqrt(-2 * np.log(first)) * np.cos(2 * np.pi * second)
    draws[large] = np.rint(mean[large] + np.sqrt(mean[large]) * normal + (normal**2 - 1) / 6)
    return pd.Series(draws)


def bootstrap(rows: DataFrame, threshold: Column, replicates: int = 200, seed: int = 42,
              min_rows: int = 20, wide_width: float = 0.15) -> DataFrame:
    """Bootstrap intervals of AUC and F1 at ``threshold`` (Poisson bootstrap, one-class replicates skipped).

    Resampling with Poisson(1) weights per row, the rows that share a score
    and label are interchangeable and their total weight is Poisson(count).
    So each replicate draws one Poisson count per (score, label) cell from
    the per-score counts - the same distribution as resampling rows, with
    work that follows the number of distinct scores, not rows.  Draws are
    seeded by a hash of (score, label, replicate, seed).
    """
    from pyspark.sql.functions import pandas_udf

    from ..session import ensure_workers_import

    ensure_workers_import(rows.sparkSession)
    draw = pandas_udf(_poisson_counts, "long")
    n_rows = rows.agg(F.count(F.lit(1))).scalar()
    cells = score_counts(rows).select(
        "score", "pos", "neg", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    )
    counts = cells.select(
        "replicate", "score",
        draw(F.col("pos"), F.xxhash64(F.col("score"), F.lit(1), F.col("replicate"), F.lit(seed))).alias("pos"),
        draw(F.col("neg"), F.xxhash64(F.col("score"), F.lit(0), F.col("replicate"), F.lit(seed))).alias("neg"),
    ).filter((F.col("pos") > 0) | (F.col("neg") > 0))
    aucs = roc_auc(None, ["replicate"], counts=counts)
    pred = F.col("score") >= threshold
    f1s = counts.groupBy("replicate").agg(
        F.sum(F.when(pred, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(pred, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(pred, 0).otherwise(F.col("pos"))).alias("fn"),
    )
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    per_rep = aucs.join(f1s.select("replicate", f_beta(p, r, 1.0).alias("f1")), "replicate").filter(F.col("auc").isNotNull())
    summary = per_rep.agg(
        F.count(F.lit(1)).alias("kept"),
        F.avg("auc").alias("auc_mean"),
        F.percentile("auc", [0.025, 0.975]).alias("_a"),
        F.avg("f1").alias("f1_mean"),
        F.percentile("f1", [0.025, 0.975]).alias("_f"),
    )
    ok = (n_rows >= min_rows) & (F.col("kept") > 0)
    return summary.select(
        F.when(ok, F.col("kept")).otherwise(F.lit(0)).cast("bigint").alias("kept"),
        F.when(ok, F.col("auc_mean")).alias("auc_mean"),
        F.when(ok, F.col("_a")[0]).alias("auc_low"),
        F.when(ok, F.col("_a")[1]).alias("auc_high"),
        F.when(ok, F.col("f1_mean")).alias("f1_mean"),
        F.when(ok, F.col("_f")[0]).alias("f1_low"),
        F.when(ok, F.col("_f")[1]).alias("f1_high"),
        F.coalesce(ok & ((F.col("_a")[1] - F.col("_a")[0]) > wide_width), F.lit(False)).alias("wide"),
    )


def score_percentiles(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Exact interpolated percentiles of non-NULL scores, from their ``score_counts``, as one array ``edges``.

    Each distinct score covers a run of positions in the sorted rows, known
    from the running counts; a percentile lies between the scores at the two
    positions around it.  No task holds more than one bucket of scores.
    """
    n = counts.agg(F.sum(F.col("pos") + F.col("neg"))).scalar()
    first = n - F.col("cum_pos") - F.col("cum_neg")
    spans = cumulative_from_top(counts).select(
        "score", first.alias("first"), (first + F.col("pos") + F.col("neg") - 1).alias("last"), n.alias("n"))

    def at(position: Column) -> Column:
        return F.max(F.when(position.between(F.col("first"), F.col("last")), F.col("score")))

    places = [F.lit(p) * (F.col("n") - 1) for p in probs]
    found = spans.agg(F.max("n").alias("n"), *[at(F.floor(x)).alias(f"_l{i}") for i, x in enumerate(places)],
                      *[at(F.ceil(x)).alias(f"_h{i}") for i, x in enumerate(places)])
    edges = []
    for i, x in enumerate(places):
        low, high = F.col(f"_l{i}"), F.col(f"_h{i}")
        edges.append(F.when(low == high, low).otherwise((F.ceil(x) - x) * low + (x - F.floor(x)) * high))
    return found.select(F.array(*edges).alias("edges"))


def reliability_bins(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score and positive rate per score-quantile bin (equal scores share a bin; NULL scores have none)."""
    counts = score_counts(rows.filter(F.col("score").isNotNull()))
    bin_number = F.lit(0)
    if bins > 1:
        edges = score_percentiles(counts, [i / bins for i in range(1, bins)]).scalar()
        bin_number = sum(((edges[i] < F.col("score")).cast("int") for i in range(bins - 1)), bin_number)
    n = F.col("pos") + F.col("neg")
    total = F.sum(n)
    return counts.withColumn("bin", bin_number.cast("int")).groupBy("bin").agg(
        total.alias("rows"), (F.sum(F.col("score") * n) / total).alias("mean_score"),
        (F.sum("pos") / total).cast("double").alias("positive_rate"))


def brier(rows: DataFrame) -> DataFrame:
    """Row count and mean squared difference between score and label."""
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))


def segment_of() -> Column:
    """First populated of job property, division and department, else 'Unknown'."""
    return F.coalesce(F.col("job_property"), F.col("division"), F.col("department"), F.lit("Unknown"))


def segment_metrics(rows: DataFrame, threshold: Column, min_rows: int = 20) -> DataFrame:
    """Per segment: rows, base rate, AUC, and precision/recall/F1 at ``threshold``; largest first."""
    seg = rows.withColumn("segment", segment_of())
    base = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), F.avg("label").cast("double").alias("base_rate"))
    auc = roc_auc(seg, ["segment"]).select("segment", "auc")
    conf = confusion(seg, threshold, ["segment"]).select("segment", "precision", "recall", "f1")
    joined = base.filter(F.col("rows") >= min_rows).join(auc, "segment").join(conf, "segment")
    order = Window.orderBy(F.col("rows").desc(), F.col("segment"))
    return joined.select(
        F.row_number().over(order).cast("int").alias("rank"), "segment", F.col("rows").cast("bigint"),
        "base_rate", "auc", "precision", "recall", "f1",
    )


def approx_roc_auc(rows: DataFrame, keys: Sequence[str], resolution: int = 20000) -> DataFrame:
    """AUC per group from scores rounded down to a fixed grid of ``resolution`` cells.

    Pairs inside one cell count half, which bounds the error by half the
    share of pairs sharing a cell; scores on a coarser grid are exact.
    The work is one aggregation to (group, cell) counts.
    """
    cell = (F.floor(F.col("score") * resolution + 1e-9) / resolution).alias("score")
    gridded = rows.select(*keys, "label", cell)
    return roc_auc(gridded, keys)


def isotonic_calibration(rows: DataFrame):
    """Non-decreasing step function of score fitted to labels by least squares (pool adjacent violators).

    Rows are first aggregated per distinct score; MLlib's isotonic
    regression then fits the weighted per-score means.  Returns the
    per-score table and the fitted model.
    """
    from pyspark.ml.regression import IsotonicRegression

    per_score = rows.groupBy("score").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives")
    ).withColumn("_rate", F.col("positives") / F.col("rows")).withColumn("_w", F.col("rows").cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="_rate", weightCol="_w", isotonic=True).fit(per_score)
    return model.transform(per_score).select(
        "score", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("calibrated"),
    ), model
