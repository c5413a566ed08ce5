"""Reports, pivots, tuning and model options, on rows worked out by hand or against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterlake.operators import evaluation, features, forecast, pay_ranges
from rosterlake.plans import evaluation as evaluation_jobs
from rosterlake.plans import features as feature_jobs
from rosterlake.plans import incremental
from rosterlake.plans.roster import load_roster
from rosterlake.sources.tables import read_table


def test_spread_pivot_orders_levels_and_drops_empty_ones(spark):
    pay = spark.createDataFrame(
        [("L", "Z1", "10", 100.0, 120.0, 140.0), ("M", "Z1", "10", 100.0, 120.0, 160.0), ("L", "Z1", "9", 10.0, 20.0, 30.0),
         ("L", "Z2", "10", 0.0, 1.0, 5.0), ("L", "Z2", "11", None, None, 5.0)],
        "location string, pay_zone string, ref_level string, p25 double, p50 double, p75 double")
    matrix = pay_ranges.spread_pivot(pay)
    assert matrix.columns == ["pay_zone", "9", "10"]
    assert [tuple(r) for r in matrix.collect()] == [("Z1", 20.0, 50.0), ("Z2", None, 5.0)]


def test_tuning_reports_the_error_of_the_scales_it_picks(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(30)]
    values = [float(20 + i % 7 + (i // 12) * 3) for i in range(30)]
    rows = [("A", "hires", m, v) for m, v in zip(months, values)]
    rows += [("idle", "hires", m, 0.0) for m in months] + [("new", "hires", m, 5.0) for m in months[:2]]
    tuned = forecast.tune(spark.createDataFrame(rows, "company string, metric string, month date, y double"), n_trials=5).collect()
    assert [r["company"] for r in tuned] == ["A"]
    numbers = np.array([m.year * 12 + m.month - 1 for m in months])
    again = forecast.fit_additive(numbers, np.array(values), 0, tuned[0]["changepoint_prior_scale"], tuned[0]["seasonality_prior_scale"])
    assert tuned[0]["mse"] == pytest.approx(again["mse"])
    assert tuned[0]["trials"] == 5


def test_metrics_at_the_best_threshold_match_plain_python(spark, small_dir):
    rows = evaluation_jobs.labelled_scores(spark, small_dir).select("label", "score").toPandas()
    got = {r["metric"]: r["value"] for r in evaluation_jobs.score_by_metric(spark, small_dir).collect()}
    label, score = rows["label"].to_numpy(), rows["score"].to_numpy()
    others = np.sort(score[label == 0])
    lower, upto = (np.searchsorted(others, score[label == 1], side) for side in ("left", "right"))
    assert got["roc_auc"] == pytest.approx((lower + upto).mean() / 2 / len(others))
    points = []
    for threshold in np.unique(score):
        hits = int(label[score >= threshold].sum())
        precision, recall = hits / int((score >= threshold).sum()), hits / int(label.sum())
        f = [(1 + b * b) * precision * recall / (b * b * precision + recall) if hits else 0.0 for b in (1, 2)]
        points.append((*f, precision, recall))
    best = max(p[0] for p in points)
    assert any(p[0] > best - 1e-9 and (got["f1"], got["f2"], got["precision"], got["recall"]) == pytest.approx(p) for p in points)
    gains = -np.diff([p[3] for p in points] + [0.0])
    assert got["average_precision"] == pytest.approx(sum(g * p[2] for g, p in zip(gains, points)))


def test_candidates_get_every_input_and_one_indicator_per_known_value(spark, tiny_dir):
    folded = {(r["column"], r["value"]): r["folded_value"] for r in feature_jobs.fold_rare_categories(spark, tiny_dir).collect()}
    names = {f"{column}_{value}" for (column, _), value in folded.items()}
    got: dict = {}
    for r in feature_jobs.candidate_features(spark, tiny_dir).collect():
        got.setdefault(r["candidate_id"], {})[r["feature"]] = r["value"]
    candidates = read_table(spark, tiny_dir, "offer_candidates").collect()
    assert len(got) == len(candidates)
    for c in candidates:
        inputs = got[c["candidate_id"]]
        assert set(inputs) == names | set(feature_jobs.CANDIDATE_NUMERIC)
        assert inputs["age"] == (c["age"] or 0)
        assert inputs["log_salary"] == pytest.approx(math.log1p(c["nominal_salary"]) if c["nominal_salary"] is not None else 0)
        known = {f"{k}_{folded[k, c[k]]}" for k in features.CATEGORICAL if (k, c[k]) in folded and c[k].strip() not in ("", "(none)")}
        assert {name for name in names if inputs[name] == 1} == known


def test_random_split_keeps_the_share_of_leavers(spark):
    cohort = spark.range(5000).select(F.col("id").cast("string").alias("employee_id"), (F.col("id") % 5 == 0).cast("int").alias("label"))
    sizes = {(r["label"], r["split"]): r["count"] for r in features.random_split(cohort).groupBy("label", "split").count().collect()}
    assert sizes[1, "train"] == pytest.approx(800, abs=3) and sizes[0, "train"] == pytest.approx(3200, abs=3)
    assert sum(sizes.values()) == 5000


@pytest.mark.parametrize("mean", [1.0, 7.0, 99.0, 100.0, 5000.0])
def test_poisson_draws_have_the_right_mean_and_spread(mean):
    n = 200_000
    keys = pd.Series(np.random.default_rng(3).integers(-2**63, 2**63 - 1, n))
    draws = evaluation._poisson_counts(pd.Series(np.full(n, mean)), keys)
    assert draws.min() >= 0
    assert draws.mean() == pytest.approx(mean, abs=5 * math.sqrt(mean / n))
    assert draws.var() == pytest.approx(mean, rel=0.03)
    if mean == 1.0:
        assert [(draws == k).mean() for k in range(4)] == pytest.approx([math.exp(-1) / math.factorial(k) for k in range(4)], abs=0.005)
    # A row's draw does not depend on the rows beside it.
    assert evaluation._poisson_counts(pd.Series([0.0, mean]), keys[[5, 9]]).tolist() == [0, draws[9]]


def test_search_metrics_equal_the_reported_ones(spark, tiny_dir):
    found = evaluation.selection_metrics(evaluation_jobs.labelled_scores(spark, tiny_dir))
    reported = {r["metric"]: r["value"] for r in evaluation_jobs.score_by_metric(spark, tiny_dir).collect()}
    assert found == pytest.approx({metric: reported[metric] for metric in found})
    nobody_left = spark.createDataFrame([(0, 0.3), (0, 0.5)], "label int, score double")
    assert set(evaluation.selection_metrics(nobody_left).values()) == {0.0}


def test_departures_after_the_snapshot_change_nothing(spark):
    columns = [c for c in features.COHORT_COLUMNS if c not in ("hire_date", "snapshot_date", "label", "tenure_years")]
    people = [("2020-01-01", "2024-06-30"), ("2020-01-01", "2024-07-01"), ("2020-01-01", None), ("2024-07-01", None)]

    def cohort(rows):
        dated = spark.createDataFrame(rows, "hire_date string, departure_date string").select(
            F.to_date("hire_date").alias("hire_date"), F.to_date("departure_date").alias("departure_date"), *[F.lit("x").alias(c) for c in columns])
        found = features.attrition_cohort(dated, snapshot="2024-06-30").select("snapshot_date", "label", "tenure_years").collect()
        return sorted((str(r[0]), r[1], round(r[2], 6)) for r in found)

    assert cohort(people) == cohort([(h, d if d == "2024-06-30" else None) for h, d in people])
    assert [r[1] for r in cohort(people)] == [0, 0, 1]


def test_a_run_stopped_before_its_commit_is_merged_again(spark, tiny_dir, tmp_path, monkeypatch):
    out = str(tmp_path)
    last = incremental.default_cutoffs(spark, tiny_dir)[-1]
    writer = type(spark.range(1).write)
    append = writer.parquet

    def stop_at_log(self, path, *args, **kwargs):
        if path.endswith("commits"):
            raise KeyboardInterrupt
        return append(self, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(writer, "parquet", stop_at_log)
        incremental.merge_run(spark, tiny_dir, last, out)
    assert incremental.stored_roster(spark, tiny_dir, out).count() == 0
    assert incremental.merge_run(spark, tiny_dir, last, out) > 0
    assert incremental.merge_run(spark, tiny_dir, last, out) == 0
    keys = ["employee_id", "extract_id", "line_no"]
    stored = incremental.stored_roster(spark, tiny_dir, out).select(*keys)
    expected = load_roster(spark, tiny_dir).select(*keys)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
