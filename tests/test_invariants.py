"""Laws of the statistical operators, checked on rows made up in the tests against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rosterlake.operators import compensation as comp
from rosterlake.operators import evaluation as ev
from rosterlake.operators import forecast as fc


# ------------------------------------------------------------------ forecasts

def test_additive_fit_recovers_line_plus_cycle():
    months = np.arange(2015 * 12, 2015 * 12 + 72)
    cycle = np.array([5, 3, -2, -6, -4, 0, 2, 7, 4, -1, -5, -3], dtype=float)
    truth = 100 + 0.8 * (months - months[0]) + cycle[months % 12]
    r = fc.fit_additive(months, truth.copy(), periods=12)
    future = np.arange(months[-1] + 1, months[-1] + 13)
    truth_all = np.concatenate([truth, 100 + 0.8 * (future - months[0]) + cycle[future % 12]])
    span = truth.max() - truth.min()
    assert np.max(np.abs(r["value"] - truth_all)) <= 0.05 * span
    assert np.all(r["lower"] <= r["value"]) and np.all(r["value"] <= r["upper"])
    assert np.allclose(r["value"], r["trend"] + r["yearly"], atol=1e-6)


def test_forecast_job_laws(spark):
    rows = []
    rng = random.Random(3)
    for company in ["A", None]:
        for i in range(40):
            month = dt.date(2020 + i // 12, i % 12 + 1, 1)
            rows.append((company, "hires", month, float(10 + i % 12 + rng.random())))
    long = spark.createDataFrame(rows, "company string, metric string, month date, y double")
    out = fc.forecast(long, periods=6).toPandas()
    assert len(out) == 2 * (40 + 6)
    assert (out["lower"] <= out["value"]).all() and (out["value"] <= out["upper"]).all()
    assert np.allclose(out["value"], out["trend"] + out["yearly"], atol=1e-6)
    assert out.groupby(out["company"].fillna("∅"))["is_future"].sum().tolist() == [6, 6]


# --------------------------------------------------------------- tree shapley

def _value(tree, x, subset):
    def rec(node):
        if tree["left"][node] < 0:
            return tree["value"][node]
        f, left, right = tree["feature"][node], tree["left"][node], tree["right"][node]
        if f in subset:
            return rec(left if x[f] <= tree["threshold"][node] else right)
        return (tree["cover"][left] * rec(left) + tree["cover"][right] * rec(right)) / tree["cover"][node]
    return rec(0)


def _brute_shap(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        rest = [k for k in range(m) if k != i]
        for size in range(m):
            for s in itertools.combinations(rest, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (_value(tree, x, set(s) | {i}) - _value(tree, x, set(s)))
    return phi


def _brute_interaction(tree, x, m, i, j):
    rest = [k for k in range(m) if k not in (i, j)]
    total = 0.0
    for size in range(m - 1):
        for s in itertools.combinations(rest, size):
            s = set(s)
            w = math.factorial(size) * math.factorial(m - size - 2) / (2 * math.factorial(m - 1))
            total += w * (_value(tree, x, s | {i, j}) - _value(tree, x, s | {i}) - _value(tree, x, s | {j}) + _value(tree, x, s))
    return total


TREE_A = {"left": [1, 3, 5, -1, -1, -1, -1], "right": [2, 4, 6, -1, -1, -1, -1], "feature": [0, 1, 0, -1, -1, -1, -1],
          "threshold": [0.5, 0.3, 0.8, 0, 0, 0, 0], "value": [0, 0, 0, 1.0, -2.0, 3.0, 0.5],
          "cover": [100, 60, 40, 20, 40, 30, 10]}
TREE_B = {"left": [1, -1, 3, -1, -1], "right": [2, -1, 4, -1, -1], "feature": [2, -1, 1, -1, -1],
          "threshold": [0.4, 0, 0.6, 0, 0], "value": [0, 0.7, 0, -1.1, 2.2], "cover": [50, 20, 30, 10, 20]}


def _full_tree(depth, features, seed):
    """A tree whose every path has ``depth`` splits, with made-up thresholds, values and covers."""
    rng, inner, nodes = np.random.default_rng(seed), 2**depth - 1, 2**(depth + 1) - 1
    cover = np.zeros(nodes)
    cover[inner:] = rng.integers(1, 50, nodes - inner)
    for node in reversed(range(inner)):
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    leaf = [-1] * (nodes - inner)
    return {"left": [2 * n + 1 for n in range(inner)] + leaf, "right": [2 * n + 2 for n in range(inner)] + leaf,
            "feature": rng.integers(0, features, inner).tolist() + leaf, "threshold": rng.random(nodes).tolist(),
            "value": rng.normal(size=nodes).tolist(), "cover": cover.tolist()}


# ----------------------------------------------------------------- evaluation

def _made_up_scores(spark, n=400, seed=1, step=0.01):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rng.random() < 0.35 else 0
        score = min(1.0, max(0.0, round((rng.random() * 0.7 + 0.3 * label) / step) * step))
        rows.append((i, label, score))
    return rows, spark.createDataFrame(rows, "score_id long, label int, score double")


def test_auc_sweep_and_ap_match_brute_force(spark):
    rows, df = _made_up_scores(spark)
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    auc = ev.roc_auc(df).first()
    assert math.isclose(auc["auc"], pairs / (len(pos) * len(neg)), rel_tol=1e-12)
    sweep = {r["threshold"]: r for r in ev.threshold_sweep(df).collect()}
    ap, prev = 0.0, 0.0
    for t in sorted({s for _, _, s in rows}, reverse=True):
        tp = sum(1 for _, y, s in rows if s >= t and y == 1)
        fp = sum(1 for _, y, s in rows if s >= t and y == 0)
        assert (sweep[t]["tp"], sweep[t]["fp"]) == (tp, fp)
        precision, recall = tp / (tp + fp), tp / len(pos)
        assert math.isclose(sweep[t]["precision"], precision) and math.isclose(sweep[t]["recall"], recall)
        ap += (recall - prev) * precision
        prev = recall
    assert math.isclose(ev.average_precision(ev.threshold_sweep(df)).first()["ap"], ap, rel_tol=1e-9)


def test_one_class_and_empty_inputs(spark):
    one = spark.createDataFrame([(1, 1, 0.4), (2, 1, 0.7)], "score_id long, label int, score double")
    assert ev.roc_auc(one).first()["auc"] is None
    empty = spark.createDataFrame([], "score_id long, label int, score double")
    best = ev.best_threshold(ev.threshold_sweep(empty)).first()
    assert (best["f1_threshold"], best["best_f1"], best["f2_threshold"], best["best_f2"]) == (0.5, 0.0, 0.5, 0.0)


def test_grid_auc_within_bound(spark):
    rng = random.Random(5)
    rows = [(i, y, min(1.0, max(0.0, rng.gauss(0.45 + 0.15 * y, 0.2)))) for i, y in
            ((i, 1 if rng.random() < 0.3 else 0) for i in range(3000))]
    df = spark.createDataFrame(rows, "score_id long, label int, score double").withColumn("model_version", F.lit("m"))
    exact = ev.roc_auc(df).first()["auc"]
    approx = ev.approx_roc_auc(df, ["model_version"]).first()["auc"]
    assert abs(approx - exact) <= 0.002


def test_bootstrap_close_to_auc(spark):
    rows, df = _made_up_scores(spark, n=6000, seed=9, step=0.002)
    auc = ev.roc_auc(df).first()["auc"]
    out = ev.bootstrap(df, F.lit(0.5), replicates=200).first()
    assert out["kept"] == 200
    assert abs(out["auc_mean"] - auc) <= 0.005
    assert out["auc_low"] < auc < out["auc_high"]


def test_bootstrap_small_input_gives_nulls(spark):
    rows, df = _made_up_scores(spark, n=10)
    out = ev.bootstrap(df, F.lit(0.5), replicates=20).first()
    assert out["kept"] == 0 and out["auc_mean"] is None and out["wide"] is False


def test_isotonic_calibration_is_monotone_and_mean_preserving(spark):
    rows, df = _made_up_scores(spark, n=800, seed=4)
    table, _ = ev.isotonic_calibration(df)
    t = table.orderBy("score").toPandas()
    assert (np.diff(t["calibrated"].to_numpy()) >= -1e-12).all()
    assert t["calibrated"].between(0, 1).all()
    weighted = (t["calibrated"] * t["rows"]).sum() / t["rows"].sum()
    assert math.isclose(weighted, t["positives"].sum() / t["rows"].sum(), rel_tol=1e-9)


# ------------------------------------------------------------------ sketches

def test_approx_quantiles_within_rank_bound(spark):
    rng = random.Random(2)
    rows = [("hot", float(rng.randint(500, 3000))) for _ in range(20000)] + [("small", float(v)) for v in range(1, 51)]
    rows += [(None, None), ("empty", None)]
    df = spark.createDataFrame(rows, "company string, nominal_salary double")
    out = {r["company"]: r for r in comp.approx_quantiles(df, ["company"]).collect()}
    for company in ("hot", "small"):
        values = sorted(v for c, v in rows if c == company)
        n = len(values)
        for p, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = out[company][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
    assert out["empty"]["n"] == 0 and out["empty"]["p50"] is None


# ------------------------------------------------------------------ properties

def test_series_does_not_depend_on_partitioning(spark, small_dir):
    from rosterlake.plans.workforce import company_series

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, company_series(spark, small_dir).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, company_series(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_keyed_series_equals_filtered_series(spark, small_dir):
    from rosterlake.operators.series import monthly_workforce
    from rosterlake.plans.roster import load_roster

    roster = load_roster(spark, small_dir).cache()
    try:
        keyed = monthly_workforce(roster, ["company"])
        company = keyed.select("company").where(F.col("company").isNotNull()).first()["company"]
        one = monthly_workforce(roster.filter(F.col("company") == company), ["company"])
        a = sorted(map(tuple, keyed.filter(F.col("company") == company).collect()))
        b = sorted(map(tuple, one.collect()))
        assert a == b
    finally:
        roster.unpersist()


@pytest.mark.parametrize("population", ["leavers", "hires"])
def test_profile_shares_sum_to_hundred(spark, small_dir, population):
    from rosterlake.plans import compensation

    fn = compensation.leaver_profile if population == "leavers" else compensation.hire_profile
    total = fn(spark, small_dir).agg(F.sum("share_pct")).first()[0]
    assert math.isclose(total, 100.0, rel_tol=1e-9)


def test_narrowed_roster_keeps_the_same_winning_lines(spark, odd_dir):
    from rosterlake.plans.roster import load_roster

    columns = ["company", "hire_date", "departure_date", "departure_type"]
    keep = ["employee_id", *columns, "extract_id", "line_no"]
    narrow = sorted(map(tuple, load_roster(spark, odd_dir, columns).select(*keep).collect()), key=repr)
    full = sorted(map(tuple, load_roster(spark, odd_dir).select(*keep).collect()), key=repr)
    assert narrow == full
