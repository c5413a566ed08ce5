"""Distinct counts, score percentiles, folds and attribution batches on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.operators import evaluation, roster


def test_distinct_employees_are_exact_when_few_and_close_when_many(spark):
    def company(name, distinct, copies):
        return spark.range(distinct * copies).select(
            F.lit(name).alias("company"), (F.col("id") % distinct).cast("string").alias("registry_number"))

    odd = spark.createDataFrame([("odd", ""), ("odd", None), ("odd", " 7 "), ("odd", "7"), ("none", None)],
                                "company string, registry_number string")
    rows = company("small", 99, 3).union(company("large", 60000, 2)).union(odd)
    got = {r["company"]: (r["lines"], r["employees"]) for r in roster.distinct_employees(rows).collect()}
    assert got["small"] == (297, 99)
    assert got["odd"] == (4, 2)
    assert got["none"] == (1, 0)
    assert got["large"][0] == 120000
    assert got["large"][1] == pytest.approx(60000, rel=0.05)


@pytest.mark.parametrize("scores", [[0.5], [0.1, 0.9], [0.2] * 7 + [0.4, 0.8], [i / 37 for i in range(38)]])
def test_score_percentiles_equal_sorted_rows(spark, scores):
    rows = spark.createDataFrame([(i % 2, s) for i, s in enumerate(scores)], "label int, score double")
    probs = [0.1, 0.25, 0.5, 0.9]
    got = evaluation.score_percentiles(evaluation.score_counts(rows), probs).first()["edges"]
    assert got == pytest.approx(list(np.quantile(scores, probs)))
