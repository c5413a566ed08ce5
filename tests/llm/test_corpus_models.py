"""Source divergence, text scoring and whitening against plain computations over all rows, with odd rows included.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.llm import jobs, source_divergence, text_scoring, whitening

SCHEMA = "doc_id long, text string, lang string, source string, batch int, counts string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["The", "the", "of", "Straße", "ÉTÉ", "été", "x1y", "don't", "a_b", "　gap", "word"] + [f"w{chr(97 + i)}" for i in range(20)]
    out = [None, "", " \n\t", "123 --", "one", "a" * 70_000]
    out += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    return out + [" ".join(rng.choice(words) for _ in range(3000)), out[-1], out[-1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    langs, sources = ["en", "de", None, "fr"], [None, "", "b", "a", "ä", "z"]
    rows = [(i, t, langs[i % 4] if i % 97 else "only", sources[i % 5], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(9999, None, "empty", "a", 0, "x"), (9998, "rare", "empty", "b", 0, "x")], SCHEMA)


def expected_divergence(tmp_path, docs):
    path = os.path.join(tmp_path, "documents.parquet")
    docs.select("doc_id", "text", "lang", "source").toPandas().to_parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(jobs.SOURCE_DIFFERENCES_SQL).fetchall())


def test_divergence_matches_sql(docs, tmp_path):
    want = expected_divergence(tmp_path, docs)
    assert {row[2] for row in want} == {"pair", "term"} and any(row[0] == "empty" and row[4] == 0 for row in want)
    assert sorted(map(tuple, source_divergence.divergence(docs).collect())) == want


def test_divergence_in_small_blocks_of_terms_and_sources(docs, tmp_path, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 20)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
    assert sorted(map(tuple, source_divergence.divergence(docs).collect())) == expected_divergence(tmp_path, docs)


def test_count_tree_matches_dense_matrix(monkeypatch):
    monkeypatch.setattr(source_divergence, "AT_ONCE", 7)
    rng = np.random.default_rng(5)
    for rows, width, share in ((1, 1, 1.0), (2, 9, 0.3), (13, 50, 0.05), (9, 3, 0.9), (5, 40, 0.0)):
        unseen, prices = rng.integers(1, 9, rows), rng.integers(10, 99, (rows, width))
        filled = rng.random((rows, width)) < share
        at = np.argwhere(filled)
        tree = source_divergence.CountTree(at[:, 0], at[:, 1], prices[filled], unseen, width)
        dense = np.where(filled, prices, unseen[:, None])
        want = np.abs(dense[:, None] - dense[None]).sum(axis=2)
        upper = np.triu_indices(rows, 1)
        assert (tree.distances()[upper] == want[upper]).all()


def test_text_scores_match_plain_counts(docs, texts):
    """Small batches and count ranges, so that every count comes from several of them."""
    rows = {r.doc_id: r.text for r in docs.collect()}
    fold = re.compile("[A-Z]")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", fold.sub(lambda m: m[0].lower(), t or "")) + [None] for i, t in rows.items()}
    counts = Counter(tuple(w[k:k + n]) for i, w in tokens.items() if i % 5 for n in (1, 2, 3) for k in range(len(w) - n + 1))
    total, kinds = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (kinds + 1))
        prior = text_scoring.CONCENTRATION[len(gram) - 2]
        return (counts[gram] + prior * probability(gram[1:])) / (counts[gram[:-1]] + prior)

    got = text_scoring.score_texts(docs, F.col("doc_id") % 5 != 0, batch_bytes=10_000, count_bytes=20_000).collect()
    assert len(got) == len(rows)
    for r in got:
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[t,] > 0 for t in w), total)
        assert r.base_score == pytest.approx(sum(math.log10(probability((t,))) for t in w))
        assert r.score == pytest.approx(sum(math.log10(probability(tuple(w[max(0, k - 2):k + 1]))) for k in range(len(w))))


def test_text_scores_without_rows_or_training_texts(spark, docs):
    assert text_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {(r.base_score, r.score) for r in text_scoring.score_texts(docs, F.lit(None)).collect()} == {(0.0, 0.0)}


@pytest.mark.parametrize("values", [
    [1, 1, 1, 2, 2 + 1e-9, 5, 5, 9], [3] * 8, [0, 0, 0, 0, 1, 1, 2, 3], [1, 1 + 1e-12, 1 + 1e-6, 2, 3, 4, 5, 5 + 1e-7], [1e-9, 1, 2, 3, 4, 5, 6, 1e6], [0] * 8])
def test_eigenvectors_of_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0]
    matrix = (turn * np.array(values, dtype=float)) @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    scale = max(values) or 1
    assert np.abs(found - values).max() < 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale


def test_whitening_matches_direct_solution(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [5, 5, 3, 1, 0.5, 0.2] + 40).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), "x") for i in range(200)]
    odd = [(2000, None, "x"), (2001, [1.0] * 5 + [None], "x"), (2002, [math.nan] * 6, "x"), (2003, [math.inf] * 6, "x"), (2004, [], "x"), (2005, [1.0, 2.0], "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string")).toPandas()
    steps = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fit = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert (got["vec_id"].value_counts() == 4).all() and set(got["vec_id"]) == {r[0] for r in rows} and set(got["n"]) == {len(fit)}
    assert (got["identity_error"] < 1e-10).all()
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in rows]].to_numpy()
    want = (steps - fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(table * np.sign(table[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), (values / values.sum())[:-5:-1])
    deviation = ((len(fit) * steps - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert got.groupby("vec_id")["deviation"].first().loc[[r[0] for r in rows]].tolist() == deviation.tolist()


def test_whitening_of_no_and_of_equal_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(empty).count() == whitening.whiten(equal).count() == 0
