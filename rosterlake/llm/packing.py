"""Packing texts into padded batches with optimal length buckets.

Texts are cut into pieces of at most ``longest`` tokens.  The histogram of
piece lengths over the whole corpus has at most ``longest`` entries, so a
dynamic program finds the bucket boundaries that minimise the total padding
exactly.  Inside a bucket, batches hold as many pieces as fit the token
budget when all are padded to the bucket's boundary.

Rows of length 0 or null hold nothing to pack: they give no piece.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running_total, shuffled_position
from .storage import settle

LONGEST = 2048
BUCKETS = 8
BATCH_TOKENS = 65536


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bucket boundaries with the least total padding.

    ``lengths`` ascend.  ``cost[j]`` is the least padding of the first ``j``
    lengths; each round allows one more bucket.
    """
    length, count = np.asarray(lengths, dtype=float), np.asarray(counts, dtype=float)
    pieces, tokens = np.r_[0.0, np.cumsum(count)], np.r_[0.0, np.cumsum(count * length)]
    n = len(length)
    cost, choices = np.r_[0.0, np.full(n, np.inf)], []
    for _ in range(min(buckets, n)):
        new, choice = cost.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            total = cost[:j] + length[j - 1] * (pieces[j] - pieces[:j]) - (tokens[j] - tokens[:j])
            i = int(np.argmin(total))
            if total[i] < new[j]:
                new[j], choice[j] = total[i], i
        cost = new
        choices.append(choice)
    found, j = [], n
    for choice in reversed(choices):
        if j and choice[j] >= 0:
            found.append(int(length[j - 1]))
            j = int(choice[j])
    return found[::-1]


def pack(docs: DataFrame, key: str, length: str, longest: int = LONGEST, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, seed: int = 0) -> DataFrame:
    """One row per piece: key, piece, first_token, n_tokens, bucket, batch and padding.

    ``piece`` numbers a text's pieces from 0 and ``first_token`` says where
    each begins.  ``bucket`` is the padded length, ``batch`` numbers the
    bucket's batches.  Pieces are shuffled repeatably inside their bucket.
    """
    starts = F.explode(F.sequence(F.lit(0), F.col(length).cast("long") - 1, F.lit(longest)))
    pieces = settle(
        docs.filter(F.col(length) > 0).select(key, F.col(length).alias("_length"), starts.alias("first_token"))
        .select(key, (F.col("first_token") / longest).cast("int").alias("piece"), F.col("first_token").cast("long").alias("first_token"),
                F.least(F.lit(longest), F.col("_length") - F.col("first_token")).cast("long").alias("n_tokens"))
    )
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most `longest` rows
    bounds = best_boundaries([r["n_tokens"] for r in histogram], [r["count"] for r in histogram], buckets) or [longest]
    bucket = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("n_tokens")), 1)
    placed = pieces.withColumns({"bucket": bucket, "_one": F.lit(1), "_position": shuffled_position(key, "piece", seed=seed)})
    room = F.greatest(F.lit(1), F.floor(batch_tokens / F.col("bucket")))
    return running_total(placed, "bucket", "_position", key, "_one", "_before").select(
        key, "piece", "first_token", "n_tokens", "bucket", F.floor(F.col("_before") / room).alias("batch"),
        (F.col("bucket") - F.col("n_tokens")).alias("padding"))
