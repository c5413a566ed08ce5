"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in random, repeatable order.  A
document's virtual finish time is the number of words its source has served
up to its end, divided by the source's target; serving all queues in order
of virtual time keeps every source's share on target at any moment, and the
total budget is reached at virtual time 1, where the mix ends.  A source may
be served several times over, up to ``most_repeats``.

Null and empty texts have size 0 and are never taken.  A null source is a
source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .running import running_total, shuffled_position
from .storage import settle
from .words import word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size",
                   weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: source_size and target, in words.

    Weights go to the sources by code point, null last, repeating.  Targets
    share the total of all sizes by weight.  None exceeds ``most_repeats``
    times its source; what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col(source).asc_nulls_last())
    totals = sizes.groupBy(source).agg(F.sum(size).cast("double").alias("source_size"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    totals = totals.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "_most", most_repeats * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight.  `_level` is the target per unit of
    # weight if exactly the sources before this one are at their limit; the true level is the largest.
    ranked = Window.orderBy(F.col("_most") / F.col("_weight"), F.col(source).asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    from_here = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(from_here)
    levels = totals.withColumn("_level", level)
    return levels.withColumn("_level", F.max("_level").over(everything)).select(
        source, F.col("source_size").cast("long").alias("source_size"),
        F.least("_most", F.col("_level") * F.col("_weight")).alias("target"))


def fair_queue(docs: DataFrame, key: str, source: str, size: str, weights: Sequence[float] = WEIGHTS,
               most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Columns key, source, size, source_size, target, served and taken for every document.

    ``served`` is the number of the source's words that stand before the
    document.  ``taken`` counts the words that fall before the end of the
    mix over all repeats; the document at the end is cut there.
    """
    sizes = settle(docs.select(key, source, F.col(size).cast("long").alias(size)))
    targets = source_targets(sizes, source, size, weights, most_repeats).withColumnRenamed(source, "_name")
    queued = running_total(sizes.withColumn("_position", shuffled_position(key, seed=seed)), source, "_position", key, size, "served")
    budget = F.floor("target")
    taken = sum(
        (F.least(F.col(size), F.greatest(F.lit(0), budget - F.col("served") - turn * F.col("source_size")))
         for turn in range(most_repeats)), F.lit(0))
    return (
        queued.join(targets, F.col(source).eqNullSafe(F.col("_name")))
        .select(key, source, size, "source_size", "target", "served", taken.cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The rows of the mix, repeats included, in the order of their virtual finish times.

    Documents stay whole: the one at the end of a source's mix is served if
    at least half of it falls before the end.
    """
    sized = docs.select(key, source, word_count(text).alias("_size"))
    turns = F.round(F.col("taken") / F.col("_size")).cast("int")
    queue = (
        fair_queue(sized, key, source, "_size", weights, most_repeats, seed).filter("taken > 0")
        .groupBy(F.col(key).alias("_key")).agg(
            F.max(turns).alias("_turns"), F.max((F.col("served") + F.col("_size")) / F.col("target")).alias("_finish"),
            F.max(F.col("source_size") / F.col("target")).alias("_lap"))
        .filter("_turns > 0")
    )
    turn = F.explode(F.sequence(F.lit(0), F.col("_turns") - 1)).alias("_turn")
    return (
        docs.join(queue, F.col(key) == F.col("_key")).select(*docs.columns, "_finish", "_lap", turn)
        .orderBy(F.col("_finish") + F.col("_turn") * F.col("_lap")).select(*docs.columns)
    )
