"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group's rows are ordered by a random 63-bit number; its leading bits name the part that a task works on.
PARTS_BITS = 12


def shuffled_position(*keys: Column | str, seed: int = 0) -> Column:
    """A repeatable random position (0 to 2**63 - 1) for a row with these keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def running_total(df: DataFrame, group: str, position: str, tie: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come before each row.

    Rows are ordered by ``position`` (from ``shuffled_position``), then
    ``tie``.  Totals of 4096 parts per group give each part its offset, so no
    task has to order a whole group.  Null groups are a group of their own.
    """
    parted = df.withColumn("_part", F.shiftright(position, 63 - PARTS_BITS))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parted.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
        .select(F.col(group).alias("_group"), F.col("_part").alias("_at"),
                F.coalesce(F.sum("_sum").over(before.partitionBy(group)), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(group, "_part").orderBy(position, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")))
        .withColumn(name, F.col("_inside") + F.col("_offset"))
        .drop("_part", "_inside", "_group", "_at", "_offset")
    )
