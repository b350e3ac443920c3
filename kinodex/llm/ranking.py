"""Global positions in a sort order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinodex.session import staged


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """``(row, position)``: each row of ``df`` as a struct, and its place (from 0) in the order given.

    Rows are range-partitioned and sorted within partitions; a row's place is its
    partition's start plus its place there. Only one count per partition is
    summed up. The result is read from a stored table, so a retry never changes it.
    """
    placed = staged(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.struct("*").alias("row"), F.spark_partition_id().alias("slot"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")),
        "sorted",
    )
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("slot").count().select("slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "slot").select("row", (F.col("start") + F.col("place")).alias("position"))
