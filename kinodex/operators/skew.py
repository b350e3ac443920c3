"""Joins that split hot keys off the shuffle.

One key may hold a large share of a table (a prolific person's credits). In
a sort-merge join all its rows meet in one task. ``join_splitting_hot_keys``
finds the keys holding more than ``1 / max_hot`` of the rows (so at most
``max_hot`` keys), joins their rows against a broadcast of only the matching rows of
the other side, and joins all other rows with the usual shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, max_hot: int = 32) -> list:
    """Keys holding more than 1/max_hot of the rows of ``df`` (at most max_hot).

    Frequent-item counters, a few dozen per task, name every such key and some others;
    only these are then counted, so no keys are shuffled.
    """
    keys = df.select(F.col(key).cast("string").alias("_key"))
    frequent = [k for k in keys.freqItems(["_key"], 1 / max_hot).first()[0] if k is not None]
    if not frequent:
        return []
    counts = keys.groupBy(F.when(F.col("_key").isin(frequent), F.col("_key")).alias("_key")).count().collect()
    n = sum(r["count"] for r in counts)
    return [r["_key"] for r in sorted(counts, key=lambda r: (-r["count"], r["_key"] or "")) if r["_key"] is not None and r["count"] * max_hot > n]


def join_splitting_hot_keys(
    big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner",
    max_hot: int = 32, hot: list | None = None,
) -> DataFrame:
    """``big.join(small, big[big_key] == small[small_key], how)`` with hot keys split off.

    ``how`` is inner, left, left_semi or left_anti (the big side is kept).
    ``hot`` may pass keys found earlier (for example on the unfiltered
    table), as values or columns; any list gives the same result.
    """
    cond = F.col(big_key) == F.col(small_key)
    hot = hot if hot is not None else hot_keys(big, big_key, max_hot)
    if not hot:
        return big.join(small, cond, how)
    is_hot = F.coalesce(F.col(big_key).isin(hot), F.lit(False))
    cold = big.where(~is_hot).join(small, cond, how)
    hot_side = F.broadcast(small.where(F.col(small_key).isin(hot)))
    return cold.unionByName(big.where(is_hot).join(hot_side, cond, how))
