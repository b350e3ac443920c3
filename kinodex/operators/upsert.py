"""Keyed upsert and ledger merges.

Targets are plain Parquet folders, so an upsert writes a new version of the
target: stored rows whose key is not among the changes, plus the changes.
Where the user's catalog offers ``MERGE INTO`` (Delta, Iceberg), the same
DataFrames feed a merge instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinodex.functions.ids import id_key
from kinodex.session import run_concurrently, staged


def upsert(current: DataFrame, changes: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """Insert new keys and replace whole rows of known keys; never deletes."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = current.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def untouched_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored documents whose ``id`` is not among the changes, as ``upsert`` keeps them.

    Documents are far larger than their ids, so only the ids are compared first. Then the
    shorter list picks the documents: of ids that stay, or of ids that go. Where it is
    short enough for Spark to broadcast, no document is shuffled.
    """
    old, new = stored.select(id_key("id").alias("key")), changes.select(id_key("id").alias("key"))
    stay, go = run_concurrently(
        lambda: staged(old.join(new, "key", "left_anti"), "ids-that-stay"), lambda: staged(old.join(new, "key", "left_semi"), "ids-that-go")
    )
    if stay.count() <= go.count():
        return stored.join(stay, id_key("id").eqNullSafe(F.col("key")), "left_semi")
    return stored.join(go, id_key("id") == F.col("key"), "left_anti")


def merge_first_wins(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Ledger union where an existing entry keeps its value (the older message wins)."""
    fresh = new.dropDuplicates(keys).join(old.select(*keys), keys, "left_anti")
    return old.unionByName(fresh.select(*old.columns))


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (last write wins)."""
    others = [c for c in df.columns if c not in key and c not in order]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *others)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + others]).select(*df.columns)
