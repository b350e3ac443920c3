"""Index jobs: analysis of the stored documents and of the search log.

Inputs are the targets after a full load, derived from the source tables.
``index_build`` and ``person_index_build`` write postings, vocabulary and
field statistics as tables; the last two are counted from the written postings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.operators import index
from kinodex.plans import sync
from kinodex.plans.catalog import snapshot_catalog
from kinodex.plans.targets import loaded_targets, new_store
from kinodex.session import fresh_folder, run_concurrently, staged
from kinodex.sources.tables import read_catalog, read_table

TOKEN_COLUMNS = ("id", "field", "entry", "position", "token")


def movie_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.tokens(loaded_targets(spark, source_dir)["movies"], index.MOVIE_FIELDS)


def tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word tokens of every text value of the stored movie documents."""
    return movie_tokens(spark, source_dir).select(*TOKEN_COLUMNS)


def stems_english(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.english_stems(movie_tokens(spark, source_dir).select("token").distinct())


def stems_russian(spark: SparkSession, source_dir: str) -> DataFrame:
    stems = stems_english(spark, source_dir).select("stem").distinct()
    return index.russian_terms(stems)


def postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.postings(loaded_targets(spark, source_dir)["movies"], index.MOVIE_FIELDS)


def vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.vocabulary(postings(spark, source_dir))


def field_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.field_statistics(postings(spark, source_dir))


def query_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.query_terms(read_table(spark, source_dir, "search_requests"))


@dataclass(frozen=True)
class SegmentedIndex:
    """A written index that grows by segments, oldest first.

    A segment's folder is never changed. It holds the ``postings`` of the documents it
    brought, the ids it ``replaced``, and what it added to the counts of the
    ``vocabulary`` and of each field (``sizes``), less what the replaced documents
    had there. The first segment is a whole index and replaces nothing.
    """

    segments: tuple[str, ...]

    def _read(self, spark: SparkSession, table: str, segments: Iterable[str]) -> DataFrame:
        return spark.read.parquet(*[f"{s}/{table}" for s in segments])

    def postings(self, spark: SparkSession) -> DataFrame:
        """Postings of each document's newest version."""
        first, *later = self.segments
        found = spark.read.parquet(f"{first}/postings")
        if not later:
            return found
        numbered = lambda table: [spark.read.parquet(f"{s}/{table}").withColumn("segment", F.lit(i)) for i, s in enumerate(later, 1)]
        newest = reduce(DataFrame.unionByName, numbered("replaced")).groupBy(F.col("id").alias("replaced")).agg(F.max("segment").alias("newest"))
        rows = reduce(DataFrame.unionByName, numbered("postings"), found.withColumn("segment", F.lit(0)))
        stale = (F.col("id") == F.col("replaced")) & (F.col("segment") < F.col("newest"))
        return rows.join(newest, stale, "left_anti").select(*found.columns)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        if len(self.segments) == 1:
            return self._read(spark, "vocabulary", self.segments)
        return index.sum_vocabulary(self._read(spark, "vocabulary", self.segments))

    def field_statistics(self, spark: SparkSession) -> DataFrame:
        """Statistics as the newest segment wrote them."""
        return self._read(spark, "field_statistics", self.segments[-1:])


def write_index(spark: SparkSession, docs: DataFrame, fields, folder: str, analyzer: index.Analyzer = index.STANDARD) -> SegmentedIndex:
    """Write postings, vocabulary and statistics of ``docs`` under ``folder``."""
    paths = {name: f"{folder}/{name}" for name in ("postings", "vocabulary", "field_statistics")}
    index.postings(docs, fields, analyzer).write.parquet(paths["postings"])
    post = spark.read.parquet(paths["postings"])
    run_concurrently(
        lambda: index.vocabulary(post).write.parquet(paths["vocabulary"]),
        lambda: index.field_statistics(post).write.parquet(paths["field_statistics"]),
    )
    return SegmentedIndex((folder,))


def index_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the movies index and return its field statistics."""
    built = write_index(spark, loaded_targets(spark, source_dir)["movies"], index.MOVIE_FIELDS, fresh_folder(spark, "movies-index"))
    return built.field_statistics(spark)


def person_index_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the persons index (names and film titles) and return its field statistics."""
    built = write_index(spark, loaded_targets(spark, source_dir)["persons"], index.PERSON_FIELDS, fresh_folder(spark, "persons-index"))
    return built.field_statistics(spark)


def refresh_index(
    spark: SparkSession, current: SegmentedIndex, upserted: DataFrame, fields, folder: str,
    replaced_ids: DataFrame | None = None, merge_after: int = 16,
) -> SegmentedIndex:
    """The index after ``upserted`` documents replaced or joined the target.

    Writes one segment with the new versions' postings; old postings stay where they
    are. ``replaced_ids`` (by default the upserted ones) lose their earlier postings.
    After ``merge_after`` segments, the live postings are written anew as one.
    """
    out = {name: f"{folder}/{name}" for name in ("postings", "replaced", "vocabulary", "field_statistics")}
    run_concurrently(
        lambda: index.postings(upserted, fields).write.parquet(out["postings"]),
        lambda: (replaced_ids if replaced_ids is not None else upserted).select("id").distinct().write.parquet(out["replaced"]),
    )
    gone = current.postings(spark).join(spark.read.parquet(out["replaced"]), "id", "left_semi")
    come = spark.read.parquet(out["postings"])
    change = staged(come.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1))), "index-change")
    index.vocabulary_change(change).write.parquet(out["vocabulary"])
    refreshed = SegmentedIndex((*current.segments, folder))
    index.updated_statistics(current.field_statistics(spark), change, refreshed.vocabulary(spark)).write.parquet(out["field_statistics"])
    if len(refreshed.segments) <= merge_after:
        return refreshed
    merged = f"{folder}/merged"
    run_concurrently(*[
        (lambda name=name: getattr(refreshed, name)(spark).write.parquet(f"{merged}/{name}")) for name in ("postings", "vocabulary", "field_statistics")
    ])
    return SegmentedIndex((merged,))


def index_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index of the full load, refreshed with the documents one incremental pass upserted."""
    store = new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, source_dir), sync.FULL)
    built = write_index(spark, sync.current_target(spark, store, "movies"), index.MOVIE_FIELDS, fresh_folder(spark, "movies-index"))
    current = snapshot_catalog(spark, source_dir)
    sync.run_pass(spark, store, current, sync.INCREMENTAL)
    upserted = store.accepted_documents(spark, store.current(spark), "movies")
    return refresh_index(spark, built, upserted, index.MOVIE_FIELDS, fresh_folder(spark, "movies-index")).field_statistics(spark)
