"""Catalogue jobs: documents, affected sets, audits and the change feed.

Each function takes a Spark session and the folder holding the source tables
(``film_work.parquet`` and so on) and returns a DataFrame. Parameters with a
time default to ``DEFAULT_SINCE``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.operators import changes, contracts, history, nesting
from kinodex.session import fresh_folder, staged
from kinodex.sources.tables import Catalog, read_catalog, read_table, write_catalog
from kinodex.sources.tables import load_sources as _load_sources

# Watermark used when a job is run without one: the start of 2024 (UTC).
DEFAULT_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def film_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested movies document per film, before validation."""
    return nesting.build_film_documents(read_catalog(spark, source_dir))


def genre_documents(spark: SparkSession, source_dir: str, since=None) -> DataFrame:
    """One document per genre; only rows modified after ``since`` when given."""
    return nesting.build_genre_documents(read_table(spark, source_dir, "genre"), since)


def person_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One persons document per person, films grouped by role."""
    return nesting.build_person_documents(read_catalog(spark, source_dir))


def films_matched_rows(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Changed films rebuilt only from joined rows that pass the change filter."""
    return nesting.build_film_documents_matched_rows(read_catalog(spark, source_dir), since)


def affected_films(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return changes.affected_films(read_catalog(spark, source_dir), since)


def affected_persons(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return changes.affected_persons(read_catalog(spark, source_dir), since)


def changed_rows(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE, table: str = "film_work") -> DataFrame:
    """Rows of one source table changed after ``since``, in change order."""
    return changes.changed_rows(read_table(spark, source_dir, table), since)


def next_watermark(spark: SparkSession, source_dir: str, previous=None) -> DataFrame:
    return changes.next_watermark(read_catalog(spark, source_dir), previous)


def uuid_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.uuid_spellings(read_table(spark, source_dir, "content_changes"))


def change_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed events that cannot be applied, written to a quarantine table."""
    rejected = changes.feed_rejects(read_table(spark, source_dir, "content_changes"))
    folder = fresh_folder(spark, "feed-quarantine")
    rejected.write.parquet(folder)
    return spark.read.parquet(folder)


def latest_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.latest_by_key(read_table(spark, source_dir, "content_changes"))


def link_change_affected_films(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = read_catalog(spark, source_dir)
    latest = changes.latest_by_key(read_table(spark, source_dir, "content_changes"))
    return changes.feed_affected_films(cat, latest)


def late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed events that polling every two minutes never picks up."""
    return changes.late_changes(read_catalog(spark, source_dir), read_table(spark, source_dir, "content_changes"))


def snapshot_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """Write the five tables with the change feed applied and read them back."""
    cat = read_catalog(spark, source_dir)
    latest = changes.latest_by_key(read_table(spark, source_dir, "content_changes"))
    folder = fresh_folder(spark, "snapshot")
    write_catalog(changes.apply_changes(cat, latest), folder)
    return read_catalog(spark, folder)


def change_feed_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film_work table after the change feed (all five tables are written)."""
    return snapshot_catalog(spark, source_dir).film


def film_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every form each film document had while the change feed was applied, with the time it was valid."""
    versions = staged(history.newest_versions(read_table(spark, source_dir, "content_changes")), "row-versions")
    return history.film_history(read_catalog(spark, source_dir), versions)


def oversized_documents(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Persons whose documents hold more than ``limit`` film entries."""
    cat = read_catalog(spark, source_dir)
    sizes = nesting.person_film_counts(cat.credit, cat.film).join(cat.person.select("id"), "id", "left_semi")
    total = sum((F.col(r) for r in nesting.ROLES), F.lit(0).cast("bigint"))
    # ties go to the alphabetically first role name
    ordered = sorted(nesting.ROLES)
    best = F.greatest(*[F.struct(F.col(r).alias("n"), F.lit(-i).alias("rank"), F.lit(r).alias("role")) for i, r in enumerate(ordered)])
    return sizes.where(total > limit).select("id", total.alias("entries"), best["role"].alias("largest_role"))


def partial_film_documents(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Films whose matched-rows document differs from the complete one, by field."""
    cat = read_catalog(spark, source_dir)
    partial = nesting.build_film_documents_matched_rows(cat, since)
    full = nesting.build_film_documents(cat).join(partial.select("id"), "id", "left_semi")
    p = partial.select("id", *[F.col(c).alias(f"p_{c}") for c in nesting.FILM_LIST_FIELDS])
    joined = full.join(p, "id", "inner")
    diffs = F.array_sort(F.array_compact(F.array(
        *[F.when(~(F.col(c) == F.col(f"p_{c}")), F.lit(c)) for c in nesting.FILM_LIST_FIELDS]
    )))
    return joined.select("id", diffs.alias("differing")).where(F.size("differing") > 0)


def stale_person_documents(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return changes.stale_person_documents(read_catalog(spark, source_dir), since)


def namesake_collapses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films and roles where distinct people share a name in the names list."""
    docs = nesting.build_film_documents(read_catalog(spark, source_dir))
    parts = []
    for r in nesting.ROLES:
        people = F.size(F.array_compact(F.transform(F.col(f"{r}s"), lambda x: x["id"])))
        names = F.size(F.col(f"{r}s_names"))
        parts.append(F.when(people > names, F.struct(F.lit(r).alias("role"), people.alias("people"), names.alias("names"))))
    return docs.select("id", F.explode(F.array_compact(F.array(*parts))).alias("c")).select(
        "id", "c.role", F.col("c.people").cast("int").alias("people"), F.col("c.names").cast("int").alias("names")
    )


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_sources(spark, source_dir)


def film_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.rejects(film_documents(spark, source_dir), "movies")


def person_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = read_catalog(spark, source_dir)
    return contracts.person_rejects(cat.credit, cat.film, cat.person)


def genre_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.rejects(genre_documents(spark, source_dir), "genres")


def strict_refusals(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = read_catalog(spark, source_dir)
    return contracts.strict_refusals(cat.credit, cat.film, cat.person)


def dangling_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.dangling_links(read_catalog(spark, source_dir))
