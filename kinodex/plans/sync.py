"""Sync passes: full load, incremental sync and full rebuild.

One pass reads the stored watermark, fixes the window end from the data,
rebuilds the affected documents, checks them, upserts the accepted ones,
merges the ledgers and commits the watermark last. Documents are checked once
and staged (partitioned by status), and every later step reads the staged
table, so no step recomputes the joins.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.operators import changes, contracts, nesting
from kinodex.operators.skew import join_splitting_hot_keys
from kinodex.operators.upsert import merge_first_wins, untouched_rows
from kinodex.plans.store import LEDGER_SCHEMA, REPORT_SCHEMA, TARGETS, Commit, Store
from kinodex.session import run_concurrently, staged
from kinodex.sources.schemas import TARGET_SCHEMAS
from kinodex.sources.tables import Catalog

FULL, INCREMENTAL, MATCHED_ROWS = "full", "incremental", "matched_rows"


class PassStopped(RuntimeError):
    """Raised by a pass told to stop part-way (used to exercise recovery)."""


def restrict_films(cat: Catalog, ids: DataFrame) -> Catalog:
    keys = ids.select(F.col("id").alias("_k"))
    return replace(
        cat,
        film=cat.film.join(keys, F.col("id") == F.col("_k"), "left_semi"),
        credit=cat.credit.join(keys, F.col("film_work_id") == F.col("_k"), "left_semi"),
        genre_link=cat.genre_link.join(keys, F.col("film_work_id") == F.col("_k"), "left_semi"),
    )


def restrict_persons(cat: Catalog, ids: DataFrame) -> Catalog:
    keys = ids.select(F.col("id").alias("_k"))
    return replace(
        cat,
        person=cat.person.join(keys, F.col("id") == F.col("_k"), "left_semi"),
        credit=join_splitting_hot_keys(cat.credit, keys, "person_id", "_k", "left_semi", hot=cat.hot_person_ids()),
    )


def checked_documents(cat: Catalog, mode: str, lo=None, hi=None) -> dict[str, DataFrame]:
    """Documents to (re)build in this pass, with errors, refusal roles and status."""
    if mode == FULL or lo is None:
        person_cat = cat
        movies = nesting.build_film_documents(cat)
        genres = nesting.build_genre_documents(cat.genre)
    elif mode == MATCHED_ROWS:
        movies = nesting.build_film_documents_matched_rows(cat, lo)
        own = cat.person.where(nesting.changed(F.col("modified"), lo)).select("id")
        person_cat = restrict_persons(cat, own)
        genres = nesting.build_genre_documents(cat.genre, lo)
    else:
        # every table is restricted to these ids, so they are found once and stored
        films, persons = run_concurrently(
            lambda: staged(changes.affected_films(cat, lo, hi).select("id"), "affected-films"),
            lambda: staged(changes.affected_persons(cat, lo, hi).select("id"), "affected-persons"),
        )
        movies = nesting.build_film_documents(restrict_films(cat, films))
        person_cat = restrict_persons(cat, persons)
        genres = nesting.build_genre_documents(
            cat.genre.where(F.col("modified") <= F.lit(hi)) if hi is not None else cat.genre, lo
        )
    persons = nesting.build_person_documents(person_cat)
    refusals = contracts.undeclared_roles(person_cat.credit, person_cat.film)
    return {
        "movies": contracts.classify(movies, "movies"),
        "persons": contracts.classify(persons, "persons", refusals),
        "genres": contracts.classify(genres, "genres"),
    }


def rebuilt_documents(cat: Catalog, films: DataFrame, persons: DataFrame, genres: DataFrame) -> dict[str, DataFrame]:
    """Checked documents of the given films, persons and genres (by ``id``), built from all their current rows."""
    film_cat, person_cat = restrict_films(cat, films), restrict_persons(cat, persons)
    refusals = contracts.undeclared_roles(person_cat.credit, person_cat.film)
    return {
        "movies": contracts.classify(nesting.build_film_documents(film_cat), "movies"),
        "persons": contracts.classify(nesting.build_person_documents(person_cat), "persons", refusals),
        "genres": contracts.classify(nesting.build_genre_documents(cat.genre.join(genres.select("id"), "id", "left_semi")), "genres"),
    }


def timed_by_target(step: Callable[[str], None]) -> dict[str, float]:
    """Run a step for every target concurrently; the seconds each took."""
    def timed(target: str) -> float:
        start = time.monotonic()
        step(target)
        return round(time.monotonic() - start, 2)

    return dict(zip(TARGETS, run_concurrently(*[(lambda t=t: timed(t)) for t in TARGETS])))


def run_pass(
    spark: SparkSession,
    store: Store,
    cat: Catalog,
    mode: str = INCREMENTAL,
    *,
    stop_after: str | None = None,
    documents: dict[str, DataFrame] | None = None,
    extra_commit: dict | None = None,
    on_upserted=None,
    base: Commit | None = None,
) -> DataFrame:
    """One sync pass over ``cat``; returns its run report (one row per target).

    ``stop_after`` names a step (``targets`` or ``ledgers``) after which the
    pass raises ``PassStopped`` before committing, as a crash would.
    ``documents`` replaces the selection of what to rebuild (used by the
    streamed sync); ``on_upserted(target_paths, checked)`` runs after the targets
    are written and may return extra commit fields (the refreshed index).
    A bucket of a target or ledger that gets nothing new keeps its folder.
    With ``base``, an id rejected or refused in this pass gets back its
    document of the base version (or none), so a streamed result does not
    depend on how the feed was cut into batches.
    Independent writes of one phase (one per target) run concurrently.
    """
    commit = store.ensure_targets(spark)
    lo = commit.watermark
    if lo is None:
        mode = FULL
    hi = changes.next_watermark(cat, lo).collect()[0]["watermark"]
    version = commit.version + 1
    tag = store.new_tag(version)

    chosen = documents if documents is not None else checked_documents(cat, mode, lo, hi)
    checked: dict[str, DataFrame] = {}
    validated = timed_by_target(lambda t: checked.update({t: store.stage_documents(chosen[t], t, tag)}))

    new_targets = dict(commit.targets)

    def write_target(target: str) -> None:
        if base is None and not any(commit.targets[target]):
            new_targets[target] = store.staged_buckets(spark, target, tag)
            return
        accepted = checked[target].where(F.col("status") == "accepted").select(*TARGET_SCHEMAS[target].fieldNames())

        def update(stored: DataFrame) -> DataFrame:
            result = untouched_rows(stored, accepted).unionByName(accepted)
            if base is None:
                return result
            failed = staged(checked[target].where(F.col("status") != "accepted").select("id"), "failed")
            restored = store.read_target(spark, base, target).join(failed, "id", "left_semi")
            return result.join(failed, "id", "left_anti").unionByName(restored)

        new_targets[target] = store.rewrite_buckets(
            spark, commit.targets[target], TARGET_SCHEMAS[target], accepted if base is None else checked[target],
            store.target_path(target, tag), update,
        )

    loaded = timed_by_target(write_target)
    if stop_after == "targets":
        raise PassStopped("stopped after writing the targets")

    entries = None
    for target in TARGETS:
        part = checked[target].select(F.lit(target).alias("target"), "id", "errors", "status")
        entries = part if entries is None else entries.unionByName(part)
    ledger = F.when(F.col("status") == "rejected", F.array(F.lit("rejects"))).when(
        F.col("status") == "refused", F.array(F.lit("accepted"), F.lit("refused"))
    ).otherwise(F.array(F.lit("accepted")))
    new_entries = entries.select(
        F.explode(ledger).alias("ledger"), "target", "id",
        F.when(F.col("status") == "rejected", F.col("errors")).alias("errors"),
    )
    new_ledgers = store.rewrite_buckets(
        spark, commit.ledgers, LEDGER_SCHEMA, entries, store.ledger_path(tag),
        lambda stored: merge_first_wins(stored, new_entries, ["ledger", "target", "id"]),
    )
    if stop_after == "ledgers":
        raise PassStopped("stopped after merging the ledgers")

    counts = entries.groupBy("target").agg(
        *[F.count_if(F.col("status") == s).alias(n) for s, n in (("accepted", "loaded"), ("rejected", "rejected"), ("refused", "refused"))]
    )
    totals = (
        store.read_buckets(spark, new_ledgers, LEDGER_SCHEMA)
        .where(F.col("ledger") == "accepted")
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("accepted_total"))
    )
    names = spark.createDataFrame(
        [(t, validated[t], loaded[t]) for t in TARGETS], "target string, validate_seconds double, load_seconds double"
    )
    report = names.join(counts, "target", "left").join(totals, "target", "left").select(
        F.lit(version).cast("bigint").alias("version"),
        "target",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("loaded", "rejected", "refused", "accepted_total")],
        "validate_seconds",
        "load_seconds",
    )
    # a pass outside the stream leaves the stream's place in the feed as it was
    extra = {name: getattr(commit, name) for name in ("sources", "movie_index", "stream", "batch", "stream_base")}
    extra.update(extra_commit or {})
    if on_upserted is not None:
        extra.update(on_upserted(new_targets, checked) or {})
    store.commit(spark, version, tag, hi, new_targets, new_ledgers, **extra)
    store.append_report(spark, report)
    return store.reports(spark).where(F.col("version") == version).select(*REPORT_SCHEMA.fieldNames())


REPORT_COLUMNS = ("target", "loaded", "rejected", "refused", "accepted_total")


def report_rows(report: DataFrame) -> DataFrame:
    return report.select(*REPORT_COLUMNS)


def current_target(spark: SparkSession, store: Store, target: str) -> DataFrame:
    commit: Commit | None = store.current(spark)
    if commit is None:
        return spark.createDataFrame([], TARGET_SCHEMAS[target])
    return store.read_target(spark, commit, target)


def current_ledgers(spark: SparkSession, store: Store) -> DataFrame:
    """All ledger entries as (ledger, target, id, errors)."""
    return store.read_ledgers(spark, store.current(spark))
