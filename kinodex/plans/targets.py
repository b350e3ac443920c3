"""Jobs over the stored targets: loads, syncs, rebuilds and audits.

Each function takes a Spark session and the folder of source tables and runs
its scenario in a fresh store under the shared work folder.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.operators import changes, contracts, nesting, references
from kinodex.operators.upsert import upsert
from kinodex.plans import sync
from kinodex.plans.catalog import snapshot_catalog
from kinodex.plans.store import Store
from kinodex.session import fresh_folder, run_concurrently, staged
from kinodex.sources.schemas import TARGET_SCHEMAS
from kinodex.sources.sinks import bulk_actions, documents_from_json, read_bulk, write_bulk
from kinodex.sources.tables import Catalog, read_catalog, read_table


def new_store(spark: SparkSession) -> Store:
    return Store(fresh_folder(spark, "store"))


def accepted_targets(cat: Catalog) -> dict[str, DataFrame]:
    """The documents a full load stores: accepted and not refused, per target."""
    checked = sync.checked_documents(cat, sync.FULL)
    return {
        t: df.where(F.col("status") == "accepted").select(*TARGET_SCHEMAS[t].fieldNames())
        for t, df in checked.items()
    }


def loaded_targets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return accepted_targets(read_catalog(spark, source_dir))


def full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load into an empty store; returns the run report."""
    store = new_store(spark)
    return sync.report_rows(sync.run_pass(spark, store, read_catalog(spark, source_dir), sync.FULL))


def run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports of a full load, a pass over the changed tables, and a pass that finds nothing new."""
    store, current, _ = _loaded_then_synced(spark, source_dir, sync.INCREMENTAL)
    sync.run_pass(spark, store, current, sync.INCREMENTAL)
    reports = store.reports(spark)
    return reports.select(F.col("version").cast("int").alias("pass"), *sync.REPORT_COLUMNS, "validate_seconds", "load_seconds")


def _loaded_then_synced(spark: SparkSession, source_dir: str, mode: str):
    store = new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, source_dir), sync.FULL)
    current = snapshot_catalog(spark, source_dir)
    report = sync.run_pass(spark, store, current, mode)
    return store, current, report


def incremental_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load, then one incremental pass over the tables after the change feed."""
    return sync.report_rows(_loaded_then_synced(spark, source_dir, sync.INCREMENTAL)[2])


def incremental_sync_matched_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """As incremental_sync, rebuilding films from matched joined rows only."""
    return sync.report_rows(_loaded_then_synced(spark, source_dir, sync.MATCHED_ROWS)[2])


def ledger_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative ledgers after a full load and one incremental pass."""
    store, _, _ = _loaded_then_synced(spark, source_dir, sync.INCREMENTAL)
    return sync.current_ledgers(spark, store)


def sync_resume_after_failure(spark: SparkSession, source_dir: str, stop_after: str = "ledgers") -> DataFrame:
    """An incremental pass stops before its commit; the replay gives the same state."""
    store = new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, source_dir), sync.FULL)
    current = snapshot_catalog(spark, source_dir)
    try:
        sync.run_pass(spark, store, current, sync.INCREMENTAL, stop_after=stop_after)
    except sync.PassStopped:
        pass
    sync.run_pass(spark, store, current, sync.INCREMENTAL)
    return sync.current_target(spark, store, "movies")


def sync_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passes over unchanged tables until one finds nothing to do."""
    store = new_store(spark)
    cat = read_catalog(spark, source_dir)
    reports = []
    for n in count(1):
        before = store.current(spark)
        report = sync.run_pass(spark, store, cat, sync.FULL if n == 1 else sync.INCREMENTAL)
        reports.append(report.select(F.lit(n).alias("pass"), *sync.REPORT_COLUMNS))
        if n > 1 and before is not None:
            window_rows = changes.affected_films(cat, before.watermark).limit(1).count()
            window_rows += cat.person.where(nesting.changed(F.col("modified"), before.watermark)).limit(1).count()
            window_rows += cat.genre.where(nesting.changed(F.col("modified"), before.watermark)).limit(1).count()
            if window_rows == 0:
                break
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load, incremental pass, then a rebuild of every document over that state."""
    store, current, _ = _loaded_then_synced(spark, source_dir, sync.INCREMENTAL)
    sync.run_pass(spark, store, current, sync.FULL)
    return sync.current_target(spark, store, "movies")


def _differing(stored: DataFrame, fresh: DataFrame, fields) -> DataFrame:
    s = stored.select("id", *[F.col(c).alias(f"s_{c}") for c in fields], F.lit(True).alias("_s"))
    f = fresh.select("id", *[F.col(c).alias(f"f_{c}") for c in fields], F.lit(True).alias("_f"))
    j = s.join(f, "id", "full_outer")
    diffs = F.array_sort(F.array_compact(F.array(
        *[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in fields]
    )))
    out = F.when(F.col("_s").isNull(), F.array(F.lit("missing"))).when(
        F.col("_f").isNull(), F.array(F.lit("stale"))
    ).otherwise(diffs)
    return j.select("id", out.alias("differing")).where(F.size("differing") > 0)


def target_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films whose stored document (after a matched-rows pass) differs from a fresh build."""
    store, current, _ = _loaded_then_synced(spark, source_dir, sync.MATCHED_ROWS)
    stored = sync.current_target(spark, store, "movies")
    fresh = accepted_targets(current)["movies"]
    fields = [c for c in nesting.FILM_COLUMNS if c != "id"]
    return _differing(stored, fresh, fields)


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the targets that are wrong after a full load and an incremental pass."""
    store, _, _ = _loaded_then_synced(spark, source_dir, sync.INCREMENTAL)
    return references.broken_references(*[sync.current_target(spark, store, t) for t in ("movies", "persons", "genres")])


def upsert_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored movies after upserting documents rebuilt for the films the feed touched."""
    store = new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, source_dir), sync.FULL)
    stored = sync.current_target(spark, store, "movies")
    cat = read_catalog(spark, source_dir)
    latest = changes.latest_by_key(read_table(spark, source_dir, "content_changes"))
    touched = changes.feed_affected_films(cat, latest)
    current = snapshot_catalog(spark, source_dir)
    rebuilt = nesting.build_film_documents(sync.restrict_films(current, touched))
    accepted = contracts.classify(rebuilt, "movies").where(F.col("status") == "accepted").select(*stored.columns)
    path = fresh_folder(spark, "movies-upserted")
    upsert(stored, accepted).write.parquet(path)
    return spark.read.schema(TARGET_SCHEMAS["movies"]).parquet(path)


def match_all_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents a match-all search returns from each target after a full load."""
    targets = loaded_targets(spark, source_dir)
    out = None
    for t in ("movies", "persons", "genres"):
        part = targets[t].agg(F.count(F.lit(1)).alias("hits")).select(F.lit(t).alias("target"), "hits")
        out = part if out is None else out.unionByName(part)
    return out


def placeholder_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.placeholder_audit(loaded_targets(spark, source_dir)["movies"])


def export_loaded(spark: SparkSession, source_dir: str) -> tuple[DataFrame, str]:
    """Bulk actions of the three loaded targets, and the folder of their files."""
    actions = None
    for t, df in loaded_targets(spark, source_dir).items():
        part = bulk_actions(staged(df, f"export-{t}"), t)
        actions = part if actions is None else actions.unionByName(part)
    folder = fresh_folder(spark, "bulk")
    write_bulk(actions, folder)
    return actions, folder


def bulk_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk index actions for the three loaded targets, also written as NDJSON files."""
    return export_loaded(spark, source_dir)[0]


def restore_targets(spark: SparkSession, folder: str) -> Store:
    """A new store with the targets that the bulk action files in ``folder`` hold."""
    store = new_store(spark)
    empty = store.ensure_targets(spark)
    actions = read_bulk(spark, folder)
    tag = store.new_tag(1)
    restored = run_concurrently(*[
        (lambda t=t: store.write_buckets(documents_from_json(actions, t, TARGET_SCHEMAS[t]), store.target_path(t, tag), store.buckets))
        for t in TARGET_SCHEMAS
    ])
    store.commit(spark, 1, tag, None, dict(zip(TARGET_SCHEMAS, restored)), empty.ledgers)
    return store


def bulk_restore(spark: SparkSession, source_dir: str) -> DataFrame:
    """The persons target, restored with the others from exported files alone."""
    store = restore_targets(spark, export_loaded(spark, source_dir)[1])
    films = F.struct(*[F.array_sort(F.col(f"films.{r}")).alias(r) for r in nesting.ROLES])
    return sync.current_target(spark, store, "persons").withColumn("films", films)


def retry_failed(spark: SparkSession, store: Store, cat: Catalog) -> DataFrame:
    """(target, id, outcome, reasons) for every id in the reject and refusal ledgers, built and checked anew.

    Documents that pass now are stored; all others stay as they are.
    """
    failed = staged(sync.current_ledgers(spark, store).where("ledger <> 'accepted'").select("target", "id").distinct(), "failed")
    ids = {t: failed.where(F.col("target") == t).select("id") for t in TARGET_SCHEMAS}
    again = sync.checked_documents(
        replace(
            sync.restrict_persons(cat, ids["persons"]),
            genre=cat.genre.join(ids["genres"], "id", "left_semi"),
        ),
        sync.FULL,
    )
    again["movies"] = sync.checked_documents(sync.restrict_films(cat, ids["movies"]), sync.FULL)["movies"]
    checked = {t: staged(df, f"retried-{t}") for t, df in again.items()}
    sync.run_pass(spark, store, cat, documents=checked)
    results = None
    for t, df in checked.items():
        outcome = F.when(F.col("status") == "accepted", "stored").otherwise(F.col("status"))
        reasons = F.when(F.col("status") == "rejected", F.col("errors")).when(F.col("status") == "refused", F.col("roles"))
        part = df.select(F.lit(t).alias("target"), "id", outcome.alias("outcome"), reasons.alias("reasons"))
        results = part if results is None else results.unionByName(part)
    return failed.join(results, ["target", "id"], "left").select(
        "target", "id", F.coalesce("outcome", F.lit("gone")).alias("outcome"), F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")
    )


def retry_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retry what a full load and an incremental pass could not store."""
    store, current, _ = _loaded_then_synced(spark, source_dir, sync.INCREMENTAL)
    return retry_failed(spark, store, current)
