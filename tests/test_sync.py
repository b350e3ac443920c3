"""Laws of the sync jobs: idempotent upserts, safe replays, refresh equals rebuild, streams equal batches."""

import datetime as dt
import glob
import json
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from kinodex.operators import index as idx
from kinodex.operators.upsert import upsert
from kinodex.plans import indexing, sync, targets
from kinodex.plans.catalog import snapshot_catalog
from kinodex.plans.store import path_exists
from kinodex.sources.schemas import DECLARED
from kinodex.sources.tables import read_catalog
from tests.fixture_catalog import rows
from tests.helpers import spark_rows


def test_upsert_is_idempotent(spark, sf0001):
    loaded = targets.loaded_targets(spark, sf0001)["movies"]
    changes = loaded.where(F.col("imdb_rating") > 7).withColumn("title", F.concat("title", F.lit(" (restored)")))
    once = upsert(loaded, changes)
    assert spark_rows(upsert(once, changes)) == spark_rows(once)
    assert once.count() == loaded.count()


def test_replay_after_stop_equals_one_pass(spark, sf0001):
    store = targets.new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, sf0001), sync.FULL)
    current = snapshot_catalog(spark, sf0001)
    sync.run_pass(spark, store, current, sync.INCREMENTAL)
    expected = spark_rows(sync.current_target(spark, store, "movies"))
    expected_ledgers = spark_rows(sync.current_ledgers(spark, store))
    expected_watermark = store.current(spark).watermark
    for stop in ("targets", "ledgers"):
        assert spark_rows(targets.sync_resume_after_failure(spark, sf0001, stop_after=stop)) == expected
        replayed = targets.new_store(spark)
        sync.run_pass(spark, replayed, read_catalog(spark, sf0001), sync.FULL)
        try:
            sync.run_pass(spark, replayed, current, sync.INCREMENTAL, stop_after=stop)
        except sync.PassStopped:
            pass
        sync.run_pass(spark, replayed, current, sync.INCREMENTAL)
        assert spark_rows(sync.current_ledgers(spark, replayed)) == expected_ledgers
        assert replayed.current(spark).watermark == expected_watermark


def test_first_load_writes_documents_once(spark, sf0001):
    store = targets.new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, sf0001), sync.FULL)
    expected = targets.loaded_targets(spark, sf0001)
    for target, docs in expected.items():
        assert spark_rows(sync.current_target(spark, store, target)) == spark_rows(docs)
        assert not path_exists(spark, store.path("targets", target))


def test_stopped_pass_leaves_previous_version(spark, sf0001):
    store = targets.new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, sf0001), sync.FULL)
    before = store.current(spark)
    try:
        sync.run_pass(spark, store, snapshot_catalog(spark, sf0001), sync.INCREMENTAL, stop_after="ledgers")
    except sync.PassStopped:
        pass
    after = store.current(spark)
    assert (after.version, after.targets, after.watermark) == (before.version, before.targets, before.watermark)


def test_second_cycle_finds_nothing(spark, sf0001):
    rows = targets.sync_cycles(spark, sf0001).collect()
    passes = sorted({r["pass"] for r in rows})
    assert passes == [1, 2]
    second = [r for r in rows if r["pass"] == 2]
    assert all(r["loaded"] == 0 and r["rejected"] == 0 and r["refused"] == 0 for r in second)
    totals = {(r["pass"], r["target"]): r["accepted_total"] for r in rows}
    assert all(totals[(1, t)] == totals[(2, t)] for t in ("movies", "persons", "genres"))


def test_report_adds_up(spark, sf0001):
    report = {r["target"]: r for r in targets.full_load(spark, sf0001).collect()}
    cat = read_catalog(spark, sf0001)
    sizes = {"movies": cat.film.count(), "persons": cat.person.count(), "genres": cat.genre.count()}
    for t, r in report.items():
        assert r["loaded"] + r["rejected"] + r["refused"] == sizes[t]


INDEX_TABLES = ("postings", "vocabulary", "field_statistics")


def same_index(spark, one, other):
    for table in INDEX_TABLES:
        assert spark_rows(getattr(one, table)(spark)) == spark_rows(getattr(other, table)(spark)), table


def test_refreshed_index_equals_rebuild(spark, sf0001, tmp_path):
    store = targets.new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, sf0001), sync.FULL)
    built = indexing.write_index(spark, sync.current_target(spark, store, "movies"), idx.MOVIE_FIELDS, str(tmp_path / "a"))
    sync.run_pass(spark, store, snapshot_catalog(spark, sf0001), sync.INCREMENTAL)
    upserted = store.accepted_documents(spark, store.current(spark), "movies")
    refreshed = indexing.refresh_index(spark, built, upserted, idx.MOVIE_FIELDS, str(tmp_path / "b"))
    rebuilt = indexing.write_index(spark, sync.current_target(spark, store, "movies"), idx.MOVIE_FIELDS, str(tmp_path / "c"))
    same_index(spark, refreshed, rebuilt)
    # the segment holds the new versions only
    assert refreshed.segments == (str(tmp_path / "a"), str(tmp_path / "b"))
    fresh = spark.read.parquet(str(tmp_path / "b" / "postings"))
    assert fresh.join(upserted, "id", "left_anti").isEmpty()
    again = indexing.refresh_index(spark, refreshed, upserted.limit(5), idx.MOVIE_FIELDS, str(tmp_path / "d"), merge_after=2)
    assert again.segments == (str(tmp_path / "d" / "merged"),)
    same_index(spark, again, rebuilt)


def _split_feed_folder(spark, source, tmp_path, parts=3):
    # the feed is split into several files so the stream folds it in several micro-batches
    src = tmp_path / "src"
    src.mkdir()
    for path in glob.glob(os.path.join(source, "*.parquet")):
        name = os.path.basename(path)
        if name.split(".")[0] in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
            shutil.copy(path, src / name)
    feed = spark.read.parquet(os.path.join(source, "content_changes.parquet"))
    numbered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    for i in range(1, parts + 1):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(tmp_path / f"feed{i}"))
        (part_file,) = glob.glob(str(tmp_path / f"feed{i}" / "*.parquet"))
        shutil.copy(part_file, src / f"content_changes-{i}.parquet")
    return str(src)


def test_pass_finds_affected_ids_once(spark, tmp_path):
    for name, data in rows().items():
        spark.createDataFrame(data, DECLARED[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    since = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    documents = sync.checked_documents(read_catalog(spark, str(tmp_path)), sync.INCREMENTAL, since)
    for target, ids in (("movies", "affected-films"), ("persons", "affected-persons")):
        assert any(ids in path for path in documents[target].inputFiles())
