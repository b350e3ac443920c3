"""The change feed, sync jobs, restarted streams and restored targets over a hand-made catalogue and feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kinodex.plans import catalog, search, sync, targets
from kinodex.plans.store import bucket_of
from kinodex.sources.schemas import DECLARED, TARGET_SCHEMAS
from kinodex.sources.tables import read_catalog
from tests.fixture_catalog import G, M, P, T1, requests_rows, uid, write_fixture

HOUR = dt.timedelta(hours=1)

# made-up events
EVENTS = [
    dict(source="film_work", op="update", row_id=M["m1"], title="Star Camp Two", description="New", rating=9.0),
    dict(source="film_work", op="update", row_id=M["m2"], title="No rating now", rating=None),
    dict(source="person_film_work", op="update", row_id=uid("c4"), film_work_id=M["m1"], person_id=P["p3"], role="writer"),
    dict(source="genre_film_work", op="delete", row_id=uid("l1"), film_work_id=M["m1"], genre_id=G["g2"]),
    dict(source="person", op="update", row_id=P["p5"] + "\n", full_name="Broken id"),
    dict(source="person", op="update", row_id="{" + P["p5"].upper() + "}", full_name="Sam Busy"),
    dict(source="person", op="update", row_id=P["p5"], full_name="Older name", modified=T1 - HOUR),
    dict(source="film_work", op="update", row_id=M["m4"], title="Lonely", rating=5.5, modified=T1 - HOUR),
]


def feed_rows():
    base = dict.fromkeys(DECLARED["content_changes"].fieldNames())
    for i, event in enumerate(EVENTS):
        row = {**base, "seq": i, "committed_at": T1 + HOUR * (i + 1), "modified": T1, **event}
        yield tuple(row.values())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables stored as folders; the feed and the log have several part files."""
    path = write_fixture(spark, str(tmp_path_factory.mktemp("changed")))
    feed = spark.createDataFrame(list(feed_rows()), DECLARED["content_changes"])
    feed.repartitionByRange(3, "seq").write.mode("overwrite").parquet(f"{path}/content_changes.parquet")
    log = spark.createDataFrame(requests_rows(), DECLARED["search_requests"])
    log.repartitionByRange(3, "request_id").write.mode("overwrite").parquet(f"{path}/search_requests.parquet")
    return path


def stored(df):
    return {r["id"]: r for r in df.collect()}


def test_feed_is_applied_row_by_row(spark, folder):
    assert [tuple(r) for r in catalog.change_feed_rejects(spark, folder).collect()] == [(4, ["row_id"])]
    after = catalog.snapshot_catalog(spark, folder)
    assert after.credit.count() == 9  # an update of a link is no delete
    assert {r["id"] for r in after.genre_link.collect()} == {uid("l0"), uid("l2"), uid("l3")}
    assert {r["full_name"] for r in after.person.where(F.col("id") == P["p5"]).collect()} == {"Sam Busy"}


def test_restore_refuses_undeclared_fields(spark, tmp_path):
    # made-up documents
    lines = [
        '{"index":{"_index":"persons","_id":"a"}}\n{"id":"a","full_name":"line\\\\nbreak \\"q\\" ","films":{"actor":[{"id":"f","title":"","imdb_rating":1.1}]}}',
        '{"index":{"_index":"persons","_id":"b"}}\n{"id":"b","full_name":null,"films":{"producer":[]}}',
        '{"index":{"_index":"persons","_id":"c"}}\n{"id":"c","full_name":"","films":{"actor":[{"id":"f","year":1}]}}',
        '{"index":{"_index":"persons","_id":"d"}}\n{"id":"d","full_name":null,"films":{}}',
    ]
    (tmp_path / "part.txt").write_text("\n".join(lines) + "\n")
    found = stored(sync.current_target(spark, targets.restore_targets(spark, str(tmp_path)), "persons"))
    assert found.keys() == {"a", "d"}
    assert found["d"]["full_name"] is None and found["d"]["films"]["actor"] == []
    assert found["a"]["films"]["actor"][0]["imdb_rating"] == 1.1 and found["a"]["films"]["writer"] == []


def test_late_changes(spark, folder):
    found = [(r["seq"], r["source"], r["id"], r["behind"]) for r in catalog.late_changes(spark, folder).collect()]
    # the film event is an hour older than the watermark; the person event has a newer version before it
    assert sorted(found) == [(1, "film_work", M["m2"], 0.0), (5, "person", P["p5"], 0.0), (7, "film_work", M["m4"], 3600.0)]


# the second film lost its rating, so its update is rejected and the old document stays;
# the film without a rating and the one with a dangling credit were never accepted
SYNCED = {M["m1"]: ("Star Camp Two", 9.0), M["m2"]: ("Звёздные войны", 7.0), M["m4"]: ("Lonely", 5.5)}


def titles(df):
    return {r["id"]: (r["title"], r["imdb_rating"]) for r in df.collect()}


def loaded_store(spark, folder):
    store = targets.new_store(spark)
    sync.run_pass(spark, store, read_catalog(spark, folder), sync.FULL)
    return store


def test_unchanged_tables_keep_their_folders(spark, folder):
    store = loaded_store(spark, folder)
    before = store.current(spark)
    sync.run_pass(spark, store, read_catalog(spark, folder))
    idle = store.current(spark)
    assert (idle.version, idle.targets, idle.ledgers) == (before.version + 1, before.targets, before.ledgers)
    sync.run_pass(spark, store, catalog.snapshot_catalog(spark, folder))
    after = store.current(spark)
    assert {t for t, path in after.targets.items() if path != before.targets[t]} == {"movies", "persons"}
    moved = {b for b, path in enumerate(after.targets["movies"]) if path != before.targets["movies"][b]}
    changed = spark.createDataFrame([(M["m1"],), (M["m4"],)], "id string").select(bucket_of("id", store.buckets).alias("b"))
    assert moved == {r["b"] for r in changed.collect()}
    assert titles(sync.current_target(spark, store, "movies")) == SYNCED


def test_lookup_returns_every_match(spark, folder):
    request = dict(zip(DECLARED["search_requests"].fieldNames(), requests_rows()[5])) | {"fields": ["title.raw"], "query": "Twin"}
    ctx = search.SearchContext(spark, folder, spark.createDataFrame([tuple(request.values())], DECLARED["search_requests"]))
    twins = spark.range(25).select(F.format_string("%02d", "id").alias("id"), F.lit("Twin").alias("title"))
    ctx.__dict__["targets"] = {t: spark.createDataFrame([], s) for t, s in TARGET_SCHEMAS.items()} | {"movies": twins}
    found = search.term_hits(ctx).orderBy("rank").collect()
    assert [(r["rank"], r["id"], r["total"]) for r in found] == [(i + 1, f"{i:02d}", 25) for i in range(25)]
