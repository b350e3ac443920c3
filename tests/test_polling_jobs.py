"""Polling passes, their ledgers and audits, and name searches, with the expected rows written out.

The feed changes three films and one person of the hand-made catalogue; see ``EVENTS``.
"""

import pytest

from kinodex.plans import catalog, search, targets
from kinodex.sources.schemas import DECLARED
from tests.fixture_catalog import G, M, P, T1, requests_rows, write_fixture
from tests.test_changed_catalogue import feed_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = write_fixture(spark, str(tmp_path_factory.mktemp("polled")), requests=False)
    spark.createDataFrame(list(feed_rows()), DECLARED["content_changes"]).write.mode("overwrite").parquet(f"{path}/content_changes.parquet")
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# target, loaded, rejected, refused, accepted in all passes
GENRES = ("genres", 0, 0, 0, 2)
MOVIES = ("movies", 2, 1, 0, 3)


def test_incremental_pass_rebuilds_persons_of_changed_films(spark, folder):
    assert rows(targets.incremental_sync(spark, folder)) == [GENRES, MOVIES, ("persons", 3, 1, 1, 5)]


def test_matched_rows_pass_rebuilds_only_changed_persons(spark, folder):
    assert rows(targets.incremental_sync_matched_rows(spark, folder)) == [GENRES, MOVIES, ("persons", 1, 0, 0, 5)]


def test_ledgers_keep_every_entry(spark, folder):
    found = {(r["ledger"], r["target"], r["id"]): r["errors"] for r in targets.ledger_merge(spark, folder).collect()}
    accepted = [("movies", M[k]) for k in ("m1", "m2", "m4")] + [("persons", P[k]) for k in ("p1", "p2", "p3", "p5", "p6")]
    accepted += [("genres", G[k]) for k in ("g1", "g2")]
    expected = {("accepted", *entry): None for entry in accepted} | {("refused", "persons", P["p6"]): None}
    # the second film and its actor were accepted by the first pass and rejected by the second
    expected |= {
        ("rejects", "movies", M["m2"]): ["imdb_rating"],
        ("rejects", "movies", M["m3"]): ["imdb_rating"],
        ("rejects", "movies", M["m5"]): ["actors.full_name", "actors.id"],
        ("rejects", "persons", P["p3"]): ["films.actor.imdb_rating"],
        ("rejects", "persons", P["p4"]): ["films.actor.imdb_rating"],
        ("rejects", "genres", G["g3"]): ["name"],
    }
    assert found == expected


def test_drift_names_the_document_that_would_be_rejected_now(spark, folder):
    assert rows(targets.target_drift(spark, folder)) == [(M["m2"], ["stale"])]


def test_partial_documents_lose_unchanged_people(spark, tmp_path):
    path = write_fixture(spark, str(tmp_path), touched={"p1": T1}, requests=False)
    # only the first of two namesakes changed: the names list stays complete
    assert rows(catalog.partial_film_documents(spark, path)) == [(M["m1"], ["actors", "writers", "writers_names"])]


def test_name_search(spark, folder, tmp_path):
    base = dict(zip(DECLARED["search_requests"].fieldNames(), requests_rows()[7])) | {"target": "persons", "fields": ["full_name"]}
    # made-up requests; the fourth asks for a person who was rejected
    asked = [
        {"query": "greg CAMP"}, {"query": "Criag", "kind": "multi_match", "fuzziness": "AUTO"},
        {"query": "camp", "page_size": 0}, {"query": "Lee"}, {"query": "camp", "page_size": 1}, {"query": "camp", "fields": []},
    ]
    write_fixture(spark, str(tmp_path), requests=False)
    log = [tuple((base | {"request_id": i} | a).values()) for i, a in enumerate(asked)]
    spark.createDataFrame(log, DECLARED["search_requests"]).write.parquet(f"{tmp_path}/search_requests.parquet")
    found = search.person_name_search(spark, str(tmp_path)).orderBy("request_id", "rank").collect()
    first, second = sorted([P["p1"], P["p2"]])
    assert [(r["request_id"], r["rank"], r["id"], r["total"]) for r in found] == [
        (0, 1, first, 2), (0, 2, second, 2), (1, 1, P["p3"], 1), (2, 0, None, 2), (4, 1, first, 2),
    ]
    assert found[0]["score"] == found[1]["score"] > 0
