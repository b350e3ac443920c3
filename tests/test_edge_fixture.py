"""Full load, matched-rows rebuilds and search over the hand-made catalogue."""

import pytest
from pyspark.sql import functions as F

from kinodex.plans import catalog, search, targets
from tests.fixture_catalog import G, M, P, T1, T_SINCE, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("edge")))


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_full_load_report(spark, fixture_dir):
    report = {r["target"]: r.asDict() for r in targets.full_load(spark, fixture_dir).collect()}
    assert (report["movies"]["loaded"], report["movies"]["rejected"], report["movies"]["refused"]) == (3, 2, 0)
    assert (report["persons"]["loaded"], report["persons"]["rejected"], report["persons"]["refused"]) == (4, 1, 1)
    assert (report["genres"]["loaded"], report["genres"]["rejected"]) == (2, 1)
    assert report["persons"]["accepted_total"] == 5


def test_stored_targets(spark, fixture_dir):
    loaded = targets.loaded_targets(spark, fixture_dir)
    assert ids(loaded["movies"]) == sorted([M["m1"], M["m2"], M["m4"]])
    assert ids(loaded["persons"]) == sorted([P["p1"], P["p2"], P["p3"], P["p5"]])
    assert ids(loaded["genres"]) == sorted([G["g1"], G["g2"]])


def test_rejects_and_refusals(spark, fixture_dir):
    films = {r["id"]: r["errors"] for r in catalog.film_rejects(spark, fixture_dir).collect()}
    assert films == {M["m3"]: ["imdb_rating"], M["m5"]: ["actors.full_name", "actors.id"]}
    persons = {r["id"]: r["errors"] for r in catalog.person_rejects(spark, fixture_dir).collect()}
    assert persons == {P["p4"]: ["films.actor.imdb_rating"]}
    refused = [(r["id"], r["roles"]) for r in catalog.strict_refusals(spark, fixture_dir).collect()]
    assert refused == [(P["p6"], ["producer"])]


def test_film_document_lists(spark, fixture_dir):
    docs = {r["id"]: r for r in catalog.film_documents(spark, fixture_dir).collect()}
    m1, m2, m4 = docs[M["m1"]], docs[M["m2"]], docs[M["m4"]]
    assert len(m1["actors"]) == 2 and m1["actors_names"] == ["Greg Camp"]
    assert m1["writers_names"] == ["Craig Hutchinson"]
    assert [g["id"] for g in m2["genres"]] == [G["g2"]]
    assert all(len(m4[c]) == 0 for c in ("genres", "actors", "writers", "directors", "actors_names", "directors_names"))
    assert m1["age_limit"] == 18
    persons = {r["id"]: r for r in catalog.person_documents(spark, fixture_dir).collect()}
    p1 = persons[P["p1"]]["films"]
    assert [f["id"] for f in p1["actor"]] == [M["m1"]] and [f["id"] for f in p1["director"]] == [M["m1"]]


def test_bulk_export_omits_empty_roles(spark, fixture_dir):
    import json

    rows = {(r["target"], r["id"]): r for r in targets.bulk_export(spark, fixture_dir).collect()}
    p5 = json.loads(rows[("persons", P["p5"])]["source"])
    assert p5["films"] == {}
    m2 = json.loads(rows[("movies", M["m2"])]["source"])
    assert m2["description"] is None and m2["directors"] == []
    action = json.loads(rows[("movies", M["m2"])]["action"])
    assert action == {"index": {"_index": "movies", "_id": M["m2"]}}


def test_placeholder_audit(spark, fixture_dir):
    rows = [(r["id"], r["field"]) for r in targets.placeholder_audit(spark, fixture_dir).collect()]
    assert rows == [(M["m4"], "description")]


@pytest.mark.parametrize(
    "touched,expect",
    [
        ({"p3": T1}, {"m1": {"actors": 0, "directors": 0, "writers": 1, "genres": 2}, "m2": {"actors": 1, "genres": 1}}),
        ({"g1": T1}, {"m1": {"actors": 2, "directors": 1, "writers": 1, "genres": 1}}),
        ({"m1": T1}, {"m1": {"actors": 2, "directors": 1, "writers": 1, "genres": 2}}),
    ],
)
def test_matched_rows_documents(spark, tmp_path_factory, touched, expect):
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("touched")), touched, requests=False)
    docs = {r["id"]: r for r in catalog.films_matched_rows(spark, folder, since=T_SINCE).collect()}
    assert sorted(docs) == sorted(M[k] for k in expect)
    for film, sizes in expect.items():
        for field, n in sizes.items():
            assert len(docs[M[film]][field]) == n, (film, field)
    full = {r["id"] for r in catalog.affected_films(spark, folder, since=T_SINCE).collect()}
    assert full == set(docs)


def test_stale_persons_when_only_a_film_changed(spark, tmp_path_factory):
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("film")), {"m1": T1}, requests=False)
    pairs = {(r["person_id"], r["film_id"]) for r in catalog.stale_person_documents(spark, folder, since=T_SINCE).collect()}
    assert pairs == {(P["p1"], M["m1"]), (P["p2"], M["m1"]), (P["p3"], M["m1"])}


def test_search_cases(spark, fixture_dir):
    hits = {}
    for r in search.search_batch(spark, fixture_dir).collect():
        hits.setdefault(r["request_id"], []).append(r)
    got = {k: sorted((h["id"] for h in v if h["id"] is not None)) for k, v in hits.items()}
    assert got[1] == sorted([M["m1"], M["m2"], M["m4"]])
    assert got[2] == [M["m4"]]
    assert got[3] == [M["m1"]]
    assert got[4] == [M["m1"]]
    assert 5 not in got
    assert got[6] == [M["m1"]]
    assert 10 not in got
    facet = {h["id"]: h["score"] for h in hits[7]}
    assert facet == {"Sci-Fi": 2.0, "Action": 1.0}
    assert got[8] == [M["m2"]]
    assert 9 not in got
    assert [h["rank"] for h in sorted(hits[11], key=lambda h: h["rank"])] == [2, 3]
    assert [(h["rank"], h["id"], h["total"]) for h in hits[12]] == [(0, None, 0)]
    assert [(h["rank"], h["id"]) for h in hits[13]] == [(0, None)]


def test_request_rejects(spark, fixture_dir):
    rows = {r["request_id"]: r["reasons"] for r in search.search_request_rejects(spark, fixture_dir).collect()}
    assert rows == {13: ["query"]}


def test_fuzzy_swap_expansion(spark, fixture_dir):
    rows = search.fuzzy_terms(spark, fixture_dir).where(F.col("term") == "cmap").collect()
    found = {(r["field"], r["expansion"], r["edits"]) for r in rows}
    assert ("title", "camp", 1) in found and ("description", "camp", 1) in found
