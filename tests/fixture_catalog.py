"""A small hand-made catalogue with the awkward cases, written as source tables.

All names, titles and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from kinodex.sources.schemas import DECLARED

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
T_SINCE = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def uid(name: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, "kinodex-test/" + name))


M = {k: uid(k) for k in ("m1", "m2", "m3", "m4", "m5")}
P = {k: uid(k) for k in ("p1", "p2", "p3", "p4", "p5", "p6", "p9")}
G = {k: uid(k) for k in ("g1", "g2", "g3", "g9")}


def rows(touched: dict[str, dt.datetime] | None = None):
    touched = touched or {}

    def mod(key):
        return touched.get(key, T0)

    film = [
        (M["m1"], "Star Camp", "Luke's summer camps", None, 8.5, "movie", T0, mod("m1")),
        (M["m2"], "Звёздные войны", None, None, 7.0, "movie", T0, mod("m2")),
        (M["m3"], "Unrated", None, None, None, "movie", T0, mod("m3")),
        (M["m4"], "Lonely", "N/A", None, 5.0, "movie", T0, mod("m4")),
        (M["m5"], "Dangling", None, None, 6.0, "movie", T0, mod("m5")),
    ]
    names = {"p1": "Greg Camp", "p2": "Greg Camp", "p3": "Craig Hutchinson", "p4": "Ann Lee", "p5": "Sam Idle", "p6": "Pat Moss"}
    person = [(P[k], v, T0, mod(k)) for k, v in names.items()]
    genre = [
        (G["g1"], "Action", None, T0, mod("g1")),
        (G["g2"], "Sci-Fi", None, T0, mod("g2")),
        (G["g3"], None, None, T0, mod("g3")),
    ]
    credits = [
        ("m1", "p1", "actor"), ("m1", "p1", "actor"), ("m1", "p1", "director"), ("m1", "p2", "actor"),
        ("m1", "p3", "writer"), ("m2", "p3", "actor"), ("m2", "p6", "producer"), ("m3", "p4", "actor"),
        ("m5", "p9", "actor"),
    ]
    credit = [(uid(f"c{i}"), M[f], P[p], r, T0) for i, (f, p, r) in enumerate(credits)]
    links = [("m1", "g1"), ("m1", "g2"), ("m2", "g2"), ("m2", "g9")]
    genre_link = [(uid(f"l{i}"), M[f], G[g], T0) for i, (f, g) in enumerate(links)]
    return {
        "film_work": film,
        "person": person,
        "genre": genre,
        "person_film_work": credit,
        "genre_film_work": genre_link,
        "content_changes": [],
    }


def requests_rows():
    """Search requests over the fixture (made up for the tests)."""
    base = dict(path=None, fuzziness=None, operator="or", page_size=None, page_offset=None, sort=None)
    reqs = [
        dict(request_id=1, target="movies", kind="match_all", fields=[], query=None),
        dict(request_id=2, target="movies", kind="query_string", fields=[], query="N//A"),
        dict(request_id=3, target="movies", kind="multi_match", fields=["title", "description", "actors_names", "writers_names", "directors_names"], query="cmap", fuzziness="AUTO"),
        dict(request_id=4, target="movies", kind="nested", fields=["actors.full_name"], path="actors", query="Greg Camp"),
        dict(request_id=5, target="movies", kind="nested", fields=["actors.full_name"], path="actors", query="Greg Hutchinson", operator="and"),
        dict(request_id=6, target="movies", kind="term", fields=["id"], query=M["m1"]),
        dict(request_id=7, target="movies", kind="terms_facet", fields=["genres.name"], query=None, page_size=100),
        dict(request_id=8, target="movies", kind="match", fields=["title"], query="война"),
        dict(request_id=9, target="movies", kind="query_string", fields=[], query="the"),
        dict(request_id=10, target="movies", kind="term", fields=["id"], query=M["m1"].upper()),
        dict(request_id=11, target="movies", kind="sorted_page", fields=[], query=None, sort="imdb_rating:desc", page_size=2, page_offset=1),
        dict(request_id=12, target="genres", kind="match", fields=["description"], query="anything"),
        dict(request_id=13, target="movies", kind="match", fields=["title"], query="   "),
        dict(request_id=13, target="movies", kind="match", fields=["title"], query="   "),
    ]
    t = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    out = []
    for r in reqs:
        full = {**base, **r}
        out.append((full["request_id"], t, full["target"], full["kind"], full["fields"], full["path"], full["query"],
                    full["fuzziness"], full["operator"], full["page_size"], full["page_offset"], full["sort"]))
    return out


def write_fixture(spark, folder: str, touched=None, requests=True) -> str:
    for name, data in rows(touched).items():
        spark.createDataFrame(data, DECLARED[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    if requests:
        spark.createDataFrame(requests_rows(), DECLARED["search_requests"]).coalesce(1).write.parquet(
            f"{folder}/search_requests.parquet"
        )
    return folder
