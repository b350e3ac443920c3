"""Searches whose documents change with the corrected analyzer, on a small made-up catalogue."""

import datetime as dt

from kinodex.plans import search
from kinodex.sources.schemas import DECLARED
from tests.fixture_catalog import M, rows

WHEN = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)


def request(number, kind, fields, query, target="movies", path=None, fuzziness=None):
    return number, WHEN, target, kind, fields, path, query, fuzziness, "or", 1, None, None


def test_analyzer_comparison(spark, tmp_path):
    tables = rows()
    titles = {M["m2"]: "Luke's звёздный Return", M["m4"]: "Всё иначе"}
    tables["film_work"] = [(r[0], titles.get(r[0], r[1]), *r[2:]) for r in tables["film_work"]]
    owner = request(1, "match", ["description"], "luke")
    tables["search_requests"] = [  # made up for the test
        owner,
        owner,
        request(2, "match", ["description"], "luke"),
        request(3, "match", ["description"], "Luke's"),
        request(4, "match", ["title"], "звездные"),
        request(5, "match", ["title"], "всё"),
        request(6, "query_string", [], "ЗВЕЗДНЫЕ всё"),
        request(7, "multi_match", ["title", "description"], "luke", fuzziness="0"),
        request(8, "multi_match", ["title", "description"], "luke", fuzziness="AUTO"),
        request(9, "nested", ["films.actor.title"], "luke", target="persons", path="films.actor"),
        request(10, "match", ["description"], "luke", target="genres"),
        request(11, "match", ["title"], "camp"),
        request(12, "match", ["title"], "  "),
        request(13, "match_all", [], None),
    ]
    for name, data in tables.items():
        spark.createDataFrame(data, DECLARED[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = search.analyzer_comparison(spark, str(tmp_path)).select("request_id", "lost", "gained")
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 1),  # Luke's summer camps
        (2, 0, 1),
        (5, 1, 0),  # все is a stop word, всё was none; звёздные and звездные have one stem both ways
        (6, 1, 0),
        (7, 0, 2),  # with AUTO, one edit finds them both ways
        (9, 0, 1),
    ]
