"""Declared schemas of the catalogue tables, the change feed and the search log."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, DBL, L, I = T.StringType(), T.TimestampType(), T.DateType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILM_WORK = _schema(
    ("id", S), ("title", S), ("description", S), ("creation_date", D), ("rating", DBL),
    ("type", S), ("created", TS), ("modified", TS),
)
PERSON = _schema(("id", S), ("full_name", S), ("created", TS), ("modified", TS))
GENRE = _schema(("id", S), ("name", S), ("description", S), ("created", TS), ("modified", TS))
PERSON_FILM_WORK = _schema(("id", S), ("film_work_id", S), ("person_id", S), ("role", S), ("created", TS))
GENRE_FILM_WORK = _schema(("id", S), ("film_work_id", S), ("genre_id", S), ("created", TS))
CONTENT_CHANGES = _schema(
    ("seq", L), ("committed_at", TS), ("source", S), ("op", S), ("row_id", S),
    ("film_work_id", S), ("person_id", S), ("genre_id", S), ("role", S),
    ("title", S), ("description", S), ("rating", DBL), ("full_name", S), ("name", S),
    ("modified", TS),
)
SEARCH_REQUESTS = _schema(
    ("request_id", L), ("received_at", TS), ("target", S), ("kind", S),
    ("fields", T.ArrayType(S)), ("path", S), ("query", S), ("fuzziness", S),
    ("operator", S), ("page_size", I), ("page_offset", I), ("sort", S),
)

DECLARED = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "content_changes": CONTENT_CHANGES,
    "search_requests": SEARCH_REQUESTS,
}

SOURCE_TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")

# Document schemas of the three targets.
NAMED = T.StructType([T.StructField("id", S), T.StructField("full_name", S)])
GENRE_REF = T.StructType([T.StructField("id", S), T.StructField("name", S)])
FILM_REF = T.StructType([T.StructField("id", S), T.StructField("title", S), T.StructField("imdb_rating", DBL)])

MOVIES = _schema(
    ("id", S), ("imdb_rating", DBL), ("age_limit", I), ("genres", T.ArrayType(GENRE_REF)),
    ("title", S), ("description", S), ("directors_names", T.ArrayType(S)),
    ("actors_names", T.ArrayType(S)), ("writers_names", T.ArrayType(S)),
    ("actors", T.ArrayType(NAMED)), ("writers", T.ArrayType(NAMED)), ("directors", T.ArrayType(NAMED)),
)
PERSONS = _schema(
    ("id", S), ("full_name", S),
    ("films", T.StructType([
        T.StructField("actor", T.ArrayType(FILM_REF)),
        T.StructField("writer", T.ArrayType(FILM_REF)),
        T.StructField("director", T.ArrayType(FILM_REF)),
    ])),
)
GENRES = _schema(("id", S), ("name", S), ("description", S))

TARGET_SCHEMAS = {"movies": MOVIES, "persons": PERSONS, "genres": GENRES}
