"""Nesting operators: one document per entity from normalized rows.

Each builder aggregates its many-to-many branch on ids first (credits per
film, genre links per film, credits per person) and joins the results to the
entity table, so the people x genres fan-out of a flat join never forms.
Aggregates are ``collect_set`` (hash-based, with map-side partial
aggregation), which also keeps a prolific key from flooding one task with
raw rows before it is combined. All roles share one set, and ids travel as
short keys (``functions.ids.id_key``) until the documents are put together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinodex.functions.ids import id_key, id_text, keyed, unkeyed
from kinodex.operators.skew import hot_keys, join_splitting_hot_keys
from kinodex.sources.schemas import FILM_REF, GENRE_REF, NAMED
from kinodex.sources.tables import Catalog

ROLES = ("actor", "writer", "director")

FILM_COLUMNS = (
    "id", "imdb_rating", "age_limit", "genres", "title", "description",
    "directors_names", "actors_names", "writers_names", "actors", "writers", "directors",
)
FILM_LIST_FIELDS = (
    "genres", "directors_names", "actors_names", "writers_names", "actors", "writers", "directors",
)


def or_empty(c: Column, element_type) -> Column:
    """An aggregate over no rows (NULL after a left join) becomes an empty list."""
    return F.coalesce(c, F.array().cast(f"array<{element_type.simpleString()}>"))


def credited_people(credit: DataFrame, person: DataFrame, hot: list | None = None) -> DataFrame:
    """Credits in a declared role with the person's key and name (NULL, NULL if missing).

    A prolific person's credits are split off the shuffle (see ``operators.skew``).
    """
    people = person.select(id_key("id").alias("p_id"), "full_name")
    credits = credit.where(F.col("role").isin(*ROLES)).select("film_work_id", "person_id", "role")
    hot = [id_key(F.lit(p)) for p in (hot if hot is not None else hot_keys(credits, "person_id"))]
    return join_splitting_hot_keys(keyed(credits, "film_work_id", "person_id"), people, "person_id", "p_id", "left", hot=hot)


def people_lists(credited: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per film key (and value of ``by``): distinct people and distinct names for each declared role.

    ``credited`` has keys in film_work_id and p_id.
    """
    people = credited.groupBy(F.col("film_work_id").alias("id"), *by).agg(F.collect_set(F.struct("role", "p_id", "full_name")).alias("people"))
    lists = []
    for role in ROLES:
        found = F.filter("people", lambda p: p["role"] == role)
        refs = F.transform(found, lambda p: F.struct(id_text(p["p_id"]).alias("id"), p["full_name"].alias("full_name")))
        names = F.array_compact(F.array_distinct(F.transform(found, lambda p: p["full_name"])))
        lists += [F.array_sort(refs).alias(f"{role}s"), F.array_sort(names).alias(f"{role}s_names")]
    return people.select("id", *by, *lists)


def genre_refs(linked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per film key (and value of ``by``): distinct {id, name} of the genres ``g_id`` and ``name``."""
    return linked.groupBy(F.col("film_work_id").alias("id"), *by).agg(
        F.array_sort(F.collect_set(F.struct(F.col("g_id").alias("id"), F.col("name").alias("name")))).alias("genres")
    )


def genre_lists(genre_link: DataFrame, genre: DataFrame) -> DataFrame:
    """Per film key: distinct {id, name} of linked genres that exist."""
    genres = genre.select(F.col("id").alias("g_id"), "name")
    linked = keyed(genre_link.select("film_work_id", "genre_id"), "film_work_id").join(
        genres, F.col("genre_id") == F.col("g_id"), "inner"
    )
    return genre_refs(linked)


def assemble_film_documents(film: DataFrame, people: DataFrame, genres: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join per-film lists to the film rows; films without links get empty lists.

    All three have keys in ``id``. With ``by``, each film has one row and one document per
    value of these columns.
    """
    from kinodex.operators.contracts import MOVIE_DEFAULTS, with_defaults

    keys = ["id", *by]
    base = film.select(*keys, F.col("rating").alias("imdb_rating"), "title", "description")
    doc = with_defaults(base, MOVIE_DEFAULTS).join(people, keys, "left").join(genres, keys, "left")
    return unkeyed(doc, "id").select(
        *keys, "imdb_rating", "age_limit",
        or_empty(F.col("genres"), GENRE_REF).alias("genres"),
        "title", "description",
        *[or_empty(F.col(f"{r}s_names"), T.StringType()).alias(f"{r}s_names")
          for r in ("director", "actor", "writer")],
        *[or_empty(F.col(f"{r}s"), NAMED).alias(f"{r}s") for r in ("actor", "writer", "director")],
    )


def build_film_documents(cat: Catalog) -> DataFrame:
    """One document per film row, before validation."""
    people = people_lists(credited_people(cat.credit, cat.person, cat.hot_person_ids()))
    genres = genre_lists(cat.genre_link, cat.genre)
    return assemble_film_documents(keyed(cat.film, "id"), people, genres)


def build_genre_documents(genre: DataFrame, since=None) -> DataFrame:
    """One document per genre row; with ``since``, only rows modified after it."""
    if since is not None:
        genre = genre.where(F.col("modified") > F.lit(since))
    return genre.select("id", "name", "description")


def person_film_lists(credit: DataFrame, film: DataFrame) -> DataFrame:
    """Per person: distinct {id, title, imdb_rating} of existing films in each declared role."""
    films = film.select(id_key("id").alias("f_id"), "title", F.col("rating").alias("imdb_rating"))
    credits = credit.where(F.col("role").isin(*ROLES)).select("person_id", "film_work_id", "role")
    joined = keyed(credits, "film_work_id").join(films, F.col("film_work_id") == F.col("f_id"), "inner")
    credited = joined.groupBy(F.col("person_id").alias("id")).agg(F.collect_set(F.struct("role", "f_id", "title", "imdb_rating")).alias("films"))

    def in_role(role: str) -> Column:
        found = F.filter("films", lambda f: f["role"] == role)
        return F.array_sort(F.transform(found, lambda f: F.struct(id_text(f["f_id"]).alias("id"), f["title"].alias("title"), f["imdb_rating"].alias("imdb_rating"))))

    return credited.select("id", *[in_role(r).alias(r) for r in ROLES])


def person_film_counts(credit: DataFrame, film: DataFrame) -> DataFrame:
    """Per person: the number of distinct existing films in each declared role."""
    links = credit.where(F.col("role").isin(*ROLES)).select("person_id", "film_work_id", "role").distinct()
    existing = links.join(film.select(F.col("id").alias("f_id")), F.col("film_work_id") == F.col("f_id"), "left_semi")
    return existing.groupBy(F.col("person_id").alias("id")).agg(*[F.count_if(F.col("role") == r).alias(r) for r in ROLES])


def build_person_documents(cat: Catalog, persons: DataFrame | None = None) -> DataFrame:
    """One document per person row (or per row of ``persons``), films grouped by role."""
    people = (persons if persons is not None else cat.person).select("id", "full_name")
    lists = person_film_lists(cat.credit, cat.film)
    doc = people.join(lists, "id", "left")
    return doc.select(
        "id", "full_name",
        F.struct(*[or_empty(F.col(r), FILM_REF).alias(r) for r in ROLES]).alias("films"),
    )


def changed(c: Column, since) -> Column:
    """Filter: strictly after ``since``. In a filter a NULL time drops the row,
    and the plain comparison is pushed down to the Parquet scan."""
    return c > F.lit(since)


def changed_flag(c: Column, since) -> Column:
    """Flag column: strictly after ``since``; a NULL time gives False."""
    return F.coalesce(c > F.lit(since), F.lit(False))


def build_film_documents_matched_rows(cat: Catalog, since) -> DataFrame:
    """Films rebuilt from the joined rows that pass the change filter.

    A combination (film, credit, genre link) is kept when the film, the
    credited person or the linked genre changed after ``since``. Instead of
    forming those combinations, a credit is kept when its film changed, its
    person changed, or its film has a changed genre; a genre link when its film
    changed, its genre changed, or its film has a changed credited person
    (any role). Documents are built from the kept links only.
    """
    film = keyed(cat.film, "id")
    film_changed = film.where(changed(F.col("modified"), since)).select(F.col("id").alias("fid"))

    credit_rows = join_splitting_hot_keys(
        keyed(cat.credit.select("film_work_id", "person_id", "role"), "film_work_id", "person_id"),
        cat.person.select(id_key("id").alias("p_id"), "full_name", changed_flag(F.col("modified"), since).alias("p_changed")),
        "person_id", "p_id", "left", hot=[id_key(F.lit(p)) for p in cat.hot_person_ids()],
    ).withColumn("p_changed", F.coalesce("p_changed", F.lit(False))).drop("person_id")
    link_rows = keyed(cat.genre_link.select("film_work_id", "genre_id"), "film_work_id").join(
        cat.genre.select(F.col("id").alias("g_id"), "name", F.col("modified").alias("g_mod")),
        F.col("genre_id") == F.col("g_id"),
        "left",
    ).withColumn("g_changed", changed_flag(F.col("g_mod"), since))

    films_with_changed_person = credit_rows.where("p_changed").select(F.col("film_work_id").alias("fid")).distinct()
    films_with_changed_genre = link_rows.where("g_changed").select(F.col("film_work_id").alias("fid")).distinct()

    def flagged(rows: DataFrame, other: DataFrame, flag: str) -> DataFrame:
        out = rows
        for name, ids in (("_film", film_changed), ("_other", other)):
            out = out.join(ids.withColumn(name, F.lit(True)), F.col("film_work_id") == F.col("fid"), "left").drop("fid")
        return out.where(F.col(flag) | F.col("_film").isNotNull() | F.col("_other").isNotNull())

    kept_credits = flagged(credit_rows, films_with_changed_genre, "p_changed")
    kept_links = flagged(link_rows, films_with_changed_person, "g_changed")

    people = people_lists(kept_credits.where(F.col("role").isin(*ROLES)))
    genres = genre_refs(kept_links.where(F.col("g_id").isNotNull()))
    affected = (
        film_changed.unionByName(films_with_changed_person).unionByName(films_with_changed_genre).distinct()
    )
    films = film.join(affected, F.col("id") == F.col("fid"), "left_semi")
    return assemble_film_documents(films, people, genres)
