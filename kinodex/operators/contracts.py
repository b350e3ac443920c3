"""Document contracts: required fields, strict roles and the quarantine split.

Checks are column expressions over whole tables. Each document gets an
``errors`` array of the failing paths (sorted, distinct); one bad nested
element rejects its parent. Nothing is collected or looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinodex.functions.ids import is_canonical_uuid
from kinodex.operators.nesting import ROLES


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each absent field with its default value and type.

    Only missing columns are filled: a column that exists keeps its values,
    an explicit NULL included. ``defaults`` maps a name to (value, type).
    """
    for name, (value, dtype) in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(dtype))
    return df


# Defaults of the movies contract for fields a source may not provide.
MOVIE_DEFAULTS = {"age_limit": (18, "int"), "description": (None, "string")}


def _any_null(array_col: str, field: str) -> Column:
    return F.coalesce(F.exists(F.col(array_col), lambda x: x[field].isNull()), F.lit(False))


def _error_list(rules: list[tuple[str, Column]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(path)) for path, cond in rules])))


def _bad_id(c: Column) -> Column:
    return ~F.coalesce(is_canonical_uuid(c), F.lit(False))


def film_errors() -> Column:
    """Failing paths of a movies document."""
    rules = [
        ("imdb_rating", F.col("imdb_rating").isNull()),
        ("title", F.col("title").isNull()),
        ("id", _bad_id(F.col("id"))),
        ("genres.id", _any_null("genres", "id")),
        ("genres.name", _any_null("genres", "name")),
    ]
    for people in ("actors", "writers", "directors"):
        rules.append((f"{people}.id", _any_null(people, "id")))
        rules.append((f"{people}.full_name", _any_null(people, "full_name")))
    return _error_list(rules)


def person_errors() -> Column:
    """Failing paths of a persons document."""
    rules = [("full_name", F.col("full_name").isNull())]
    for role in ROLES:
        for field in ("id", "title", "imdb_rating"):
            rules.append((f"films.{role}.{field}", _any_null(f"films.{role}", field)))
    return _error_list(rules)


def genre_errors() -> Column:
    """Failing paths of a genres document."""
    return _error_list([("name", F.col("name").isNull()), ("id", _bad_id(F.col("id")))])


ERRORS = {"movies": film_errors, "persons": person_errors, "genres": genre_errors}


def with_errors(docs: DataFrame, target: str) -> DataFrame:
    return docs.withColumn("errors", ERRORS[target]())


def rejects(docs: DataFrame, target: str) -> DataFrame:
    """One row per rejected document: id and its failing paths."""
    return with_errors(docs, target).where(F.size("errors") > 0).select("id", "errors")


def undeclared_roles(credit: DataFrame, film: DataFrame) -> DataFrame:
    """Per person: roles of credits to existing films outside the declared set.

    A NULL role is written as the string ``null``. These credits would add an
    undeclared key to a strictly typed persons document.
    """
    bad = credit.where(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)))
    bad = bad.join(film.select(F.col("id").alias("f_id")), F.col("film_work_id") == F.col("f_id"), "left_semi")
    return bad.groupBy(F.col("person_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("role"), F.lit("null")))).alias("roles")
    )


def classify(docs: DataFrame, target: str, refusals: DataFrame | None = None) -> DataFrame:
    """Documents with ``errors``, ``roles`` (refusal reasons) and a ``status``.

    status is ``rejected`` when a contract field fails, else ``refused`` when
    the strict target would refuse it, else ``accepted``. Rejects and
    refusals are disjoint.
    """
    out = with_errors(docs, target)
    if refusals is not None:
        out = out.join(refusals, "id", "left")
    else:
        out = out.withColumn("roles", F.lit(None).cast("array<string>"))
    status = (
        F.when(F.size("errors") > 0, F.lit("rejected"))
        .when(F.col("roles").isNotNull(), F.lit("refused"))
        .otherwise(F.lit("accepted"))
    )
    return out.withColumn("status", status)


def person_rejects(credit: DataFrame, film: DataFrame, person: DataFrame) -> DataFrame:
    """One row per person whose document fails its contract: id and the failing paths.

    Only credits of films that lack a required field are joined; no document
    is built, so a prolific person costs no more than others.
    """
    missing = [F.when(F.col(c).isNull(), F.lit(f)) for f, c in (("title", "title"), ("imdb_rating", "rating"))]
    films = film.where("title is null or rating is null").select(
        F.col("id").alias("f_id"), F.explode(F.array_compact(F.array(*missing))).alias("field")
    )
    by_film = (
        credit.where(F.col("role").isin(*ROLES))
        .join(films, F.col("film_work_id") == F.col("f_id"))
        .select(F.col("person_id").alias("id"), F.concat_ws(".", F.lit("films"), "role", "field").alias("path"))
    )
    unnamed = person.where("full_name is null").select("id", F.lit("full_name").alias("path"))
    failing = by_film.unionByName(unnamed).groupBy("id").agg(F.array_sort(F.collect_set("path")).alias("errors"))
    return failing.join(person.select("id"), "id", "left_semi")


def strict_refusals(credit: DataFrame, film: DataFrame, person: DataFrame) -> DataFrame:
    """Accepted persons refused by the strict target, with the offending roles."""
    return (
        undeclared_roles(credit, film)
        .join(person.select("id"), "id", "left_semi")
        .join(person_rejects(credit, film, person), "id", "left_anti")
        .select(F.lit("persons").alias("target"), "id", "roles")
    )


PLACEHOLDER = "N/A"

# Text values of a movies document scanned for the placeholder marker.
MOVIE_TEXT_FIELDS = (
    "title", "description", "genres.name", "actors_names", "writers_names", "directors_names",
    "actors.full_name", "writers.full_name", "directors.full_name",
)


def _holds_marker(field: str, marker: str) -> Column:
    if "." in field:
        arr, member = field.split(".")
        return F.exists(F.col(arr), lambda x: F.coalesce(x[member].contains(marker), F.lit(False)))
    if field.endswith("_names"):
        return F.exists(F.col(field), lambda x: F.coalesce(x.contains(marker), F.lit(False)))
    return F.coalesce(F.col(field).contains(marker), F.lit(False))


def placeholder_audit(movies: DataFrame, marker: str = PLACEHOLDER) -> DataFrame:
    """One row per document and text field holding the exact marker substring."""
    hits = F.array_compact(F.array(*[F.when(_holds_marker(f, marker), F.lit(f)) for f in MOVIE_TEXT_FIELDS]))
    return movies.select("id", F.explode(hits).alias("field"))
