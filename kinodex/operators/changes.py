"""Change detection: watermarks, affected documents and the change feed.

Affected sets are unions of semi-joins, one per path from a changed row to
the document it feeds, followed by one grouping on the document id. This
keeps each changed-side predicate at its own scan, where an OR over a joined
row would not push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinodex.functions.ids import canonical_uuid, id_key, keyed, unkeyed
from kinodex.operators.nesting import ROLES, changed, changed_flag
from kinodex.operators.skew import join_splitting_hot_keys
from kinodex.sources.tables import Catalog

ENTITY_SOURCES = ("film_work", "person", "genre")
LINK_SOURCES = ("person_film_work", "genre_film_work")
FEED_SOURCES = ENTITY_SOURCES + LINK_SOURCES
FEED_OPS = ("insert", "update", "delete")


# ---------------------------------------------------------------- watermark

def changed_rows(table: DataFrame, since=None, key: str = "id") -> DataFrame:
    """Rows modified strictly after ``since`` (all rows when None), in change order."""
    if since is not None:
        table = table.where(F.col("modified") > F.lit(since))
    return table.orderBy(F.asc_nulls_last("modified"), F.asc(key))


def next_watermark(cat: Catalog, previous=None) -> DataFrame:
    """One row: the window start and the watermark to store after the pass.

    The watermark is the greatest ``modified`` over films, persons and genres,
    taken from the data before any build (never from a clock), or
    ``previous`` when that is later.
    """
    highs = [t.agg(F.max("modified").alias("m")) for t in (cat.film, cat.person, cat.genre)]
    hi = highs[0].unionByName(highs[1]).unionByName(highs[2]).agg(F.max("m").alias("hi"))
    prev = F.lit(previous).cast("timestamp")
    return hi.select(
        prev.alias("window_start"),
        F.when(prev.isNull(), F.col("hi"))
        .when(F.col("hi").isNull(), prev)
        .otherwise(F.greatest(prev, F.col("hi")))
        .alias("watermark"),
    )


# ---------------------------------------------------------- affected documents

def _reasoned(parts: list[tuple[str, DataFrame]], known: DataFrame) -> DataFrame:
    """(id, reasons) of those ids that ``known`` has; the ids of ``parts`` are keys."""
    rows = None
    for reason, ids in parts:
        part = ids.select(F.col("id"), F.lit(reason).alias("reason"))
        rows = part if rows is None else rows.unionByName(part)
    found = rows.groupBy("id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    return unkeyed(found.join(known.select(id_key("id").alias("id")), "id", "left_semi"), "id")


def _via_person(cat: Catalog, credit_pairs: DataFrame, persons: DataFrame) -> DataFrame:
    """Keys of the films that credit any of ``persons``."""
    return join_splitting_hot_keys(
        keyed(credit_pairs, "film_work_id", "person_id"), persons.select(id_key("id").alias("pid")),
        "person_id", "pid", "left_semi", hot=[id_key(F.lit(p)) for p in cat.hot_person_ids()],
    ).select(F.col("film_work_id").alias("id"))


def _via_genre(genre_pairs: DataFrame, genres: DataFrame) -> DataFrame:
    """Keys of the films linked to any of ``genres``."""
    return genre_pairs.join(genres.select(F.col("id").alias("gid")), F.col("genre_id") == F.col("gid"), "left_semi").select(
        id_key("film_work_id").alias("id")
    )


def _via_film(credit_pairs: DataFrame, films: DataFrame) -> DataFrame:
    """Keys of the persons credited in any of ``films``."""
    return keyed(credit_pairs, "film_work_id", "person_id").join(
        films.select(id_key("id").alias("fid")), F.col("film_work_id") == F.col("fid"), "left_semi"
    ).select(F.col("person_id").alias("id"))


def films_of(cat: Catalog, films: DataFrame, persons: DataFrame, genres: DataFrame) -> DataFrame:
    """Films that any of the given rows (by ``id``) feeds: their own, a credited person's or a linked genre's."""
    via_person = _via_person(cat, cat.credit.select("film_work_id", "person_id"), persons)
    via_genre = _via_genre(cat.genre_link, genres)
    return _reasoned([("film", keyed(films, "id")), ("person", via_person), ("genre", via_genre)], cat.film)


def persons_of(cat: Catalog, persons: DataFrame, films: DataFrame) -> DataFrame:
    """Persons that any of the given rows (by ``id``) feeds: their own or a credited film's."""
    via_film = _via_film(cat.credit.select("film_work_id", "person_id"), films)
    return _reasoned([("person", keyed(persons, "id")), ("film", via_film)], cat.person)


def in_window(table: DataFrame, since, until=None) -> DataFrame:
    """Ids of the rows modified after ``since``, and not after ``until`` if given."""
    rows = table.where(changed(F.col("modified"), since))
    return (rows if until is None else rows.where(F.col("modified") <= F.lit(until))).select("id")


def affected_films(cat: Catalog, since, until=None) -> DataFrame:
    """Films whose own row, or a credited person or linked genre, changed after ``since``."""
    return films_of(cat, *(in_window(t, since, until) for t in (cat.film, cat.person, cat.genre)))


def affected_persons(cat: Catalog, since, until=None) -> DataFrame:
    """Persons whose own row, or a credited existing film, changed after ``since``."""
    return persons_of(cat, in_window(cat.person, since, until), in_window(cat.film, since, until))


def changed_content(before: DataFrame, now: DataFrame, keys: DataFrame) -> DataFrame:
    """Ids of rows of ``now`` that are new or differ in any value from ``before``, whatever their time.

    Only rows with an id in ``keys`` are compared.
    """
    looked_at = lambda table: table.join(keys.select("id"), "id", "left_semi")
    return looked_at(now).subtract(looked_at(before)).select("id").distinct()


def stale_person_documents(cat: Catalog, since) -> DataFrame:
    """(person, film) pairs where only the credited film changed after ``since``."""
    unchanged = cat.person.where(~changed_flag(F.col("modified"), since)).select(F.col("id").alias("pid"))
    films = cat.film.where(changed(F.col("modified"), since)).select(F.col("id").alias("film_id"))
    credits = cat.credit.where(F.col("role").isin(*ROLES)).select("person_id", F.col("film_work_id").alias("film_id"))
    pairs = credits.join(films, "film_id", "left_semi").select("person_id", "film_id").distinct()
    return join_splitting_hot_keys(pairs, unchanged, "person_id", "pid", "left_semi", hot=cat.hot_person_ids())


def dangling_links(cat: Catalog) -> DataFrame:
    """Link rows naming a film, person or genre that does not exist."""
    def missing(links, link_table, column, target_table, target, hot=()):
        ids = target.select(F.col("id").alias("_ref"))
        return join_splitting_hot_keys(links, ids, column, "_ref", "left_anti", hot=list(hot)).select(
            F.lit(link_table).alias("link_table"),
            F.col("id").alias("link_id"),
            F.lit(target_table).alias("missing"),
            F.col(column).alias("ref"),
        )

    return (
        missing(cat.credit, "person_film_work", "film_work_id", "film_work", cat.film)
        .unionByName(missing(cat.credit, "person_film_work", "person_id", "person", cat.person, cat.hot_person_ids()))
        .unionByName(missing(cat.genre_link, "genre_film_work", "film_work_id", "film_work", cat.film))
        .unionByName(missing(cat.genre_link, "genre_film_work", "genre_id", "genre", cat.genre))
    )


# ------------------------------------------------------------------ change feed

def distinct_events(feed: DataFrame) -> DataFrame:
    """Events delivered twice repeat verbatim under one ``seq``: keep one.

    Copies are whole-row equal, so a hash-based ``distinct`` keeps one per seq.
    """
    return feed.distinct()


def uuid_spellings(feed: DataFrame) -> DataFrame:
    """One row per distinct raw ``row_id``: the raw value and its canonical id."""
    return feed.select(F.col("row_id").alias("raw")).distinct().select("raw", canonical_uuid(F.col("raw")).alias("id"))


def feed_reasons(feed: DataFrame) -> DataFrame:
    """Each event with ``reasons``: why it cannot be applied (empty when it can)."""
    src, op = F.col("source"), F.col("op")

    def no_id(c: str):
        return canonical_uuid(F.col(c)).isNull()

    image_bad = (
        ((src == "film_work") & F.col("title").isNull())
        | (src.isin(*LINK_SOURCES) & no_id("film_work_id"))
        | ((src == "person_film_work") & no_id("person_id"))
        | ((src == "genre_film_work") & no_id("genre_id"))
    )
    rules = [
        ("image", F.coalesce(image_bad, F.lit(False))),
        ("op", ~F.coalesce(op.isin(*FEED_OPS), F.lit(False)) | ((op == "delete") & src.isin(*ENTITY_SOURCES))),
        ("row_id", canonical_uuid(F.col("row_id")).isNull()),
        ("source", ~F.coalesce(src.isin(*FEED_SOURCES), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return feed.withColumn("reasons", reasons)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """One row per distinct rejected event: seq and its sorted reasons."""
    return feed_reasons(distinct_events(feed)).where(F.size("reasons") > 0).select("seq", "reasons")


LATEST_COLUMNS = (
    "source", "id", "op", "seq", "modified", "film_work_id", "person_id", "genre_id", "role",
    "title", "description", "rating", "full_name", "name",
)


def applicable_events(feed: DataFrame) -> DataFrame:
    """Distinct, applicable events with the canonical ``id`` of the row they change."""
    ok = feed_reasons(distinct_events(feed)).where(F.size("reasons") == 0).drop("reasons")
    return ok.withColumn("id", canonical_uuid(F.col("row_id")))


def applicable_events_stream(feed: DataFrame) -> DataFrame:
    """Applicable events of a stream with canonical ids.

    Repeated deliveries are not removed here: the newest-version aggregation
    that follows is unaffected by copies.
    """
    ok = feed_reasons(feed).where(F.size("reasons") == 0).drop("reasons")
    return ok.withColumn("id", canonical_uuid(F.col("row_id")))


def latest_by_key(feed: DataFrame) -> DataFrame:
    """Newest version of every changed row: greatest ``modified``, then greatest ``seq``.

    A max over a struct ordered (modified, seq, …) keeps the whole winning
    event; it aggregates partially on the map side, so a row with very many
    versions never gathers its raw events in one task.
    """
    return latest_of(applicable_events(feed))


def latest_of(events: DataFrame) -> DataFrame:
    """Newest version per (source, id) of events already in LATEST_COLUMNS form."""
    payload = [c for c in LATEST_COLUMNS if c not in ("source", "id", "modified", "seq")]
    best = events.groupBy("source", "id").agg(
        F.max(F.struct("modified", "seq", *payload)).alias("v")
    )
    return best.select("source", "id", *[F.col(f"v.{c}").alias(c) for c in LATEST_COLUMNS[2:]]).select(
        *LATEST_COLUMNS
    )


def late_changes(cat: Catalog, feed: DataFrame, every_seconds: int = 120) -> DataFrame:
    """Changes that timestamp polling misses: ``(seq, source, id, modified, behind)``.

    A pass runs at every multiple of ``every_seconds`` and sees the stored rows and
    all events committed by then; its watermark is the greatest ``modified`` it sees.
    An event is late when the pass before the first that sees it had a watermark at or
    past the event's ``modified``, unless a newer version of the row is seen with it.
    ``behind`` is how many seconds the watermark was ahead.
    """
    step = every_seconds * 1_000_000
    stored = None
    for source, table in (("film_work", cat.film), ("person", cat.person), ("genre", cat.genre)):
        part = table.where("modified is not null").select(F.lit(source).alias("source"), "id", F.col("modified").alias("stored"))
        stored = part if stored is None else stored.unionByName(part)
    events = applicable_events(feed).where(F.col("source").isin(*ENTITY_SOURCES)).select(
        "seq", "source", "id", "modified", F.ceil(F.unix_micros("committed_at") / F.lit(step)).alias("pass")
    )
    # watermarks run on within blocks of passes, and from block to block
    block = F.floor(F.col("pass") / 720).alias("block")
    passes = events.groupBy("pass", block).agg(F.max("modified").alias("high"))
    earlier = (Window.unboundedPreceding, -1)
    blocks = passes.groupBy("block").agg(F.max("high").alias("high")).select(
        "block", F.max("high").over(Window.orderBy("block").rowsBetween(*earlier)).alias("before_block")
    )
    marks = passes.withColumn("before", F.max("high").over(Window.partitionBy("block").orderBy("pass").rowsBetween(*earlier)))
    marks = marks.join(blocks, "block").crossJoin(F.broadcast(stored.agg(F.max("stored").alias("loaded")))).select(
        "pass", F.greatest("before", "before_block", "loaded").alias("watermark")
    )
    seen = Window.partitionBy("source", "id").orderBy("pass").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = events.withColumn("newest", F.max(F.struct("modified", "seq")).over(seen)).where(
        (F.col("newest.seq") == F.col("seq")) & (F.col("newest.modified") == F.col("modified"))
    )
    return (
        newest.join(marks, "pass")
        .where(F.col("modified") <= F.col("watermark"))
        .join(stored, ["source", "id"], "left")
        .where(F.coalesce(F.col("stored") <= F.col("modified"), F.lit(True)))
        .select("seq", "source", "id", "modified", ((F.unix_micros("watermark") - F.unix_micros("modified")) / 1e6).alias("behind"))
    )


def canonical_links(latest: DataFrame) -> DataFrame:
    """Latest link events with canonical film, person and genre ids."""
    return latest.where(F.col("source").isin(*LINK_SOURCES)).select(
        "source", "id", "op", "modified", "role",
        canonical_uuid(F.col("film_work_id")).alias("film_work_id"),
        canonical_uuid(F.col("person_id")).alias("person_id"),
        canonical_uuid(F.col("genre_id")).alias("genre_id"),
    )


def apply_changes(cat: Catalog, latest: DataFrame) -> Catalog:
    """The five tables after the latest version of every changed row is applied.

    Entity images replace the stored row unless the stored row is newer (a
    NULL stored time counts as older); columns the feed lacks keep their
    stored values. Link inserts add rows, link deletes remove them; other link
    events change nothing.
    """
    def merge_entity(stored: DataFrame, source: str, image_cols: list[str]) -> DataFrame:
        img = latest.where((F.col("source") == source) & F.col("op").isin("insert", "update")).select(
            F.col("id").alias("_id"), *[F.col(c).alias(f"_new_{c}") for c in image_cols], F.col("modified").alias("_new_modified")
        )
        joined = stored.join(img, F.col("id") == F.col("_id"), "full_outer")
        take_new = F.col("_id").isNotNull() & (
            F.col("id").isNull() | ~F.coalesce(F.col("modified") > F.col("_new_modified"), F.lit(False))
        )
        cols = []
        for field in stored.schema.fields:
            name = field.name
            if name == "id":
                cols.append(F.coalesce(F.col("id"), F.col("_id")).alias("id"))
            elif name in image_cols or name == "modified":
                cols.append(F.when(take_new, F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name))
            else:
                cols.append(F.col(name))
        return joined.select(*cols)

    links = canonical_links(latest)

    def merge_links(stored: DataFrame, source: str, ref: str, extra: list[str]) -> DataFrame:
        events = links.where((F.col("source") == source) & F.col("op").isin("insert", "delete"))
        changed_ids = events.select(id_key("id").alias("_id"))
        kept = unkeyed(keyed(stored, "id", "film_work_id", ref).join(changed_ids, F.col("id") == F.col("_id"), "left_anti"), "id", "film_work_id", ref)
        inserts = events.where(F.col("op") == "insert").select(
            "id", "film_work_id", ref, *extra, F.col("modified").alias("created")
        )
        return kept.unionByName(inserts.select(*stored.columns))

    return Catalog(
        film=merge_entity(cat.film, "film_work", ["title", "description", "rating"]),
        person=merge_entity(cat.person, "person", ["full_name"]),
        genre=merge_entity(cat.genre, "genre", ["name", "description"]),
        credit=merge_links(cat.credit, "person_film_work", "person_id", ["role"]),
        genre_link=merge_links(cat.genre_link, "genre_film_work", "genre_id", []),
    )


def feed_affected_films(cat: Catalog, latest: DataFrame) -> DataFrame:
    """Films touched by the feed, counting link inserts and deletes as changes."""
    films_known = cat.film.select("id").unionByName(
        latest.where(F.col("source") == "film_work").select("id")
    ).distinct()
    links = canonical_links(latest)
    own = latest.where(F.col("source") == "film_work").select(id_key("id").alias("id"))
    via_link = links.select(id_key("film_work_id").alias("id"))

    credit_pairs = cat.credit.select("film_work_id", "person_id").unionByName(
        links.where((F.col("source") == "person_film_work") & (F.col("op") == "insert")).select("film_work_id", "person_id")
    )
    genre_pairs = cat.genre_link.select("film_work_id", "genre_id").unionByName(
        links.where((F.col("source") == "genre_film_work") & (F.col("op") == "insert")).select("film_work_id", "genre_id")
    )
    via_person = _via_person(cat, credit_pairs, latest.where(F.col("source") == "person"))
    via_genre = _via_genre(genre_pairs, latest.where(F.col("source") == "genre"))
    return _reasoned([("film", own), ("link", via_link), ("person", via_person), ("genre", via_genre)], films_known)


def feed_affected_persons(cat: Catalog, latest: DataFrame) -> DataFrame:
    """Persons touched by the feed: own events, credit events, and changed credited films."""
    known = cat.person.select("id").unionByName(latest.where(F.col("source") == "person").select("id")).distinct()
    links = canonical_links(latest)
    own = latest.where(F.col("source") == "person").select(id_key("id").alias("id"))
    via_link = links.where(F.col("source") == "person_film_work").select(id_key("person_id").alias("id"))
    credit_pairs = cat.credit.select("film_work_id", "person_id").unionByName(
        links.where((F.col("source") == "person_film_work") & (F.col("op") == "insert")).select("film_work_id", "person_id")
    )
    via_film = _via_film(credit_pairs, latest.where(F.col("source") == "film_work"))
    return _reasoned([("person", own), ("link", via_link), ("film", via_film)], known)
