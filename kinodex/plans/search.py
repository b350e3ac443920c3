"""Search jobs: answer the logged search requests against the loaded targets.

``SearchContext`` materializes, once per job, the three targets after a full
load, the movies and persons indexes and the analyzed query terms, as tables
under a fresh folder; every request kind then reads those tables. Each kind
returns hits as (request_id, rank, id, score, total).
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinodex.operators import index as idx
from kinodex.operators import search as S
from kinodex.operators.shards import BEST_FIELD, BEST_TERMS, MEAN, TextSearches, changed_matches
from kinodex.plans.indexing import write_index
from kinodex.plans.targets import loaded_targets
from kinodex.session import fresh_folder, run_concurrently, staged
from kinodex.sources.schemas import TARGET_SCHEMAS
from kinodex.sources.tables import read_table

KINDS = ("match_all", "term", "match", "multi_match", "query_string", "nested", "terms_facet", "sorted_page")
TEXT_KINDS = ("term", "match", "multi_match", "query_string", "nested")
TARGETS = ("movies", "persons", "genres")
# Sort values of sorted listings: (document column, ascending); ties go by id.
SORTS = {"imdb_rating:desc": ("imdb_rating", False), "title.raw:asc": ("title", True)}


def sort_order(sort: str) -> list:
    column, ascending = SORTS[sort]
    return [F.asc(column) if ascending else F.desc(column), F.asc("id")]
FUZZINESS = ("AUTO", "0", "1", "2")
MOVIE_MATCH_FIELDS = ("title", "description")
MOVIE_NESTED_PATHS = ("actors", "writers", "directors")
PERSON_NESTED_PATHS = ("films.actor", "films.writer", "films.director")
SEARCH_ALL_FIELDS = ("title", "description", "actors_names", "writers_names", "directors_names")
# Index field and document column of values that a word of free text can equal.
EXACT_FIELDS = {"id": "id", "title.raw": "title"}
FACET_SIZE = 100


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests no search contract can answer: (request_id, reasons)."""
    r = idx.distinct_requests(requests)
    blank = F.coalesce(~F.col("query").rlike(r"(?U)\S"), F.lit(True))
    rules = [
        ("fuzziness", F.col("fuzziness").isNotNull() & ~F.col("fuzziness").isin(*FUZZINESS)),
        ("kind", ~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))),
        ("query", F.col("kind").isin(*TEXT_KINDS) & blank),
        ("sort", (F.col("kind") == "sorted_page") & ~F.coalesce(F.col("sort").isin(*SORTS.keys()), F.lit(False))),
        ("target", ~F.coalesce(F.col("target").isin(*TARGETS), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return r.select("request_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


class _Targets:
    """The loaded targets, each written on first use."""

    def __init__(self, ctx: "SearchContext"):
        self._ctx = ctx
        self._lazy = None
        self._done: dict[str, DataFrame] = {}

    def preload(self) -> None:
        """Write every target not yet written, concurrently."""
        if self._lazy is None:
            self._lazy = loaded_targets(self._ctx.spark, self._ctx.source_dir)
        missing = [t for t in TARGETS if t not in self._done]
        run_concurrently(*[(lambda t=t: self[t]) for t in missing])

    def __getitem__(self, target: str) -> DataFrame:
        if target not in self._done:
            if self._lazy is None:
                self._lazy = loaded_targets(self._ctx.spark, self._ctx.source_dir)
            df = self._lazy[target].select(*TARGET_SCHEMAS[target].fieldNames())
            self._done[target] = self._ctx._written(f"targets/{target}", df)
        return self._done[target]


class SearchContext:
    """Targets, indexes and analyzed requests of one search job, written once."""

    analyzer = idx.STANDARD

    def __init__(self, spark: SparkSession, source_dir: str, requests: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = fresh_folder(spark, "search")
        self._requests = requests

    def for_requests(self, requests: DataFrame) -> "SearchContext":
        """The same targets and indexes, answering ``requests`` instead of the log."""
        other = SearchContext(self.spark, self.source_dir, requests)
        for name in ("targets", "listings", "movie_index", "person_index"):
            other.__dict__[name] = getattr(self, name)
        return other

    def with_analyzer(self, analyzer: idx.Analyzer) -> "SearchContext":
        """The same targets and requests, with indexes and query terms of another analyzer beside the present ones."""
        other = SearchContext(self.spark, self.source_dir, self._requests)
        other.__dict__.update(folder=self.folder, targets=self.targets, valid_requests=self.valid_requests, analyzer=analyzer)
        return other

    def _written(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage(self, *named: tuple[str, DataFrame]) -> list[DataFrame]:
        """Write intermediate tables (concurrently) and read them back, cutting lineage."""
        tag = uuid.uuid4().hex[:8]
        paths = [f"{self.folder}/stage/{name}-{tag}" for name, _ in named]
        run_concurrently(*[(lambda df=df, p=p: df.write.parquet(p)) for (_, df), p in zip(named, paths)])
        return [self.spark.read.schema(df.schema).parquet(p) for (_, df), p in zip(named, paths)]

    @cached_property
    def targets(self) -> "_Targets":
        return _Targets(self)

    @cached_property
    def listings(self) -> dict[str, str]:
        """Per target, the folder of its documents numbered by id: (rank, id, total)."""
        def numbered(target: str) -> str:
            docs, folder = self.targets[target].select("id"), f"{self.folder}/listing-{target}"
            ranked = global_rank(self.spark, docs, [F.asc("id")], f"{self.folder}/all-{target}")
            ranked.select(F.col("rank").cast("int").alias("rank"), "id", F.lit(docs.count()).cast("bigint").alias("total")).write.parquet(folder)
            return folder

        return dict(zip(TARGETS, run_concurrently(*[(lambda t=t: numbered(t)) for t in TARGETS])))

    def _index(self, target: str, fields) -> S.SearchIndex:
        built = write_index(self.spark, self.targets[target], fields, f"{self.folder}/index-{self.analyzer.name}/{target}", self.analyzer)
        return S.SearchIndex(built.postings(self.spark), built.vocabulary(self.spark), built.field_statistics(self.spark))

    @cached_property
    def movie_index(self) -> S.SearchIndex:
        return self._index("movies", idx.MOVIE_FIELDS)

    @cached_property
    def person_index(self) -> S.SearchIndex:
        return self._index("persons", idx.PERSON_FIELDS)

    @cached_property
    def requests(self) -> DataFrame:
        if self._requests is not None:
            return idx.distinct_requests(self._requests)
        return idx.distinct_requests(read_table(self.spark, self.source_dir, "search_requests"))

    @cached_property
    def valid_requests(self) -> DataFrame:
        valid = self.requests.join(request_rejects(self.requests), "request_id", "left_anti")
        return self.stage(("valid_requests", valid))[0]

    @cached_property
    def query_terms(self) -> DataFrame:
        return self._written(f"query_terms-{self.analyzer.name}", idx.query_terms(self.requests, self.analyzer))

    def prepare(self, *indexes: str) -> "SearchContext":
        """Materialize the loaded targets, then the named indexes, the analyzed
        queries and the valid requests concurrently (they are independent)."""
        self.targets.preload()
        tasks = [lambda: self.query_terms, lambda: self.valid_requests]
        if "movies" in indexes:
            tasks.append(lambda: self.movie_index)
        if "persons" in indexes:
            tasks.append(lambda: self.person_index)
        run_concurrently(*tasks)
        return self

    def of(self, kind: str, target: str) -> DataFrame:
        return self.valid_requests.where((F.col("kind") == kind) & (F.col("target") == target))


# ------------------------------------------------------------------ text kinds

def _match(ctx: SearchContext, reqs: DataFrame, index: S.SearchIndex) -> TextSearches:
    """Searches by BM25 of requests with a ``field`` and an ``operator`` (or / and)."""
    terms = ctx.query_terms.join(reqs.select("request_id"), "request_id", "left_semi")
    keys, sig = S.term_signatures(reqs.select("request_id", "field", "operator"), terms, ["field", "operator"])
    keys, sig = ctx.stage(("keys", keys), ("signatures", sig))
    return TextSearches(S.any_or_all_terms(sig, index), S.worth(index), MEAN, keys, reqs)


def movie_match_requests(ctx: SearchContext, operator: str) -> DataFrame:
    reqs = ctx.of("match", "movies").where(F.col("operator") == operator)
    field = F.get("fields", F.lit(0))
    return reqs.withColumn("field", F.when(field.isin(*MOVIE_MATCH_FIELDS), field).otherwise(F.lit("\u0000unmapped")))


def match_bm25_searches(ctx: SearchContext) -> TextSearches:
    return _match(ctx, movie_match_requests(ctx, "or"), ctx.movie_index)


def bool_must_searches(ctx: SearchContext) -> TextSearches:
    return _match(ctx, movie_match_requests(ctx, "and"), ctx.movie_index)


def nested_requests(ctx: SearchContext, target: str, paths, member: str) -> DataFrame:
    reqs = ctx.of("nested", target).where(F.col("path").isin(*paths))
    return reqs.withColumn("field", F.concat(F.col("path"), F.lit("." + member)))


def nested_match_searches(ctx: SearchContext) -> TextSearches:
    return _match(ctx, nested_requests(ctx, "movies", MOVIE_NESTED_PATHS, "full_name"), ctx.movie_index)


def person_nested_searches(ctx: SearchContext) -> TextSearches:
    return _match(ctx, nested_requests(ctx, "persons", PERSON_NESTED_PATHS, "title"), ctx.person_index)


def _multi_requests(reqs: DataFrame) -> DataFrame:
    """Top-level fields of a multi-field request (nested paths match nothing there)."""
    top = F.filter(F.col("fields"), lambda f: ~f.contains("."))
    return reqs.withColumn("_fields", F.array_join(F.array_sort(F.array_distinct(top)), ","))


def fuzzy_queries(ctx: SearchContext, reqs: DataFrame) -> DataFrame:
    """Distinct (field, term, fuzziness) of multi-field requests."""
    return (
        reqs.select("request_id", F.explode("fields").alias("field"), "fuzziness")
        .join(ctx.query_terms, "request_id")
        .select("field", "term", "fuzziness")
        .distinct()
    )


def _multi(ctx: SearchContext, reqs: DataFrame, index: S.SearchIndex) -> TextSearches:
    reqs = _multi_requests(reqs).withColumn("fuzziness", F.coalesce(F.col("fuzziness"), F.lit("0")))
    terms = ctx.query_terms.join(reqs.select("request_id"), "request_id", "left_semi")
    keys, sig = S.term_signatures(reqs.select("request_id", "_fields", "fuzziness"), terms, ["_fields", "fuzziness"])
    sig = sig.withColumn("field", F.explode(F.split(F.col("_fields"), ","))).where(F.col("field") != "")
    keys, sig = ctx.stage(("keys", keys), ("signatures", sig))
    expansions = ctx.stage(("expansions", S.fuzzy_expansions(sig.select("field", "term", "fuzziness"), index.vocabulary)))[0]
    return TextSearches(S.fuzzy_terms(sig, expansions, index), S.worth(index), BEST_FIELD, keys, reqs)


def multi_match_searches(ctx: SearchContext) -> TextSearches:
    return _multi(ctx, ctx.of("multi_match", "movies"), ctx.movie_index)


def person_match_searches(ctx: SearchContext) -> TextSearches:
    named = ctx.of("match", "persons").where(F.get("fields", F.lit(0)) == "full_name")
    return _match(ctx, named.withColumn("field", F.lit("full_name")), ctx.person_index)


def person_multi_searches(ctx: SearchContext) -> TextSearches:
    named = ctx.of("multi_match", "persons").where(F.get("fields", F.lit(0)) == "full_name")
    return _multi(ctx, named.withColumn("fields", F.array(F.lit("full_name"))), ctx.person_index)


def search_all_searches(ctx: SearchContext) -> TextSearches:
    """Free text over the top-level text fields, plus exact id or title words, which count 1 each."""
    reqs = ctx.of("query_string", "movies").withColumn("qkey", S.signature_key(F.col("query")))
    counted = ctx.query_terms.join(reqs.select("request_id", "qkey"), "request_id").groupBy("request_id", "qkey", "term").agg(
        F.count(F.lit(1)).alias("qtf")
    )
    sig = counted.dropDuplicates(["qkey", "term"]).select("qkey", "term", "qtf")
    words = reqs.dropDuplicates(["qkey"]).select(
        "qkey", F.explode(F.split(F.trim(F.col("query")), r"\s+")).alias("term")
    ).where(F.col("term") != "")
    exact = words.groupBy("qkey", "term").agg(F.count(F.lit(1)).cast("double").alias("factor")).withColumn("field", F.explode(F.array(*map(F.lit, EXACT_FIELDS))))
    exact = exact.select("qkey", F.xxhash64("field", "term").alias("part"), "field", "term", "factor", F.lit(0).alias("need"))
    whole = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("term")) for f, c in EXACT_FIELDS.items()]))
    names = ctx.targets["movies"].select("id", whole.alias("v")).select("id", "v.field", F.lit(None).cast("int").alias("elem"), "v.term", F.lit(1.0).alias("worth"))
    keys = ctx.stage(("keys", reqs.select("request_id", "qkey")))[0]
    terms = S.terms_in_fields(sig, ctx.movie_index, SEARCH_ALL_FIELDS).unionByName(exact)
    return TextSearches(terms, S.worth(ctx.movie_index).unionByName(names), BEST_TERMS, keys, reqs)


def match_bm25_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(match_bm25_searches(ctx))


def bool_must_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(bool_must_searches(ctx))


def nested_match_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(nested_match_searches(ctx))


def person_nested_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(person_nested_searches(ctx))


def multi_match_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(multi_match_searches(ctx))


def person_name_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(person_match_searches(ctx)).unionByName(S.ranked(person_multi_searches(ctx)))


def search_all_hits(ctx: SearchContext) -> DataFrame:
    return S.ranked(search_all_searches(ctx))


# ------------------------------------------------------------- exact kinds

TERM_FIELDS = (("movies", "id", "id"), ("movies", "title.raw", "title"), ("persons", "id", "id"), ("genres", "name", "name"))


def term_matches(ctx: SearchContext) -> DataFrame:
    """(request_id, id) for exact-value lookups; the query is compared as is."""
    out = None
    for target, field, column in TERM_FIELDS:
        reqs = ctx.of("term", target).where(F.get("fields", F.lit(0)) == field).select("request_id", F.col("query").alias("_v"))
        docs = ctx.targets[target].select("id", F.col(column).alias("_v"))
        part = reqs.join(docs, "_v").select("request_id", "id")
        out = part if out is None else out.unionByName(part)
    return out


def term_hits(ctx: SearchContext) -> DataFrame:
    """Every match of a lookup, numbered by id; lookups have no pages. Each value's matches are numbered once, not per request."""
    one, parts = Window.partitionBy("_v"), []
    for target, field, column in TERM_FIELDS:
        reqs = ctx.of("term", target).where(F.get("fields", F.lit(0)) == field).select("request_id", F.col("query").alias("_v"))
        docs = ctx.targets[target].select("id", F.col(column).alias("_v")).join(reqs.select("_v").distinct(), "_v")
        numbered = docs.select(
            "_v", F.row_number().over(one.orderBy("id")).cast("int").alias("rank"), "id",
            F.lit(1.0).alias("score"), F.count(F.lit(1)).over(one).alias("total"),
        )
        parts.append(reqs.join(numbered, "_v").select(*S.HIT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def listed_hits(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Every document of a listing for every request.

    Only the requests' ids are broadcast; no shuffle holds what grows with requests times documents.
    """
    return listing.crossJoin(F.broadcast(requests.select("request_id"))).withColumn("score", F.lit(1.0)).select(*S.HIT_COLUMNS)


def match_all_hits(ctx: SearchContext) -> DataFrame:
    """Every document of the target, numbered by id."""
    return reduce(DataFrame.unionByName, [
        listed_hits(ctx.spark.read.parquet(folder), ctx.of("match_all", t)) for t, folder in ctx.listings.items()
    ])


def global_rank(spark: SparkSession, docs: DataFrame, order, folder: str) -> DataFrame:
    """(id, rank) in the total order ``order`` without a single-task sort.

    Rows are range-partitioned and sorted, numbered inside their partition,
    written, and offset by the sizes of the partitions before them (one row
    per partition, broadcast).
    """
    ordered = docs.orderBy(*order).withColumn("_p", F.spark_partition_id())
    numbered = ordered.withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(*order)))
    numbered.select("id", "_p", "_i").write.parquet(folder)
    t = spark.read.parquet(folder)
    sizes = t.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn("_start", F.sum("_n").over(Window.orderBy("_p")) - F.col("_n"))
    return t.join(F.broadcast(starts), "_p").select("id", (F.col("_start") + F.col("_i")).alias("rank"))


def sorted_page_rows(ctx: SearchContext) -> DataFrame:
    """(request_id, rank, id): pages of the movies target in an exact order."""
    reqs = ctx.of("sorted_page", "movies")
    out = None
    for i, sort in enumerate(SORTS):
        ranked = global_rank(ctx.spark, ctx.targets["movies"], sort_order(sort), f"{ctx.folder}/order-{i}")
        want = reqs.where(F.col("sort") == sort).select(
            "request_id",
            F.explode(F.sequence(
                F.coalesce(F.col("page_offset"), F.lit(0)) + 1,
                F.coalesce(F.col("page_offset"), F.lit(0)) + F.coalesce(F.col("page_size"), F.lit(S.DEFAULT_PAGE)),
            )).alias("rank"),
        ).where(F.coalesce(F.col("page_size"), F.lit(S.DEFAULT_PAGE)) > 0)
        part = want.join(ranked, "rank").select("request_id", F.col("rank").cast("int").alias("rank"), "id")
        out = part if out is None else out.unionByName(part)
    return out


def genre_facet_rows(movies: DataFrame, size: int = FACET_SIZE) -> DataFrame:
    """(name, docs, rank): documents per exact genre name, the top ``size`` buckets."""
    names = movies.select("id", F.explode(F.array_distinct(F.transform("genres", lambda g: g["name"]))).alias("name"))
    counts = names.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("docs"))
    top = counts.orderBy(F.desc("docs"), F.asc("name")).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("docs"), F.asc("name"))).cast("int"))


def facet_hits(ctx: SearchContext) -> DataFrame:
    """Facet requests: every returned bucket as a hit (id = name, score = docs, total = buckets).

    The facet has at most ``FACET_SIZE`` rows, so it is broadcast to the requests.
    """
    reqs = ctx.of("terms_facet", "movies").where(F.get("fields", F.lit(0)) == "genres.name")
    facet = genre_facet_rows(ctx.targets["movies"])
    sized = facet.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))).withColumn("_k", F.lit(1))
    return reqs.select("request_id", F.lit(1).alias("_k")).join(F.broadcast(sized), "_k").select(
        "request_id", "rank", F.col("name").alias("id"), F.col("docs").cast("double").alias("score"),
        F.col("total").cast("bigint").alias("total"),
    )


def sorted_page_hits(ctx: SearchContext) -> DataFrame:
    total = ctx.targets["movies"].agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    rows = sorted_page_rows(ctx).withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return rows.select("request_id", "rank", "id", F.lit(None).cast("double").alias("score"), F.col("total").cast("bigint"))


TEXT_ANSWERS = (
    match_bm25_hits, bool_must_hits, multi_match_hits, search_all_hits, nested_match_hits, person_nested_hits, person_name_hits,
)
TEXT_SEARCHES = (
    match_bm25_searches, bool_must_searches, multi_match_searches, search_all_searches, nested_match_searches, person_nested_searches,
    person_match_searches, person_multi_searches,
)
PAGED_ANSWERS = (*TEXT_ANSWERS, facet_hits, sorted_page_hits)
# These return every match, so their answers can be far larger than all tables.
WHOLE_ANSWERS = (term_hits, match_all_hits)
KIND_ANSWERS = (*PAGED_ANSWERS, *WHOLE_ANSWERS)


def covered_hits(ctx: SearchContext, answers=KIND_ANSWERS) -> DataFrame:
    """Hits of every request a search contract covers.

    Targets, indexes and analyzed requests are materialized first; then the
    request kinds, each a chain of small jobs, are answered concurrently and
    staged, but for those that return every match.
    """
    ctx.prepare("movies", "persons")
    parts = run_concurrently(*[
        (lambda fn=fn: fn(ctx) if fn in WHOLE_ANSWERS else ctx.stage((fn.__name__, fn(ctx).select(*S.HIT_COLUMNS)))[0]) for fn in answers
    ])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def covered_requests(ctx: SearchContext) -> DataFrame:
    """Valid requests whose kind and target (and field or path) a contract answers."""
    v = ctx.valid_requests
    f0 = F.get("fields", F.lit(0))
    k, t = F.col("kind"), F.col("target")
    cond = (
        ((k == "match") & (t == "movies"))
        | ((k == "multi_match") & (t == "movies"))
        | ((k == "query_string") & (t == "movies"))
        | ((k == "nested") & (t == "movies") & F.col("path").isin(*MOVIE_NESTED_PATHS))
        | ((k == "nested") & (t == "persons") & F.col("path").isin(*PERSON_NESTED_PATHS))
        | (k.isin("match", "multi_match") & (t == "persons") & (f0 == "full_name"))
        | (k == "term")
        | (k == "match_all")
        | ((k == "terms_facet") & (t == "movies") & (f0 == "genres.name"))
        | ((k == "sorted_page") & (t == "movies"))
    )
    return v.where(F.coalesce(cond, F.lit(False)))


def batch_hits(ctx: SearchContext, answers=KIND_ANSWERS) -> DataFrame:
    """Ranked hits of every logged request of the kinds in ``answers``; uncovered requests get one empty row.

    A sorted page with an unknown order is covered, and empty.
    """
    listings = F.coalesce((F.col("kind") == "sorted_page") & (F.col("target") == "movies"), F.lit(False))
    uncovered = ctx.requests.where(~listings).join(covered_requests(ctx), "request_id", "left_anti")
    return covered_hits(ctx, answers).unionByName(S.no_hit_rows(uncovered)).select(*S.HIT_COLUMNS)


def answered_requests(ctx: SearchContext) -> DataFrame:
    """(request_id, found) of the text searches that a document matches."""
    return covered_hits(ctx, TEXT_ANSWERS).where("total > 0").select("request_id").distinct().withColumn("found", F.lit(True))


def search_log_rows(ctx: SearchContext) -> DataFrame:
    """(target, terms, requests, unanswered): what was searched for, and how often nothing matched."""
    answered = answered_requests(ctx)
    terms = ctx.query_terms.groupBy("request_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "term"))), lambda x: x["term"]), " ").alias("terms")
    )
    log = ctx.requests.select("request_id", "target").join(terms, "request_id", "left").join(answered, "request_id", "left")
    return log.groupBy("target", F.coalesce("terms", F.lit("")).alias("terms")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("found").isNull()).alias("unanswered")
    )


def suggestion_rows(texts: DataFrame) -> DataFrame:
    """(target, text, requests, suggestion, edits) for every text that found nothing.

    ``texts`` has target, text, requests and found. The suggestion is the text of the same
    target that did find something and takes the fewest edits, within those that a fuzzy
    search allows for the text's length; then the one asked for most, then the first.
    """
    failed, worked = texts.where("not found"), texts.where("found")
    asked = failed.select(F.col("target").alias("field"), F.col("text").alias("term"), S.allowed_edits(F.col("text"), F.lit("AUTO")).alias("k"))
    near = S.close_pairs(asked, worked.select(F.col("target").alias("field"), F.col("text").alias("expansion"))).select(
        F.col("field").alias("target"), F.col("term").alias("text"), F.col("expansion").alias("suggestion"), "edits"
    )
    asked_for = worked.select("target", F.col("text").alias("suggestion"), (-F.col("requests")).alias("rarity"))
    best = near.join(asked_for, ["target", "suggestion"]).groupBy("target", "text").agg(F.min(F.struct("edits", "rarity", "suggestion")).alias("best"))
    return failed.join(best, ["target", "text"], "left").select("target", "text", "requests", "best.suggestion", "best.edits")


def changed_searches(present: SearchContext, other: SearchContext) -> DataFrame:
    """(request_id, lost, gained): text searches that match other documents in ``other``, whatever their page."""
    for ctx in (present, other):
        ctx.prepare("movies", "persons")
    return reduce(DataFrame.unionByName, run_concurrently(*[
        (lambda fn=fn: staged(changed_matches(fn(present), fn(other)), fn.__name__)) for fn in TEXT_SEARCHES
    ]))


# ------------------------------------------------------------- job entry points

def _text_searches(spark: SparkSession, source_dir: str) -> SearchContext:
    """The logged text searches, each asking for one hit, which is enough to count as answered."""
    log = read_table(spark, source_dir, "search_requests").where(F.col("kind").isin("match", "multi_match", "query_string", "nested"))
    return SearchContext(spark, source_dir, log.withColumn("page_size", F.lit(1)))


def search_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searches by their analyzed words, and how many of them found nothing."""
    return search_log_rows(_text_searches(spark, source_dir))


def search_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Did you mean: for each searched text that found nothing, the nearest one that did."""
    ctx = _text_searches(spark, source_dir)
    answered = answered_requests(ctx)
    text = F.lower(F.trim(F.regexp_replace(F.coalesce("query", F.lit("")), r"(?U)\s+", " ")))
    texts = ctx.requests.join(answered, "request_id", "left").groupBy("target", text.alias("text")).agg(
        F.count(F.lit(1)).alias("requests"), (F.count("found") > 0).alias("found")
    )
    return suggestion_rows(ctx.stage(("texts", texts))[0])


def analyzer_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged text searches that would find other documents with the corrected analyzer.

    It takes ё for е and finds an owner by a possessive. Both targets are indexed with
    each analyzer. Searches logged more than once are answered once.
    """
    log = idx.distinct_requests(read_table(spark, source_dir, "search_requests")).where(F.col("kind").isin(*idx.ANALYZED_KINDS))
    search = S.signature_key(F.to_json(F.struct("kind", "target", "query", "fields", "operator", "fuzziness", "path")))
    log = staged(log.withColumn("search", search), "searches")
    first = staged(log.groupBy("search").agg(F.min_by(F.struct("*"), "request_id").alias("first")).select("first.*"), "distinct-searches")
    present = SearchContext(spark, source_dir, first.drop("search"))
    changed = changed_searches(present, present.with_analyzer(idx.CORRECTED))
    found = changed.join(first.select("request_id", "search"), "request_id").drop("request_id")
    return log.select("request_id", "search").join(found, "search").drop("search")


def match_bm25(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_bm25_hits(SearchContext(spark, source_dir).prepare("movies"))


def bool_must(spark: SparkSession, source_dir: str) -> DataFrame:
    return bool_must_hits(SearchContext(spark, source_dir).prepare("movies"))


def multi_match_fuzzy(spark: SparkSession, source_dir: str) -> DataFrame:
    return multi_match_hits(SearchContext(spark, source_dir).prepare("movies"))


def search_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_all_hits(SearchContext(spark, source_dir).prepare("movies"))


def nested_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return nested_match_hits(SearchContext(spark, source_dir).prepare("movies"))


def person_nested_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_nested_hits(SearchContext(spark, source_dir).prepare("persons"))


def person_name_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_name_hits(SearchContext(spark, source_dir).prepare("persons"))


def fuzzy_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expansions of the query terms of multi-field requests, per target index."""
    ctx = SearchContext(spark, source_dir).prepare("movies", "persons")
    out = None
    for target, index in (("movies", ctx.movie_index), ("persons", ctx.person_index)):
        queries = fuzzy_queries(ctx, ctx.of("multi_match", target))
        part = S.fuzzy_expansions(queries, index.vocabulary)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def term_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return term_matches(SearchContext(spark, source_dir))


def sorted_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return sorted_page_rows(SearchContext(spark, source_dir))


def genre_facet(spark: SparkSession, source_dir: str) -> DataFrame:
    return genre_facet_rows(loaded_targets(spark, source_dir)["movies"])


def search_request_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_rejects(read_table(spark, source_dir, "search_requests"))


def search_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_hits(SearchContext(spark, source_dir))
