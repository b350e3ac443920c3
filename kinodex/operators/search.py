"""Search operators over an inverted index, answering many requests in one job.

Requests are reduced to query signatures first (the analyzed terms plus the
options that change the answer), so a query logged thousands of times is
scored once. Scoring is BM25, shard by shard (``shards.py``): a shard returns the
number of its matches and only the best of them, so a query matching most of the
corpus never stores or sorts all its hits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinodex.functions.analyzer import osa_distance_udf
from kinodex.operators.shards import TextSearches, best_matches
from kinodex.session import ship_package, staged

K1, B = 1.2, 0.75
DEFAULT_PAGE = 10
MAX_EXPANSIONS = 50

HIT_COLUMNS = ("request_id", "rank", "id", "score", "total")


@dataclass(frozen=True)
class SearchIndex:
    postings: DataFrame  # id, field, elem, term, tf, dl
    vocabulary: DataFrame  # field, term, df, cf
    statistics: DataFrame  # field, n, total_dl, avgdl, distinct_terms


def idf(df: Column, n: Column) -> Column:
    return F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))


def saturation(tf: Column, dl: Column, avgdl: Column) -> Column:
    """What one term of a value adds to its BM25 score, but for the term's idf."""
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / avgdl)
    return tf * F.lit(K1 + 1.0) / (tf + norm)


def worth(index: SearchIndex) -> DataFrame:
    """(id, field, elem, term, worth): the postings with their part of the BM25 score."""
    rows = index.postings.join(F.broadcast(index.statistics.select("field", "avgdl")), "field")
    return rows.select("id", "field", "elem", "term", saturation(F.col("tf"), F.col("dl"), F.col("avgdl")).alias("worth"))


def with_idf(terms: DataFrame, index: SearchIndex) -> DataFrame:
    """``terms`` (field, term) that the index holds, with their idf."""
    known = index.vocabulary.select("field", "term", "df").join(F.broadcast(index.statistics.select("field", "n")), "field")
    return terms.join(known.select("field", "term", idf(F.col("df"), F.col("n")).alias("idf")), ["field", "term"])


def signature_key(text: Column) -> Column:
    """A 128-bit key of a signature text: two 64-bit hashes of differently prefixed text."""
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.concat(F.lit("\u0002"), text)).alias("h2"))


def term_signatures(requests: DataFrame, terms: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Reduce requests to signatures.

    ``requests`` has request_id and ``key_cols`` (options of the answer);
    ``terms`` has request_id and term. The signature ``qkey`` hashes the key
    columns and the multiset of terms, so repeated queries share it. Returns
    (request_id, qkey) and the signature terms (qkey, key cols, n_terms,
    term, qtf), taken from one representative request per signature.
    """
    counted = terms.groupBy("request_id", "term").agg(F.count(F.lit(1)).alias("qtf"))
    per_request = counted.groupBy("request_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "term", F.col("qtf").cast("string")))), " ").alias("_terms"),
        F.count(F.lit(1)).alias("n_terms"),
    )
    opts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    keyed = requests.join(per_request, "request_id", "inner").withColumn(
        "qkey", signature_key(F.concat_ws("\u0001", *opts, F.col("_terms")))
    )
    representative = keyed.dropDuplicates(["qkey"]).select("qkey", "request_id", *key_cols, "n_terms")
    sig = representative.join(counted, "request_id").select("qkey", *key_cols, "n_terms", "term", "qtf")
    return keyed.select("request_id", "qkey"), sig


def any_or_all_terms(sig: DataFrame, index: SearchIndex) -> DataFrame:
    """Terms of signatures with a ``field`` and an ``operator``: a field value matches if it
    holds any of them, or all distinct ones with ``and``."""
    need = F.when(F.col("operator") == "and", F.col("n_terms")).otherwise(0).cast("int")
    return with_idf(sig, index).select("qkey", F.lit(0).cast("long").alias("part"), "field", "term", (F.col("qtf") * F.col("idf")).alias("factor"), need.alias("need"))


def page_length(requests: DataFrame) -> int:
    """Hits of the longest page that any request asks for, at least 1."""
    longest = requests.agg(F.max(F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE)))).first()[0]
    return max(1, longest or 1)


def best_hits(hits: DataFrame, keep: int) -> DataFrame:
    """(qkey, rank, id, score): the ``keep`` best hits of each query, by score, then id.

    The window holds nothing but the rank, so each task drops all but its own best hits
    before the shuffle, however many documents a query matches.
    """
    order = Window.partitionBy("qkey").orderBy(F.desc("score"), F.asc("id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select("qkey", "rank", "id", "score")


def rank_hits(hits: DataFrame, request_keys: DataFrame, requests: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """(request_id, rank, id, score, total) from the hits (qkey, id, score) of each signature.

    total = number of hits of the signature; where ``hits`` are only the best ones,
    ``totals`` (qkey, total) has it. Each request gets its own page of the
    best; page_size 0 gives one row with rank 0 and no id. ``hits`` are read twice, so
    they should be stored.
    """
    pages = requests.select("request_id", F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE)).alias("size"))
    totals = totals if totals is not None else hits.groupBy("qkey").agg(F.count(F.lit(1)).alias("total"))
    top = best_hits(hits, page_length(requests)).join(totals, "qkey")
    paged = request_keys.join(pages, "request_id").join(top, "qkey").where(F.col("rank") <= F.col("size")).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", F.col("score").cast("double").alias("score"),
        F.col("total").cast("bigint").alias("total"),
    )
    empty_pages = (
        pages.where(F.col("size") == 0)
        .join(request_keys, "request_id", "left")
        .join(totals, "qkey", "left")
        .select(
            "request_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("id"),
            F.lit(None).cast("double").alias("score"), F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        )
    )
    return paged.unionByName(empty_pages)


def ranked(searches: TextSearches) -> DataFrame:
    """(request_id, rank, id, score, total): the page of each request."""
    found = staged(best_matches(searches, page_length(searches.requests)), "best-matches")
    return rank_hits(found, searches.keys, searches.requests, found.groupBy("qkey").agg(F.sum("total").alias("total")))


# ----------------------------------------------------------------- fuzzy terms

def allowed_edits(term: Column, fuzziness: Column) -> Column:
    """Edits allowed for a term: AUTO by length (0 / 1 / 2), a fixed 0-2, or 0 when NULL."""
    n = F.length(term)
    auto = F.when(n <= 2, 0).when(n <= 5, 1).otherwise(2)
    return (
        F.when(fuzziness == "AUTO", auto)
        .when(fuzziness.isin("0", "1", "2"), fuzziness.cast("int"))
        .otherwise(F.lit(0))
    )


_DELETIONS_1 = "transform(sequence(1, length({t})), i -> concat(substr({t}, 1, i - 1), substr({t}, i + 1)))"
_DELETIONS_2 = (
    "flatten(transform(sequence(1, length({t}) - 1), i -> transform(sequence(i + 1, length({t})), "
    "j -> concat(substr({t}, 1, i - 1), substr({t}, i + 1, j - i - 1), substr({t}, j + 1)))))"
)
# Texts up to this length are matched as a whole, longer ones by halves.
WHOLE_LENGTH = 12


def deletion_variants(column: str, most: str = "2") -> Column:
    """Array of struct(variant, d): ``column`` with 0, 1 or 2 characters removed, at most ``most`` (SQL).

    Two strings within k edits (insertions, deletions, substitutions or
    adjacent swaps) always share a variant reached by at most k deletions
    on each side, so joining variants finds every candidate pair without
    comparing all pairs.
    """
    t = f"`{column}`"
    return F.expr(
        f"concat(array(named_struct('variant', {t}, 'd', 0)), "
        f"CASE WHEN length({t}) >= 1 AND {most} >= 1 THEN transform({_DELETIONS_1.format(t=t)}, v -> named_struct('variant', v, 'd', 1)) "
        f"ELSE array() END, "
        f"CASE WHEN length({t}) >= 2 AND {most} >= 2 THEN transform(array_distinct({_DELETIONS_2.format(t=t)}), v -> named_struct('variant', v, 'd', 2)) "
        f"ELSE array() END)"
    )


def close_pairs(queries: DataFrame, terms: DataFrame) -> DataFrame:
    """(field, term, k, expansion, edits): all terms of a field within k (0 to 2) edits of each query term.

    ``queries`` has field, term and k; ``terms`` has field and expansion. Terms up to
    ``WHOLE_LENGTH`` meet their queries in a variant with up to k characters removed.
    Of a longer term, one half has at most k // 2 edits, so halves with at most one
    character removed are enough, and the work grows with a term's length, not its square.
    Only a swap of the two characters around the cut changes both halves; halves of
    the term with these two swapped back cover it, with one edit less to find.
    """
    ship_package(queries.sparkSession)
    q = queries.select("field", "term", "k").distinct()
    reach = q.select("field", "k", F.explode(F.sequence(F.length("term") - F.col("k"), F.length("term") + F.col("k"))).alias("size"))
    reach = reach.groupBy("field", "size").agg(F.max("k").alias("most"))
    near = terms.select("field", "expansion", F.length("expansion").alias("size")).distinct().join(reach, ["field", "size"])

    short = near.where(F.col("size") <= WHOLE_LENGTH).select("field", "expansion", F.explode(deletion_variants("expansion", "most")).alias("v"))
    short_queries = q.where(F.length("term") - F.col("k") <= WHOLE_LENGTH).select("field", "term", "k", F.explode(deletion_variants("term", "k")).alias("v"))
    whole = short_queries.select("field", "term", "k", "v.variant").join(
        short.select("field", "expansion", "v.variant", "v.d"), ["field", "variant"]
    ).where(F.col("d") <= F.col("k"))

    def variants(halves: DataFrame, keys: list[str], most: str) -> DataFrame:
        found = halves.select(*keys, "size", "side", F.explode(deletion_variants("half", most)).alias("v"))
        return found.select(*keys, "size", "side", "v.variant", "v.d").distinct()

    def sides(head: str, tail: str) -> Column:
        return F.inline(F.expr(f"array(named_struct('side', 'head', 'half', {head}), named_struct('side', 'tail', 'half', {tail}))"))

    long = near.where(F.col("size") > WHOLE_LENGTH).withColumn("cut", F.expr("size div 2"))
    kept = long.select("field", "expansion", "size", "most", sides("substr(expansion, 1, cut)", "substr(expansion, cut + 1)"))
    swapped = long.where("most > 0").select("field", "expansion", "size", F.lit(0).alias("most"), sides(
        "concat(substr(expansion, 1, cut - 1), substr(expansion, cut + 1, 1))", "concat(substr(expansion, cut, 1), substr(expansion, cut + 2))"
    ))
    long_variants = variants(kept.unionByName(swapped), ["field", "expansion"], "most div 2")
    # the part of a query term that matches a half may be one character shorter or longer
    parts = (
        q.where(F.length("term") + F.col("k") > WHOLE_LENGTH)
        .withColumn("size", F.explode(F.expr(f"sequence(greatest(length(term) - k, {WHOLE_LENGTH + 1}), length(term) + k)")))
        .withColumn("shift", F.explode(F.expr("sequence(-(k div 2), k div 2)")))
        .select("field", "term", "k", "size", sides("left(term, size div 2 + shift)", "right(term, size - size div 2 + shift)"))
    )
    by_half = variants(parts, ["field", "term", "k"], "k div 2").drop("d").join(long_variants, ["field", "size", "side", "variant"]).where(
        F.col("d") <= F.expr("k div 2")
    )

    columns = ["field", "term", "k", "expansion"]
    candidates = whole.select(*columns).unionByName(by_half.select(*columns)).distinct().where(
        (F.abs(F.length("term") - F.length("expansion")) <= F.col("k")) & (F.levenshtein("term", "expansion") <= F.col("k") * 2)
    )
    return candidates.withColumn("edits", osa_distance_udf("term", "expansion")).where(F.col("edits") <= F.col("k"))


def fuzzy_expansions(queries: DataFrame, vocabulary: DataFrame, max_expansions: int = MAX_EXPANSIONS) -> DataFrame:
    """Index terms within the allowed edits of each (field, term, fuzziness).

    Returns (field, term, fuzziness, expansion, edits, weight), at most
    ``max_expansions`` per query term: highest weight first, then expansion.
    weight = 1 - edits / min(length of term, length of expansion).
    """
    q = queries.select("field", "term", "fuzziness").distinct().withColumn(
        "k", allowed_edits(F.col("term"), F.col("fuzziness"))
    )
    scored = q.join(close_pairs(q, vocabulary.select("field", F.col("term").alias("expansion"))), ["field", "term", "k"])
    scored = scored.withColumn(
        "weight", F.lit(1.0) - F.col("edits") / F.least(F.length("term"), F.length("expansion"))
    )
    w = Window.partitionBy("field", "term", "fuzziness").orderBy(F.desc("weight"), F.asc("expansion"))
    return scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_expansions).select(
        "field", "term", "fuzziness", "expansion", F.col("edits").cast("int").alias("edits"), "weight"
    )


def fuzzy_terms(sig: DataFrame, expansions: DataFrame, index: SearchIndex) -> DataFrame:
    """Terms of fuzzy multi-field signatures (qkey, field, term, qtf, fuzziness), as expanded.

    An expansion counts by its weight, with the largest df among the expansions of its
    query term in that field. Each field is a part of its own.
    """
    query_term = ["field", "term", "fuzziness"]
    known = expansions.join(index.vocabulary.select("field", F.col("term").alias("expansion"), "df"), ["field", "expansion"])
    common = known.groupBy(*query_term).agg(F.max("df").alias("df")).join(F.broadcast(index.statistics.select("field", "n")), "field")
    weighed = expansions.join(common.select(*query_term, idf(F.col("df"), F.col("n")).alias("idf")), query_term)
    return sig.join(weighed, query_term).select(
        "qkey", F.xxhash64("field").alias("part"), "field", F.col("expansion").alias("term"),
        (F.col("qtf") * F.col("weight") * F.col("idf")).alias("factor"), F.lit(0).alias("need"),
    )


def terms_in_fields(sig: DataFrame, index: SearchIndex, fields) -> DataFrame:
    """Terms of signatures (qkey, term, qtf), looked up in each of ``fields``. Each term is a part of its own."""
    per_field = sig.withColumn("field", F.explode(F.array(*[F.lit(f) for f in fields])))
    return with_idf(per_field, index).select(
        "qkey", F.xxhash64("term").alias("part"), "field", "term", (F.col("qtf") * F.col("idf")).alias("factor"), F.lit(0).alias("need")
    )


def no_hit_rows(requests: DataFrame) -> DataFrame:
    """One placeholder row per request: rank 0, no id or score, total 0."""
    return requests.select(
        "request_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("double").alias("score"), F.lit(0).cast("bigint").alias("total"),
    )
