"""Inverted index of documents: tokens, postings, vocabulary and statistics.

A document is first flattened into its text values in one pass. Tokens come
from a regular expression and a lower-case (JVM side). The Python stages of the
analyzer (stemming, Russian stop words) run once per distinct token of a batch.
A field value lies in one row, so its terms are counted where it is read, and
postings are made without any shuffle.

Field kinds:

* ``scalar``: one value per document (``elem`` NULL);
* ``list``: a list of strings indexed as one value (``elem`` NULL, tf and dl
  summed over entries);
* ``nested``: a member of each element of an array of structs, each element a
  value of its own (``elem`` = 0-based index in stored order).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinodex.functions.analyzer import analyze_owner, analyze_token, english_stem_udf, russian_term_udf, token_udf
from kinodex.functions.text import is_english_stop_word, token_array
from kinodex.session import ship_package


@dataclass(frozen=True)
class Analyzer:
    """What turns the words of documents and queries into terms; both must use the same one."""

    name: str
    fold: Callable[[Column], Column]  # raw word -> token
    term: Callable[[str], str | None]  # token -> term, None when dropped


STANDARD = Analyzer("standard", F.lower, analyze_token)
# ё counts as е before stop words are dropped, and a possessive finds its owner
CORRECTED = Analyzer("corrected", lambda word: F.translate(F.lower(word), "ё", "е"), analyze_owner)

SCALAR, LIST, NESTED = "scalar", "list", "nested"


@dataclass(frozen=True)
class TextField:
    name: str  # index field name, e.g. "actors.full_name"
    kind: str
    column: str  # document column holding it
    member: tuple[str, ...] = ()  # struct path inside each element (nested)


MOVIE_FIELDS = (
    TextField("title", SCALAR, "title"),
    TextField("description", SCALAR, "description"),
    TextField("genres.name", NESTED, "genres", ("name",)),
    TextField("actors_names", LIST, "actors_names"),
    TextField("writers_names", LIST, "writers_names"),
    TextField("directors_names", LIST, "directors_names"),
    TextField("actors.full_name", NESTED, "actors", ("full_name",)),
    TextField("writers.full_name", NESTED, "writers", ("full_name",)),
    TextField("directors.full_name", NESTED, "directors", ("full_name",)),
)

PERSON_FIELDS = (
    TextField("full_name", SCALAR, "full_name"),
    TextField("films.actor.title", NESTED, "films.actor", ("title",)),
    TextField("films.writer.title", NESTED, "films.writer", ("title",)),
    TextField("films.director.title", NESTED, "films.director", ("title",)),
)

_VALUE = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("entry", T.IntegerType()),
    T.StructField("nested", T.BooleanType()),
    T.StructField("text", T.StringType()),
])


def _values_of(f: TextField) -> Column:
    if f.kind == SCALAR:
        return F.array(F.struct(F.lit(f.name), F.lit(None).cast("int"), F.lit(False), F.col(f.column)).cast(_VALUE))

    def member(x: Column) -> Column:
        for m in f.member:
            x = x[m]
        return x

    nested = f.kind == NESTED
    return F.transform(
        F.coalesce(F.col(f.column), F.array()),
        lambda x, i: F.struct(F.lit(f.name), i.cast("int"), F.lit(nested), member(x) if nested else x).cast(_VALUE),
    )


def text_values(docs: DataFrame, fields) -> DataFrame:
    """(id, field, entry, nested, text): every text value of every document, in one pass."""
    all_values = F.concat(*[_values_of(f) for f in fields])
    return docs.select("id", F.explode(all_values).alias("v")).select(
        "id", "v.field", "v.entry", "v.nested", "v.text"
    ).where(F.col("text").isNotNull())


def tokens(docs: DataFrame, fields, analyzer: Analyzer = STANDARD) -> DataFrame:
    """Lower-cased word tokens without English stop words.

    Columns: id, field, entry, nested, position (counted before dropping), token.
    """
    vals = text_values(docs, fields)
    toks = vals.select(
        "id", "field", "entry", "nested", F.posexplode(token_array(F.col("text"))).alias("position", "raw")
    ).select("id", "field", "entry", "nested", F.col("position").cast("int").alias("position"), analyzer.fold(F.col("raw")).alias("token"))
    return toks.where(~is_english_stop_word(F.col("token")))


def english_stems(distinct_tokens: DataFrame) -> DataFrame:
    """(token, stem): Porter stem, then a trailing possessive removed."""
    ship_package(distinct_tokens.sparkSession)
    return distinct_tokens.select("token", english_stem_udf(F.col("token")).alias("stem"))


def russian_terms(distinct_stems: DataFrame) -> DataFrame:
    """(stem, term): NULL for Russian stop words, else the Snowball Russian stem."""
    ship_package(distinct_stems.sparkSession)
    return distinct_stems.select("stem", russian_term_udf(F.col("stem")).alias("term"))


def term_map(token_stream: DataFrame, analyzer: Analyzer = STANDARD) -> DataFrame:
    """(token, term) for the distinct tokens of a stream; term NULL when dropped."""
    ship_package(token_stream.sparkSession)
    distinct = token_stream.select("token").distinct()
    return distinct.select("token", token_udf(analyzer.term)(F.col("token")).alias("term"))


def _whole_values_of(f: TextField) -> Column:
    """The values of a field, but the entries of a list as lines of one text: no token spans lines."""
    if f.kind != LIST:
        return _values_of(f)
    return F.array(F.struct(F.lit(f.name), F.lit(None).cast("int"), F.lit(False), F.array_join(f.column, "\n")).cast(_VALUE))


def value_tokens(docs: DataFrame, fields, analyzer: Analyzer = STANDARD) -> DataFrame:
    """(id, field, elem, tokens): the tokens of every field value, as ``tokens`` has them, in one row."""
    values = docs.select("id", F.explode(F.concat(*[_whole_values_of(f) for f in fields])).alias("v")).where(F.col("v.text").isNotNull())
    folded = F.transform(token_array(F.col("v.text")), analyzer.fold)
    return values.select("id", "v.field", F.col("v.entry").alias("elem"), F.filter(folded, lambda t: ~is_english_stop_word(t)).alias("tokens"))


def postings(docs: DataFrame, fields, analyzer: Analyzer = STANDARD) -> DataFrame:
    """(id, field, elem, term, tf, dl) of documents with distinct ids.

    dl is the number of terms that the field value holds.
    """
    ship_package(docs.sparkSession)
    analyze = analyzer.term

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_of = lru_cache(1 << 17)(analyze)
        for batch in batches:
            found = pc.list_flatten(batch["tokens"]).dictionary_encode()
            terms = pa.array(map(term_of, found.dictionary.to_pylist()), pa.string()).dictionary_encode()
            term = terms.indices.fill_null(-1).to_numpy()[found.indices.to_numpy()]
            value = pc.list_parent_indices(batch["tokens"]).to_numpy()[term >= 0]
            pairs, tf = np.unique(value * len(terms.dictionary) + term[term >= 0], return_counts=True)
            if not len(pairs):
                continue
            row, term = np.divmod(pairs, len(terms.dictionary))
            columns = [batch[c].take(pa.array(row)) for c in ("id", "field", "elem")]
            counts = [pa.array(n.astype(np.int32)) for n in (tf, np.bincount(value)[row])]
            yield pa.RecordBatch.from_arrays([*columns, terms.dictionary.take(pa.array(term)), *counts], ["id", "field", "elem", "term", "tf", "dl"])

    return value_tokens(docs, fields, analyzer).mapInArrow(count_terms, "id string, field string, elem int, term string, tf int, dl int")


def vocabulary(post: DataFrame) -> DataFrame:
    """(field, term, df, cf): field values holding the term and its total frequency."""
    return post.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )


def value_sizes(post: DataFrame, *by: str) -> DataFrame:
    """(field, *by, n, total_dl): how many field values the postings come from, and the terms in them.

    The term counts of a value add up to its dl, so those of all values of one length are a
    multiple of it, and no values need to be told apart.
    """
    lengths = post.groupBy("field", *by, "dl").agg(F.sum("tf").cast("bigint").alias("total"))
    return lengths.groupBy("field", *by).agg(F.sum(F.expr("total div dl")).alias("n"), F.sum("total").alias("total_dl"))


def field_statistics(post: DataFrame) -> DataFrame:
    """(field, n, total_dl, avgdl, distinct_terms) per indexed field."""
    terms = post.groupBy("field").agg(F.countDistinct("term").alias("distinct_terms"))
    return value_sizes(post).join(terms, "field").select(
        "field", "n", "total_dl", (F.col("total_dl") / F.col("n")).alias("avgdl"), "distinct_terms"
    )


def sum_vocabulary(parts: DataFrame) -> DataFrame:
    """One vocabulary from several, or from one and later changes to it; terms that no value holds any more go."""
    return parts.groupBy("field", "term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")).where("df > 0")


def vocabulary_change(change: DataFrame) -> DataFrame:
    """Change of each term's df and cf by postings that come (``sign`` 1) and go (-1)."""
    sums = change.groupBy("field", "term").agg(F.sum("sign").alias("df"), F.sum(F.col("sign") * F.col("tf")).alias("cf"))
    return sums.where("df <> 0 or cf <> 0")


def updated_statistics(old: DataFrame, change: DataFrame, vocab: DataFrame) -> DataFrame:
    """Field statistics after postings came and went, without reading the others."""
    moved = value_sizes(change, "sign").select("field", *[(F.col("sign") * F.col(c)).alias(c) for c in ("n", "total_dl")])
    sizes = old.select("field", "n", "total_dl").unionByName(moved).groupBy("field").agg(F.sum("n").alias("n"), F.sum("total_dl").alias("total_dl"))
    terms = vocab.groupBy("field").agg(F.count(F.lit(1)).alias("distinct_terms"))
    return sizes.join(terms, "field").select("field", "n", "total_dl", (F.col("total_dl") / F.col("n")).alias("avgdl"), "distinct_terms")


ANALYZED_KINDS = ("match", "multi_match", "query_string", "nested")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """A request logged twice repeats verbatim under one request_id: keep one."""
    return requests.dropDuplicates(["request_id"])


def query_terms(requests: DataFrame, analyzer: Analyzer = STANDARD) -> DataFrame:
    """(request_id, position, term): the analyzed query text of each text request.

    Same stages as the documents; position counts kept terms only.
    """
    reqs = distinct_requests(requests).where(F.col("kind").isin(*ANALYZED_KINDS))
    toks = reqs.select(
        "request_id", F.posexplode(token_array(F.col("query"))).alias("pos", "raw")
    ).select("request_id", "pos", analyzer.fold(F.col("raw")).alias("token")).where(~is_english_stop_word(F.col("token")))
    kept = toks.join(term_map(toks, analyzer), "token", "inner").where(F.col("term").isNotNull())
    w = Window.partitionBy("request_id").orderBy("pos")
    return kept.select(
        "request_id", (F.row_number().over(w) - 1).cast("int").alias("position"), "term"
    )
