"""Searches scored shard by shard: however much matches, only counts and the best documents are kept."""

import pytest
from pyspark.sql import functions as F
from kinodex.plans.search import listed_hits


def catalogue(spark, *values):
    """1000 documents with the given (field, elem, term, worth), as SQL over the document's number n."""
    rows = F.expr("array(" + ", ".join(f"struct('{f}' as field, {e} as elem, '{t}' as term, double({w}) as worth)" for f, e, t, w in values) + ")")
    return spark.range(1000).select(F.format_string("d%04d", "id").alias("id"), F.col("id").alias("n")).select("id", F.inline(rows))


def test_listings_answer_requests_without_a_shuffle(spark):
    listing = spark.range(1, 501).selectExpr("int(id) as rank", "string(id) as id", "500L as total")
    hits = listed_hits(listing, spark.range(40).withColumnRenamed("id", "request_id"))
    assert hits.count() == hits.select("request_id", "rank").distinct().count() == 20_000
    assert "hashpartitioning" not in hits._jdf.queryExecution().executedPlan().toString()
