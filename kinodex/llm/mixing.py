"""Mix sources to target weights by thresholds on a hash of each document.

A source that needs a part of its words takes the documents whose hash lies below
a threshold. The threshold comes from histograms: words are summed by source and
hash bucket, the bucket where the budget runs out is found, and only that bucket
is divided again. No documents are sorted, and every rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinodex.llm.ranking import with_position
from kinodex.session import staged

HASH_BITS = 63
LEVEL_BITS = 9


def document_point(doc_id: Column) -> Column:
    """Where a document lies on the hash line, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Weights go to the sources in code point order (null last), starting over when
    they run out. ``share`` of all words is dealt out by weight; a target stops at
    ``most`` times its source's size, and the rest is dealt out again among the others.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_place = F.array(*[F.lit(float(w)) for w in weights])
    sources = staged(
        with_position(staged(sums, "sources"), F.asc_nulls_last("source")).select(
            "row.*", F.get(by_place, (F.col("position") % len(weights)).cast("int")).alias("weight")
        ),
        "weighted",
    )
    limit = F.col("source_size") * most
    rate = 0.0
    while True:
        full = limit <= F.col("weight") * rate
        words, fixed, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        higher = (words * share - fixed) / free if free else rate
        if higher <= rate:
            break
        rate = higher
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * rate).alias("target"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target, whole, last)`` per source of ``(source, size, point)`` rows.

    The mix takes every document of a source ``whole`` times, and those whose
    point is at most ``last`` once more. A source's taken words miss its target by
    no more than half the document (or documents of one hash) at the threshold.
    """
    targets = source_targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    # per source: the bucket [low, low + 2^width) where the budget runs out, its words and documents, and the budget left for it
    marks = staged(
        targets.withColumn("whole", whole).withColumns(
            {
                "need": F.col("target") - F.col("whole") * F.col("source_size"),
                "low": F.lit(0).cast("long"),
                "width": F.lit(HASH_BITS),
                "words": F.col("source_size"),
                # a source that is taken in full has no threshold to look for
                "n": F.when(F.col("target") > F.col("whole") * F.col("source_size"), 2).otherwise(0).cast("long"),
            }
        ),
        "marks",
    )
    for width in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        open_marks = marks.where("n > 1").alias("m")
        buckets = (
            sizes.alias("s")
            .join(open_marks, F.expr(f"s.source <=> m.source and shiftright(s.point, {width + LEVEL_BITS}) = shiftright(m.low, {width + LEVEL_BITS})"))
            .groupBy("s.source", F.shiftright("s.point", width).alias("bucket"))
            .agg(F.sum("s.size").alias("words"), F.count("*").alias("n"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))  # at most 2^LEVEL_BITS rows a source
        cut = (
            buckets.withColumn("before", upto - F.col("words"))
            .alias("b")
            .join(open_marks, F.expr("b.source <=> m.source and b.before + b.words > m.need"))
            .groupBy("b.source")
            .agg(F.min(F.struct("b.bucket", "b.before", "b.words", "b.n")).alias("cut"))
        )
        narrowed = open_marks.join(cut.alias("c"), F.expr("m.source <=> c.source"), "left").select(
            *[f"m.{c}" for c in ("source", "source_size", "target", "whole")],
            (F.col("need") - F.coalesce("cut.before", F.lit(0))).alias("need"),
            F.coalesce(F.shiftleft("cut.bucket", width), "low").alias("low"),
            F.lit(width).alias("width"),
            F.coalesce("cut.words", F.lit(0)).alias("words"),
            F.coalesce("cut.n", F.lit(0)).alias("n"),
        )
        marks = staged(marks.where("n <= 1").union(narrowed), "marks")
        if marks.where("n > 1").isEmpty():
            break
    inside = F.expr("case when need * 2 > words then shiftleft(1L, width) else 0L end")
    return marks.select("source", "source_size", "target", "whole", (F.col("low") + inside - 1).alias("last"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows that have a source and a point, with their plan and how often the mix takes them."""
    return (
        rows.alias("r")
        .join(plan.alias("p"), F.expr("r.source <=> p.source"))
        .select("r.*", "p.source_size", "p.target", (F.col("whole") + (F.col("point") <= F.col("last")).cast("long")).alias("copies"))
    )


def repeated(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as the plan takes them, with their own columns only."""
    rows = docs.select(F.struct("*").alias("row"), "source", document_point(F.col("doc_id")).alias("point"))
    return with_copies(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size, point)``, stored."""
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_point(F.col("doc_id")).alias("point")), "sizes")


def mixed_documents(spark, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document, by weights 3, 1, 2 over the sources.

    A document with a null text has no words; a null source is a source of its
    own, the last; repeated rows are taken or left together.
    """
    sizes = document_sizes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    mixed = with_copies(sizes, mixing_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
