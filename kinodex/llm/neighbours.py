"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection, moved by
a random shift, so near vectors tend to lie near each other on some curve. Spark
range-partitions the orders and cuts them into tiles; a query is compared with
the tiles around its own on every curve, and the merged candidates are ranked by
their exact inner product. How far to look is measured: on a sample of queries
answered by comparing all vectors, the reach must hold a set share of the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinodex.llm.ranking import with_position
from kinodex.session import ship_package, staged

DIMENSIONS = 8
BITS = 7
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below ``2^bits``."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:  # turn each sub-cube into the orientation of the curve's parent
        low = bit - 1
        for i in range(len(x)):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            if i:
                x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b & 1)
    return key


def curve_keys(vectors: np.ndarray, longest: float, curves: int) -> np.ndarray:
    """Hilbert keys of each vector on each curve, the same for every call.

    A last coordinate brings all vectors to the length of the longest, so that
    the order by distance is the order by inner product.
    """
    unit = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
    full = np.column_stack([unit, rest])
    random = np.random.default_rng(0)
    keys = []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(full.shape[1], min(DIMENSIONS, full.shape[1]))))[0]
        spread = full @ axes * np.sqrt(full.shape[1]) / 8 + 0.5 + random.uniform(-0.06, 0.06, axes.shape[1])
        keys.append(hilbert_keys((np.clip(spread, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS))
    return np.column_stack(keys)


def best(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k candidates of largest inner product, ties to the smaller id, itself left out."""
    scores = asked @ vectors.T
    scores[queries[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # sums by matrix product may differ in the last digits between equal vectors: those near the limit are summed anew
    least -= np.where(np.isfinite(least), 1e-9 * np.maximum(1, np.abs(least)), 0)
    row, column = np.nonzero((scores > -np.inf) & (scores >= least[:, None]))
    exact = np.concatenate([(asked[row[at : at + 65536]] * vectors[column[at : at + 65536]]).sum(axis=1) for at in range(0, len(row), 65536)] or [np.empty(0)])
    return top(pd.DataFrame({"query_id": queries[row], "vec_id": ids[column], "score": exact}), k)


def top(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = found.drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ordered[ordered.groupby("query_id").cumcount() < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best of all tasks' findings."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of the rows with an id and a finite vector that isn't null or zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .where(F.exists("vector", lambda x: x != 0))
    )


def exact_neighbours(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Answers for a bounded table of queries by comparing all vectors."""
    ids, asked = queries.vec_id.to_numpy(), np.stack(queries.vector)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best(ids, asked, batch.vec_id.to_numpy(), np.stack(batch.vector), k)

    return ranked(vectors.mapInPandas(compare, FOUND), k)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 4, recall: float = 0.96, sample: int = 200, tile_rows: int = 4096
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the k nearest other vectors of each query.

    Nearness is the inner product in double precision; ties go to the smaller
    vec_id. ``vectors`` has ``vec_id`` and ``embedding``, all of one length; rows
    whose vector is null, zero, or holds a null or non-finite number take no part.
    ``sample`` queries, chosen by hash, are answered exactly, and the reach along
    the curves is the one that holds the share ``recall`` of their answers. Where
    vectors don't cluster, that reach is a large part of the table. No usable
    query gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = staged(usable(vectors).withColumn("asked", F.coalesce(is_query, F.lit(False))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    tried = rows.where("asked").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "vector").toPandas()
    if not len(tried):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    @F.pandas_udf("array<long>")
    def keys(vector: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(np.stack(vector), longest, curves)) if len(vector) else [], dtype=object)

    lines = staged(rows.select("vec_id", "asked", "vector", F.posexplode(keys("vector")).alias("curve", "key")), "keys")
    placed = with_position(lines, F.col("curve"), F.col("key"), F.col("vec_id")).select("row.*", (F.col("position") - F.col("curve") * total).alias("place"))
    placed = staged(placed.withColumn("tile", F.floor(F.col("place") / tile_rows).cast("int")), "curves")

    answers = exact_neighbours(rows.select("vec_id", "vector"), tried, k)
    near = placed.select("curve", F.col("vec_id").alias("query_id"), F.col("place").alias("from")).join(F.broadcast(answers), "query_id")
    gaps = near.join(placed.select("curve", "vec_id", "place"), ["curve", "vec_id"]).groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("from") - F.col("place"))).alias("gap"))
    reach = gaps.agg(F.percentile("gap", F.lit(recall))).first()[0] or 0
    tiles = int(-(-reach // tile_rows))

    def tiled(part: DataFrame, ids: str, values: str) -> DataFrame:
        return part.groupBy("curve", "tile").agg(F.collect_list("vec_id").alias(ids), F.flatten(F.collect_list("vector")).alias(values))

    around = F.explode(F.sequence(F.greatest(F.col("tile") - tiles, F.lit(0)), F.least(F.col("tile") + tiles, F.lit((total - 1) // tile_rows).cast("int"))))
    asked = tiled(placed.where("asked"), "queries", "asked").select("curve", "queries", "asked", around.alias("tile"))
    pairs = asked.join(tiled(placed, "ids", "vectors"), ["curve", "tile"]).select("queries", "asked", "ids", "vectors")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[pd.DataFrame] = []
        held = limit = 0
        for batch in batches:
            for queries, asked, ids, values in zip(batch.queries, batch.asked, batch.ids, batch.vectors):
                found.append(best(queries, asked.reshape(len(queries), -1), ids, values.reshape(len(ids), -1), k))
                held += len(found[-1])
                if held > max(100_000, 2 * limit):  # a query that met several tiles keeps its k best
                    found = [top(pd.concat(found), k)]
                    held = limit = len(found[0])
        if found:
            yield top(pd.concat(found), k)

    return ranked(pairs.mapInPandas(compare, FOUND), k)


def embedding_neighbours(spark, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose vec_id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
