"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Every distinct fingerprint is compared with every other that can lie within the
radius. Fingerprints are grouped by the number of set bits in their upper and
lower halves: if these counts differ by more than the radius in sum, the
fingerprints differ in more bits than the radius, and the pair of tiles is
skipped. Spark joins the remaining pairs of tiles; numpy compares each pair with
exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinodex.llm.components import connected_components
from kinodex.session import ship_package, staged

SEED = 42
BLOCK = 1 << 14


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of UTF-8 text: bit i is set if it is set in over half the shingle hashes."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle - 1]
        count = min(BLOCK, n - at)
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if n > 1 or len(words) == shingle else [b" ".join(words)]
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in joined), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text counts as empty (fingerprint 0)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the smallest value connected to it: a forest instead of all pairs."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over all fingerprints of two tiles that differ in at most ``radius`` bits."""
    a = b = np.empty(0, np.int64)
    for at in range(0, len(left), 256):
        rows = left[at : at + 256]
        r, c = np.nonzero(np.bitwise_count((rows[:, None] ^ right[None, :]).view(np.uint64)) <= radius)
        other = rows[r] != right[c]
        if other.any():
            a, b = spanning_links(np.concatenate([a, rows[r][other]]), np.concatenate([b, right[c][other]]))
    return a, b


def fingerprint_links(distinct: DataFrame, radius: int = 4, tile_rows: int = 8192) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint. Tiles hold about ``tile_rows``
    fingerprints each, dealt by hash. A group of near copies yields a forest per
    pair of tiles, never all of its pairs.
    """
    spark = distinct.sparkSession
    ship_package(spark)
    high = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    rows = distinct.select("fingerprint", high.alias("high"), (F.bit_count("fingerprint") - high).alias("low"))
    # at most 33 x 33 classes of bit counts
    classes = staged(rows.groupBy("high", "low").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")), "classes")
    tiles = staged(
        rows.join(F.broadcast(classes), ["high", "low"])
        .groupBy("high", "low", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members")),
        "tiles",
    )
    steps = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1) if h + abs(l) <= radius and (h, l) >= (0, 0)]
    partners = (
        classes.select(
            "high", "low", F.explode(F.array(*[F.struct((F.col("high") + h).alias("high2"), (F.col("low") + l).alias("low2")) for h, l in steps])).alias("to")
        )
        .select("high", "low", "to.*")
        .join(F.broadcast(classes.toDF("high2", "low2", "tiles2")), ["high2", "low2"])
        .select("high", "low", "high2", "low2", F.explode(F.sequence(F.lit(0), F.col("tiles2") - 1)).alias("tile2"))
    )
    pairs = (
        tiles.join(partners, ["high", "low"])
        .where("high <> high2 or low <> low2 or tile <= tile2")
        .select("high2", "low2", "tile2", "members")
        .join(tiles.toDF("high2", "low2", "tile2", "members2"), ["high2", "low2", "tile2"])
        .select("members", "members2")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch.members, batch.members2):
                a, b = compare_tiles(np.asarray(left, np.int64), np.asarray(right, np.int64), radius)
                yield pd.DataFrame({"a": a, "b": b})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id reachable over such links, the
    document's own included. Words are runs without ASCII white space, A-Z
    lower-cased; a text with fewer words than ``shingle`` hashes as one shingle.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows share a component; a row whose doc_id is null keeps its row
    and joins its component, without naming it unless no other id exists. An
    empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(fingerprint_links(distinct, radius))
    linked = staged(distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "first_id", "root"), "linked")
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = linked.join(names, "root").select("fingerprint", "component_id")
    groups = staged(
        distinct.join(component, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "components",
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
