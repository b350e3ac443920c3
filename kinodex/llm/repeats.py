"""Remove long passages that occur more than once, byte by byte.

Every passage of ``window`` bytes holds an anchor: the place whose following
``GRAM`` bytes have the smallest hash in it. Equal passages have the same anchor,
so only anchors whose hash occurs twice can lie in a repeat. Spark brings the
surroundings of such anchors together by hash. Within a group these form a small
suffix array with its table of common prefixes: a scan with a stack yields the
intervals of its common-prefix tree, and in each interval the text to the left is
compared too. An interval whose members go on differently to the left is a maximal
repeat, and each of its occurrences, not only neighbours, learns how far it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinodex.session import ship_package, staged

WINDOW = 200
GRAM = 32
PLACE = np.uint64((1 << 24) - 1)
MIXERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each place on, by doubling."""
    value, span = data.astype(np.uint64) + np.uint64(1), 1
    for mixer in MIXERS:
        value = value[:-span] * mixer + (value[span:] ^ (value[span:] >> np.uint64(31)))
        value ^= value >> np.uint64(29)
        span *= 2
    return value * MIXERS[0]


def anchors(text: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages of ``window`` bytes."""
    places, hashes = [], []
    part = 1 << 22
    for at in range(0, max(0, len(text) - window + 1), part):
        value = gram_hashes(np.frombuffer(text[at : at + part + window - 1], np.uint8))
        least = value & ~PLACE | np.arange(len(value), dtype=np.uint64)
        reach, span = window - GRAM + 1, 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if reach > span:
            least = np.minimum(least[: span - reach], least[reach - span :])
        found = np.unique(least & PLACE).astype(np.int64)
        places.append(found + at)
        hashes.append(value[found].view(np.int64))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(length, first, last)`` of each interval of a sorted list that shares a longer prefix than its surroundings.

    ``lcp[i]`` is the common prefix of entries i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for at, length in enumerate([*lcp, -1]):
        first = at
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, at
        if not stack or stack[-1][0] < length:
            stack.append((length, first))


def repeat_reach(before: list[bytes], after: list[bytes], window: int = WINDOW) -> list[tuple[int, int]]:
    """How far repeats of ``window`` bytes or more reach to the left and right of each anchor.

    ``before`` is the text to the left, backwards; ``after`` the text from the anchor
    on, in sorted order. ``(0, 0)``: no repeat.
    """
    reach = [(0, 0)] * len(after)
    order = sorted(range(len(before)), key=before.__getitem__)
    rank = {member: place for place, member in enumerate(order)}
    for right, first, last in prefix_intervals([common(a, b) for a, b in zip(after, after[1:])]):
        members = sorted(range(first, last + 1), key=rank.__getitem__)
        lefts = [0, *(common(before[a], before[b]) for a, b in zip(members, members[1:])), 0]
        for place, member in enumerate(members):
            left = max(lefts[place], lefts[place + 1])
            if left + right >= window:
                reach[member] = max(reach[member][0], left), max(reach[member][1], right)
    return reach


def surroundings(text: bytes, place: int, window: int) -> tuple[bytes, bytes]:
    return text[max(0, place - window + GRAM) : place][::-1], text[place : place + window]


def surroundings_id(before: bytes, after: bytes) -> bytes:
    return blake2b(len(before).to_bytes(2, "little") + before + after, digest_size=16).digest()


def cut_out(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[list[tuple[int, int]], bytes]:
    """Maximal removed runs, and the text without them."""
    runs: list[list[int]] = []
    for start, end in sorted(zip(map(int, starts), map(int, ends))):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return [(a, b) for a, b in runs], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(key, spans, kept)`` for each distinct text ``(key, text binary)`` with repeated passages.

    ``spans`` are the maximal runs of bytes that lie in a passage of ``window``
    bytes which also starts elsewhere, in the same text or another; ``kept`` is the
    rest of the text.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch.key, batch.text):
                places, hashes = anchors(text, window)
                yield pd.DataFrame({"key": key, "place": places, "anchor": hashes})

    found = staged(docs.mapInPandas(find, "key long, place int, anchor long"), "anchors")
    repeated = staged(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated")  # stored: Spark can then split common anchors
    places = found.join(repeated, "anchor").groupBy("key").agg(F.collect_list("place").alias("places"), F.collect_list("anchor").alias("anchors"))
    texts = staged(docs.join(places, "key"), "candidates")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            out = []
            for text, places, hashes in zip(batch.text, batch.places, batch.anchors):
                for place, anchor in zip(places, hashes):
                    pair = surroundings(text, place, window)
                    name = surroundings_id(*pair)
                    seen[name] = times = seen.get(name, 0) + 1
                    if times <= 2:  # two tell that it repeats
                        out.append((anchor, *pair))
            yield pd.DataFrame(out, columns=["anchor", "before", "after"])

    groups = texts.mapInPandas(gather, "anchor long, before binary, after binary").repartition("anchor").sortWithinPartitions("anchor", "after")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, before, after = None, [], []

        def results() -> list[tuple]:
            reach = repeat_reach(before, after, window) if len(after) > 1 else []
            return list({surroundings_id(b, a): (left, right) for b, a, (left, right) in zip(before, after, reach) if right}.items())

        for batch in batches:
            out = []
            for value, b, a in zip(batch.anchor, batch.before, batch.after):
                if value != anchor:
                    out += results()
                    anchor, before, after = value, [], []
                before.append(b)
                after.append(a)
            yield pd.DataFrame([(name, *reach) for name, reach in out], columns=["name", "left", "right"])
        yield pd.DataFrame([(name, *reach) for name, reach in results()], columns=["name", "left", "right"])

    reaches = staged(groups.mapInPandas(scan, "name binary, left int, right int"), "reaches")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(key, place, surroundings_id(*surroundings(text, place, window))) for key, text, places in zip(batch.key, batch.text, batch.places) for place in places]
            yield pd.DataFrame(out, columns=["key", "place", "name"])

    spans = (
        texts.select("key", "text", "places")
        .mapInPandas(locate, "key long, place int, name binary")
        .join(reaches, "name")
        .groupBy("key")
        .agg(F.collect_list(F.col("place") - F.col("left")).alias("starts"), F.collect_list(F.col("place") + F.col("right")).alias("ends"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(key, *cut_out(text, starts, ends)) for key, text, starts, ends in zip(batch.key, batch.text, batch.starts, batch.ends)]
            yield pd.DataFrame(out, columns=["key", "spans", "kept"])

    return texts.select("key", "text").join(spans, "key").mapInPandas(cut, "key long, spans array<struct<start:int,end:int>>, kept binary")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs``.

    A byte goes if it lies in a passage of ``window`` bytes that starts anywhere else
    too. Texts are compared as UTF-8 bytes; null counts as empty. Equal texts are
    searched once: all of their bytes are repeated, if they are long enough. Repeated
    rows count as equal texts. A row without doc_id is searched under a hash of its text.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = staged(
        docs.select("doc_id", F.coalesce("doc_id", F.xxhash64(data)).cast("long").alias("key"), F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("digest")), "texts"
    )
    texts = staged(rows.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies")), "copies")
    joined = rows.join(texts, "digest")
    later = staged(joined.where("key <> first").select("key").distinct(), "later")
    single = docs.select(F.coalesce("doc_id", F.xxhash64(data)).cast("long").alias("key"), data.alias("text")).join(later, "key", "left_anti")
    found = repeated_passages(single, window)
    removed = staged(found.select("key", F.size("spans").cast("long").alias("runs"), F.octet_length("kept").cast("long").alias("left"), F.sha2("kept", 256).alias("kept")).dropDuplicates(["key"]), "removed")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= window)
    return joined.join(removed, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("runs", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.lit(sha256(b"").hexdigest())).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"),
    )


def documents_without_repeats(spark, source_dir: str) -> DataFrame:
    """How much of every document repeats in passages of 200 bytes, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
