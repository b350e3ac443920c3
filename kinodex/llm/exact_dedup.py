"""Exact duplicate removal with a cuckoo-filter index of live digests.

The index is two tables, dealt into shards by digest: ``filters`` holds one small
cuckoo filter per shard, ``content`` the live digests with the document that
stays and the number of copies. A digest that misses its shard's filter is new
and needs no look at the content; a hit is verified against the shard's stored
digests, so a false hit never drops a document. A filter that overflows is built
again at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinodex.session import ship_package, staged

SLOTS = 4
KICKS = 200
ENTRY = "shard int, digest string, keep_id long, copies long, slots binary"


class CuckooFilter:
    """Set of digests (hexadecimal text) with deletion; 16-bit tags, four slots a bucket."""

    def __init__(self, buckets: int = 64, slots: bytes | None = None):
        self.slots = np.frombuffer(slots, "<u2").copy() if slots else np.zeros(buckets * SLOTS, "<u2")
        self.buckets = len(self.slots) // SLOTS

    def _places(self, digest: str) -> tuple[int, int, int]:
        tag = int(digest[:4], 16) or 1
        first = int(digest[4:16], 16) % self.buckets
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 % self.buckets)  # buckets: a power of two

    def _bucket(self, bucket: int) -> np.ndarray:
        return self.slots[bucket * SLOTS : (bucket + 1) * SLOTS]

    def __contains__(self, digest: str) -> bool:
        tag, first, second = self._places(digest)
        return tag in self._bucket(first) or tag in self._bucket(second)

    def add(self, digest: str) -> bool:
        """False if no free slot was found; the filter must then be built anew."""
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            if self._put(bucket, tag):
                return True
        bucket = second
        for kick in range(KICKS):
            at = bucket * SLOTS + kick % SLOTS
            self.slots[at], tag = tag, int(self.slots[at])
            bucket = self._other(bucket, tag)
            if self._put(bucket, tag):
                return True
        return False

    def _put(self, bucket: int, tag: int) -> bool:
        free = np.flatnonzero(self._bucket(bucket) == 0)
        if len(free):
            self.slots[bucket * SLOTS + free[0]] = tag
        return bool(len(free))

    def remove(self, digest: str) -> None:
        """Remove a digest that was added."""
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            held = np.flatnonzero(self._bucket(bucket) == tag)
            if len(held):
                self.slots[bucket * SLOTS + held[0]] = 0
                return


class Shard:
    """One shard of the index: a filter in front of its live digests."""

    def __init__(self, slots: bytes | None = None, content: dict[str, list] | None = None):
        self.content = content or {}
        self.filter = CuckooFilter(slots=slots)

    def insert(self, digest: str, doc_id: int | None, copies: int) -> None:
        if digest in self.filter and (entry := self.content.get(digest)):  # a hit counts only if the content agrees
            ids = [i for i in (entry[0], doc_id) if i is not None]
            entry[:] = [min(ids, default=None), entry[1] + copies]
            return
        self.content[digest] = [doc_id, copies]
        if not self.filter.add(digest):
            self.resize()

    def delete(self, digest: str, copies: int) -> None:
        if digest in self.filter and (entry := self.content.get(digest)):
            entry[1] -= copies
            if entry[1] <= 0:
                del self.content[digest]
                self.filter.remove(digest)

    def resize(self) -> None:
        buckets = self.filter.buckets
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.add, self.content)):
                return

    def rows(self, shard: int | None, slots: bool = True) -> pd.DataFrame:
        """The live digests, and one row with the filter and no digest."""
        out = [(shard, d, keep, n, None) for d, (keep, n) in self.content.items()]
        if slots:
            out.append((shard, None, None, None, self.filter.slots.tobytes()))
        table = pd.DataFrame(out, columns=["shard", "digest", "keep_id", "copies", "slots"])
        return table.astype({"shard": "Int32", "keep_id": "Int64", "copies": "Int64"})


@dataclass
class DigestIndex:
    """Live digests in ``shards`` shards; each change returns a new index."""

    entries: DataFrame
    shards: int

    @property
    def content(self) -> DataFrame:
        """``(digest, keep_id, copies)``: the smallest doc_id of each live text and its copies."""
        return self.entries.where("digest is not null").select("digest", "keep_id", "copies")

    def insert(self, digests: DataFrame) -> DigestIndex:
        """Add documents ``(doc_id, digest)``; copies raise the count of their digest."""
        ship_package(digests.sparkSession)

        def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # copies within one partition meet here, so a text held by a third of all rows doesn't fill one shard's task
            for batch in batches:
                shard = Shard()
                for doc_id, digest in zip(batch.doc_id, batch.digest):
                    shard.insert(digest, None if pd.isna(doc_id) else int(doc_id), 1)
                yield shard.rows(None, slots=False)[["digest", "keep_id", "copies"]]

        return self._change(digests.select("doc_id", "digest").mapInPandas(combine, "digest string, keep_id long, copies long"), 1)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Take documents out again; a digest without copies left is no longer live.

        ``keep_id`` still names the smallest id ever inserted while copies are left.
        Digests that aren't live are ignored.
        """
        gone = digests.groupBy("digest").agg(F.lit(None).cast("long").alias("keep_id"), F.count("*").alias("copies"))
        return self._change(gone, -1)

    def _change(self, changes: DataFrame, sign: int) -> DigestIndex:
        ship_package(changes.sparkSession)
        dealt = changes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int"))

        def apply(key: tuple, stored: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            live = stored[stored.digest.notna()]
            shard = Shard(
                slots=next(iter(stored.slots[stored.digest.isna()]), None),
                content={d: [None if pd.isna(k) else int(k), int(n)] for d, k, n in zip(live.digest, live.keep_id, live.copies)},
            )
            for digest, keep, n in zip(changed.digest, changed.keep_id, changed.copies):
                if sign > 0:
                    shard.insert(digest, None if pd.isna(keep) else int(keep), int(n))
                else:
                    shard.delete(digest, int(n))
            return shard.rows(int(key[0]))

        entries = self.entries.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInPandas(apply, ENTRY)
        return DigestIndex(staged(entries, "digest-index"), self.shards)


def empty_index(spark, expected: int, shard_rows: int = 50_000) -> DigestIndex:
    """An index without digests, in shards of about ``shard_rows`` of the expected documents."""
    return DigestIndex(spark.createDataFrame([], ENTRY), max(64, -(-expected // shard_rows)))


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)``: SHA-256 of the text with each run of ASCII white space as one space."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", F.sha2(text, 256).alias("digest"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, keep_id, copies)`` for every row of ``docs``.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; a null text counts as empty. ``keep_id`` is the smallest
    doc_id of the equal texts (null only if none has an id). Repeated rows count
    as copies. An empty table gives an empty result.
    """
    digests = staged(text_digests(docs), "digests")
    index = empty_index(docs.sparkSession, digests.count()).insert(digests)
    return digests.join(index.content, "digest").select("doc_id", "digest", "keep_id", "copies")


def exact_duplicate_documents(spark, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for all documents."""
    found = exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
