"""Versioned target store: targets, ledgers, watermark and run reports.

Layout under the store root::

    targets/<movies|persons|genres>/<version>/bucket=<n>/   documents, keyed by id
    ledgers/<version>/bucket=<n>/                            cumulative ledgers (rejects, accepted, refused)
    staging/<target>/<version>/status=.../bucket=<n>/        checked documents of one pass
    commits/                                                 one row per committed pass
    runs/                                                    run reports

Targets and ledgers are kept in buckets by a hash of the id. A pass reads and writes
only the buckets that hold ids it changes; its work grows with these, not with the
table. Then it appends one commit row naming the current folder of every bucket and
the new watermark. Readers follow the newest commit, so a pass that stops before its
commit leaves the previous version current, and a replay writes fresh folders instead
of touching the half-written ones. Into an empty target, a pass commits the folders of its
accepted documents as they were staged, so nothing is written twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinodex.session import write_table
from kinodex.sources.schemas import TARGET_SCHEMAS

TARGETS = ("movies", "persons", "genres")
LEDGERS = ("rejects", "accepted", "refused")

# One table holds the three ledgers: rejects (with errors), accepted and refused ids.
LEDGER_SCHEMA = T.StructType([
    T.StructField("ledger", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("errors", T.ArrayType(T.StringType())),
])

COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("tag", T.StringType()), T.StructField("watermark", T.TimestampType())]
    + [T.StructField(f"target_{t}", T.ArrayType(T.StringType())) for t in TARGETS]
    + [T.StructField("ledgers", T.ArrayType(T.StringType()))]
    + [
        T.StructField("sources", T.StringType()),
        T.StructField("movie_index", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("stream_base", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

REPORT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("target", T.StringType()),
    T.StructField("loaded", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("refused", T.LongType()), T.StructField("accepted_total", T.LongType()),
    T.StructField("validate_seconds", T.DoubleType()), T.StructField("load_seconds", T.DoubleType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names in a folder; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in files.listStatus(place)} if files.exists(place) else set()


# The folder of each bucket of a table; None for a bucket without rows.
Buckets = tuple[str | None, ...]


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class Commit:
    version: int
    tag: str  # names the folders this pass wrote
    watermark: dt.datetime | None
    targets: dict[str, Buckets]
    ledgers: Buckets
    sources: str | None = None  # JSON map of source table → path, for streamed syncs
    movie_index: str | None = None  # folder of the maintained movies index
    stream: str | None = None  # the stream that batch belongs to
    batch: int | None = None  # last streamed micro-batch folded into this version
    stream_base: int | None = None  # version the stream started from


@dataclass
class Store:
    """A folder of targets and ledgers. ``buckets`` is how many parts a new table gets: enough
    that one part fits a few tasks."""

    root: str
    buckets: int = 16

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def new_tag(self, version: int) -> str:
        return f"{version:010d}-{uuid.uuid4().hex[:8]}"

    def target_path(self, target: str, tag: str) -> str:
        return self.path("targets", target, tag)

    def ledger_path(self, tag: str) -> str:
        return self.path("ledgers", tag)

    def staging_path(self, target: str, tag: str) -> str:
        return self.path("staging", target, tag)

    # ---------------------------------------------------------------- commits
    def current(self, spark: SparkSession, version: int | None = None) -> Commit | None:
        """The newest committed version (or the given one), or None for an empty store."""
        path = self.path("commits")
        if not path_exists(spark, path):
            return None
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(path)
        if version is not None:
            commits = commits.where(F.col("version") == version)
        rows = commits.orderBy(F.desc("version")).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Commit(
            version=r["version"],
            tag=r["tag"],
            watermark=r["watermark"],
            targets={t: tuple(r[f"target_{t}"]) for t in TARGETS},
            ledgers=tuple(r["ledgers"]),
            sources=r["sources"],
            movie_index=r["movie_index"],
            stream=r["stream"],
            batch=r["batch"],
            stream_base=r["stream_base"],
        )

    def commit(
        self, spark: SparkSession, version: int, tag: str, watermark, targets: dict[str, Buckets], ledgers: Buckets,
        *, sources=None, movie_index=None, stream=None, batch=None, stream_base=None,
    ) -> None:
        row = (
            [version, tag, watermark]
            + [list(targets[t]) for t in TARGETS]
            + [list(ledgers)]
            + [sources, movie_index, stream, batch, stream_base, dt.datetime.now(dt.timezone.utc)]
        )
        spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("commits"))

    # ----------------------------------------------------------------- tables
    def ensure_targets(self, spark: SparkSession) -> Commit:
        """The newest version, or empty typed targets and ledgers when the store has none.

        An empty table has no folders and reads as no rows of its declared types.
        """
        empty = (None,) * self.buckets
        return self.current(spark) or Commit(version=0, tag=self.new_tag(0), watermark=None, targets={t: empty for t in TARGETS}, ledgers=empty)

    def read_buckets(self, spark: SparkSession, folders: Iterable[str | None], schema: T.StructType) -> DataFrame:
        paths = [f for f in folders if f is not None]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def bucket_folders(self, spark: SparkSession, folder: str, buckets: int) -> Buckets:
        written = folder_names(spark, folder)
        return tuple(f"{folder}/bucket={b}" if f"bucket={b}" in written else None for b in range(buckets))

    def write_buckets(self, rows: DataFrame, folder: str, buckets: int) -> Buckets:
        """Write rows by the bucket of their id. Each task writes its own part of every bucket, so no row is shuffled for it."""
        write_table(rows.withColumn("bucket", bucket_of("id", buckets)), folder, "bucket")
        return self.bucket_folders(rows.sparkSession, folder, buckets)

    def stage_documents(self, documents: DataFrame, target: str, tag: str) -> DataFrame:
        """Store the checked documents of a pass by status and bucket, and read them back."""
        folder = self.staging_path(target, tag)
        write_table(documents.withColumn("bucket", bucket_of("id", self.buckets)), folder, "status", "bucket")
        return documents.sparkSession.read.schema(documents.schema).parquet(folder).select(*documents.columns)

    def staged_buckets(self, spark: SparkSession, target: str, tag: str) -> Buckets:
        """The accepted documents of a pass as the buckets of a target that held nothing."""
        return self.bucket_folders(spark, f"{self.staging_path(target, tag)}/status=accepted", self.buckets)

    def rewrite_buckets(
        self, spark: SparkSession, current: Buckets, schema: T.StructType, ids: DataFrame, folder: str,
        update: Callable[[DataFrame], DataFrame],
    ) -> Buckets:
        """The table after ``update`` of those buckets that ``ids`` fall into; the others keep their folders."""
        touched = {r["bucket"] for r in ids.select(bucket_of("id", len(current)).alias("bucket")).distinct().collect()}
        if not touched:
            return current
        old = self.read_buckets(spark, (current[b] for b in touched), schema)
        new = self.write_buckets(update(old), folder, len(current))
        return tuple(new[b] if b in touched else path for b, path in enumerate(current))

    def read_target(self, spark: SparkSession, commit: Commit, target: str) -> DataFrame:
        return self.read_buckets(spark, commit.targets[target], TARGET_SCHEMAS[target])

    def read_ledgers(self, spark: SparkSession, commit: Commit) -> DataFrame:
        return self.read_buckets(spark, commit.ledgers, LEDGER_SCHEMA)

    def accepted_documents(self, spark: SparkSession, commit: Commit, target: str) -> DataFrame:
        """What the pass of this commit upserted."""
        staged = spark.read.parquet(self.staging_path(target, commit.tag))
        return staged.where("status = 'accepted'").select(*TARGET_SCHEMAS[target].fieldNames())

    def append_report(self, spark: SparkSession, report: DataFrame) -> None:
        report.coalesce(1).write.mode("append").parquet(self.path("runs"))

    def reports(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(REPORT_SCHEMA).parquet(self.path("runs"))
