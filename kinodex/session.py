"""Session settings and the shared work folder.

Jobs that write (targets, ledgers, staged tables) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent, as in local tests, a folder is created and remembered by the context.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job of the package relies on: UTC timestamps, adaptive
# execution with skew splitting, and ANSI-safe casts done explicitly.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # split a join partition once it is 3x the median and over 64 MB (a prolific
    # person's credits, a very common search term)
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "kinodex") -> SparkSession:
    """A local session with the package's settings (tests and local runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``.

    In local mode an unset setting gets a fresh local folder; on a cluster
    the setting must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a shared folder (for example on the cluster's file system)")
        # the setting is fixed once a session runs; the context remembers the folder instead
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinodex-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def write_table(df: DataFrame, path: str, *partitions: str) -> None:
    """Write a new Parquet table. Ids are most of what jobs store; zstd halves them, the default codec hardly does."""
    df.write.partitionBy(*partitions).option("compression", "zstd").parquet(path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    This cuts the lineage: later jobs and retries after a lost executor read
    the stored rows instead of computing them again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Python UDFs of the package (stemmers, edit distance) run in executor
    workers, which import their code from the zip added here.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="kinodex-pkg-")
    path = os.path.join(folder, "kinodex.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def run_concurrently(*tasks):
    """Run independent Spark actions from driver threads and return their results.

    Small stages leave most cores idle; independent writes (one per target)
    then overlap. On a large cluster each job still gets the whole cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return []
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
