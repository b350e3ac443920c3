"""Relational source read through Spark's JDBC data source.

The catalogue lives in a relational store in production. ``read_changed_jdbc``
reads one table's rows changed after a watermark, with the bound pushed into
the database query and the read split into parallel ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_changed_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    since=None,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` whose ``modified`` is strictly after ``since``.

    With ``since`` None every row is returned. The filter is a DataFrame
    predicate, which Spark pushes into the JDBC query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    if since is not None:
        df = df.where(F.col("modified") > F.lit(since))
    return df
