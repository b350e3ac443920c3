"""Checked reads of the catalogue tables.

Every table is read with its declared column names and types. The file schema
is checked first (from Parquet footers, before any data is read); a missing
column or a type that cannot be read as declared stops the job with an error
naming table and column. Extra columns are ignored, and column pruning and
filter pushdown still reach the scan because the checked read is a plain
projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinodex.sources.schemas import DECLARED, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it in another type."""


# Widening conversions a declared type accepts from the file.
_ACCEPTS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
    T.DateType: (T.DateType,),
    T.StringType: (T.StringType,),
}


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _readable(found.elementType, declared.elementType)
    accepted = _ACCEPTS.get(type(declared), (type(declared),))
    return isinstance(found, accepted)


def check_schema(table: str, found: T.StructType, declared: T.StructType) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{table}.{field.name}: declared column is missing")
        if not _readable(by_name[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}.{field.name}: found {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def conform(df: DataFrame, table: str, declared: T.StructType) -> DataFrame:
    """Check ``df`` against ``declared`` and project it to exactly those columns."""
    check_schema(table, df.schema, declared)
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if found[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), name, DECLARED[name])


@dataclass(frozen=True)
class Catalog:
    """The five source tables of the film catalogue."""

    film: DataFrame
    person: DataFrame
    genre: DataFrame
    credit: DataFrame  # person_film_work
    genre_link: DataFrame  # genre_film_work
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    def hot_person_ids(self) -> list:
        """Persons holding a large share of all credits (computed once, shared by
        restricted copies of this catalog)."""
        if "hot_persons" not in self._cache:
            from kinodex.operators.skew import hot_keys

            self._cache["hot_persons"] = hot_keys(self.credit.select("person_id"), "person_id")
        return self._cache["hot_persons"]

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "film_work": self.film,
            "person": self.person,
            "genre": self.genre,
            "person_film_work": self.credit,
            "genre_film_work": self.genre_link,
        }


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return read_catalog_paths(spark, {name: table_path(root, name) for name in SOURCE_TABLES})


def read_catalog_paths(spark: SparkSession, paths: dict[str, str]) -> Catalog:
    """The five tables, each from its own path (table versions may differ in folder)."""
    def read(name):
        return conform(spark.read.parquet(paths[name]), name, DECLARED[name])

    return Catalog(
        film=read("film_work"),
        person=read("person"),
        genre=read("genre"),
        credit=read("person_film_work"),
        genre_link=read("genre_film_work"),
    )


def write_catalog(catalog: Catalog, folder: str) -> None:
    """Write the five tables under ``folder`` (concurrently; they are independent)."""
    from kinodex.session import run_concurrently, write_table

    run_concurrently(*[
        (lambda n=n, df=df: write_table(df, table_path(folder, n)))
        for n, df in catalog.as_dict().items()
    ])


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct and NULL values of the first column, in one aggregation."""
    first = df.columns[0]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(first).alias("distinct_first"),
        F.count_if(F.col(first).isNull()).alias("null_first"),
    ).select(F.lit(table).alias("table"), "rows", "distinct_first", "null_first")


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the five source tables and the change feed with declared schemas.

    All schemas are checked before any data is read. Returns one row per table:
    rows read, distinct values and NULLs of its first column.
    """
    names = ("film_work", "person", "genre", "person_film_work", "genre_film_work", "content_changes")
    frames = [read_table(spark, source_dir, n) for n in names]  # checks every schema first
    parts = [table_profile(df, n) for n, df in zip(names, frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of folder ``root`` as a stream of its files.

    A table stored as a folder of part files is streamed from that folder. Otherwise
    files in ``root`` whose names start with the table's name are. Files are picked up
    as they arrive, ``files_per_batch`` per micro-batch, or all that wait.
    """
    reader = spark.readStream.schema(DECLARED[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, table_path(root, name)):
        return reader.option("pathGlobFilter", "*.parquet").parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)
