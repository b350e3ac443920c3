"""Bulk index actions as newline-delimited JSON, written and read back.

Each stored document becomes two lines, an action naming index and id and
the document itself. NULL fields are written as ``null``; for persons, roles
without films are left out, so a person without credits exports
``"films": {}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinodex.operators.nesting import ROLES

_JSON = {"ignoreNullFields": "false"}


def document_json(docs: DataFrame, target: str):
    """The JSON text of each document of ``target``."""
    cols = []
    for name in docs.columns:
        if target == "persons" and name == "films":
            roles = F.create_map(*[x for r in ROLES for x in (F.lit(r), F.col("films")[r])])
            cols.append(F.map_filter(roles, lambda k, v: F.size(v) > 0).alias("films"))
        else:
            cols.append(F.col(name))
    return F.to_json(F.struct(*cols), _JSON)


def bulk_actions(docs: DataFrame, target: str) -> DataFrame:
    """(target, id, action, source) per document."""
    action = F.to_json(F.struct(F.struct(F.lit(target).alias("_index"), F.col("id").alias("_id")).alias("index")))
    return docs.select(
        F.lit(target).alias("target"), "id", action.alias("action"), document_json(docs, target).alias("source")
    )


def write_bulk(actions: DataFrame, folder: str, max_documents_per_file: int = 50_000) -> None:
    """Write action and source lines, one pair per document, in bounded files."""
    lines = actions.select(F.concat_ws("\n", "action", "source").alias("value"))
    lines.write.option("maxRecordsPerFile", max_documents_per_file).text(folder)


ACTION_START = '{"index":'


def read_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """(target, id, source) of every pair of lines that ``write_bulk`` wrote.

    A record ends where the next action line starts, so a pair stays whole
    wherever Spark splits a file.
    """
    text = spark.read.option("lineSep", "\n" + ACTION_START).text(folder).select(F.regexp_replace("value", r"^\{\"index\":", "").alias("value"))
    action = F.substring_index("value", "\n", 1)
    source = F.rtrim(F.expr("substr(value, instr(value, '\\n') + 1)"), F.lit("\n"))
    return text.where(F.length("value") > 0).select(
        F.get_json_object(action, "$._index").alias("target"), F.get_json_object(action, "$._id").alias("id"), source.alias("source")
    )


def undeclared_fields(text: Column, declared: T.DataType) -> Column:
    """True if JSON text holds a field, at any depth, that ``declared`` lacks."""
    if isinstance(declared, T.ArrayType):
        if not isinstance(declared.elementType, T.StructType):
            return F.lit(False)
        items = F.from_json(text, "array<string>")
        return F.coalesce(F.exists(items, lambda item: undeclared_fields(item, declared.elementType)), F.lit(False))
    if not isinstance(declared, T.StructType):
        return F.lit(False)
    names = F.coalesce(F.json_object_keys(text), F.array().cast("array<string>"))
    found = F.size(F.array_except(names, F.array(*[F.lit(name) for name in declared.fieldNames()]))) > 0
    for field in declared.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType)):
            found = found | undeclared_fields(F.get_json_object(text, f"$.{field.name}"), field.dataType)
    return found


def documents_from_json(actions: DataFrame, target: str, declared: T.StructType) -> DataFrame:
    """Documents of one target from (target, id, source); those with undeclared fields are left out."""
    rows = actions.where((F.col("target") == target) & ~undeclared_fields(F.col("source"), declared))
    docs = rows.select(F.from_json("source", declared).alias("doc")).select("doc.*")
    if target != "persons":
        return docs
    none = F.array().cast(declared["films"].dataType["actor"].dataType)
    return docs.withColumn("films", F.struct(*[F.coalesce(F.col(f"films.{r}"), none).alias(r) for r in ROLES]))
