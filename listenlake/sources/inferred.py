"""Read raw listen lines with a schema inferred from all of them (the bulk-loader staging).

For files, Spark's JSON reader infers over every line (``samplingRatio=1``), merges fields
by name across files and drops unparseable lines. For lines already in a table, the type of
each top-level field is merged over every parseable object line: one aggregation by field
name, so only names and types reach the driver. Fields whose types disagree across lines
become VARIANT.

Spark compares column names without regard to case. A field whose name is already taken by a
commoner one, or by ``line_id``, gets a number behind it. Every column keeps the field's exact
name in its metadata under ``json_field``, also when it is stored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlake.functions import json_fields as J
from listenlake.operators.parse import keep_rows
from listenlake.schema import ADDITIONAL_INFO_FIELDS, STAGED
from listenlake.session import configure_session
from listenlake.sources.tables import read_raw_lines


def read_ndjson_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """NDJSON files read with a schema inferred from every line; bad lines are skipped."""
    return (spark.read.option("samplingRatio", "1.0").option("mode", "DROPMALFORMED")
            .option("allowSingleQuotes", "false").json(paths))


def _storable(kind: T.DataType) -> T.DataType | None:
    """``kind`` with text for what is always null; None if no table can store it under its names."""
    if isinstance(kind, T.NullType):
        return T.StringType()
    if isinstance(kind, T.ArrayType):
        inner = _storable(kind.elementType)
        return inner and T.ArrayType(inner)
    if isinstance(kind, T.StructType):
        fields = [(f.name, _storable(f.dataType)) for f in kind.fields]
        distinct = {name.lower() for name, _ in fields}
        if not fields or len(distinct) < len(fields) or not all(of for _, of in fields):
            return None
        return T.StructType([T.StructField(name, of) for name, of in fields])
    return kind


def _field_type(merged: str) -> T.DataType:
    """The type of a field from its merged VARIANT schema, such as ``OBJECT<a: BIGINT>``."""
    outside = re.split(r"(`(?:[^`]|``)*`)", merged)  # names with special characters are quoted
    outside[::2] = [part.replace("OBJECT<", "STRUCT<") for part in outside[::2]]
    return _storable(T.DataType.fromDDL("".join(outside))) or T.VariantType()


def _objects(lines: DataFrame) -> DataFrame:
    """``line_id`` and the parsed value of every line that is one JSON object."""
    parsed = lines.select("line_id", "value", F.try_parse_json("value").alias("_v"))
    return keep_rows(parsed.withColumn("_ok", J.is_single_json_object(F.col("value"), F.col("_v"))), F.col("_ok"), ["line_id", "_v"])


def infer_fields(lines: DataFrame) -> list[tuple[str, str, T.DataType]]:
    """(column, field, type) of every top-level field, in order of field names."""
    fields = _objects(lines).select(F.explode(F.try_variant_get("_v", "$", "map<string,variant>")))
    found = fields.groupBy("key").agg(F.schema_of_variant_agg("value").alias("kind"), F.count(F.lit(1)).alias("n")).collect()
    taken, columns = {"line_id"}, {}
    for name in sorted((r["key"] for r in found), key={r["key"]: (-r["n"], r["key"]) for r in found}.get):
        column, number = name, 1
        while column.lower() in taken:
            number += 1
            column = f"{name}_{number}"
        taken.add(column.lower())
        columns[name] = column
    return [(columns[r["key"]], r["key"], _field_type(r["kind"])) for r in sorted(found, key=lambda r: r["key"])]


def _top_field(field: str, kind: str) -> Column:
    """A top-level field of the parsed line; paths cannot spell every name."""
    if re.fullmatch(r"[\w .-]+", field):
        return F.try_variant_get("_v", f"$['{field}']", kind)
    return F.try_variant_get(F.try_variant_get("_v", "$", "map<string,variant>")[field], "$", kind)


def scan_ndjson_inferred(lines: DataFrame) -> DataFrame:
    """``line_id`` plus the inferred top-level fields of every parseable object line."""
    return _objects(lines).select("line_id", *[
        _top_field(field, _ddl(kind)).alias(column, metadata={"json_field": field})
        for column, field, kind in infer_fields(lines)])


def _ddl(kind: T.DataType) -> str:
    """The type as text with quoted names."""
    if isinstance(kind, T.StructType):
        return f"struct<{', '.join(f'`{f.name.replace(chr(96), chr(96) * 2)}`: {_ddl(f.dataType)}' for f in kind.fields)}>"
    if isinstance(kind, T.ArrayType):
        return f"array<{_ddl(kind.elementType)}>"
    return kind.simpleString()


def scan_ndjson_inferred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_ndjson_inferred(read_raw_lines(configure_session(spark), tables_dir))


def stage_inferred(lines: DataFrame, path: str) -> DataFrame:
    """Save the inferred scan of ``lines`` as a staging table at ``path`` unless one exists.

    The write is create-if-absent (``mode("ignore")``); the staged table is returned.
    """
    scan_ndjson_inferred(lines).write.mode("ignore").parquet(path)
    return lines.sparkSession.read.parquet(path)


def _variant(scanned: DataFrame, field: str) -> Column:
    """A top-level field of the scan as VARIANT, whatever type it was given; NULL if no line has it."""
    for of in scanned.schema.fields:
        if of.metadata.get("json_field") == field:
            column = F.col(f"`{of.name}`")
            if isinstance(of.dataType, T.VariantType):
                return column
            return F.to_variant_object(column) if isinstance(of.dataType, (T.StructType, T.ArrayType)) else column.cast("variant")
    return F.lit(None).cast("variant")


def inferred_events(scanned: DataFrame) -> DataFrame:
    """An inferred scan as nested listen events: the columns of staged events but for the source file.

    ``listened_at`` is NULL unless it is a number, and loses its fraction. Other leaves are text.
    """
    wide = scanned.select("line_id", *[_variant(scanned, f).alias(f) for f in ("listened_at", "user_name", "track_metadata")])
    sent, track = F.col("listened_at"), F.col("track_metadata")
    info = J.field(track, "$.additional_info")
    tags = F.try_variant_get(track, "$.additional_info.tags", "array<string>")
    additional = F.struct(*[J.as_text(track, f"$.additional_info.{f}").alias(f) for f in ADDITIONAL_INFO_FIELDS], tags.alias("tags"))
    names = [J.as_text(track, f"$.{f}").alias(f) for f in ("artist_name", "track_name", "release_name")]
    metadata = F.struct(*names, F.when(J.is_object(info), additional).alias("additional_info"))
    return wide.select(
        "line_id", F.when(J.is_number(sent), F.try_variant_get(sent, "$", "decimal(38,18)")).try_cast("long").alias("listened_at"),
        J.as_text(F.col("user_name")).alias("user_name"),
        F.when(J.is_object(track), metadata).cast(STAGED["track_metadata"].dataType).alias("track_metadata"))
