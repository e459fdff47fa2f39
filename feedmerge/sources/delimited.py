"""Delimited text (CSV) stage files that round-trip every string value exactly.

A default CSV round trip trims values, turns empty strings into NULL and
splits rows at embedded line breaks. These options avoid all of that:

* every value is quoted and quotes are doubled (``escape='"'``), so commas,
  quotes, backslashes and line breaks survive;
* NULL is written as a marker (the NUL character by default) and an empty
  string as ``""``, so NULL, ``''`` and the text ``'null'`` stay distinct; a value
  made only of markers gets one more, which the reader removes;
* white space is never trimmed;
* the reader parses multi-line records, with a declared schema.

Files are written by all
tasks in parallel; multi-line files are read one task per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.spec import FEED_SCHEMA

NULL_MARKER = "\u0000"


def _common(sep: str, null_marker: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    null_marker: str = NULL_MARKER,
    mode: str = "errorifexists",
    num_files: int | None = None,
) -> None:
    """Write ``df`` as a folder of UTF-8 delimited files with a header.

    Every task writes its own file; ``num_files`` asks for that many files
    instead (a shuffle, so only for small outputs meant to be read by people).
    """
    opts = _common(sep, null_marker) | {"quoteAll": "true", "emptyValue": '""', "lineSep": "\n"}
    if num_files is not None:
        df = df.repartition(num_files)
    df = _marked(df, null_marker, lambda text: F.concat(F.lit(null_marker), text))
    df.write.mode(mode).options(**opts).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Read a folder written by :func:`write_delimited` with a declared schema."""
    opts = _common(sep, null_marker) | {"multiLine": "true", "emptyValue": ""}
    df = spark.read.schema(schema).options(**opts).csv(path)
    return _marked(df, null_marker, lambda text: F.substring(text, len(null_marker) + 1, 2**31 - 1))


def _marked(df: DataFrame, null_marker: str, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every text that consists of NULL markers only."""
    return df.select(
        *(
            F.when((F.col(f"`{f.name}`") != "") & (F.replace(F.col(f"`{f.name}`"), F.lit(null_marker), F.lit("")) == ""), change(F.col(f"`{f.name}`")))
            .otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema
        )
    )


def scan_code_table(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a delimited code table (``german;english`` with a header). Blank lines are skipped;
    quoted values may hold separators, line breaks and doubled quotes."""
    schema = T.StructType([T.StructField("german", T.StringType()), T.StructField("english", T.StringType())])
    options = {"header": "true", "sep": sep, "encoding": "UTF-8", "multiLine": "true", "escape": '"', "emptyValue": ""}
    return spark.read.schema(schema).options(**options).csv(path)


RAW_FEED_COLUMNS = {
    "ID": "listing_id",
    "MakeText": "make_text",
    "ModelText": "model_text",
    "ModelTypeText": "model_type_text",
    "TypeName": "type_name",
    "TypeNameFull": "type_name_full",
    "Attribute Names": "attribute_name",
    "Attribute Values": "attribute_value",
}


def scan_feed_files(spark: SparkSession, path: str, supplier: str | None = None) -> DataFrame:
    """Read delivered JSON Lines files as feed rows.

    Lines may carry supplier, file_name, line_no, sent_at and received_at under these names.
    Where they don't, the supplier is ``supplier``, the file is the one read, and its times are
    that of its last change. ``line_no`` then rises with the lines of a file but counts bytes
    before a file's split, not lines, so that large files are still read by many tasks.
    """
    carried = [f for f in FEED_SCHEMA if f.name not in RAW_FEED_COLUMNS.values()]
    schema = T.StructType([*(T.StructField(name, T.StringType()) for name in RAW_FEED_COLUMNS), *carried])
    in_split = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    otherwise = {
        "supplier": F.lit(supplier),
        "file_name": F.col("_metadata.file_name"),
        "line_no": F.col("_metadata.file_block_start") + in_split + 1,
        "sent_at": F.col("_metadata.file_modification_time"),
        "received_at": F.col("_metadata.file_modification_time"),
    }
    return scan_json(spark, path, schema).select(
        *(F.col(f"`{raw}`").alias(name) for raw, name in RAW_FEED_COLUMNS.items()),
        *(F.coalesce(F.col(name), value).alias(name) for name, value in otherwise.items()),
    ).select(*FEED_SCHEMA.names)


def scan_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files with a declared schema (no inference pass)."""
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)
