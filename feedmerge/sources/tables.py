"""Readers for the integration's tables, always with a declared schema.

Tables are Parquet files named after the table inside a folder that the caller
passes in (``<tables_dir>/<name>.parquet``). Declaring the schema avoids a
schema-inference pass over the data and pins the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmerge.spec import (
    CODE_TABLE_SCHEMA,
    FEED_FILES_SCHEMA,
    FEED_SCHEMA,
    FIELD_MAP_SCHEMA,
    MASTER_SCHEMA,
    RAW_LINES_SCHEMA,
    RESALE_FEED_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed supplier feed: one row per listing attribute (13 columns)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "supplier_feed"))


def read_resale_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed of resellers: feed rows with the number of the physical car."""
    return spark.read.schema(RESALE_FEED_SCHEMA).parquet(table_path(tables_dir, "resale_feed"))


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines whose text isn't split into columns yet."""
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(table_path(tables_dir, "raw_lines"))


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest: one row per announced feed file."""
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(table_path(tables_dir, "feed_files"))


def read_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master listings with their workbook location, all values as text."""
    return spark.read.schema(MASTER_SCHEMA).parquet(table_path(tables_dir, "master_listings"))


def read_color_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw colour code table, blank rows included."""
    return spark.read.schema(CODE_TABLE_SCHEMA).parquet(table_path(tables_dir, "color_codes"))


def read_field_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target schema: one row per target column."""
    return spark.read.schema(FIELD_MAP_SCHEMA).parquet(table_path(tables_dir, "field_map"))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A generic event table, used to show the pivot is not tied to cars."""
    return spark.read.parquet(table_path(tables_dir, "events"))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "orders"))
