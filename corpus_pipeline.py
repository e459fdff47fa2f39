"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is written and read
again as the next one's ``docs``. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm import contamination, line_duplicates, near_duplicates, quality, queries
from feedmerge.llm.common import write_once


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.with_quality(docs).where("quality.kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that an earlier document has, and count the characters left."""
    kept = line_duplicates.without_repeated_lines(docs)
    changed = {"text": F.col("lines.text"), "n_chars": F.char_length("lines.text").cast("long")}
    return kept.select(*(changed.get(name, F.col(name)).alias(name) for name in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return contamination.with_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, tables), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables)
