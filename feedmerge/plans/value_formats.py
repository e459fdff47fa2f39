"""Describe how each supplier writes its values, and notice when that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import blank_to_null
from feedmerge.operators.formats import describe_values
from feedmerge.sources.tables import read_feed


def value_formats(feed: DataFrame, recent_days: int = 7) -> DataFrame:
    """Patterns of the values of each supplier and attribute.

    They are learned from all rows but those sent in the feed's last ``recent_days`` days.
    Values of these days that fit no pattern have the kind ``new``. Rows without an
    attribute name or a value take no part.
    """
    newest = feed.agg(F.max("sent_at").alias("newest"))  # one row
    since = F.col("newest") - F.make_dt_interval(F.lit(recent_days))
    rows = feed.where("attribute_name is not null").join(newest).select(
        "supplier", "attribute_name", blank_to_null("attribute_value").alias("value"), (F.col("sent_at") > since).alias("recent")
    )
    return describe_values(rows, ["supplier", "attribute_name"])


def run_value_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_formats(read_feed(spark, tables_dir))
