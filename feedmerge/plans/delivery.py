"""Delivery monitoring: volume, lateness and freshness per supplier.

Times are compared as microseconds since the epoch and dates are UTC calendar
dates, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.operators.stats import DAY_MICROS, HOUR_MICROS, lower_median, micros_between, utc_date
from feedmerge.sources.tables import read_feed, read_feed_files

LATE_MICROS = DAY_MICROS


def supplier_daily_volume(feed: DataFrame) -> DataFrame:
    """Rows, files and listings received per supplier and UTC day."""
    return feed.groupBy("supplier", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("listing_id").alias("n_listings"),
    )


def late_rows_by_supplier(feed: DataFrame, late_after_micros: int = LATE_MICROS) -> DataFrame:
    """Share of rows received more than a day after export, and the largest delay."""
    delay = micros_between("sent_at", "received_at")
    return (
        feed.groupBy("supplier")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > late_after_micros).alias("n_late"),
            F.max(delay).alias("__max"),
        )
        .select(
            "supplier",
            "n_rows",
            "n_late",
            (F.col("n_late").cast("double") / F.col("n_rows")).alias("late_share"),
            (F.col("__max").cast("double") / HOUR_MICROS).alias("max_delay_hours"),
        )
    )


def supplier_freshness(feed: DataFrame) -> DataFrame:
    """Latest export and arrival per supplier, exact median delay, files received."""
    # Maxima and distinct files do not change with repeated lines, so only the
    # median needs the de-duplicated lines.
    lines = feed.dropDuplicates(["file_name", "line_no"])
    delay_s = F.floor(micros_between("sent_at", "received_at") / F.lit(1_000_000)).cast("bigint")
    base = feed.groupBy("supplier").agg(
        F.max("sent_at").alias("last_sent_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("file_name").alias("n_files"),
    )
    med = lower_median(lines.withColumn("__delay", delay_s), ["supplier"], "__delay", "median_delay_seconds")
    return base.join(med, "supplier", "left").select(
        "supplier", "last_sent_at", "last_received_at", "median_delay_seconds", "n_files"
    )


def new_listings_per_day(feed: DataFrame) -> DataFrame:
    """Listings first seen (by least sent_at) per supplier and UTC day, with a running total."""
    first = (
        feed.where(F.col("listing_id").isNotNull())
        .groupBy("supplier", "listing_id")
        .agg(F.min("sent_at").alias("__first"))
    )
    per_day = first.groupBy("supplier", utc_date("__first").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new")
    )
    running = Window.partitionBy("supplier").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.withColumn("n_total", F.sum("n_new").over(running))


def delivery_sessions(manifest: DataFrame, gap_micros: int = 6 * HOUR_MICROS) -> DataFrame:
    """Announced files grouped into sessions split by quiet gaps longer than ``gap_micros``.

    Files whose export times fall in the same ``gap_micros``-long time bucket are
    never more than ``gap_micros`` apart, so a session can only break between
    buckets. Files are first summarised per (supplier, bucket); the ordering
    per supplier then sees at most one row per bucket, however many files a
    supplier announces.
    """
    micros = F.unix_micros("exported_at")
    buckets = manifest.groupBy("supplier", F.floor(micros / F.lit(gap_micros)).alias("__bucket")).agg(
        F.min("exported_at").alias("__first"),
        F.max("exported_at").alias("__last"),
        F.count(F.lit(1)).alias("__files"),
        F.sum("declared_rows").alias("__declared"),
    )
    w = Window.partitionBy("supplier").orderBy("__bucket")
    gap = micros_between(F.lag("__last").over(w), F.col("__first"))
    starts = buckets.withColumn("__new", F.when(gap.isNull() | (gap > gap_micros), 1).otherwise(0))
    sessions = starts.withColumn("__session", F.sum("__new").over(w))
    return sessions.groupBy("supplier", "__session").agg(
        F.min("__first").alias("session_start"),
        F.max("__last").alias("session_end"),
        F.sum("__files").cast("bigint").alias("n_files"),
        F.coalesce(F.sum("__declared"), F.lit(0)).cast("bigint").alias("declared_rows"),
    ).drop("__session")


def approx_distinct_listings_per_supplier(feed: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct listing ids per supplier, estimated with Theta sketches in one pass.

    A sketch keeps 2**``log_entries`` hashes: counts below that are exact, larger ones have a
    standard error under 1%.
    """
    sketch = F.theta_sketch_agg("listing_id", log_entries)
    return feed.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).alias("approx_listings")
    )


def approx_distinct_values_per_attribute(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct raw values per attribute name, estimated with HyperLogLog++."""
    return (
        feed.where(F.col("attribute_name").isNotNull())
        .groupBy("attribute_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("attribute_value", rsd).cast("bigint").alias("approx_distinct"),
        )
    )


def approx_top_colors(feed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent raw colour texts with their row counts.

    Counting per distinct text is combined map-side, and the global top list is
    a per-partition top-n merged on the driver (``TakeOrderedAndProject``), so
    only ``n`` rows per partition move. The counts are exact.
    """
    counts = (
        feed.where((F.col("attribute_name") == "BodyColorText") & F.col("attribute_value").isNotNull())
        .groupBy(F.col("attribute_value").alias("value"))
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counts.orderBy(F.col("est_rows").desc(), F.col("value")).limit(n)


# ------------------------------------------------------------- queries


def run_supplier_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_daily_volume(read_feed(spark, tables_dir))


def run_late_rows_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows_by_supplier(read_feed(spark, tables_dir))


def run_supplier_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_freshness(read_feed(spark, tables_dir))


def run_new_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_listings_per_day(read_feed(spark, tables_dir))


def run_delivery_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_sessions(read_feed_files(spark, tables_dir))


def run_approx_distinct_listings_per_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_listings_per_supplier(read_feed(spark, tables_dir))


def run_approx_distinct_values_per_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_values_per_attribute(read_feed(spark, tables_dir))


def run_approx_top_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_colors(read_feed(spark, tables_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_DELAY_US = "(epoch_us(received_at) - epoch_us(sent_at))"

SUPPLIER_DAILY_VOLUME_SQL = """
SELECT supplier, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_rows,
  count(DISTINCT file_name) AS n_files, count(DISTINCT listing_id) AS n_listings
FROM supplier_feed GROUP BY 1, 2
"""

LATE_ROWS_BY_SUPPLIER_SQL = f"""
SELECT supplier, count(*) AS n_rows, count(*) FILTER (WHERE {_DELAY_US} > 86400000000) AS n_late,
  n_late / n_rows AS late_share, max({_DELAY_US}) / 3600000000.0 AS max_delay_hours
FROM supplier_feed GROUP BY supplier
"""

SUPPLIER_FRESHNESS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM supplier_feed)
SELECT supplier, max(sent_at) AS last_sent_at, max(received_at) AS last_received_at,
  quantile_disc(floor({_DELAY_US} / 1000000)::BIGINT, 0.5) AS median_delay_seconds,
  count(DISTINCT file_name) AS n_files
FROM d GROUP BY supplier
"""

NEW_LISTINGS_PER_DAY_SQL = """
WITH f AS (
  SELECT supplier, listing_id, CAST(timezone('UTC', min(sent_at)) AS DATE) AS day
  FROM supplier_feed WHERE listing_id IS NOT NULL GROUP BY 1, 2
), c AS (SELECT supplier, day, count(*) AS n_new FROM f GROUP BY 1, 2)
SELECT supplier, day, n_new, sum(n_new) OVER (PARTITION BY supplier ORDER BY day)::BIGINT AS n_total FROM c
"""

DELIVERY_SESSIONS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(exported_at) OVER w IS NULL
      OR epoch_us(exported_at) - epoch_us(lag(exported_at) OVER w) > 21600000000 THEN 1 ELSE 0 END AS new_session
  FROM feed_files WINDOW w AS (PARTITION BY supplier ORDER BY exported_at, file_name)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY supplier ORDER BY exported_at, file_name
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM o
)
SELECT supplier, min(exported_at) AS session_start, max(exported_at) AS session_end,
  count(*) AS n_files, coalesce(sum(declared_rows), 0)::BIGINT AS declared_rows
FROM s GROUP BY supplier, session
"""
