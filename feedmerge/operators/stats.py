"""Exact order statistics and per-group ranking built from aggregations and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group, the least value m with at least half of the values at or below m.

    Values are first counted per (group, value), so a group with many rows
    becomes one row per distinct value; a running sum over those distinct
    values finds the median. The window's partitions hold distinct values only
    and spill to disk when large, so no group has to fit in memory. NULL values
    are ignored.
    """
    groups = list(groups)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*groups)
    ranked = counts.withColumn("__cum", F.sum("__c").over(running)).withColumn(
        "__n", F.sum("__c").over(whole)
    )
    return ranked.where(F.col("__cum") * 2 >= F.col("__n")).groupBy(*groups).agg(
        F.min(value).alias(out)
    )


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str = "rank",
    rank_function=F.row_number,
) -> DataFrame:
    """Keep the first ``n`` ranks of each group under ``order``.

    A filter on a ranking window lets Spark insert a group limit before the
    shuffle (``WindowGroupLimit``), so each task forwards at most ``n`` rows
    per group and a hot group never arrives whole in one task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_column, rank_function().over(w)).where(F.col(rank_column) <= n)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds (negative when ``end`` is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e) - F.unix_micros(s)


HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
