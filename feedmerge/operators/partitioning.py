"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, count_col: str, keys: Sequence[str], chunk: int = 100_000) -> DataFrame:
    """Each row of ``df`` ``count_col`` times (rows with a count below 1 vanish).

    A row with a huge count is first split into chunks of at most ``chunk``
    copies, and the chunks are hash-partitioned by ``keys`` and chunk number,
    so the copies of one hot row are generated by many tasks instead of one.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long")))
    )
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("__chunk"))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * F.lit(chunk))
    out = spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return out.drop("__chunk", "__copy", count_col)
