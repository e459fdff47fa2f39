"""Phase five: merge conformed listings (source) into the master (target).

Result, de-duplicated within each action:

* ``insert``: source rows whose match key meets no target row;
* ``retain``: target rows whose match key meets no source row;
* ``match``:  every matching pair, as the target row whose ``fill`` column takes
  the source value only where the target holds the ``sentinel`` text.

A key with a NULL part never matches (plain ``=``), so such rows are always
inserted or retained.

Plan for scale. The match key is coarse, so the literal definition (an inner
join of all pairs, then ``distinct``) grows as source-rows x target-rows per
key. Here only the distinct ``(key, fill)`` pairs of the source meet the
target: a non-sentinel target row needs to know only that its key exists in the
source, and a sentinel row needs only the distinct fill values of its key.
Key sets are aggregated with map-side combining and written before they are joined,
so that adaptive execution can split the partition of a hot key, or broadcast a small
key set, at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.session import reuse

_NEW = "__new_fill"
_HIT = "__source_hit"
_FILL = "__needs_fill"


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL match keys of ``df``."""
    return _keyed(df, keys).select(*keys).distinct()


def hit_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys of ``source``, marked as occurring in it."""
    return distinct_keys(source, keys).withColumn(_HIT, F.lit(True))


def source_fill_pairs(
    source: DataFrame, keys: Sequence[str], fill: str
) -> DataFrame:
    """Distinct (key, fill value) pairs of keyed source rows; NULL fills kept."""
    return _keyed(source, keys).select(*keys, F.col(fill).alias(_NEW)).distinct()


def flag_target_rows(
    target: DataFrame, source_keys: DataFrame, keys: Sequence[str], fill: str, sentinel: str, action_column: str
) -> DataFrame:
    """``target`` with its action, 'match' or 'retain', and whether a match needs a fill value."""
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    needs_fill = hit & F.coalesce(F.col(fill) == sentinel, F.lit(False))
    return target.join(source_keys, list(keys), "left").select(
        *target.columns, F.when(hit, "match").otherwise("retain").alias(action_column), needs_fill.alias(_FILL)
    )


def merge_into_target(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    fill: str,
    sentinel: str,
    action_column: str = "action",
) -> DataFrame:
    """Merge ``source`` into ``target``; both have the same columns.

    Returns the target columns plus ``action_column`` ('insert', 'retain',
    'match'), distinct within each action. Nothing is written: persist the
    result to a new table, never over ``target``'s own files.
    """
    columns = list(target.columns)
    keys = list(keys)
    missing = [c for c in columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    source = source.select(*columns)

    # Written key sets: Spark splits a hot key only where a join's inputs come straight from a
    # shuffle, not from an aggregation.
    pairs = reuse(source_fill_pairs(source, keys, fill))
    source_keys = reuse(hit_keys(pairs, keys))
    target_keys = reuse(distinct_keys(target, keys))

    inserted = source.join(target_keys, keys, "left_anti").select(*columns, F.lit("insert").alias(action_column))

    # Only matched rows with the sentinel go on to meet the source's fill values. Each different
    # one does so once, hence no filled row comes twice and their large number is never compared.
    flagged = reuse(flag_target_rows(target, source_keys, keys, fill, sentinel, action_column))
    kept = flagged.where(~F.col(_FILL)).drop(_FILL)
    waiting = reuse(flagged.where(_FILL).drop(fill, _FILL).distinct())
    filled = waiting.join(pairs, keys).withColumn(fill, F.col(_NEW)).select(*columns, action_column)
    return union_all(inserted, kept).subtract(_also_filled(kept, waiting, pairs, keys, fill)).unionByName(filled)


def _also_filled(kept: DataFrame, waiting: DataFrame, pairs: DataFrame, keys: Sequence[str], fill: str) -> DataFrame:
    """Rows of ``kept`` that equal a row of ``waiting`` with a fill value of its key."""
    k, w, p = kept.alias("k"), waiting.alias("w"), pairs.alias("p")
    same_fill = F.col(f"k.{fill}").eqNullSafe(F.col(f"p.{_NEW}"))
    same_row = (F.col(f"k.{c}").eqNullSafe(F.col(f"w.{c}")) for c in waiting.columns)
    found = k.join(p, reduce(and_, (F.col(f"k.{c}") == F.col(f"p.{c}") for c in keys), same_fill), "left_semi")
    return found.join(w, reduce(and_, same_row), "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name (a join on a key list moves keys to the front)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
