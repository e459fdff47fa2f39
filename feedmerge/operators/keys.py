"""Find all minimal sets of columns that identify the rows of a table.

A set with too few possible values is no key: it has at most as many different rows as the
numbers of values of its columns multiplied. The others are judged by partition refinement. Rows
are dealt into blocks by the value of the set's column with the most values, so that rows which
agree in the set meet, and each block counts how many of its rows repeat, for all sets at once.
Only a frequent value is split over several blocks. The sum never exceeds the repeats in the
whole table, so it rules sets out for certain. The few that are left are counted exactly, from
small sets to large ones, as a set that holds a key is no minimal key. For them only the rows
with a frequent value are counted anew, as those of all other values met in their block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.session import reuse

#: Rows in a block, on average.
BLOCK_ROWS = 20_000

#: Sets counted among all rows in one pass; more are dealt to several.
SETS_A_PASS = 500

#: Repeats are first looked for among every 8th value, which is enough for most sets.
SHARES = (8, 1)

Columns = tuple[int, ...]


def _distinct_counts(rows: DataFrame, sets: list[Columns]) -> dict[Columns, int]:
    """The number of different rows in each set of columns, from ``rows(a, b)``: hashes of the values."""
    counts = {}
    for first in range(0, len(sets), SETS_A_PASS):
        part = sets[first : first + SETS_A_PASS]

        def hashed(one: Column, number: Column) -> Column:
            a, b = (F.xxhash64(F.transform(one, lambda at: F.get(name, at))) for name in ("a", "b"))
            return F.struct(number.alias("set"), a.alias("a"), b.alias("b"))

        found = rows.select(F.inline(F.transform(F.lit([list(one) for one in part]), hashed))).distinct().groupBy("set").count()
        counts |= {part[row["set"]]: row["count"] for row in found.collect()}
    return counts


def _frequent_values(dealt: DataFrame) -> DataFrame:
    """(column, value, count) of the values in ``dealt(column, value, ...)`` that fill more than a block."""
    return dealt.groupBy("column", "value").count().where(F.col("count") > BLOCK_ROWS)


def _dealt(rows: DataFrame, columns: list[int]) -> DataFrame:
    """``rows`` once for each of ``columns``, with the column's value."""
    return rows.select("*", F.explode(F.lit(columns)).alias("column")).withColumn("value", F.get("a", F.col("column")))


def _repeats_in_blocks(
    rows: DataFrame, n_rows: int, sets: dict[int, list[Columns]], share: int
) -> tuple[dict[Columns, int], dict[Columns, int]]:
    """For each set of columns a number of repeated rows that the whole table has at least, and
    how many of them have a value that is not frequent. Among those values none is missed.

    ``sets`` has them by the column that deals the rows; one in ``share`` of its values is used.
    """
    dealt = _dealt(rows.select("a"), list(sets)).where(F.pmod(F.xxhash64("value"), F.lit(share)) == 0)
    frequent = _frequent_values(dealt)
    spread = F.when(F.col("count").isNotNull(), F.pmod(F.xxhash64("a"), F.ceil(F.col("count") / BLOCK_ROWS)))
    block = F.pmod(F.xxhash64("value", spread, F.lit("block")), F.lit(n_rows // share // BLOCK_ROWS + 1))
    blocks = dealt.join(frequent, ["column", "value"], "left").select("column", F.col("count").isNotNull().alias("split"), block.alias("block"), "a")

    def repeats(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        hashes = block["a"].combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1).T.copy()
        found = []
        for one in sets[key[0].as_py()]:
            together = hashes[list(one)].sum(axis=0)
            together.sort()
            found.append(np.count_nonzero(together[1:] == together[:-1]))
        whole = np.zeros(len(found), np.int64) if key[1].as_py() else found
        columns = [key[0].as_py()] * len(found), range(len(found)), pa.array(found, pa.int64()), pa.array(whole, pa.int64())
        return pa.table(dict(zip(("column", "nth", "repeats", "whole"), columns)))

    found = blocks.groupBy("column", "split", "block").applyInArrow(repeats, "column long, nth long, repeats long, whole long")
    sums = found.groupBy("column", "nth").agg(F.sum("repeats").alias("repeats"), F.sum("whole").alias("whole")).collect()
    least, whole = ({sets[row["column"]][row["nth"]]: row[name] for row in sums} for name in ("repeats", "whole"))
    return least, whole


def _repeats_of_frequent(rows: DataFrame, sets: list[Columns], dealer: Callable[[Columns], int]) -> dict[Columns, int]:
    """For each set how many rows repeat among those with a frequent value in the column that deals the set."""
    repeats = {}
    for column in sorted({dealer(one) for one in sets}):
        of_column = [one for one in sets if dealer(one) == column]
        dealt = _dealt(rows, [column])
        some = dealt.join(_frequent_values(dealt), ["column", "value"], "left_semi")
        n_some = some.count()
        counts = _distinct_counts(some, of_column) if n_some else {}
        repeats |= {one: n_some - counts.get(one, 0) for one in of_column}
    return repeats


def minimal_keys(df: DataFrame, columns: list[str], most_columns: int = 5, most_repeats: float = 0.01) -> list[tuple[list[str], float]]:
    """(columns, repeat share) of every minimal key of the distinct rows of ``df`` in ``columns``.

    The repeat share is the share of rows that must go until no two agree in the whole set. A
    set is a key if it is at most ``most_repeats``, and minimal if no smaller set in it is a key.
    An empty table has no keys. All sets of up to ``most_columns`` columns are listed on the
    driver: 12,615 for five of 18 columns.
    """
    rows = df.select(*(F.col(f"`{c}`") for c in columns)).distinct()

    def hashes(seed: int) -> Column:
        # The column's number is hashed as well, as the hashes of a set are added up.
        return F.array(*(F.xxhash64(F.lit(seed), F.lit(at), F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for at, c in enumerate(columns)))

    # Two hashes of 64 bits stand for a value, so that long texts aren't shuffled for each set.
    rows = reuse(rows.select(hashes(1).alias("a"), hashes(2).alias("b")))
    n_rows = rows.count()
    if not n_rows:
        return []

    def can_be_key(repeats: int) -> bool:
        return repeats <= most_repeats * n_rows

    sizes = range(1, min(most_columns, len(columns)) + 1)
    values = _distinct_counts(rows, [(at,) for at in range(len(columns))])
    left = [one for size in sizes for one in combinations(range(len(columns)), size)]
    left = [one for one in left if can_be_key(n_rows - prod(values[at,] for at in one))]
    whole: dict[Columns, int] = {}

    def dealer(one: Columns) -> int:
        return max(one, key=lambda at: values[at,])

    for share in SHARES:
        by_column: dict[int, list[Columns]] = defaultdict(list)
        for one in left:
            by_column[dealer(one)].append(one)
        if left:
            least, whole = _repeats_in_blocks(rows, n_rows, dict(by_column), share)
            left = [one for one in left if can_be_key(least.get(one, 0))]

    keys: dict[Columns, int] = {}
    for size in sizes:
        minimal = [one for one in left if len(one) == size and not any(set(key) <= set(one) for key in keys)]
        repeats = {one: n + whole.get(one, 0) for one, n in _repeats_of_frequent(rows, minimal, dealer).items()}
        keys |= {one: n for one, n in repeats.items() if can_be_key(n)}
    return [([columns[at] for at in one], 1 - (n_rows - n) / n_rows) for one, n in keys.items()]
