"""Phase one: reshape an attribute-per-row feed into one row per entity.

The pivot is one aggregation over the entity columns. Each attribute column is
the minimum of ``struct(order key, value)`` over the rows of that attribute
(other rows give NULL, which ``min`` skips), so the value of the earliest row
comes out with a single comparison per row and no value of an undeclared
attribute is carried. Partial aggregation runs map-side, so a hot entity (for
example many rows with a NULL listing id) is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def earliest_value(
    value: Column, when: Column, order_by: Sequence[str] | None
) -> Column:
    """Aggregate: the value of the earliest row (by ``order_by``, NULLs last)
    where ``when`` holds and the value is not NULL; with no order, the least
    such value."""
    keep = when & value.isNotNull()
    if order_by:
        pair = F.struct(nulls_last_key(order_by).alias("o"), value.alias("v"))
        return F.min(F.when(keep, pair)).getField("v")
    return F.min(F.when(keep, value))


def nulls_last_key(order_by: Sequence[str]) -> Column:
    """An ascending sort key over ``order_by`` that puts NULLs after every value
    (a row with an unknown time is never the earliest)."""
    parts = []
    for i, c in enumerate(order_by):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)


def latest_value(value: Column, when: Column, order_by: Sequence[str]) -> Column:
    """Aggregate: the value of the latest row where ``when`` holds and the value is not NULL."""
    keep = when & value.isNotNull()
    pair = F.struct(F.struct(*[F.col(c) for c in order_by]).alias("o"), value.alias("v"))
    return F.max(F.when(keep, pair)).getField("v")


def first_per_group(
    df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str] | None = None
) -> DataFrame:
    """One value per group: the earliest non-NULL by ``order_by``, else the minimum."""
    return df.groupBy(*keys).agg(
        earliest_value(F.col(value), F.lit(True), order_by).alias(value)
    )


def pivot_attributes(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    attributes: Sequence[str] | Mapping[str, str],
    order_by: Sequence[str] | None = None,
    check_names: bool = True,
) -> DataFrame:
    """One row per distinct ``keys`` tuple (NULL forms its own group) and one
    column per declared attribute.

    A row counts for an attribute only when its name equals the attribute
    exactly. Each column holds the value of the earliest such row with a
    non-NULL value, or NULL. Entities with no declared attribute still appear.
    ``attributes`` may also map each name to the name of its column.

    Rows are first reduced to the keys, the attribute name and one
    ``(order key, value)`` pair, NULL for undeclared attributes, so long values
    of other attributes are never shuffled or sorted.
    """
    columns = attributes if isinstance(attributes, Mapping) else {a: a for a in attributes}
    if check_names:
        _check_unique_names(list(keys) + list(attributes))
    keep = F.col(name).isin(*attributes) & F.col(value).isNotNull()
    if order_by:
        pair = F.struct(nulls_last_key(order_by).alias("o"), F.col(value).alias("v"))
    else:
        pair = F.struct(F.col(value).alias("v"))
    slim = df.select(
        *[F.col(k) for k in keys], F.when(keep, F.col(name)).alias("__n"), F.when(keep, pair).alias("__p")
    )
    aggs = [F.min(F.when(F.col("__n") == F.lit(a), F.col("__p"))).getField("v").alias(columns[a]) for a in attributes]
    return slim.groupBy(*[F.col(k) for k in keys]).agg(*aggs)


def discover_attributes(df: DataFrame, name: str) -> DataFrame:
    """The distinct non-NULL attribute names of a feed (one row each)."""
    return df.where(F.col(name).isNotNull()).select(name).distinct()


def pivot_discovered(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    order_by: Sequence[str] | None = None,
    max_attributes: int = 10_000,
) -> DataFrame:
    """The pivot with one column per attribute name that occurs in the data.

    Column names must be known to build the plan, so the distinct names are
    fetched first; their number is bounded by ``max_attributes`` and the job
    fails above it instead of building an unbounded plan. Names are kept
    exactly, so ' City' and 'City' are two columns. Where names differ only in
    case, from each other or from an entity column, the later ones in order get
    the suffix '_2', '_3' and so on, so that the result can be written as a table.
    """
    names = [
        r[0]
        for r in discover_attributes(df, name)
        .orderBy(name)
        .limit(max_attributes + 1)
        .collect()
    ]
    if len(names) > max_attributes:
        raise ValueError(f"more than {max_attributes} attribute names; declare them instead")
    taken = {k.lower() for k in keys} | {n.lower() for n in names}
    used = {k.lower() for k in keys}
    columns = {}
    for attribute in names:
        column, number = attribute, 1
        while column.lower() in used or number > 1 and column.lower() in taken:
            number += 1
            column = f"{attribute}_{number}"
        used.add(column.lower())
        columns[attribute] = column
    return pivot_attributes(df, keys, name, value, columns, order_by, check_names=False)


def _check_unique_names(names: list[str]) -> None:
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names must differ ignoring case: {names}")
