"""Phase four: bring listings to the target schema (rename, pad, order, cast).

All of these are projections; Catalyst collapses them into one ``Project`` and
none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.text import blank_to_null


@dataclass(frozen=True)
class FieldMapping:
    """One target column: where its value comes from and its type."""

    target: str
    source: str | None
    target_type: str = "string"
    position: int = 0


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def field_mappings(field_map: DataFrame, max_rows: int = 10_000) -> list[FieldMapping]:
    """Read a field-map table (target_column, position, source_column,
    target_type) into an ordered list.

    A field map describes a schema, not data: it is small by nature. Its size is
    still checked, and the job fails rather than fetching a large table.
    """
    rows = (
        field_map.select("target_column", "position", "source_column", "target_type")
        .orderBy("position")
        .limit(max_rows + 1)
        .collect()
    )
    if len(rows) > max_rows:
        raise ValueError(f"field map has more than {max_rows} rows")
    return [FieldMapping(r[0], r[2], r[3] or "string", r[1]) for r in rows]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; unlike ``withColumnsRenamed`` an unknown name is an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}; have {df.columns}")
    return df.withColumnsRenamed(dict(mapping))


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each field of ``schema`` that ``df`` lacks as a typed NULL column."""
    have = {c.lower() for c in df.columns}
    return df.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name.lower() not in have}
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order ``columns``."""
    return df.select(*[_q(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and give them the schema's types.

    ``try_cast`` turns values that do not parse into NULL instead of failing
    the job under ANSI mode.
    """
    return df.select(*[_q(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_to_schema(
    df: DataFrame, mappings: Sequence[FieldMapping], keep: Sequence[str] = ()
) -> DataFrame:
    """Project ``df`` onto the target columns of ``mappings``, in their order.

    Each target takes its source column unchanged (cast when the target type
    is not a string); a mapping with no source gives a typed NULL. A source
    column missing from ``df`` is an error, so a drifted field map cannot
    silently produce an all-NULL column. Columns named in ``keep`` follow the
    target columns unchanged (for reports that need to trace rows back).
    """
    have = set(df.columns)
    missing = [m.source for m in mappings if m.source is not None and m.source not in have]
    if missing:
        raise ValueError(f"field map names source columns that do not exist: {missing}")
    out = []
    for m in mappings:
        dtype = (m.target_type or "string").strip().lower()
        if m.source is None:
            out.append(F.lit(None).cast(dtype).alias(m.target))
        elif dtype == "string":
            out.append(_q(m.source).alias(m.target))
        else:
            out.append(_q(m.source).try_cast(dtype).alias(m.target))
    out.extend(_q(k).alias(f"__keep_{k}") for k in keep)
    return df.select(*out)


def clean_strings(df: DataFrame) -> DataFrame:
    """Strip white space from every string column and turn empty strings into NULL.

    This is what writing and re-reading a default CSV stage file does, and the
    integration applies it explicitly between phases because it affects matching.
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(blank_to_null(_q(f.name)).alias(f.name))
        else:
            out.append(_q(f.name))
    return df.select(*out)
