"""Phases two and three: translate codes, clean brand text, split quantities."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.text import clean_brand, first_token, last_token, normalize_unit
from feedmerge.spec import FeedSpec

_LOOKUP_KEY = "__lookup_key"
_LOOKUP_VALUE = "__lookup_value"


def code_table(codes: DataFrame, key: str = "german", value: str = "english") -> DataFrame:
    """Usable rows of a code table: rows with both columns NULL are blank lines.

    Repeated keys and repeated rows are kept, since each is its own lookup match.
    """
    return codes.where(F.col(key).isNotNull() | F.col(value).isNotNull()).select(key, value)


def lookup_translate(
    df: DataFrame,
    codes: DataFrame,
    column: str,
    key: str,
    value: str,
    out: str,
    token_sep: str | None = " ",
) -> DataFrame:
    """Replace ``column`` by its translation through ``codes``, as column ``out``.

    The lookup key is the text before the first ``token_sep`` (the whole value
    with ``token_sep=None``), compared exactly and case-sensitively. A miss or a
    NULL gives NULL; a key listed twice gives two rows, as in any left join.
    ``column`` is dropped and ``out`` is appended last. Spark
    broadcasts the code table when its size in bytes allows.
    """
    lookup = (
        codes.where(F.col(key).isNotNull()).select(
            F.col(key).alias(_LOOKUP_KEY), F.col(value).alias(_LOOKUP_VALUE)
        )
    )
    token = first_token(column, token_sep) if token_sep else F.col(column)
    joined = df.withColumn(_LOOKUP_KEY, token).join(lookup, _LOOKUP_KEY, "left")
    keep = [F.col(f"`{c}`") for c in df.columns if c != column]
    return joined.select(*keep, F.col(_LOOKUP_VALUE).alias(out))


def clean_brand_column(df: DataFrame, column: str, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rewrite a brand column in place with :func:`clean_brand`."""
    return df.withColumn(column, clean_brand(column, tuple(rules)))


def normalize_values(df: DataFrame, codes: DataFrame, spec: FeedSpec) -> DataFrame:
    """Phase two: translate the colour through ``codes`` and clean the brand."""
    cleaned = clean_brand_column(df, spec.make_column, spec.brand_rules)
    return lookup_translate(cleaned, codes, spec.color_column, "german", "english", spec.color_out)


def split_value_unit(
    df: DataFrame,
    column: str,
    unit_rules: Iterable[tuple[str, str]],
    value_out: str | None = None,
    unit_out: str | None = None,
) -> DataFrame:
    """Phase three: keep ``column`` and append its value (text before the first
    space) and its relabelled unit (text after the last space).

    Text with no space becomes both value and unit; middle words are dropped.
    One projection, no shuffle.
    """
    value_out = value_out or f"extracted-value-{column}"
    unit_out = unit_out or f"extracted-unit-{column}"
    return df.withColumns(
        {
            value_out: first_token(column),
            unit_out: normalize_unit(last_token(column), tuple(unit_rules)),
        }
    )


def extract_quantity(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Phase three for a spec: split the quantity attribute into value and unit."""
    return split_value_unit(
        df,
        spec.quantity_column,
        spec.unit_rules,
        spec.extracted_value_column(),
        spec.extracted_unit_column(),
    )
