"""Scalar text functions, all built from JVM-side Spark expressions.

Each takes and returns a ``Column`` so that it stays inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c: ColumnOrName, sep: str = " ") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def last_token(c: ColumnOrName, sep: str = " ") -> Column:
    """Text after the last ``sep``; the whole text when there is none."""
    return F.substring_index(_col(c), sep, -1)


def rest_after_first(c: ColumnOrName, sep: str = " ") -> Column:
    """Text after the first ``sep``; NULL when ``sep`` does not occur."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + F.lit(len(sep)), F.lit(2**31 - 1)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing space characters (tabs stay)."""
    return F.trim(_col(c))


def strip_whitespace(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: ColumnOrName) -> Column:
    """Strip white space; an empty result becomes NULL.

    This is what a default CSV stage file does to a value between phases.
    """
    s = strip_whitespace(c)
    return F.when(s != "", s)


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def replace_rules(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ordered, global regex replacements."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def clean_brand(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Trim spaces, title-case, then apply the brand fixes."""
    return replace_rules(title_case(trim_spaces(c)), rules)


def normalize_unit(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Relabel a unit text through ordered regex rules."""
    return replace_rules(c, rules)


def strip_decimal_suffix(c: ColumnOrName) -> Column:
    """Drop a spreadsheet's ".0" from an integer: "3.0" -> "3", "10.00" -> "10".

    Only an optional minus sign, digits, a dot and zeros qualify; "3.5", "10"
    and "nan" stay as they are.
    """
    return F.regexp_replace(_col(c), r"^(-?[0-9]+)\.0+\z", "$1")


def is_usable_text(c: ColumnOrName) -> Column:
    """Not NULL, not empty after trimming white space, and not the text "null"."""
    s = strip_whitespace(c)
    return F.coalesce((s != "") & (F.lower(s) != "null"), F.lit(False))


def code_point_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(c))
