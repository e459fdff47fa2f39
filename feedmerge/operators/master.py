"""Preparing the master (target) table for matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.text import strip_decimal_suffix


def clean_master(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip spreadsheet ".0" suffixes from ``columns`` (year and month), so that
    "3.0" and "3" compare equal; every other column is unchanged."""
    return df.withColumns({c: strip_decimal_suffix(c) for c in columns})


def typed_master(df: DataFrame) -> DataFrame:
    """Typed year, month, mileage and price-on-request; values that do not parse are NULL.

    Year and month: an optional '-' and digits within int range. Mileage: digits
    with an optional fractional part. Price on request: 'true' or 'false' in
    any case. Surrounding spaces make a value not parse.
    """
    def to_int(c: str):
        return F.when(F.col(c).rlike(r"^-?[0-9]+\z"), F.col(c).try_cast("int"))

    return df.withColumns(
        {
            "manufacture_year": to_int("manufacture_year"),
            "manufacture_month": to_int("manufacture_month"),
            "mileage": F.when(
                F.col("mileage").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("mileage").try_cast("double")
            ),
            "price_on_request": F.when(F.lower("price_on_request") == "true", F.lit(True)).when(
                F.lower("price_on_request") == "false", F.lit(False)
            ),
        }
    )
