"""Reports and preparation steps over the master (target) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import strip_decimal_suffix
from feedmerge.operators.master import clean_master, typed_master
from feedmerge.sources.tables import read_master_table
from feedmerge.spec import CAR_LISTINGS, FeedSpec

SPEC = CAR_LISTINGS
TARGET = list(SPEC.target_columns)


def cleaned_master(master: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Workbook location plus the target columns, bound by name, '.0' stripped."""
    return clean_master(
        master.select("workbook", "sheet_row", *spec.target_columns), spec.decimal_suffix_columns
    )


def master_duplicate_rows(master: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Groups of master rows equal in all target columns (NULL equal to NULL)."""
    first = F.min(F.struct("workbook", "sheet_row"))
    return (
        master.groupBy(*spec.target_columns)
        .agg(F.count(F.lit(1)).alias("n_rows"), first.alias("__first"))
        .where(F.col("n_rows") >= 2)
        .select(
            *spec.target_columns,
            "n_rows",
            F.col("__first.workbook").alias("first_workbook"),
            F.col("__first.sheet_row").alias("first_sheet_row"),
        )
    )


def missing_key_parts(keys: tuple[str, ...] | list[str]):
    """Array of the names of the NULL key columns, in key order."""
    return F.filter(
        F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]), lambda x: x.isNotNull()
    )


def master_unmatchable_rows(master: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Cleaned master rows with a NULL match-key part: they can never match."""
    cleaned = cleaned_master(master, spec)
    return (
        cleaned.select("workbook", "sheet_row", missing_key_parts(spec.match_keys).alias("missing"))
        .where(F.size("missing") > 0)
    )


def master_key_cleaning_audit(master: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Raw year and month values that the '.0' cleaning rewrites, with counts.

    One pass: the columns are unpivoted into (column_name, raw_value) pairs
    and aggregated together.
    """
    pairs = master.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                    for c in spec.decimal_suffix_columns
                ]
            )
        )
    )
    cleaned = strip_decimal_suffix("raw_value")
    return (
        pairs.where(F.col("raw_value").isNotNull() & (cleaned != F.col("raw_value")))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("column_name", "raw_value", strip_decimal_suffix("raw_value").alias("cleaned"), "n_rows")
    )


# ------------------------------------------------------------- queries


def run_clean_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_master(read_master_table(spark, tables_dir))


def run_cast_master_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_master(cleaned_master(read_master_table(spark, tables_dir)))


def run_master_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_duplicate_rows(read_master_table(spark, tables_dir))


def run_master_unmatchable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_unmatchable_rows(read_master_table(spark, tables_dir))


def run_master_key_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_key_cleaning_audit(read_master_table(spark, tables_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_T = ", ".join(TARGET)


def _clean_sql(c: str) -> str:
    return f"regexp_replace({c}, '^(-?[0-9]+)\\.0+$', '\\1')"


_CLEAN_SELECT = ", ".join(
    f"{_clean_sql(c)} AS {c}" if c in SPEC.decimal_suffix_columns else c for c in TARGET
)

CLEAN_MASTER_SQL = f"SELECT workbook, sheet_row, {_CLEAN_SELECT} FROM master_listings"

CAST_MASTER_TYPES_SQL = f"""
WITH c AS ({CLEAN_MASTER_SQL})
SELECT workbook, sheet_row, carType, color, condition, currency, drive, city, country, make,
  CASE WHEN regexp_full_match(manufacture_year, '-?[0-9]+') THEN TRY_CAST(manufacture_year AS INTEGER) END AS manufacture_year,
  CASE WHEN regexp_full_match(mileage, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(mileage AS DOUBLE) END AS mileage,
  mileage_unit, model, model_variant,
  CASE WHEN lower(price_on_request) = 'true' THEN true WHEN lower(price_on_request) = 'false' THEN false END AS price_on_request,
  type, zip,
  CASE WHEN regexp_full_match(manufacture_month, '-?[0-9]+') THEN TRY_CAST(manufacture_month AS INTEGER) END AS manufacture_month,
  fuel_consumption_unit
FROM c
"""

MASTER_DUPLICATE_ROWS_SQL = f"""
SELECT {_T}, count(*) AS n_rows,
  min(struct_pack(w := workbook, s := sheet_row)).w AS first_workbook,
  min(struct_pack(w := workbook, s := sheet_row)).s AS first_sheet_row
FROM master_listings GROUP BY ALL HAVING count(*) >= 2
"""

MASTER_UNMATCHABLE_ROWS_SQL = f"""
WITH c AS ({CLEAN_MASTER_SQL})
SELECT workbook, sheet_row,
  list_filter([CASE WHEN color IS NULL THEN 'color' END, CASE WHEN city IS NULL THEN 'city' END,
    CASE WHEN make IS NULL THEN 'make' END, CASE WHEN manufacture_year IS NULL THEN 'manufacture_year' END,
    CASE WHEN manufacture_month IS NULL THEN 'manufacture_month' END], lambda x: x IS NOT NULL) AS missing
FROM c
WHERE color IS NULL OR city IS NULL OR make IS NULL OR manufacture_year IS NULL OR manufacture_month IS NULL
"""

MASTER_KEY_CLEANING_AUDIT_SQL = f"""
WITH p AS (
  SELECT 'manufacture_year' AS column_name, manufacture_year AS raw_value FROM master_listings
  UNION ALL SELECT 'manufacture_month', manufacture_month FROM master_listings
)
SELECT column_name, raw_value, {_clean_sql('raw_value')} AS cleaned, count(*) AS n_rows
FROM p WHERE raw_value IS NOT NULL AND {_clean_sql('raw_value')} <> raw_value
GROUP BY column_name, raw_value
"""
