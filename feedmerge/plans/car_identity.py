"""Jobs that know which car a row is about, beyond the coarse match key of the merge.

* a merge keyed by supplier and listing id, so that corrections reach exactly their car;
* one record per physical car, folded from the listings of all suppliers;
* how often the match key joins the wrong cars, judged by reviewed pairs;
* code tables for further columns, learned from cars that both sides hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import strip_decimal_suffix
from feedmerge.operators.master import clean_master
from feedmerge.operators.normalize import code_table
from feedmerge.plans.clusters import datable_listings, duplicate_car_clusters
from feedmerge.plans.integrate import (
    CONFORMED_BY_LISTING_CTES,
    FEED_TO_LISTINGS_SQL,
    FeedInputs,
    conform_cleaned,
    conformed_clean_ctes,
    conformed_rows,
    prepare_master,
    stored_listings,
)
from feedmerge.plans.listing_state import ID, NAMED_LISTING_STATE_SQL, merged_columns, state_delta, state_values
from feedmerge.session import new_work_dir, reuse
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_color_codes, read_feed, read_field_map, table_path
from feedmerge.spec import CAR_LISTINGS, KEYED_MASTER_SCHEMA, MATCH_REVIEWS_SCHEMA

SPEC = CAR_LISTINGS

#: What must agree for a listing and a master row to be taken for the same car.
SAME_CAR = (*SPEC.match_keys, "model", "model_variant", "mileage")

#: Columns that hold the supplier's words, for which code tables are proposed.
CODED_COLUMNS = ("carType", "condition", "drive")


def _identity(df: DataFrame) -> DataFrame:
    """``df`` with ``listing``, supplier and listing id as delivered: the cleaning between
    phases changes text columns only."""
    return df.withColumn("listing", F.struct(*ID))


def current_listings(feed: DataFrame, codes: DataFrame, field_map: DataFrame) -> DataFrame:
    """The latest state of every listing in target columns, with supplier and listing id.
    Of several translations of a colour the least counts, so each listing stays one row."""
    state = state_delta(feed.where(F.col("listing_id").isNotNull()), by=ID)
    state = state.select(*ID, *state_values(("make_text", "model_text", "type_name")))
    one_each = code_table(codes).groupBy("german").agg(F.min("english").alias("english"))
    return conform_cleaned(_identity(state), one_each, field_map, ("listing",)).select("listing.*", *SPEC.target_columns)


def merge_by_listing_id(source: DataFrame, target: DataFrame) -> DataFrame:
    """Merge listings into a master, both with one row per (supplier, listing_id).

    A value of the source replaces the target's unless it is NULL. ``action`` is 'insert' or
    'retain' for rows of one side, else 'update' where a value changed and 'keep' where none did.
    """
    s = source.select(*ID, F.struct(*SPEC.target_columns).alias("s"))
    t = target.select(*ID, F.struct(*SPEC.target_columns).alias("t"))
    merged = {c: F.coalesce(f"s.{c}", f"t.{c}") for c in SPEC.target_columns}
    unchanged = reduce(lambda a, b: a & b, (value.eqNullSafe(F.col(f"t.{c}")) for c, value in merged.items()))
    action = (
        F.when(F.col("t").isNull(), "insert").when(F.col("s").isNull(), "retain").when(unchanged, "keep").otherwise("update")
    )
    return s.join(t, ID, "full").select(*ID, *(value.alias(c) for c, value in merged.items()), action.alias("action"))


def one_record_per_car(feed: DataFrame) -> DataFrame:
    """One row per physical car with the latest values that any of its listings has.

    A car is a cluster of duplicate listings or a listing without duplicates, and is named by
    its least (supplier, listing_id).
    """
    listings = state_delta(feed.where(F.col("listing_id").isNotNull()), by=ID)
    clusters = reuse(duplicate_car_clusters(datable_listings(feed)).drop("cluster_size"))
    cars = listings.join(clusters, ID, "left").groupBy(
        F.coalesce("cluster_supplier", "supplier").alias("car_supplier"), F.coalesce("cluster_id", "listing_id").alias("car_id")
    )
    combined = cars.agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("supplier").alias("n_suppliers"),
        *(F.max(c).alias(c) for c in merged_columns(SPEC)),
    )
    return combined.select("car_supplier", "car_id", "n_listings", "n_suppliers", *state_values(("make_text", "model_text")))


def match_key_accuracy(inputs: FeedInputs, reviews: DataFrame) -> DataFrame:
    """Per supplier, how the match key does on pairs that a person compared.

    ``inputs.master`` must have workbook and sheet_row. A pair meets when the key columns of
    some row of the listing equal those of the master row, none being NULL.
    """
    keys = list(SPEC.match_keys)
    listings = conform_cleaned(_identity(stored_listings(inputs.feed)), inputs.codes, inputs.field_map, ("listing",))
    met = reuse(listings.select("listing.*", *keys).dropna().distinct()).withColumn("meets", F.lit(True))
    master = clean_master(inputs.master, SPEC.decimal_suffix_columns).select("workbook", "sheet_row", *keys)
    pairs = reviews.where(F.col("same_car").isNotNull()).join(master, ["workbook", "sheet_row"], "left")
    meets, same = F.coalesce("meets", F.lit(False)), F.col("same_car")
    return pairs.join(met, ID + keys, "left").groupBy("supplier").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(meets & same).alias("n_right"),
        F.count_if(meets & ~same).alias("n_false"),
        F.count_if(~meets & same).alias("n_missed"),
    )


def _coded_values(rows: DataFrame, value: str, count: str) -> DataFrame:
    """How often each value of the coded columns occurs for each car."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value)) for c in CODED_COLUMNS))
    known = rows.dropna(subset=list(SAME_CAR)).where("mileage != '0'").select(*SAME_CAR, F.inline(pairs))
    return known.where(F.col(value).isNotNull()).groupBy(*SAME_CAR, "column_name", value).agg(F.count(F.lit(1)).alias(count))


def propose_code_tables(conformed: DataFrame, master: DataFrame) -> DataFrame:
    """For each supplier's word, the master's word for most cars that both hold.

    Rows are counted per car before the join, so many equal rows never multiply there.
    """
    ours = _coded_values(conformed, "source_value", "n_source")
    theirs = _coded_values(master.withColumn("mileage", strip_decimal_suffix("mileage")), "target_value", "n_target")
    votes = (
        ours.join(theirs, [*SAME_CAR, "column_name"])
        .groupBy("column_name", "source_value", "target_value")
        .agg(F.sum(F.col("n_source") * F.col("n_target")).alias("n"))
    )
    most = F.min(F.struct((-F.col("n")).alias("less"), "target_value")).alias("most")
    return votes.groupBy("column_name", "source_value").agg(F.sum("n").alias("n_pairs"), most).select(
        "column_name", "source_value", F.col("most.target_value").alias("target_value"), "n_pairs", (-F.col("most.less")).alias("n_agree")
    )


# ------------------------------------------------------------- queries


def run_merge_by_listing_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged master, written as a new table."""
    source = current_listings(read_feed(spark, tables_dir), read_color_codes(spark, tables_dir), read_field_map(spark, tables_dir))
    target = spark.read.schema(KEYED_MASTER_SCHEMA).parquet(table_path(tables_dir, "keyed_master"))
    store = StageStore(spark, new_work_dir(spark, "merge_by_listing_id"))
    return store.materialize("keyed_master", merge_by_listing_id(source, target))


def run_one_record_per_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_record_per_car(read_feed(spark, tables_dir))


def run_match_key_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = spark.read.schema(MATCH_REVIEWS_SCHEMA).parquet(table_path(tables_dir, "match_reviews"))
    return match_key_accuracy(FeedInputs.from_tables(spark, tables_dir), reviews)


def run_propose_code_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = FeedInputs.from_tables(spark, tables_dir)
    return propose_code_tables(conformed_rows(inputs), prepare_master(inputs.master))


# ------------------------------------------------------- reference SQL (DuckDB)

_MERGED = ", ".join(f"coalesce(s.{c}, t.{c}) AS {c}" for c in SPEC.target_columns)
_CHANGED = " OR ".join(f"coalesce(s.{c}, t.{c}) IS DISTINCT FROM t.{c}" for c in SPEC.target_columns)

MERGE_BY_LISTING_ID_SQL = f"""
WITH l0 AS (SELECT *, NULL::VARCHAR AS model_type_text, NULL::VARCHAR AS type_name_full FROM ({NAMED_LISTING_STATE_SQL})),
codes AS (SELECT german, min(english) AS english FROM color_codes GROUP BY german),
{CONFORMED_BY_LISTING_CTES.replace("color_codes c", "codes c")}
SELECT coalesce(s.supplier, t.supplier) AS supplier, coalesce(s.listing_id, t.listing_id) AS listing_id, {_MERGED},
  CASE WHEN t.supplier IS NULL THEN 'insert' WHEN s.supplier IS NULL THEN 'retain'
       WHEN {_CHANGED} THEN 'update' ELSE 'keep' END AS action
FROM src s FULL JOIN keyed_master t ON s.supplier = t.supplier AND s.listing_id = t.listing_id
"""

MATCH_KEY_ACCURACY_SQL = f"""
WITH l0 AS ({FEED_TO_LISTINGS_SQL}), {CONFORMED_BY_LISTING_CTES},
m AS (
  SELECT workbook, sheet_row, color, city, make,
    regexp_replace(manufacture_year, '^(-?[0-9]+)\\.0+$', '\\1') AS manufacture_year,
    regexp_replace(manufacture_month, '^(-?[0-9]+)\\.0+$', '\\1') AS manufacture_month
  FROM master_listings
), p AS (
  SELECT r.supplier, r.same_car, EXISTS (
    SELECT 1 FROM m JOIN src s ON {" AND ".join(f"m.{k} = s.{k}" for k in SPEC.match_keys)}
    WHERE m.workbook = r.workbook AND m.sheet_row = r.sheet_row AND s.supplier = r.supplier AND s.listing_id = r.listing_id
  ) AS meets FROM match_reviews r WHERE r.same_car IS NOT NULL
)
SELECT supplier, count(*) AS n_pairs, count(*) FILTER (meets AND same_car) AS n_right,
  count(*) FILTER (meets AND NOT same_car) AS n_false, count(*) FILTER (NOT meets AND same_car) AS n_missed
FROM p GROUP BY supplier
"""

PROPOSE_CODE_TABLES_SQL = f"""
WITH {conformed_clean_ctes()},
m AS (SELECT * REPLACE (regexp_replace(mileage, '^(-?[0-9]+)\\.0+$', '\\1') AS mileage) FROM tgt),
j AS (
  SELECT {", ".join(f"s.{c} AS s_{c}, m.{c} AS t_{c}" for c in CODED_COLUMNS)}
  FROM src s JOIN m ON {" AND ".join(f"s.{k} = m.{k}" for k in SAME_CAR)} WHERE s.mileage <> '0'
),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, s_{c} AS source_value, t_{c} AS target_value FROM j" for c in CODED_COLUMNS)}),
v AS (
  SELECT column_name, source_value, target_value, count(*) AS n FROM u
  WHERE source_value IS NOT NULL AND target_value IS NOT NULL GROUP BY ALL
)
SELECT column_name, source_value, first(target_value ORDER BY n DESC, target_value) AS target_value,
  sum(n)::BIGINT AS n_pairs, max(n) AS n_agree
FROM v GROUP BY column_name, source_value
"""
