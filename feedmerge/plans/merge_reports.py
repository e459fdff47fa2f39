"""Reports about the merge: fan-out per key, match rates, fill candidates.

They use the same inputs as the whole job (conformed listings after the stage
cleaning, and the cleaned master). Where a report needs per-key figures from both sides, each side is first
aggregated per key, so the join meets one row per key and side instead of
every pair of rows. Figures that listings or master rows join are written first,
so that Spark can split the rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.operators.conform import field_mappings
from feedmerge.operators.merge import merge_into_target
from feedmerge.plans.integrate import (
    FeedInputs,
    conformed_clean_ctes,
    conformed_rows,
    extract_consumption,
    feed_to_listings,
    normalize_listings,
    prepare_master,
    FEED_TO_LISTINGS_SQL,
    _merge_sql,
    _normalize_sql,
)
from feedmerge.plans.master_checks import cleaned_master, missing_key_parts
from feedmerge.functions.text import last_token, normalize_unit
from feedmerge.session import new_work_dir, reuse
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_color_codes, read_feed
from feedmerge.spec import CAR_LISTINGS, FeedSpec

SPEC = CAR_LISTINGS
KEYS = list(SPEC.match_keys)


def _keyed(df: DataFrame, keys=KEYS) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _merged(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    # The merge reads the conformed rows in three branches; compute them once.
    return merge_into_target(
        reuse(conformed_rows(inputs, spec=spec).select(*spec.target_columns)),
        prepare_master(inputs.master, spec),
        spec.match_keys,
        spec.fill_column,
        spec.sentinel,
    )


def match_fanout(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Per match key on both sides: rows meeting, pairs, and merged match rows."""
    keys = list(spec.match_keys)
    sentinel = F.coalesce(F.col(spec.fill_column) == spec.sentinel, F.lit(False))
    # Both the per-key counts and the merge read the conformed rows: write them
    # once instead of running the pivot twice.
    store = StageStore(inputs.feed.sparkSession, new_work_dir(inputs.feed.sparkSession, "match_fanout"))
    conformed = store.materialize("conformed", conformed_rows(inputs, spec=spec))
    master = prepare_master(inputs.master, spec)
    src = _keyed(conformed, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_source"))
    tgt = _keyed(master, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_target"), F.count_if(sentinel).alias("n_sentinel")
    )
    merged = merge_into_target(conformed, master, spec.match_keys, spec.fill_column, spec.sentinel)
    matches = (
        merged
        .where(F.col("action") == "match")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_match_rows"))
    )
    return (
        src.join(tgt, keys, "inner")
        .join(matches, keys, "left")
        .select(
            *keys,
            "n_source",
            "n_target",
            "n_sentinel",
            (F.col("n_source") * F.col("n_target")).alias("n_pairs"),
            F.coalesce(F.col("n_match_rows"), F.lit(0)).cast("bigint").alias("n_match_rows"),
        )
    )


def field_map_coverage(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """How filled each target column is after conforming (one global aggregate)."""
    mappings = field_mappings(inputs.field_map)
    conformed = conformed_rows(inputs, spec=spec)
    counts = reuse(conformed.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.col(f"`{m.target}`")).alias(f"__f{i}") for i, m in enumerate(mappings)],
    ))
    rows = F.array(
        *[
            F.struct(
                F.lit(m.target).alias("target_column"),
                F.lit(m.position).cast("int").alias("position"),
                F.col("__n").alias("n_rows"),
                F.col(f"__f{i}").alias("n_filled"),
            )
            for i, m in enumerate(mappings)
        ]
    )
    return counts.select(F.inline(rows)).withColumn(
        "share",
        F.when(F.col("n_rows") == 0, F.lit(0.0)).otherwise(
            F.col("n_filled").cast("double") / F.col("n_rows")
        ),
    )


def reinsert_risk(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Conformed listings with a NULL key part: every load inserts them again."""
    rows = conformed_rows(inputs, keep=("supplier", "listing_id"), spec=spec)
    return (
        rows.select(
            "supplier",
            "listing_id",
            F.col("make").alias("make_text"),
            F.col("model").alias("model_text"),
            missing_key_parts(spec.match_keys).alias("missing"),
        )
        .where(F.size("missing") > 0)
    )


def _sentinel_master(inputs: FeedInputs, spec: FeedSpec) -> DataFrame:
    return _keyed(cleaned_master(inputs.master, spec), list(spec.match_keys)).where(
        F.col(spec.fill_column) == spec.sentinel
    )


def sentinel_fill_candidates(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Placeholder-mileage master rows that meet source rows, with the number of
    source rows and of distinct candidate mileages (NULL counted as one)."""
    keys = list(spec.match_keys)
    fill = F.col(spec.fill_column)
    per_key = _keyed(conformed_rows(inputs, spec=spec), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_source"),
        (F.count_distinct(fill) + F.max(F.when(fill.isNull(), 1).otherwise(0))).alias("n_values"),
    )
    return _sentinel_master(inputs, spec).join(reuse(per_key), keys, "inner").select(
        "workbook", "sheet_row", "n_source", F.col("n_values").cast("bigint").alias("n_values")
    )


def mileage_updates(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Each placeholder mileage and each different value it receives from the feed."""
    keys = list(spec.match_keys)
    candidates = (
        _keyed(conformed_rows(inputs, spec=spec), keys)
        .select(*keys, F.col(spec.fill_column).alias("new_mileage"))
        .where(~F.col("new_mileage").eqNullSafe(F.lit(spec.sentinel)))
        .distinct()
    )
    rows = reuse(_sentinel_master(inputs, spec).select("workbook", "sheet_row", *keys))
    updates = rows.join(reuse(candidates), keys, "inner").select("workbook", "sheet_row", "new_mileage")
    # Updates grow with master rows times mileages of a key, so they are only compared where a
    # master row occurs twice. Else no update can.
    twice = rows.groupBy("workbook", "sheet_row").count().where("count > 1")
    return updates if twice.isEmpty() else updates.distinct()


def merged_master_by_make_city(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Merged master size per brand and city, split by action."""
    counts = _merged(inputs, spec).groupBy("make", "city").agg(
        *[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("insert", "retain", "match")]
    )
    return counts.withColumn("n_total", F.col("n_insert") + F.col("n_retain") + F.col("n_match"))


def consumption_units(feed: DataFrame, codes: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Raw consumption units and the label phase three gives each."""
    extracted = extract_consumption(normalize_listings(feed_to_listings(feed, spec), codes, spec), spec)
    return (
        extracted.groupBy(last_token(spec.quantity_column).alias("raw_unit"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
        .select("raw_unit", normalize_unit("raw_unit", spec.unit_rules).alias("unit_label"), "n_listings")
    )


def match_rate_by_supplier(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Per supplier: conformed rows, rows with a full key, rows meeting the master."""
    keys = list(spec.match_keys)
    master_keys = (
        _keyed(prepare_master(inputs.master, spec), keys)
        .select(*keys)
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    rows = conformed_rows(inputs, keep=("supplier",), spec=spec)
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    return (
        rows.join(reuse(master_keys), keys, "left")
        .groupBy("supplier")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(keyed).alias("n_keyed"),
            F.count_if(F.coalesce(F.col("__hit"), F.lit(False))).alias("n_matched"),
        )
        .withColumn("match_rate", F.col("n_matched").cast("double") / F.col("n_rows"))
    )


def unmatched_cities(inputs: FeedInputs, spec: FeedSpec = SPEC) -> DataFrame:
    """Conformed cities that no master row uses exactly, and whether only case differs."""
    cities = (
        conformed_rows(inputs, spec=spec)
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    master_cities = inputs.master.where(F.col("city").isNotNull()).select("city").distinct()
    master_lower = master_cities.select(F.lower("city").alias("__lower")).distinct().withColumn(
        "case_only", F.lit(True)
    )
    return (
        cities.join(master_cities, "city", "left_anti")
        .withColumn("__lower", F.lower("city"))
        .join(master_lower, "__lower", "left")
        .select("city", "n_rows", F.coalesce(F.col("case_only"), F.lit(False)).alias("case_only"))
    )


# ------------------------------------------------------------- queries


def _inputs(spark: SparkSession, tables_dir: str) -> FeedInputs:
    return FeedInputs.from_tables(spark, tables_dir)


def run_match_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_fanout(_inputs(spark, tables_dir))


def run_field_map_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_map_coverage(_inputs(spark, tables_dir))


def run_reinsert_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reinsert_risk(_inputs(spark, tables_dir))


def run_sentinel_fill_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentinel_fill_candidates(_inputs(spark, tables_dir))


def run_mileage_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mileage_updates(_inputs(spark, tables_dir))


def run_merged_master_by_make_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_master_by_make_city(_inputs(spark, tables_dir))


def run_consumption_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption_units(read_feed(spark, tables_dir), read_color_codes(spark, tables_dir))


def run_match_rate_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_rate_by_supplier(_inputs(spark, tables_dir))


def run_unmatched_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_cities(_inputs(spark, tables_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_K = ", ".join(KEYS)
_KEYED = " AND ".join(f"{k} IS NOT NULL" for k in KEYS)
_WITH = "WITH " + conformed_clean_ctes()
_WITH_IDS = "WITH " + conformed_clean_ctes(("supplier", "listing_id"))
_CLEANED_MASTER = (
    "SELECT workbook, sheet_row, color, city, make, mileage, "
    "regexp_replace(manufacture_year, '^(-?[0-9]+)\\.0+$', '\\1') AS manufacture_year, "
    "regexp_replace(manufacture_month, '^(-?[0-9]+)\\.0+$', '\\1') AS manufacture_month "
    "FROM master_listings"
)
_ON = " AND ".join(f"s.{k} = t.{k}" for k in KEYS)

MATCH_FANOUT_SQL = f"""
{_WITH}, m AS ({_merge_sql('src', 'tgt')}),
s AS (SELECT {_K}, count(*) AS n_source FROM src WHERE {_KEYED} GROUP BY {_K}),
t AS (SELECT {_K}, count(*) AS n_target, count(*) FILTER (WHERE mileage = '0.0') AS n_sentinel
      FROM tgt WHERE {_KEYED} GROUP BY {_K}),
mm AS (SELECT {_K}, count(*) AS n_match_rows FROM m WHERE action = 'match' GROUP BY {_K})
SELECT {", ".join(f"s.{k}" for k in KEYS)}, n_source, n_target, n_sentinel, n_source * n_target AS n_pairs,
  coalesce(n_match_rows, 0) AS n_match_rows
FROM s JOIN t ON {_ON} LEFT JOIN mm ON {" AND ".join(f"mm.{k} = s.{k}" for k in KEYS)}
"""

FIELD_MAP_COVERAGE_SQL = f"""
{_WITH}, nr AS (SELECT count(*) AS n_rows FROM src),
u AS (UNPIVOT (SELECT {", ".join(f"count({c})::BIGINT AS {c}" for c in SPEC.target_columns)} FROM src)
      ON COLUMNS(*) INTO NAME target_column VALUE n_filled)
SELECT f.target_column, f.position, nr.n_rows, u.n_filled,
  CASE WHEN nr.n_rows = 0 THEN 0.0 ELSE u.n_filled / nr.n_rows END AS share
FROM field_map f JOIN u ON u.target_column = f.target_column CROSS JOIN nr
"""

REINSERT_RISK_SQL = f"""
{_WITH_IDS}
SELECT supplier, listing_id, make AS make_text, model AS model_text,
  list_filter([{", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in KEYS)}], lambda x: x IS NOT NULL) AS missing
FROM src WHERE NOT ({_KEYED})
"""

SENTINEL_FILL_CANDIDATES_SQL = f"""
{_WITH}, cm AS ({_CLEANED_MASTER})
SELECT t.workbook, t.sheet_row, count(*) AS n_source,
  (count(DISTINCT s.mileage) + max(CASE WHEN s.mileage IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values
FROM cm t JOIN src s ON {_ON}
WHERE t.mileage = '0.0'
GROUP BY t.workbook, t.sheet_row
"""

MILEAGE_UPDATES_SQL = f"""
{_WITH}, cm AS ({_CLEANED_MASTER})
SELECT DISTINCT t.workbook, t.sheet_row, s.mileage AS new_mileage
FROM cm t JOIN src s ON {_ON}
WHERE t.mileage = '0.0' AND s.mileage IS DISTINCT FROM '0.0'
"""

MERGED_MASTER_BY_MAKE_CITY_SQL = f"""
{_WITH}, m AS ({_merge_sql('src', 'tgt')})
SELECT make, city, count(*) FILTER (WHERE action = 'insert') AS n_insert,
  count(*) FILTER (WHERE action = 'retain') AS n_retain,
  count(*) FILTER (WHERE action = 'match') AS n_match, count(*) AS n_total
FROM m GROUP BY make, city
"""

MATCH_RATE_BY_SUPPLIER_SQL = f"""
{_WITH_IDS}, mk AS (SELECT DISTINCT {_K} FROM tgt WHERE {_KEYED})
SELECT s.supplier, count(*) AS n_rows,
  count(*) FILTER (WHERE {" AND ".join(f"s.{k} IS NOT NULL" for k in KEYS)}) AS n_keyed,
  count(mk.color) AS n_matched,
  count(mk.color) / count(*) AS match_rate
FROM src s LEFT JOIN mk ON {" AND ".join(f"mk.{k} = s.{k}" for k in KEYS)}
GROUP BY s.supplier
"""

UNMATCHED_CITIES_SQL = f"""
{_WITH}
SELECT city, count(*) AS n_rows,
  EXISTS (SELECT 1 FROM master_listings m WHERE lower(m.city) = lower(src.city)) AS case_only
FROM src
WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM master_listings WHERE city IS NOT NULL)
GROUP BY city
"""

CONSUMPTION_UNITS_SQL = f"""
WITH l AS ({FEED_TO_LISTINGS_SQL}), n AS ({_normalize_sql('l')})
SELECT split_part(ConsumptionTotalText, ' ', -1) AS raw_unit,
  replace(replace(split_part(ConsumptionTotalText, ' ', -1), '/100', '_'), 'km', 'km_consumption') AS unit_label,
  count(*) AS n_listings
FROM n GROUP BY 1
"""
