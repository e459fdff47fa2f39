"""Reports and clean-up jobs over the raw supplier feed.

Every report is one or two aggregations over the feed, grouped by small keys
(supplier, attribute name, listing). Aggregations run partially on the map
side, so a supplier that sends a large share of the feed is combined before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import (
    clean_brand,
    code_point_length,
    first_token,
    strip_whitespace,
)
from feedmerge.operators.normalize import code_table
from feedmerge.operators.partitioning import repeat_rows
from feedmerge.operators.reshape import earliest_value, pivot_discovered
from feedmerge.session import new_work_dir, reuse
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_color_codes, read_feed, read_feed_files
from feedmerge.spec import CAR_LISTINGS, FeedSpec

log = logging.getLogger(__name__)

SPEC = CAR_LISTINGS
ENTITY = list(SPEC.entity_columns)
FEED_COLUMNS = ENTITY + [
    "attribute_name",
    "attribute_value",
    "file_name",
    "line_no",
    "sent_at",
    "received_at",
]


def _listing_struct(spec: FeedSpec = SPEC):
    """A listing identity as one value; NULL parts compare equal in DISTINCT."""
    return F.struct(*[F.col(c) for c in spec.entity_columns])


# ------------------------------------------------------------- attribute level


def attribute_conflicts(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Listings carrying one declared attribute with two or more distinct values,
    with the value phase one keeps (earliest) and the latest one."""
    order = list(spec.order_columns)
    rows = feed.where(
        F.col(spec.name_column).isin(*spec.attributes) & F.col(spec.value_column).isNotNull()
    )
    value = F.col(spec.value_column)
    return (
        rows.groupBy(*spec.entity_columns, spec.name_column)
        .agg(
            F.count_distinct(value).alias("n_values"),
            earliest_value(value, F.lit(True), order).alias("kept_value"),
            F.max_by(value, F.struct(*order)).alias("latest_value"),
        )
        .where(F.col("n_values") >= 2)
        .select(*spec.entity_columns, F.col(spec.name_column).alias("attribute_name"),
                "n_values", "kept_value", "latest_value")
    )


def discover_attribute_names(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Attribute names the feed carries, with their row and listing counts."""
    return (
        feed.where(F.col(spec.name_column).isNotNull())
        .groupBy(F.col(spec.name_column).alias("attribute_name"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(_listing_struct(spec)).alias("n_listings"),
        )
    )


def undeclared_attribute_names(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Per supplier, attribute names outside the declared ones (NULL included),
    flagging names that match a declared one after trimming and case folding."""
    name = F.col(spec.name_column)
    declared_lower = [a.lower() for a in spec.attributes]
    near = F.coalesce(
        F.lower(strip_whitespace("attribute_name")).isin(*declared_lower), F.lit(False)
    )
    return (
        feed.where(name.isNull() | ~name.isin(*spec.attributes))
        .groupBy("supplier", name.alias("attribute_name"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .withColumn("near_declared", near)
    )


def oversized_values(feed: DataFrame, max_chars: int = 1000) -> DataFrame:
    """Values longer than ``max_chars`` code points, per supplier and attribute."""
    n = code_point_length("attribute_value")
    return (
        feed.where(n > max_chars)
        .groupBy("supplier", "attribute_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(n).cast("int").alias("max_chars"))
    )


def value_profile(feed: DataFrame) -> DataFrame:
    """Per attribute name: NULLs, empties, 'null' texts, distinct values, longest value."""
    v = F.col("attribute_value")
    return (
        feed.where(F.col("attribute_name").isNotNull())
        .groupBy("attribute_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(v.isNull()).alias("n_null"),
            F.count_if(v == "").alias("n_empty"),
            F.count_if(F.lower(strip_whitespace(v)) == "null").alias("n_null_text"),
            F.count_distinct(v).alias("n_distinct"),
            F.max(code_point_length(v)).cast("int").alias("max_chars"),
        )
    )


# ------------------------------------------------------------- listing level


def listing_identity_conflicts(feed: DataFrame) -> DataFrame:
    """(supplier, listing_id) pairs seen with two or more sets of descriptive fields."""
    fields = F.struct("make_text", "model_text", "model_type_text", "type_name", "type_name_full")
    return (
        feed.where(F.col("listing_id").isNotNull())
        .groupBy("supplier", "listing_id")
        .agg(
            F.count_distinct(fields).alias("n_variants"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("make_text")).alias("makes"),
        )
        .where(F.col("n_variants") >= 2)
        .select("supplier", "listing_id", "n_variants", "n_rows", "makes")
    )


def cross_supplier_id_collisions(feed: DataFrame) -> DataFrame:
    """Listing ids used by more than one supplier."""
    return (
        feed.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.count_distinct("supplier").alias("n_suppliers"),
            F.sort_array(F.collect_set("supplier")).alias("suppliers"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_suppliers") >= 2)
    )


def make_spelling_variants(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Each raw brand spelling with its cleaned form and usage."""
    return (
        feed.groupBy("make_text")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("supplier").alias("n_suppliers"),
        )
        .select(
            "make_text",
            clean_brand("make_text", spec.brand_rules).alias("make"),
            "n_rows",
            "n_suppliers",
        )
    )


# ------------------------------------------------------------- colour codes


def read_code_table(codes: DataFrame) -> DataFrame:
    """The code table without blank lines; repeated keys and rows kept."""
    return code_table(codes)


def code_table_conflicts(codes: DataFrame) -> DataFrame:
    """Code keys listed more than once, and whether they disagree."""
    return (
        codes.where(F.col("german").isNotNull())
        .groupBy("german")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("english")).alias("englishes"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.size("englishes") >= 2)
    )


def unmapped_colors(feed: DataFrame, codes: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Colour words (first token) that no code-table key translates."""
    keys = (
        codes.where(F.col("german").isNotNull()).select(F.col("german").alias("token")).distinct()
    )
    tokens = feed.where(
        (F.col(spec.name_column) == spec.color_column) & F.col(spec.value_column).isNotNull()
    ).select("supplier", first_token(spec.value_column).alias("token"))
    return (
        tokens.join(keys, "token", "left_anti")
        .groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("supplier").alias("n_suppliers"),
        )
    )


# ------------------------------------------------------------- files and lines


#: What identifies a line of a delivered file.
LINE = ["file_name", "line_no"]

#: So many lines that follow each other in a file are compared in one task.
BLOCK_LINES = 100_000


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col("line_no") / F.lit(BLOCK_LINES)))


def count_lines(feed: DataFrame) -> DataFrame:
    """Rows ``n`` and different lines ``n_lines`` of each block of neighbouring lines in a file.

    Lines are counted as bits, so that a few hundred bytes of a block are shuffled, not its lines.
    """
    lines = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")))
    in_buckets = _with_block(feed).groupBy("file_name", "block", F.bitmap_bucket_number("line_no").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), lines.alias("n_lines")
    )
    return in_buckets.groupBy("file_name", "block").agg(F.sum("n").alias("n"), F.sum("n_lines").alias("n_lines"))


def _copied_blocks(counts: DataFrame) -> DataFrame:
    """The blocks in which a line occurs twice, and whether they hold very many copies."""
    copied = counts.where("n > n_lines").select("file_name", "block", (F.col("n") > 2 * BLOCK_LINES).alias("crowded"))
    # A table has a known size, so Spark broadcasts it where that is small.
    spark = counts.sparkSession
    return StageStore(spark, new_work_dir(spark, "copied_blocks")).materialize("copied", copied)


def _by_block(feed: DataFrame, counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """``feed`` with its lines' ``block``, in three parts: blocks without copies of a line, which
    stay where they are; blocks with copies, dealt so that each lies in one partition; and,
    undealt, those that hold very many copies (None if there are none).

    Neighbouring lines have most of their columns in common. Shuffled and written together,
    they take a fraction of the space that rows dealt by single lines need.
    """
    rows = _with_block(feed)
    copied = _copied_blocks(count_lines(feed) if counts is None else counts)

    def of(blocks: DataFrame, how: str) -> DataFrame:
        same = [rows[c].eqNullSafe(blocks[c]) for c in ("file_name", "block")]
        return rows.join(blocks, reduce(and_, same), how)

    crowded = copied.where("crowded")
    return (
        of(copied, "left_anti"),
        of(copied.where("not crowded"), "left_semi").repartition("file_name", "block"),
        None if crowded.isEmpty() else of(crowded, "left_semi"),
    )


def dedupe_feed_rows(feed: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per (file_name, line_no), without the lines of ``seen``; copies of a line are identical."""
    single, *copied = _by_block(_with_seen(feed, seen))
    parts = [single, *(_collapse_lines(rows) for rows in copied if rows is not None)]
    return reduce(DataFrame.unionByName, (rows.where(~F.col("seen")).select(*FEED_COLUMNS) for rows in parts))


QUARANTINE_REASONS = (
    "repeated_line",
    "missing_id",
    "missing_attribute_name",
    "missing_listing_fields",
)


def _blank(c: str):
    return F.col(c).isNull() | (strip_whitespace(c) == "")


def judge_reason(repeated: Column) -> Column:
    """The quarantine reason of a row (NULL when clean); ``repeated`` marks a
    copy of a line that was already judged."""
    return (
        F.when(repeated, F.lit("repeated_line"))
        .when(_blank("listing_id"), F.lit("missing_id"))
        .when(_blank("attribute_name"), F.lit("missing_attribute_name"))
        .when(
            F.col("make_text").isNull() & F.col("model_text").isNull(),
            F.lit("missing_listing_fields"),
        )
    )


def judge_feed_rows(feed: DataFrame, seen: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Every feed row with a ``reason`` (NULL for a clean row).

    Rows equal in (file_name, line_no) are copies of one line: the first copy
    is judged by the rules and every further copy is a 'repeated_line'; with
    ``seen`` (lines judged earlier, for example by earlier stream batches) all
    copies of those lines are repeated. Lines are compared in blocks of neighbours, and
    only in blocks that hold copies.
    Copies in crowded blocks are collapsed by an aggregation that combines map-side,
    so a line delivered very many times never sits whole in one task; its repeated
    copies are then regenerated in chunks spread over tasks. Pass a scan
    (optionally filtered) as ``feed``. Without ``seen``, its lines needn't be counted
    again if ``counts`` has the result of ``count_lines`` on the feed or on more files.
    """
    single, dealt, crowded = _by_block(_with_seen(feed, seen), counts if seen is None else None)
    alone = single.where(~F.col("seen")).select(*FEED_COLUMNS, judge_reason(F.lit(False)).alias("reason"))
    copies = _collapse_lines(dealt).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    judged = alone.unionByName(copies.select(*FEED_COLUMNS, judge_reason(F.col("seen") | (F.col("copy") > 1)).alias("reason")))
    if crowded is None:
        return judged
    lines = reuse(_collapse_lines(crowded))
    first = lines.where(~F.col("seen")).select(*FEED_COLUMNS, judge_reason(F.lit(False)).alias("reason"))
    further = lines.select(*FEED_COLUMNS, (F.col("n") - F.when(F.col("seen"), 0).otherwise(1)).alias("n"))
    repeated = repeat_rows(further, "n", LINE).withColumn("reason", F.lit("repeated_line"))
    return judged.unionByName(first).unionByName(repeated)


def _with_seen(feed: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The rows of ``feed`` and those lines of ``seen``, told apart by the column ``seen``."""
    rows = feed.select(*FEED_COLUMNS, F.lit(False).alias("seen"))
    if seen is None:
        return rows
    return rows.unionByName(seen.select(*LINE, F.lit(True).alias("seen")), allowMissingColumns=True)


def _collapse_lines(rows: DataFrame) -> DataFrame:
    """One row for each line that the feed holds, with the number ``n`` of its copies and whether
    it was ``seen`` before."""
    others = [c for c in FEED_COLUMNS if c not in LINE]
    fresh = ~F.col("seen")
    lines = rows.groupBy("file_name", "block", "line_no").agg(
        F.count_if(fresh).alias("n"), F.max("seen").alias("seen"), F.min(F.when(fresh, F.struct(*others))).alias("row")
    )
    return lines.where("n > 0").select(*LINE, "row.*", "n", "seen")


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with the 13 feed columns, quarantined rows with a reason)."""
    judged = judge_feed_rows(feed)
    clean = judged.where(F.col("reason").isNull()).select(*FEED_COLUMNS)
    quarantined = judged.where(F.col("reason").isNotNull())
    return clean, quarantined


def reconcile_feed_files(feed: DataFrame, manifest: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Delivered files against the delivery manifest, one row per file name.

    The feed isn't read if ``counts`` has the result of ``count_lines`` on it.
    """
    listed = manifest.groupBy("file_name").agg(
        F.min_by(F.struct("supplier", "declared_rows"), F.col("announced_at")).alias("m")
    ).select("file_name", F.lit(True).alias("__listed"), "m.supplier", "m.declared_rows")
    if counts is None:
        landed = feed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct("line_no").alias("distinct_lines"),
        )
    else:
        landed = counts.groupBy("file_name").agg(
            F.sum("n").alias("landed_rows"), F.sum("n_lines").alias("distinct_lines")
        )
    both = listed.join(landed, "file_name", "full")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    listed_flag = F.coalesce(F.col("__listed"), F.lit(False))
    declared = F.col("declared_rows")
    status = (
        F.when(listed_flag & (landed_rows == 0), "missing")
        .when(~listed_flag, "unlisted")
        .when(declared.isNull(), "unknown")
        .when(distinct_lines < declared, "short")
        .when(distinct_lines > declared, "overlong")
        .when(landed_rows > distinct_lines, "doubled")
        .otherwise("complete")
    )
    return both.select(
        "file_name",
        "supplier",
        declared.alias("declared_rows"),
        landed_rows.alias("landed_rows"),
        distinct_lines.alias("distinct_lines"),
        status.alias("status"),
    )


# ------------------------------------------------------------- queries


def run_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_conflicts(read_feed(spark, tables_dir))


def run_discover_attribute_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discover_attribute_names(read_feed(spark, tables_dir))


def run_undeclared_attribute_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undeclared_attribute_names(read_feed(spark, tables_dir))


def run_oversized_values(spark: SparkSession, tables_dir: str, max_chars: int = 1000) -> DataFrame:
    return oversized_values(read_feed(spark, tables_dir), max_chars)


def run_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_profile(read_feed(spark, tables_dir))


def run_listing_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_identity_conflicts(read_feed(spark, tables_dir))


def run_cross_supplier_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_supplier_id_collisions(read_feed(spark, tables_dir))


def run_make_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return make_spelling_variants(read_feed(spark, tables_dir))


def run_read_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_code_table(read_color_codes(spark, tables_dir))


def run_code_table_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_table_conflicts(read_color_codes(spark, tables_dir))


def run_unmapped_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_colors(read_feed(spark, tables_dir), read_color_codes(spark, tables_dir))


def run_pivot_all_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase one with one column per attribute name found in the data, written as a table."""
    listings = pivot_discovered(
        read_feed(spark, tables_dir),
        SPEC.entity_columns,
        SPEC.name_column,
        SPEC.value_column,
        SPEC.order_columns,
    )
    return StageStore(spark, new_work_dir(spark, "pivot_all_attributes")).materialize("listings", listings)


def run_dedupe_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated feed, written as a table."""
    store = StageStore(spark, new_work_dir(spark, "dedupe_feed_rows"))
    return store.materialize("feed_deduplicated", dedupe_feed_rows(read_feed(spark, tables_dir)))


def run_quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows and quarantined rows written as two tables; returns the quarantine."""
    store = StageStore(spark, new_work_dir(spark, "quarantine_feed_rows"))
    judged = store.materialize("feed_judged", judge_feed_rows(read_feed(spark, tables_dir)))
    store.materialize("feed_clean", judged.where(F.col("reason").isNull()).select(*FEED_COLUMNS))
    return store.materialize("feed_quarantine", judged.where(F.col("reason").isNotNull()))


def run_validate_feed_files(
    spark: SparkSession, tables_dir: str, fail_on_incomplete: bool = False
) -> DataFrame:
    """Reconcile files against the manifest, write the table, and alert (or fail)
    when a file is not complete."""
    store = StageStore(spark, new_work_dir(spark, "validate_feed_files"))
    table = store.materialize(
        "file_reconciliation",
        reconcile_feed_files(read_feed(spark, tables_dir), read_feed_files(spark, tables_dir)),
    )
    by_status = {r[0]: r[1] for r in table.groupBy("status").count().collect()}
    bad = {k: v for k, v in by_status.items() if k != "complete"}
    if bad:
        message = f"feed files not complete: {bad}"
        if fail_on_incomplete:
            raise RuntimeError(message)
        log.warning(message)
    return table


# ------------------------------------------------------- reference SQL (DuckDB)

_ENT = ", ".join(ENTITY)
_DECLARED = ", ".join(f"'{a}'" for a in SPEC.attributes)
_ORDER = "sent_at, file_name, line_no"

ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT {_ENT}, attribute_name, count(DISTINCT attribute_value) AS n_values,
  first(attribute_value ORDER BY {_ORDER}) AS kept_value,
  first(attribute_value ORDER BY sent_at DESC, file_name DESC, line_no DESC) AS latest_value
FROM supplier_feed
WHERE attribute_name IN ({_DECLARED}) AND attribute_value IS NOT NULL
GROUP BY {_ENT}, attribute_name
HAVING count(DISTINCT attribute_value) >= 2
"""

DISCOVER_ATTRIBUTE_NAMES_SQL = f"""
SELECT attribute_name, count(*) AS n_rows, count(DISTINCT ({_ENT})) AS n_listings
FROM supplier_feed WHERE attribute_name IS NOT NULL GROUP BY attribute_name
"""

UNDECLARED_ATTRIBUTE_NAMES_SQL = f"""
SELECT supplier, attribute_name, count(*) AS n_rows, min(sent_at) AS first_sent_at,
  max(sent_at) AS last_sent_at,
  coalesce(lower(trim(attribute_name)) IN ({", ".join(f"'{a.lower()}'" for a in SPEC.attributes)}), false) AS near_declared
FROM supplier_feed
WHERE attribute_name IS NULL OR attribute_name NOT IN ({_DECLARED})
GROUP BY supplier, attribute_name
"""

OVERSIZED_VALUES_SQL = """
SELECT supplier, attribute_name, count(*) AS n_rows, max(length(attribute_value))::INTEGER AS max_chars
FROM supplier_feed WHERE length(attribute_value) > 1000 GROUP BY supplier, attribute_name
"""

VALUE_PROFILE_SQL = """
SELECT attribute_name, count(*) AS n_rows,
  count(*) FILTER (WHERE attribute_value IS NULL) AS n_null,
  count(*) FILTER (WHERE attribute_value = '') AS n_empty,
  count(*) FILTER (WHERE lower(trim(attribute_value)) = 'null') AS n_null_text,
  count(DISTINCT attribute_value) AS n_distinct,
  max(length(attribute_value))::INTEGER AS max_chars
FROM supplier_feed WHERE attribute_name IS NOT NULL GROUP BY attribute_name
"""

LISTING_IDENTITY_CONFLICTS_SQL = """
SELECT supplier, listing_id,
  count(DISTINCT (make_text, model_text, model_type_text, type_name, type_name_full)) AS n_variants,
  count(*) AS n_rows,
  list_sort(list_distinct(list(make_text) FILTER (WHERE make_text IS NOT NULL))) AS makes
FROM supplier_feed WHERE listing_id IS NOT NULL
GROUP BY supplier, listing_id
HAVING count(DISTINCT (make_text, model_text, model_type_text, type_name, type_name_full)) >= 2
"""

CROSS_SUPPLIER_ID_COLLISIONS_SQL = """
SELECT listing_id, count(DISTINCT supplier) AS n_suppliers,
  list_sort(list_distinct(list(supplier))) AS suppliers, count(*) AS n_rows
FROM supplier_feed WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING count(DISTINCT supplier) >= 2
"""

MAKE_SPELLING_VARIANTS_SQL = """
SELECT make_text,
  regexp_replace(replace(replace(array_to_string(list_transform(string_split(lower(trim(make_text)), ' '),
    lambda w: upper(w[1]) || w[2:]), ' '), 'Bmw', 'BMW'), 'Vw', 'VW'), '(?i)mercedes-benz', 'Mercedes Benz', 'g') AS make,
  count(*) AS n_rows, count(DISTINCT supplier) AS n_suppliers
FROM supplier_feed GROUP BY make_text
"""

READ_CODE_TABLE_SQL = """
SELECT german, english FROM color_codes WHERE german IS NOT NULL OR english IS NOT NULL
"""

CODE_TABLE_CONFLICTS_SQL = """
SELECT german, count(*) AS n_rows,
  list_sort(list_distinct(list(english) FILTER (WHERE english IS NOT NULL))) AS englishes,
  len(list_distinct(list(english) FILTER (WHERE english IS NOT NULL))) >= 2 AS conflicting
FROM color_codes WHERE german IS NOT NULL GROUP BY german HAVING count(*) >= 2
"""

UNMAPPED_COLORS_SQL = """
SELECT split_part(attribute_value, ' ', 1) AS token, count(*) AS n_rows,
  count(DISTINCT supplier) AS n_suppliers
FROM supplier_feed
WHERE attribute_name = 'BodyColorText' AND attribute_value IS NOT NULL
  AND split_part(attribute_value, ' ', 1) NOT IN (SELECT german FROM color_codes WHERE german IS NOT NULL)
GROUP BY 1
"""

DEDUPE_FEED_ROWS_SQL = "SELECT DISTINCT * FROM supplier_feed"

QUARANTINE_FEED_ROWS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS copy_no FROM supplier_feed
)
SELECT supplier, listing_id, make_text, model_text, model_type_text, type_name, type_name_full,
  attribute_name, attribute_value, file_name, line_no, sent_at, received_at,
  CASE WHEN copy_no > 1 THEN 'repeated_line'
       WHEN listing_id IS NULL OR trim(listing_id) = '' THEN 'missing_id'
       WHEN attribute_name IS NULL OR trim(attribute_name) = '' THEN 'missing_attribute_name'
       WHEN make_text IS NULL AND model_text IS NULL THEN 'missing_listing_fields' END AS reason
FROM numbered
WHERE copy_no > 1 OR listing_id IS NULL OR trim(listing_id) = '' OR attribute_name IS NULL
   OR trim(attribute_name) = '' OR (make_text IS NULL AND model_text IS NULL)
"""

VALIDATE_FEED_FILES_SQL = """
WITH listed AS (
  SELECT file_name, arg_min(supplier, announced_at) AS supplier,
         arg_min(declared_rows, announced_at) AS declared_rows
  FROM feed_files GROUP BY file_name
), landed AS (
  SELECT file_name, count(*) AS landed_rows, count(DISTINCT line_no) AS distinct_lines
  FROM supplier_feed GROUP BY file_name
)
SELECT coalesce(l.file_name, d.file_name) AS file_name, l.supplier, l.declared_rows,
  coalesce(d.landed_rows, 0) AS landed_rows, coalesce(d.distinct_lines, 0) AS distinct_lines,
  CASE WHEN l.file_name IS NOT NULL AND coalesce(d.landed_rows, 0) = 0 THEN 'missing'
       WHEN l.file_name IS NULL THEN 'unlisted'
       WHEN l.declared_rows IS NULL THEN 'unknown'
       WHEN coalesce(d.distinct_lines, 0) < l.declared_rows THEN 'short'
       WHEN coalesce(d.distinct_lines, 0) > l.declared_rows THEN 'overlong'
       WHEN coalesce(d.landed_rows, 0) > coalesce(d.distinct_lines, 0) THEN 'doubled'
       ELSE 'complete' END AS status
FROM listed l FULL OUTER JOIN landed d ON l.file_name = d.file_name
"""
