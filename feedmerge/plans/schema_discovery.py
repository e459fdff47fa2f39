"""Learn from the data what was set up by hand: the field map and the match key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import blank_to_null
from feedmerge.operators.conform import clean_strings
from feedmerge.operators.keys import minimal_keys
from feedmerge.operators.normalize import code_table
from feedmerge.plans.integrate import extract_consumption, normalize_listings, prepare_master
from feedmerge.plans.listing_state import ID, state_delta, state_values
from feedmerge.session import new_work_dir
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_color_codes, read_feed, read_master_table, table_path
from feedmerge.spec import CAR_LISTINGS, KEYED_MASTER_SCHEMA

SPEC = CAR_LISTINGS

#: Descriptive columns of feed rows that the integration doesn't use.
UNUSED = ("model_type_text", "type_name_full")


def listing_inputs(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """(supplier, listing_id, input, value): all that could fill a target column, known values only.

    These are the listing's columns as they are before they are conformed, and the latest value
    of each further attribute and descriptive column, trimmed.
    """
    rows = feed.where(F.col("listing_id").isNotNull())
    state = state_delta(rows, by=ID).select(*ID, *state_values(("make_text", "model_text", "type_name")))
    one_each = code_table(codes).groupBy("german").agg(F.min("english").alias("english"))
    cleaned = clean_strings(state.withColumn("listing", F.struct(*ID)))
    ready = extract_consumption(normalize_listings(cleaned, one_each))
    names = [c for c in ready.columns if c not in (*ID, "listing")]
    values = F.array(*(F.struct(F.lit(c).alias("input"), F.col(f"`{c}`").alias("value")) for c in names))
    prepared = ready.select("listing.*", F.inline(values))

    order = F.struct(*SPEC.order_columns)
    is_other = F.col(SPEC.name_column).isNotNull() & ~F.col(SPEC.name_column).isin(*names)
    attribute = F.when(is_other & F.col(SPEC.value_column).isNotNull(), F.struct(F.col(SPEC.name_column).alias("input"), F.col(SPEC.value_column).alias("value"), F.lit(False).alias("whole")))
    described = [F.struct(F.lit(c).alias("input"), F.col(c).alias("value"), F.lit(True).alias("whole")) for c in UNUSED]
    others = rows.select(*ID, order.alias("at"), F.explode(F.array(attribute, *described)).alias("of")).where("of is not null")
    # A descriptive column counts as the latest row has it, an attribute as last known.
    last = others.groupBy(*ID, "of.input").agg(F.max(F.struct("at", "of.value")).alias("last"))
    return prepared.unionByName(last.select(*ID, "input", blank_to_null("last.value").alias("value"))).where("value is not null")


def propose_field_map(inputs: DataFrame, master: DataFrame) -> DataFrame:
    """For each target column the input that equals it in most listings that both sides hold.

    ``master`` has supplier, listing_id and the target columns. ``n_pairs`` counts listings with
    both values known, ``n_agree`` those with equal ones. An input must agree in half of its
    pairs at least; a column without one gets NULL and zeros. Counts are combined where the
    listings are read, so only a row for each input and column is shuffled.
    """
    held = F.array(*(F.struct(F.lit(c).alias("target"), F.col(c).alias("value")) for c in SPEC.target_columns))
    targets = master.select(*ID, F.filter(held, lambda one: one["value"].isNotNull()).alias("held"))
    met = inputs.join(targets, ID).select("input", "value", F.explode("held").alias("of"))
    counts = met.groupBy("of.target", "input").agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("value") == F.col("of.value")).alias("n_agree"))
    fit = counts.where("n_agree > 0 and 2 * n_agree >= n_pairs")
    best = fit.groupBy("target").agg(F.min(F.struct((-F.col("n_agree")).alias("less"), "input", "n_pairs")).alias("best"))
    columns = master.sparkSession.createDataFrame([(c,) for c in SPEC.target_columns], "target_column string")
    return columns.join(best, columns.target_column == best.target, "left").select(
        "target_column",
        F.col("best.input").alias("source_column"),
        F.coalesce("best.n_pairs", F.lit(0)).alias("n_pairs"),
        F.coalesce(-F.col("best.less"), F.lit(0)).alias("n_agree"),
    )


# ------------------------------------------------------------- queries


def run_propose_field_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = spark.read.schema(KEYED_MASTER_SCHEMA).parquet(table_path(tables_dir, "keyed_master"))
    inputs = listing_inputs(read_feed(spark, tables_dir), read_color_codes(spark, tables_dir))
    # A table is compressed, unlike a checkpoint, and there are some thirty inputs for each listing.
    return propose_field_map(StageStore(spark, new_work_dir(spark, "propose_field_map")).materialize("inputs", inputs), master)


def run_discover_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of up to as many columns as the match key in use has."""
    found = minimal_keys(prepare_master(read_master_table(spark, tables_dir)), list(SPEC.target_columns), len(SPEC.match_keys))
    rows = [(names, len(names), share) for names, share in found]
    return spark.createDataFrame(rows, "key_columns array<string>, n_columns int, repeat_share double")
