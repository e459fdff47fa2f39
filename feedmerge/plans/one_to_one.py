"""The merge with one-to-one matching: a listing updates at most one master row.

The match key alone lets different cars with equal keys swallow each other. Here rows with
equal keys pair up by how much else they agree in, and every pair is exclusive. The pairing of
each key is the best there is, not the first found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import strip_decimal_suffix
from feedmerge.operators.assignment import best_pairs
from feedmerge.operators.master import clean_master
from feedmerge.operators.merge import union_all
from feedmerge.plans.car_identity import current_listings
from feedmerge.plans.listing_state import ID
from feedmerge.session import new_work_dir, reuse
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_color_codes, read_feed, read_field_map, read_master_table
from feedmerge.spec import CAR_LISTINGS

SPEC = CAR_LISTINGS
ROW = ("workbook", "sheet_row")

#: What rows with equal match keys are compared in.
COMPARED = ("model", "model_variant", "mileage")

_PAIRS = "supplier string, listing_id string, workbook string, sheet_row long, score int, key_score long"


def _by_key(rows: DataFrame, identity: Sequence[str], name: str) -> DataFrame:
    """All rows of each complete match key in one array, reduced to identity and compared values."""
    mileage = strip_decimal_suffix("mileage")
    values = {c: F.col(c) for c in COMPARED} | {"mileage": F.when(mileage != "0", mileage)}
    reduced = F.struct(F.array(*(F.col(c).cast("string") for c in identity)).alias("id"), F.array(*values.values()).alias("values"))
    return rows.dropna(subset=list(SPEC.match_keys)).groupBy(*SPEC.match_keys).agg(F.collect_list(reduced).alias(name))


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for sources, targets in zip(batch["sources"].to_pylist(), batch["targets"].to_pylist()):
            pairs = {s: (t, score) for s, t, score in best_pairs([r["values"] for r in sources], [r["values"] for r in targets])}
            total = sum(score for _, score in pairs.values())
            for number, source in enumerate(sources):
                target, score = pairs.get(number, (None, None))
                workbook, sheet_row = (None, None) if target is None else targets[target]["id"]
                found.append((*source["id"], workbook, sheet_row and int(sheet_row), score, total))
        if found:
            types = pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64()
            names = [column.split(" ")[0] for column in _PAIRS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)


def pair_listings(source: DataFrame, master: DataFrame) -> DataFrame:
    """One row per row of ``source``: its partner in ``master`` and their score, if it has one.

    ``source`` has supplier and listing_id, ``master`` workbook and sheet_row, both the target
    columns. Rows may pair if their match keys are complete and equal and they agree in a
    compared value at least; the score says in how many. The scores of all pairs add up to the
    greatest total possible, ``key_score`` to that of the row's match key.

    A task pairs all rows of a match key: the cars of one brand and colour in one city that were
    first registered in the same month. Equal cars among them count as one in the search.
    """
    keys = list(SPEC.match_keys)
    met = _by_key(source, ID, "sources").join(_by_key(master, ROW, "targets"), keys)
    pairs = met.select("sources", "targets").mapInArrow(_pair_up, _PAIRS)
    return source.select(*ID).join(pairs, list(ID), "left").select(
        *ID,
        F.when(F.col("workbook").isNull(), "insert").otherwise("match").alias("action"),
        *ROW,
        "score",
        F.coalesce("key_score", F.lit(0)).alias("key_score"),
    )


def merge_pairs(source: DataFrame, master: DataFrame, pairs: DataFrame) -> DataFrame:
    """The merged master: paired rows take their listing's mileage where theirs is the placeholder,
    all other rows stay, and listings without a partner are added."""
    columns = SPEC.target_columns
    matched = pairs.where("action = 'match'").join(source.select(*ID, F.col(SPEC.fill_column).alias("_new")), list(ID)).select(*ROW, "_new")
    rows = master.join(matched.withColumn("_hit", F.lit(True)), list(ROW), "left")
    fill = F.when(F.col("_hit") & (F.col(SPEC.fill_column) == SPEC.sentinel), F.col("_new")).otherwise(F.col(SPEC.fill_column))
    kept = rows.withColumn(SPEC.fill_column, fill).select(*columns, F.when(F.col("_hit"), "match").otherwise("retain").alias("action"))
    new = source.join(pairs.where("action = 'insert'").select(*ID), list(ID)).select(*columns, F.lit("insert").alias("action"))
    return union_all(kept, new)


def run_merge_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which master row each listing updates. The merged master is written beside it, as a new table."""
    source = reuse(current_listings(read_feed(spark, tables_dir), read_color_codes(spark, tables_dir), read_field_map(spark, tables_dir)))
    master = clean_master(read_master_table(spark, tables_dir), SPEC.decimal_suffix_columns).dropDuplicates(list(ROW))
    store = StageStore(spark, new_work_dir(spark, "merge_one_to_one"))
    pairs = store.materialize("pairs", pair_listings(source, master))
    store.materialize("merged", merge_pairs(source, master, pairs))
    return pairs
