"""Current and historical state of supplier listings, keyed by (supplier, listing_id).

The latest value of an attribute is the value of its latest row by
(sent_at, file_name, line_no) with a non-NULL value. Taking the maximum of
``struct(sent_at, file_name, line_no, value)`` gives exactly that, and the
maximum is associative: state built from any split of the rows (files applied
one by one, stream batches, late files) combines to the same result. Arrival
order therefore never matters, and a late file with older rows cannot
override newer values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.operators.reshape import latest_value
from feedmerge.operators.stats import utc_date
from feedmerge.session import checkpoint_root, input_fingerprint, new_work_dir, reuse
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_feed, table_path
from feedmerge.spec import CAR_LISTINGS, FeedSpec
from feedmerge.streaming.tables import BatchPartitionedTable

SPEC = CAR_LISTINGS
ID = ["supplier", "listing_id"]
UTC = dt.timezone.utc

# Default moments for the point-in-time queries, inside the feed's export span.
AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)
CHANGES_FROM = dt.datetime(2026, 2, 1, tzinfo=UTC)
CHANGES_TO = dt.datetime(2026, 3, 15, tzinfo=UTC)

STATE_COLUMNS = (
    ID
    + ["make_text", "model_text"]
    + list(SPEC.attributes)
    + ["last_sent_at", "n_files"]
)


def listing_state(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Latest non-NULL value of each declared attribute per (supplier, listing_id)."""
    order = list(spec.order_columns)
    name, value = F.col(spec.name_column), F.col(spec.value_column)
    latest_row = F.struct(*[F.col(c) for c in order])
    rows = feed.where(F.col("listing_id").isNotNull()).select(
        *ID, "make_text", "model_text", spec.name_column, spec.value_column, *order
    )
    return (
        rows
        .groupBy(*ID)
        .agg(
            F.max_by(F.col("make_text"), latest_row).alias("make_text"),
            F.max_by(F.col("model_text"), latest_row).alias("model_text"),
            *[latest_value(value, name == F.lit(a), order).alias(a) for a in spec.attributes],
            F.max("sent_at").alias("last_sent_at"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def state_as_of(feed: DataFrame, moment: dt.datetime, spec: FeedSpec = SPEC) -> DataFrame:
    """Listing state from the rows received at or before ``moment``."""
    return listing_state(feed.where(F.col("received_at") <= F.lit(moment)), spec)


def _runs_by_day(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Runs for listing attributes with very many rows.

    The ordering work is split by UTC day of sent_at: runs are found and
    numbered inside (listing attribute, day) partitions, and per-day summaries
    (last value, number of run starts, first run start) stitch the days
    together, so one listing attribute is spread over as many tasks as it has
    days.
    """
    rows = rows.withColumn("day", utc_date("sent_at"))
    in_day = Window.partitionBy(*keys, "day").orderBy(*order)
    by_day = Window.partitionBy(*keys).orderBy("day")
    rows = rows.withColumn("__prev", F.lag("value").over(in_day)).withColumn(
        "__pos", F.row_number().over(in_day)
    )
    last_of_day = rows.groupBy(*keys, "day").agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col("value"))).getField("value").alias("__last")
    )
    carried = last_of_day.select(*keys, "day", F.lag("__last").over(by_day).alias("__carried"))
    prev = F.when(F.col("__pos") == 1, F.col("__carried")).otherwise(F.col("__prev"))
    starts = (
        rows.join(carried, keys + ["day"])
        .where(prev.isNull() | (prev != F.col("value")))
        .withColumn("__k", F.row_number().over(in_day))
        .withColumn("__next", F.lead("sent_at").over(in_day))
    )
    per_day = starts.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("__n"), F.min(F.struct(*[F.col(c) for c in order])).alias("__first")
    )
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        *keys,
        "day",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.lead(F.col("__first").getField("sent_at")).over(by_day).alias("__next_day"),
    )
    return starts.join(per_day, keys + ["day"]).select(
        *ID,
        "attribute_name",
        (F.col("__offset") + F.col("__k")).cast("int").alias("seq"),
        "value",
        F.col("sent_at").alias("valid_from"),
        F.coalesce(F.col("__next"), F.col("__next_day")).alias("valid_to"),
    )


def _runs_in_groups(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Runs for ordinary listing attributes: one window per listing attribute."""
    w = Window.partitionBy(*keys).orderBy(*order)
    starts = rows.withColumn("__prev", F.lag("value").over(w)).where(
        F.col("__prev").isNull() | (F.col("__prev") != F.col("value"))
    )
    return starts.select(
        *ID,
        "attribute_name",
        F.row_number().over(w).cast("int").alias("seq"),
        "value",
        F.col("sent_at").alias("valid_from"),
        F.lead("sent_at").over(w).alias("valid_to"),
    )


def attribute_history(
    feed: DataFrame, spec: FeedSpec = SPEC, hot_group_rows: int = 100_000
) -> DataFrame:
    """Runs of equal consecutive values per listing attribute, as validity intervals.

    Rows (one per file line) are ordered by (sent_at, file_name, line_no)
    within each supplier, listing and attribute; consecutive equal values form
    a run. Listing attributes with more than ``hot_group_rows`` rows are
    handled by the day-split path, all others by one window each, so a hot
    listing never lands whole in one task and ordinary ones pay no extra
    shuffles.
    """
    keys = ID + ["attribute_name"]
    order = list(spec.order_columns)
    declared = feed.where(
        F.col("listing_id").isNotNull()
        & F.col(spec.name_column).isin(*spec.attributes)
        & F.col(spec.value_column).isNotNull()
    ).select(
        *ID,
        F.col(spec.name_column).alias("attribute_name"),
        F.col(spec.value_column).alias("value"),
        *order,
    )
    rows = declared.dropDuplicates(["file_name", "line_no"])
    # Group sizes before de-duplication: a cheap map-side count, and an upper
    # bound that is all the hot/ordinary split needs.
    sizes = declared.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    hot = reuse(sizes.where(F.col("__size") > hot_group_rows).select(*keys))
    n_hot = hot.count()
    if n_hot == 0:
        return _runs_in_groups(rows, keys, order)
    # At most (rows / hot_group_rows) keys; broadcast them when that is small.
    cold = _runs_in_groups(rows.join(hot, keys, "left_anti"), keys, order)
    heavy = _runs_by_day(rows.join(hot, keys, "left_semi"), keys, order)
    return cold.unionByName(heavy)


def listing_changes(
    feed: DataFrame, t1: dt.datetime, t2: dt.datetime, spec: FeedSpec = SPEC
) -> DataFrame:
    """Attribute values that differ between the states at ``t1`` and ``t2``."""
    old = state_as_of(feed, t1, spec).select(
        *ID, *[F.col(a).alias(f"__old_{a}") for a in spec.attributes]
    )
    new = state_as_of(feed, t2, spec)
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute_name"),
                F.col(f"__old_{a}").alias("old_value"),
                F.col(a).alias("new_value"),
            )
            for a in spec.attributes
        ]
    )
    return (
        new.join(old, ID, "left")
        .select(*ID, F.inline(pairs))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


# ------------------------------------------------------------- upsert table


def merged_columns(spec: FeedSpec) -> list[str]:
    return ["__desc", *(f"__{a}" for a in spec.attributes), "last_sent_at"]


def state_values(described: Sequence[str], spec: FeedSpec = SPEC) -> list[Column]:
    """The plain values of combined deltas: ``described`` fields, then the attributes."""
    return [F.col(f"__desc.v.{c}").alias(c) for c in described] + [F.col(f"__{a}.v").alias(a) for a in spec.attributes]


def state_delta(rows: DataFrame, spec: FeedSpec = SPEC, by: Sequence[str] = (*ID, "file_name")) -> DataFrame:
    """What each file of ``rows`` says about each listing: the latest ``(order, value)`` of
    every attribute and of the descriptive fields, and the latest ``sent_at``.

    Taking the maximum of each column combines the rows of several files, or of several
    listings. Rows without a listing id are kept, as they tell that their file was applied.
    """
    order = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(spec.order_columns)])
    name, value = F.col(spec.name_column), F.col(spec.value_column)
    return rows.groupBy(*by).agg(
        F.max(F.struct(order.alias("o"), F.struct("make_text", "model_text", "type_name").alias("v"))).alias("__desc"),
        *[
            F.max(F.when((name == a) & value.isNotNull(), F.struct(order.alias("o"), value.alias("v")))).alias(f"__{a}")
            for a in spec.attributes
        ],
        F.max("sent_at").alias("last_sent_at"),
    )


class ListingsTable:
    """A listings table kept up to date by upserts.

    An upsert appends what its files say about each listing (:func:`state_delta`), and reading
    the table combines that. Later rows win by their own order, and files are counted by name.
    So neither the order of upserts nor applying a file twice, in one commit or in several,
    changes the table, and a commit costs as much as the rows it brings.
    """

    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec = SPEC):
        self.spec = spec
        self.deltas = BatchPartitionedTable(spark, f"{root.rstrip('/')}/deltas")
        self.landings = StageStore(spark, f"{root.rstrip('/')}/landings")

    def upsert(self, rows: DataFrame, commit: int | None = None) -> None:
        """Apply feed rows as one commit. Callers that number their commits can repeat one
        after a failure: a commit that exists is skipped."""
        number = max(self.deltas.batches(), default=-1) + 1 if commit is None else commit
        self.deltas.write(number, state_delta(rows, self.spec))

    def table(self) -> DataFrame:
        """The current state of every listing."""
        deltas = self.deltas.read()
        if deltas is None:
            raise ValueError("the listings table has no commit yet")
        state = deltas.where(F.col("listing_id").isNotNull()).groupBy(*ID).agg(
            *(F.max(c).alias(c) for c in merged_columns(self.spec)), F.count_distinct("file_name").alias("n_files")
        )
        return state.select(*ID, *state_values(("make_text", "model_text"), self.spec), "last_sent_at", "n_files")

    def upsert_new_files(self, feed: DataFrame, batch_days: int = 7) -> None:
        """Apply the files of ``feed`` that were not applied yet, in order of first arrival.

        A commit takes the files of ``batch_days`` UTC days of first arrival, so the number of
        commits depends on the time span, not on the number of files. After a stop, the next
        call continues with the first file that has no commit. The new files are landed once,
        partitioned by commit, so that each commit reads only its own.
        """
        period = F.floor(F.unix_date(utc_date(F.min("received_at"))) / F.lit(batch_days)).cast("int")
        new = feed.groupBy("file_name").agg(period.alias("__period"))
        applied = self.deltas.read()
        if applied is not None:
            new = new.join(applied.select("file_name").distinct(), "file_name", "left_anti")
        new = reuse(new)
        periods = [row[0] for row in new.select("__period").distinct().orderBy("__period").collect()]
        if not periods:
            return
        name = f"landing-{uuid.uuid4().hex}"
        landed = self.landings.materialize(name, feed.join(new, "file_name"), partition_by=["__period"])
        for number in periods:
            self.upsert(landed.where(F.col("__period") == number))
        self.landings.remove(name)


# ------------------------------------------------------------- queries


def stored_state(spark: SparkSession, state: DataFrame) -> DataFrame:
    """``state``, written as a table: its tasks sort all rows that they read, so these must be few."""
    return StageStore(spark, new_work_dir(spark, "listing_state")).materialize("state", state)


def run_listing_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_state(spark, listing_state(read_feed(spark, tables_dir)))


def run_listing_state_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = AS_OF) -> DataFrame:
    return stored_state(spark, state_as_of(read_feed(spark, tables_dir), moment))


def run_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_history(read_feed(spark, tables_dir))


def run_listing_changes(
    spark: SparkSession,
    tables_dir: str,
    t1: dt.datetime = CHANGES_FROM,
    t2: dt.datetime = CHANGES_TO,
) -> DataFrame:
    return stored_state(spark, listing_changes(read_feed(spark, tables_dir), t1, t2))


def run_upsert_listings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings table after upserting the feed's files in arrival order. Its folder depends
    on the input files, so a second call continues where a stopped one ended."""
    key = input_fingerprint(spark, [table_path(tables_dir, "supplier_feed")])
    table = ListingsTable(spark, f"{checkpoint_root(spark)}/feedmerge/upsert_listings_table/{key}")
    table.upsert_new_files(read_feed(spark, tables_dir))
    return stored_state(spark, table.table())


# ------------------------------------------------------- reference SQL (DuckDB)

_ORDER_DESC = "sent_at DESC, file_name DESC, line_no DESC"


def _state_sql(where: str = "", described: str = "make_text, model_text") -> str:
    cond = "listing_id IS NOT NULL" + (f" AND {where}" if where else "")
    attrs = ", ".join(
        f"first(attribute_value ORDER BY {_ORDER_DESC}) "
        f"FILTER (WHERE attribute_name = '{a}' AND attribute_value IS NOT NULL) AS {a}"
        for a in SPEC.attributes
    )
    return (
        f"SELECT supplier, listing_id, "
        + ", ".join(f"first({c} ORDER BY {_ORDER_DESC}) AS {c}" for c in described.split(", "))
        + f", {attrs}, "
        f"max(sent_at) AS last_sent_at, count(DISTINCT file_name) AS n_files "
        f"FROM supplier_feed WHERE {cond} GROUP BY supplier, listing_id"
    )


def _ts(moment: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{moment.astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S')}+00'"


LISTING_LATEST_STATE_SQL = _state_sql()
NAMED_LISTING_STATE_SQL = _state_sql(described="make_text, model_text, type_name")
UPSERT_LISTINGS_TABLE_SQL = LISTING_LATEST_STATE_SQL
LISTING_STATE_AS_OF_SQL = _state_sql(f"received_at <= {_ts(AS_OF)}")

ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT supplier, listing_id, attribute_name, attribute_value, file_name, line_no, sent_at
  FROM supplier_feed
  WHERE listing_id IS NOT NULL AND attribute_value IS NOT NULL
    AND attribute_name IN ({", ".join(f"'{a}'" for a in SPEC.attributes)})
), p AS (
  SELECT *, lag(attribute_value) OVER w AS prev FROM r
  WINDOW w AS (PARTITION BY supplier, listing_id, attribute_name ORDER BY sent_at, file_name, line_no)
), s AS (SELECT * FROM p WHERE prev IS NULL OR prev <> attribute_value)
SELECT supplier, listing_id, attribute_name,
  row_number() OVER w2::INTEGER AS seq, attribute_value AS value, sent_at AS valid_from,
  lead(sent_at) OVER w2 AS valid_to
FROM s WINDOW w2 AS (PARTITION BY supplier, listing_id, attribute_name ORDER BY sent_at, file_name, line_no)
"""

LISTING_CHANGES_SQL = f"""
WITH a AS ({_state_sql(f"received_at <= {_ts(CHANGES_FROM)}")}),
b AS ({_state_sql(f"received_at <= {_ts(CHANGES_TO)}")}),
u AS ({" UNION ALL ".join(
    f"SELECT b.supplier, b.listing_id, '{x}' AS attribute_name, a.{x} AS old_value, b.{x} AS new_value "
    f"FROM b LEFT JOIN a ON a.supplier = b.supplier AND a.listing_id = b.listing_id"
    for x in SPEC.attributes)})
SELECT * FROM u WHERE old_value IS DISTINCT FROM new_value
"""
