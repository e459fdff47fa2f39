"""Physical plans: filters reach the scan, phases stay JVM-side, lookups broadcast."""

from feedmerge.plans.integrate import FeedInputs, conformed_rows, feed_to_listings
from feedmerge.plans.merge_reports import mileage_updates
from feedmerge.sources.tables import read_feed
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pivot_reads_only_needed_columns(spark, tables):
    plan = _plan(feed_to_listings(read_feed(spark, tables)))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_conformed_rows_run_without_python(spark, tables):
    plan = _plan(conformed_rows(FeedInputs.from_tables(spark, tables)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_filters_on_conformed_rows_dont_clean_every_feed_row(spark, tables):
    plan = _plan(conformed_rows(FeedInputs.from_tables(spark, tables)).where("make is not null"))
    assert "attribute_value" not in plan


def test_mileage_updates_are_compared_only_if_a_master_row_occurs_twice(spark, tables):
    inputs = FeedInputs.from_tables(spark, tables)
    updates = mileage_updates(inputs)
    assert "Join" in _plan(updates) and "Aggregate" not in _plan(updates)
    # Made-up repeats: each master row again, and once more with the keys of its neighbour.
    moved = inputs.master.withColumn("sheet_row", F.col("sheet_row") + 1)
    repeated = inputs.master.unionByName(inputs.master).unionByName(moved)
    found = mileage_updates(FeedInputs(inputs.feed, inputs.codes, inputs.field_map, repeated)).collect()
    expected = {tuple(r) for r in updates.collect()}
    expected |= {(workbook, row + 1, mileage) for workbook, row, mileage in expected}
    assert expected and sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_top_lists_limit_each_group_before_the_shuffle(spark, tables):
    from feedmerge.plans import listing_analytics as L

    for query in [L.run_sample_listings_for_review, L.run_top_models_per_city, L.run_cheapest_listings_per_model]:
        assert "WindowGroupLimit" in _plan(query(spark, tables))


def test_hot_merge_keys_are_split(spark):
    """One key holds most rows: Spark must split its partition in the merge's joins."""
    from feedmerge.operators.merge import flag_target_rows, hit_keys
    from feedmerge.session import reuse

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        target = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 10 < 8, 'hot', string(id % 500)) as k", "string(id) as km")
        source = spark.range(700).selectExpr("if(id = 0, 'hot', string(id)) as k")
        flagged = flag_target_rows(target, reuse(hit_keys(source, ["k"])), ["k"], "km", "0", "action")
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
