import pytest

from feedmerge.operators.conform import FieldMapping, conform_to_schema
from feedmerge.operators.normalize import code_table, lookup_translate, split_value_unit
from feedmerge.spec import CAR_LISTINGS


def test_colour_lookup(spark):
    codes = spark.createDataFrame(
        [("rot", "Red"), ("grün", "Green"), ("bordeaux", "Red"), ("bordeaux", "Burgundy"), (None, None), (None, "Orphan")],
        "german string, english string",
    )
    df = spark.createDataFrame(
        [(1, " rot"), (2, "grün mét."), (3, "Rot"), (4, "türkis"), (5, None), (6, "bordeaux"), (7, "")],
        "id int, BodyColorText string",
    )
    out = lookup_translate(df, code_table(codes), "BodyColorText", "german", "english", "color")
    got = sorted((r.id, r.color) for r in out.collect())
    assert got == [(1, None), (2, "Green"), (3, None), (4, None), (5, None), (6, "Burgundy"), (6, "Red"), (7, None)]
    assert out.columns == ["id", "color"]


def test_colour_lookup_broadcasts(spark):
    codes = spark.createDataFrame([("rot", "Red")], "german string, english string")
    df = spark.range(10).selectExpr("id", "IF(id % 2 = 0, 'rot', 'x') AS BodyColorText")
    translated = lookup_translate(df, codes, "BodyColorText", "german", "english", "color")
    translated.collect()  # the size of a small code table may be known only at run time
    assert "BroadcastHashJoin" in translated._jdf.queryExecution().executedPlan().toString()


def test_split_value_unit(spark):
    df = spark.createDataFrame([("7.5 l/100km",), ("7.5 l/100 km",), ("null",), (None,)], "ConsumptionTotalText string")
    out = split_value_unit(df, "ConsumptionTotalText", CAR_LISTINGS.unit_rules)
    got = [tuple(r)[1:] for r in out.collect()]
    assert got == [("7.5", "l_km_consumption"), ("7.5", "km_consumption"), ("null", "null"), (None, None)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_conform_orders_pads_and_rejects_unknown_sources(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    maps = [FieldMapping("second", "y"), FieldMapping("pad", None), FieldMapping("first", "x")]
    out = conform_to_schema(df, maps)
    assert out.columns == ["second", "pad", "first"]
    assert tuple(out.collect()[0]) == ("b", None, "a")
    with pytest.raises(ValueError):
        conform_to_schema(df, [FieldMapping("z", "missing")])


def test_quarantine_judges_one_copy_and_repeats_the_rest(spark):
    from collections import Counter

    from feedmerge.operators import partitioning
    from feedmerge.plans.feed_checks import judge_feed_rows
    from helpers import feed_rows

    # Made-up deliveries: one line delivered 25 times, a line without id, a clean line.
    rows = [("S1", "1", "BMW", "Km", "10", "f1", 1, 0, 1)] * 25
    rows += [("S1", None, "BMW", "Km", "10", "f1", 2, 0, 1), ("S1", "2", "VW", "Km", "5", "f1", 3, 0, 1)]
    feed = feed_rows(spark, rows)
    got = Counter((r.line_no, r.reason) for r in judge_feed_rows(feed).collect())
    assert got == {(1, None): 1, (1, "repeated_line"): 24, (2, "missing_id"): 1, (3, None): 1}
    seen = spark.createDataFrame([("f1", 3)], "file_name string, line_no long")
    got_seen = Counter((r.line_no, r.reason) for r in judge_feed_rows(feed, seen).collect())
    assert got_seen[(3, "repeated_line")] == 1 and (3, None) not in got_seen

    counts = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n long")
    expanded = Counter(r.k for r in partitioning.repeat_rows(counts, "n", ["k"], chunk=10).collect())
    assert expanded == {"a": 25, "b": 1}
