from feedmerge.plans.integrate import feed_to_listings
from feedmerge.operators.reshape import pivot_discovered
from helpers import feed_rows, sorted_rows


def test_earliest_non_null_value_wins(spark):
    # Listing 1 sends Km as NULL, then 'y', then 'x'; a later file corrects City.
    feed = feed_rows(
        spark,
        [
            ("S1", "1", "BMW", "Km", None, "f1", 1, 0, 1),
            ("S1", "1", "BMW", "Km", "y", "f1", 2, 0, 1),
            ("S1", "1", "BMW", "Km", "x", "f2", 1, 5, 6),
            ("S1", "1", "BMW", "City", " Zug", "f1", 3, 0, 1),
            ("S1", "1", "BMW", "City", "Bern", "f2", 2, 5, 6),
            ("S1", "1", "BMW", "City", "Bern", "f2", 2, 5, 6),
        ],
    )
    row = feed_to_listings(feed).collect()[0].asDict()
    assert row["Km"] == "y"
    assert row["City"] == " Zug"
    assert row["BodyColorText"] is None


def test_spellings_split_listings_and_other_names_ignored(spark):
    feed = feed_rows(
        spark,
        [
            ("S1", "1", "BMW", "Km", "10", "f1", 1, 0, 1),
            ("S1", "1", "bmw", "Km", "20", "f1", 2, 0, 1),
            ("S1", "2", "VW", " City", "Zug", "f1", 3, 0, 1),
            ("S1", "2", "VW", "bodycolortext", "rot", "f1", 4, 0, 1),
            ("S1", None, "VW", None, "x", "f1", 5, 0, 1),
        ],
    )
    rows = {(r["listing_id"], r["make_text"]): r.asDict() for r in feed_to_listings(feed).collect()}
    assert set(rows) == {("1", "BMW"), ("1", "bmw"), ("2", "VW"), (None, "VW")}
    assert rows[("1", "BMW")]["Km"] == "10" and rows[("1", "bmw")]["Km"] == "20"
    assert rows[("2", "VW")]["City"] is None and rows[("2", "VW")]["BodyColorText"] is None


def test_result_does_not_depend_on_partitioning(spark, tables):
    from feedmerge.sources.tables import read_feed

    feed = read_feed(spark, tables)
    one = sorted_rows(feed_to_listings(feed.repartition(1)))
    many = sorted_rows(feed_to_listings(feed.repartition(7, "line_no")))
    assert one == many


def test_discovered_pivot_has_a_column_per_name(spark):
    feed = feed_rows(
        spark,
        [
            ("S1", "1", "BMW", "Km", "10", "f1", 1, 0, 1),
            ("S1", "1", "BMW", "Doors", "5", "f1", 2, 0, 1),
            ("S1", "1", "BMW", None, "x", "f1", 3, 0, 1),
        ],
    )
    out = pivot_discovered(feed, ["supplier", "listing_id"], "attribute_name", "attribute_value", ["sent_at", "file_name", "line_no"])
    assert out.columns == ["supplier", "listing_id", "Doors", "Km"]


def test_discovered_pivot_matches_brute_force(spark, tables):
    from feedmerge.plans.feed_checks import run_pivot_all_attributes
    from feedmerge.sources.tables import read_feed
    from feedmerge.spec import CAR_LISTINGS as spec

    rows = read_feed(spark, tables).collect()
    names = sorted({r.attribute_name for r in rows if r.attribute_name is not None})
    best = {}
    for r in rows:
        key = tuple(r[c] for c in spec.entity_columns)
        best.setdefault(key, {})
        if r.attribute_name is None or r.attribute_value is None:
            continue
        order = (r.sent_at, r.file_name, r.line_no)
        held = best[key].get(r.attribute_name)
        if held is None or order < held[0]:
            best[key][r.attribute_name] = (order, r.attribute_value)
    expected = sorted(
        (key + tuple(best[key].get(n, (None, None))[1] for n in names) for key in best), key=repr
    )
    out = run_pivot_all_attributes(spark, tables)
    assert out.columns == list(spec.entity_columns) + names
    assert sorted((tuple(r) for r in out.collect()), key=repr) == expected


def test_discovered_names_that_differ_in_case_can_be_written(spark, tmp_path):
    feed = feed_rows(
        spark,
        [
            ("S1", "1", "BMW", "BodyColorText", "rot", "f1", 1, 0, 1),
            ("S1", "1", "BMW", "bodycolortext", "blau", "f1", 2, 0, 1),
            ("S1", "1", "BMW", "Listing_Id", "x", "f1", 3, 0, 1),
        ],
    )
    wide = pivot_discovered(feed, ["supplier", "listing_id"], "attribute_name", "attribute_value", ["line_no"])
    wide.write.parquet(str(tmp_path / "wide"))
    row = spark.read.parquet(str(tmp_path / "wide")).first().asDict()
    assert row == {"supplier": "S1", "listing_id": "1", "BodyColorText": "rot", "Listing_Id_2": "x", "bodycolortext_2": "blau"}
