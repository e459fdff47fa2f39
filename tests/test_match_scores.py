"""The learned match score: accuracy on held-out reviews, and the rows it finds."""

import pytest
from pyspark.sql import functions as F

from feedmerge.plans import match_scores


@pytest.fixture(scope="module")
def tables_and_reviews(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    return *match_scores.comparable_tables(spark, tables), spark.read.parquet(f"{tables}/match_reviews.parquet")


def test_score_is_right_on_held_out_reviews(tables_and_reviews):
    listings, master, reviews = tables_and_reviews
    pairs = match_scores.reviewed_pairs(listings, master, reviews)
    held_out = F.pmod(F.xxhash64("supplier", "listing_id"), F.lit(3)) == 0
    model = match_scores.fit_match_model(pairs.where(~held_out))
    scores = match_scores.scored(pairs.where(held_out), model)
    # about 2% of the verdicts are wrong
    right, by_key = scores.agg(
        F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int")),
        F.avg(((sum(F.col(f"same_{c}") for c in match_scores.SPEC.match_keys) == 5) == (F.col("label") == 1)).cast("int")),
    ).first()
    assert right > 0.94 and right > by_key

    found = match_scores.match_listings(listings, master, model)
    assert found.count() == listings.count()
    same = reviews.where("same_car").join(listings.select("supplier", "listing_id"), ["supplier", "listing_id"])
    assert same.join(found.where("same_car"), ["supplier", "listing_id"]).count() > 0.9 * same.count()


def test_mistyped_city_and_look_alikes(spark, tables_and_reviews):
    listings, master, reviews = tables_and_reviews
    model = match_scores.fit_match_model(match_scores.reviewed_pairs(listings, master, reviews))
    car = ("Red", "Zug", "BMW", "2019", "3", "X1", "2.0 T", "41000")
    names = [*match_scores.NAMED, "mileage"]

    def cars(ids, rows):
        schema = ", ".join([*ids, *(f"{name} string" for name in names)])
        return match_scores.comparable(spark.createDataFrame(rows, schema))

    rows = [("m", 2, *car[:1], "Zgu", *car[2:]), ("m", 3, *car[:1], "Zgu", *car[2:]), ("m", 4, *car[:5], "Z4", "3.0", "90000")]
    source = [("S", "1", *car), ("S", "2", *car[:5], "Q7", "e", None), ("S", "3", *[None] * 8)]
    got = match_scores.match_listings(
        cars(["supplier string", "listing_id string"], source), cars(["workbook string", "sheet_row long"], rows), model
    )
    found = {r.listing_id: (r.sheet_row, r.same_car, r.key_matches) for r in got.collect()}
    assert found == {"1": (2, True, True), "2": (None, False, True), "3": (None, False, False)}


def test_cars_without_mileage_and_city_or_year(spark, tables_and_reviews):
    listings, master, reviews = tables_and_reviews
    model = match_scores.fit_match_model(match_scores.reviewed_pairs(listings, master, reviews))
    names = [*match_scores.NAMED, "mileage"]

    def cars(ids, rows):
        schema = ", ".join([*ids, *(f"{name} string" for name in names)])
        return match_scores.comparable(spark.createDataFrame(rows, schema))

    rows = [
        ("m", 2, "Red", "Zug", "BMW", "2019", "3", "X1", "2.0 T", "41000"),
        ("m", 3, "Red", "Bern", "BMW", None, "5", "X2", "2.0 T", None),
        ("m", 4, "Blue", None, "BMW", "2018", "7", "X3", "2.0 T", "9000"),
    ]
    source = [
        ("S", "no city", "Red", None, "BMW", "2019", None, "X1", "2.0 T", None),
        ("S", "no year", None, "Zug", "BMW", None, "3", "X1", "2.0 T", None),
        ("S", "row without year", "Red", "Bern", "BMW", "2020", None, "X2", "2.0 T", "100"),
        ("S", "each lacks one", "Blue", "Chur", "BMW", None, "7", "X3", "2.0 T", None),
        ("S", "both mileages", "Blue", None, "BMW", "2018", "7", "X3", "2.0 T", "100"),
        ("S", "other year", "Red", None, "BMW", "2011", "3", "X1", "2.0 T", None),
    ]
    got = match_scores.match_listings(
        cars(["supplier string", "listing_id string"], source), cars(["workbook string", "sheet_row long"], rows), model
    )
    assert {r.listing_id: r.sheet_row for r in got.collect()} == {
        "no city": 2, "no year": 2, "row without year": 3, "each lacks one": 4, "both mileages": None, "other year": None
    }


def test_rows_repeated_by_key_are_not_broadcast(spark):
    cars = spark.createDataFrame([("S", "1", "a"), ("S", "2", "b")], "supplier string, listing_id string, key string")
    pairs = match_scores._pairs(cars, cars, ["key"])
    assert pairs.count() == 2
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
