"""One record per car against a plain computation, and the properties of the keyed merge."""

from collections import defaultdict

from feedmerge.plans.car_identity import merge_by_listing_id, one_record_per_car
from feedmerge.plans.clusters import datable_listings, duplicate_car_clusters
from feedmerge.plans.listing_state import listing_state
from feedmerge.sources.tables import read_feed
from feedmerge.spec import CAR_ATTRIBUTES, CAR_TARGET_COLUMNS, KEYED_MASTER_SCHEMA
from helpers import feed_rows


def test_one_record_per_car(spark, tables):
    # Made-up listings of one car: B sells it under two ids.
    car = {"FirstRegYear": "2016", "FirstRegMonth": "3", "Km": "45000"}
    offers = [("A", "1", "fa", "Zug"), ("B", "7", "fb", None), ("B", "8", "fc", "Bern")]
    same_car = [
        (supplier, number, "BMW", name, value, file, line, sent, sent)
        for sent, (supplier, number, file, city) in enumerate(offers)
        for line, (name, value) in enumerate({**car, "City": city}.items())
    ]
    feed = read_feed(spark, tables).unionByName(feed_rows(spark, same_car))
    car_of = {
        (r.supplier, r.listing_id): (r.cluster_supplier, r.cluster_id)
        for r in duplicate_car_clusters(datable_listings(feed)).collect()
    }
    rows, listings = defaultdict(list), defaultdict(set)
    for r in feed.where("listing_id is not null").collect():
        car = car_of.get((r.supplier, r.listing_id), (r.supplier, r.listing_id))
        rows[car].append(r)
        listings[car].add((r.supplier, r.listing_id))
    expected = {}
    for car, of_car in rows.items():
        of_car.sort(key=lambda r: (r.sent_at, r.file_name, r.line_no))
        latest = {r.attribute_name: r.attribute_value for r in of_car if r.attribute_value is not None}
        expected[car] = (
            len(listings[car]), len({supplier for supplier, _ in listings[car]}),
            of_car[-1].make_text, of_car[-1].model_text, *map(latest.get, CAR_ATTRIBUTES),
        )
    got = one_record_per_car(feed).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    assert expected["A", "1"][:2] == (3, 2) and "Bern" in expected["A", "1"]
    assert sum(r.n_listings for r in got) == listing_state(feed).count()


def test_merging_again_changes_nothing(spark):
    def listing(number, **values):
        return ("S1", number, *map(values.get, CAR_TARGET_COLUMNS))

    source = spark.createDataFrame([listing("1", city="Zug"), listing("2", city="Bern")], KEYED_MASTER_SCHEMA)
    target = spark.createDataFrame(
        [listing("2", city="Basel", zip="4000"), listing("3", city="Chur")], KEYED_MASTER_SCHEMA
    )
    merged = merge_by_listing_id(source, target)
    assert {(r.listing_id, r.city, r.zip, r.action) for r in merged.collect()} == {
        ("1", "Zug", None, "insert"), ("2", "Bern", "4000", "update"), ("3", "Chur", None, "retain"),
    }
    again = merge_by_listing_id(source, merged.drop("action"))
    assert {(r.listing_id, r.action) for r in again.collect()} == {("1", "keep"), ("2", "keep"), ("3", "retain")}
