"""One-to-one pairing against a search through all pairings."""

import random
from functools import cache

from pyspark.sql import functions as F

from feedmerge.operators.assignment import agreement, best_pairs
from feedmerge.plans.one_to_one import COMPARED, ROW, merge_pairs, pair_listings
from feedmerge.spec import CAR_TARGET_COLUMNS, KEYED_MASTER_SCHEMA, MASTER_SCHEMA


def greatest_total(sources, targets):
    @cache
    def best(at, free):
        if at == len(sources):
            return 0
        scores = [agreement(sources[at], targets[n]) + best(at + 1, free - {n}) for n in free if agreement(sources[at], targets[n])]
        return max([best(at + 1, free), *scores])

    return best(0, frozenset(range(len(targets))))


def test_pairs_reach_the_greatest_total():
    for seed in range(1500):
        draw = random.Random(seed)
        rows = [[tuple(draw.choice(["a", "b", "c", None]) for _ in range(3)) for _ in range(draw.randint(0, 6))] for _ in range(2)]
        pairs = best_pairs(*rows)
        assert len({s for s, _, _ in pairs}) == len({t for _, t, _ in pairs}) == len(pairs)
        assert all(score == agreement(rows[0][s], rows[1][t]) > 0 for s, t, score in pairs)
        assert sum(score for _, _, score in pairs) == greatest_total(*rows), rows


def test_many_equal_cars_pair_quickly():
    pairs = best_pairs([("m", "v", None)] * 20_000, [("m", None, "1")] * 30_000)
    assert len(pairs) == 20_000


def test_listings_and_master(spark):
    key = {"color": "Red", "city": "Zug", "make": "VW", "manufacture_year": "2016", "manufacture_month": "3"}

    def row(*identity, **values):
        return (*identity, *(({**key, **values}).get(c) for c in CAR_TARGET_COLUMNS))

    source = spark.createDataFrame(
        [
            row("A", "1", model="Golf", model_variant="1.4", mileage="100"),
            row("A", "2", model="Golf", mileage="200"),
            row("B", "1", model="Golf", city=None),
            row("B", "2", model="Polo", mileage="0"),
            row("C", "1", model="Golf", city="Bern"),
        ],
        KEYED_MASTER_SCHEMA,
    )
    master = spark.createDataFrame(
        [
            row("w", 2, model="Golf", model_variant="1.4", mileage="0.0"),
            row("w", 3, model="Golf", mileage="100.0"),
            row("w", 4, model="Up", mileage="0.0"),
            row("w", 5, model="Golf", city=None, mileage="0.0"),
        ],
        MASTER_SCHEMA,
    )
    pairs = pair_listings(source, master).cache()
    found = {(r.supplier, r.listing_id): tuple(r[2:]) for r in pairs.collect()}
    unpaired = ("insert", None, None, None)
    assert found.keys() == {("A", "1"), ("A", "2"), ("B", "1"), ("B", "2"), ("C", "1")}
    assert {found["A", "1"], found["A", "2"]} == {("match", "w", 2, 2, 3), ("match", "w", 3, 1, 3)} or (
        {found["A", "1"], found["A", "2"]} == {("match", "w", 3, 2, 3), ("match", "w", 2, 1, 3)}
    )
    assert found["B", "2"] == (*unpaired, 3) and found["B", "1"] == found["C", "1"] == (*unpaired, 0)
    merged = merge_pairs(source, master, pairs)
    assert merged.groupBy("action").count().orderBy("action").collect() == [("insert", 3), ("match", 2), ("retain", 2)]
    filled = merged.where("action = 'match' and model_variant = '1.4'").first().mileage
    assert filled == ("100" if found["A", "1"][2] == 2 else "200")
    assert merged.where((F.col("action") == "retain") & (F.col("mileage") == "0.0")).count() == 2
    assert set(COMPARED) < set(CAR_TARGET_COLUMNS) and set(ROW) < set(master.columns)
