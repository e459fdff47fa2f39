"""Trust between suppliers and falling mileages against plain computations, and against planted truths."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmerge.plans.listing_analytics import parse_km
from feedmerge.plans.resold_cars import CLAIMED, fuse_resold_cars, latest_claims, odometer_rollbacks, rising_fit, trusted_values
from feedmerge.sources.tables import read_resale_feed


def plain_fusion(feed):
    latest = {}
    for r in feed.orderBy("sent_at", "file_name", "line_no").collect():
        value = (r.attribute_value or "").strip().lower()
        if r.chassis_no is not None and r.attribute_name in CLAIMED and value not in ("", "null"):
            latest[r.chassis_no, r.attribute_name, r.supplier] = value
    trust, before = defaultdict(lambda: 1.0), None
    for _ in range(20):
        votes = defaultdict(lambda: defaultdict(float))
        for (car, name, supplier), value in latest.items():
            votes[car, name][value] += trust[supplier]
        choices = {place: min(v for v, t in by.items() if t >= max(by.values()) - 1e-9) for place, by in votes.items()}
        if choices == before:
            break
        before, claims, right = choices, defaultdict(int), defaultdict(int)
        for (car, name, supplier), value in latest.items():
            claims[supplier] += 1
            right[supplier] += value == choices[car, name]
        trust = {supplier: right[supplier] / claims[supplier] for supplier in claims}
    return {(car, *(choices.get((car, name)) for name in CLAIMED)) for car, _ in choices}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fused_cars(spark, data_dir, folder):
    feed = read_resale_feed(spark, f"{data_dir}/{folder}")
    got = [tuple(r) for r in fuse_resold_cars(feed).collect()]
    assert len(got) == len(set(got)) > 20 and set(got) == plain_fusion(feed)


def test_trust_finds_more_truths_than_the_latest_value(spark):
    """Made-up offers: two suppliers are mostly right, four mostly wrong in ways of their own."""
    draw = random.Random(2)
    rows = [
        (car, name, f"S{n}", "true" if draw.random() < (0.95 if n < 2 else 0.3) else f"wrong{draw.randrange(2)}", draw.random())
        for car in range(150) for name in CLAIMED for n in range(6) if draw.random() < 0.8
    ]
    claims = spark.createDataFrame(rows, "chassis_no long, attribute_name string, supplier string, value string, at double")
    choices, trust = trusted_values(claims.drop("at"))
    truths = choices.where("choice = 'true'").count()
    latest = claims.groupBy("chassis_no", "attribute_name").agg(F.max_by("value", "at").alias("choice")).where("choice = 'true'").count()
    assert truths > 1.3 * latest
    assert {r.supplier for r in trust.orderBy(F.desc("trust")).limit(2).collect()} == {"S0", "S1"}


def test_no_claims(spark, tables):
    assert fuse_resold_cars(read_resale_feed(spark, tables).limit(0)).count() == 0
    assert latest_claims(read_resale_feed(spark, tables).where("chassis_no is null")).count() == 0


def plain_fit(values):
    """The highest of the lowest means of the stretches around each place."""
    size = len(values)
    return [max(min(sum(values[a:b]) / (b - a) for b in range(at + 1, size + 1)) for a in range(at + 1)) for at in range(size)]


def test_the_nearest_series_that_never_falls():
    draw = random.Random(3)
    for _ in range(300):
        values = [draw.randrange(20) for _ in range(draw.randint(1, 12))]
        assert rising_fit(np.array(values)).tolist() == pytest.approx(plain_fit(values))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_falling_mileages(spark, data_dir, folder):
    feed = read_resale_feed(spark, f"{data_dir}/{folder}")
    cars = defaultdict(dict)
    for r in feed.where("attribute_name = 'Km' and chassis_no is not null").withColumn("km", parse_km("attribute_value")).where("km is not null").collect():
        cars[r.chassis_no][r.file_name, r.line_no] = (r.sent_at, r.file_name, r.line_no, r.km)
    expected = {}
    for car, readings in cars.items():
        readings = sorted(readings.values())
        km = [r[3] for r in readings]
        falls = [0] + [max(a - b, 0) for a, b in zip(km, km[1:])]
        if any(falls):
            expected |= {(car, *r[1:], fall): pytest.approx(fit) for r, fall, fit in zip(readings, falls, plain_fit(km))}
    got = odometer_rollbacks(feed.unionByName(feed.limit(50))).collect()
    assert len(got) == len(expected) > 0
    assert {(r.chassis_no, r.file_name, r.line_no, r.km, r.fall): r.fitted_km for r in got} == expected
    assert odometer_rollbacks(feed.limit(0)).count() == 0
