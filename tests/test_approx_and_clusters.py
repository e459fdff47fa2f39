import math
from collections import defaultdict

from pyspark.sql import functions as F

from feedmerge.plans import clusters, delivery, listing_analytics
from feedmerge.plans.listing_analytics import typed_listings
from feedmerge.sources.tables import read_feed


def test_distinct_listing_estimates(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    feed = read_feed(spark, tables)
    exact = {r[0]: r[1] for r in feed.groupBy("supplier").agg(F.count_distinct("listing_id")).collect()}
    for r in delivery.run_approx_distinct_listings_per_supplier(spark, tables).collect():
        true = exact[r.supplier]
        if true <= 100:
            assert r.approx_listings == true
        else:
            assert abs(r.approx_listings - true) <= 0.05 * true


def test_distinct_value_estimates(spark, tables):
    feed = read_feed(spark, tables).where(F.col("attribute_name").isNotNull())
    exact = {r[0]: r[1] for r in feed.groupBy("attribute_name").agg(F.count_distinct("attribute_value")).collect()}
    for r in delivery.run_approx_distinct_values_per_attribute(spark, tables).collect():
        assert abs(r.approx_distinct - exact[r.attribute_name]) <= 0.05 * max(exact[r.attribute_name], 1)


def test_top_colours(spark, tables):
    feed = read_feed(spark, tables).where("attribute_name = 'BodyColorText' AND attribute_value IS NOT NULL")
    counts = {r[0]: r[1] for r in feed.groupBy("attribute_value").count().collect()}
    n = sum(counts.values())
    got = {r.value: r.est_rows for r in delivery.run_approx_top_colors(spark, tables).collect()}
    assert len(got) == min(20, len(counts))
    for v, est in got.items():
        assert abs(est - counts[v]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert all(v in got for v, c in counts.items() if c > twentieth + 0.002 * n)


def test_km_quantile_ranks(spark, tables):
    typed = typed_listings(read_feed(spark, tables)).where("make IS NOT NULL AND km IS NOT NULL")
    values = defaultdict(list)
    for r in typed.select("make", "km").collect():
        values[r.make].append(r.km)
    for r in listing_analytics.run_approx_km_quantiles_by_make(spark, tables).collect():
        kms = sorted(values[r.make])
        n = len(kms)
        assert r.n_listings == n
        for q, got in [(0.5, r.km_p50), (0.9, r.km_p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, k in enumerate(kms) if k == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_sample_is_seeded_and_bounded(spark, tables):
    a = listing_analytics.run_sample_listings_for_review(spark, tables)
    b = listing_analytics.sample_listings_for_review(
        listing_analytics.feed_to_listings(read_feed(spark, tables)).repartition(5), 20, 42
    )
    rows_a, rows_b = sorted(map(tuple, a.collect()), key=repr), sorted(map(tuple, b.collect()), key=repr)
    assert rows_a == rows_b
    per_supplier = defaultdict(int)
    for r in rows_a:
        per_supplier[r[0]] += 1
    assert max(per_supplier.values()) <= 20


def test_clusters_link_transitively(spark):
    # Made-up typed rows: A~B share one fingerprint, B~C another, D is alone,
    # E has mileage below 1000 and never links.
    rows = [
        ("S1", "A", "BMW", "X1", 2019, 3, 50000),
        ("S2", "B", "BMW", "X1", 2019, 3, 50000),
        ("S2", "B", "VW", "Golf", 2018, 1, 20000),
        ("S3", "C", "VW", "Golf", 2018, 1, 20000),
        ("S4", "D", "VW", "Golf", 2018, 1, 20001),
        ("S5", "E", "BMW", "X1", 2019, 3, 500),
        ("S6", "F", "BMW", "X1", 2019, 3, 500),
    ]
    typed = spark.createDataFrame(
        rows, "supplier string, listing_id string, make string, model_text string, first_reg_year int, first_reg_month int, km bigint"
    )
    got = sorted(tuple(r) for r in clusters.duplicate_car_clusters(typed).collect())
    assert got == [("S1", "A", "S1", "A", 3), ("S2", "B", "S1", "A", 3), ("S3", "C", "S1", "A", 3)]
    comps = sorted(tuple(r) for r in clusters.supplier_overlap_components(clusters.duplicate_car_clusters(typed)).collect())
    assert comps == [("S1", "S1", 3), ("S2", "S1", 3), ("S3", "S1", 3)]


def test_components_of_long_chains_and_stars_match_union_find(spark):
    import random

    from feedmerge.operators.graph import connected_components

    rng = random.Random(5)
    links = []
    # A chain of 60 groups (diameter 60), a star of 40 nodes and random pairs.
    links += [(f"c{i:03d}", f"g{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"g{i}") for i in range(60)]
    links += [(f"s{i:03d}", "hub") for i in range(40)]
    links += [(f"r{rng.randrange(50):03d}", f"x{rng.randrange(30)}") for _ in range(80)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, g in links:
        find(n)
        if g in first:
            a, b = find(first[g]), find(n)
            parent[max(a, b)] = min(a, b)
        else:
            first[g] = n
    expected = sorted((n, find(n)) for n in parent)
    edges = spark.createDataFrame(links, "node string, grp string")
    got = sorted(tuple(r) for r in connected_components(edges, "node", "grp").collect())
    assert got == expected
