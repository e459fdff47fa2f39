"""Minimal keys against a count of every set of columns."""

import random
from itertools import combinations

import pytest

from feedmerge.operators import keys
from feedmerge.operators.keys import minimal_keys
from feedmerge.plans.integrate import prepare_master
from feedmerge.sources.tables import read_master_table
from feedmerge.spec import CAR_LISTINGS


def plain_keys(rows, columns, most_columns, most_repeats):
    rows, found = set(rows), {}
    for size in range(1, most_columns + 1):
        for one in combinations(range(len(columns)), size):
            if rows and not any(set(key) <= set(one) for key in found):
                count = len({tuple(row[at] for at in one) for row in rows})
                if len(rows) - count <= most_repeats * len(rows):
                    found[one] = 1 - count / len(rows)
    return {tuple(columns[at] for at in one): pytest.approx(share) for one, share in found.items()}


@pytest.mark.parametrize("block_rows", [3, 20_000])
def test_keys_with_frequent_values(spark, monkeypatch, block_rows):
    # Made-up rows: half of them share the value 'hot' in the column with the most values.
    monkeypatch.setattr(keys, "BLOCK_ROWS", block_rows)
    counted = []
    exact = keys._distinct_counts
    monkeypatch.setattr(keys, "_distinct_counts", lambda rows, sets: counted.append((rows.count(), len(sets))) or exact(rows, sets))
    rows = [("hot" if n % 2 else str(n), str(n % 41), str(n % 7), None) for n in range(120)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for most_repeats in (0.0, 0.2):
        found = {tuple(key): share for key, share in minimal_keys(df, list("abcd"), 3, most_repeats)}
        assert found and found == plain_keys(rows, list("abcd"), 3, most_repeats)
    # After the single columns, only rows with a frequent value are counted anew.
    assert all(n_rows < 120 for n_rows, n_sets in counted if n_sets != 4)


@pytest.mark.parametrize("seed", range(4))
def test_keys_of_made_up_rows(spark, seed):
    draw = random.Random(seed)
    columns = ["a.b", "c", "d", "e", "f"]
    values = [2, 5, 9, 14, 30]
    rows = [tuple(None if draw.random() < 0.1 else str(draw.randrange(n)) for n in values) for _ in range(150)]
    df = spark.createDataFrame(rows + rows[:20], ", ".join(f"`{c}` string" for c in columns))
    for most_repeats in (0.0, 0.05, 0.3):
        found = {tuple(key): share for key, share in minimal_keys(df, columns, 4, most_repeats)}
        assert found == plain_keys(rows, columns, 4, most_repeats)


def test_keys_of_no_rows_and_of_one(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert minimal_keys(df, ["a", "b"]) == [(["a"], 0.0), (["b"], 0.0)]
    assert minimal_keys(df.limit(0), ["a", "b"]) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_of_a_master(spark, data_dir, folder):
    columns = list(CAR_LISTINGS.target_columns)
    master = prepare_master(read_master_table(spark, f"{data_dir}/{folder}")).select(*columns)
    found = {tuple(key): share for key, share in minimal_keys(master, columns, 3)}
    assert found == plain_keys(map(tuple, master.collect()), columns, 3, 0.01)
