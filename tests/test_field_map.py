"""The proposed field map against a plain count, and against the map in use."""

from collections import defaultdict

import pytest

from feedmerge.plans.schema_discovery import listing_inputs, propose_field_map
from feedmerge.sources.tables import read_color_codes, read_feed, table_path
from feedmerge.spec import CAR_LISTINGS, KEYED_MASTER_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inputs_that_agree_most_are_proposed(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    inputs = listing_inputs(read_feed(spark, tables), read_color_codes(spark, tables)).cache()
    master = spark.read.schema(KEYED_MASTER_SCHEMA).parquet(table_path(tables, "keyed_master"))
    values = defaultdict(list)
    for r in inputs.collect():
        values[r.supplier, r.listing_id].append((r.input, r.value))
    counts = defaultdict(lambda: [0, 0])
    for r in master.collect():
        for target in CAR_LISTINGS.target_columns:
            for name, value in values[r.supplier, r.listing_id] if r[target] is not None else ():
                counts[target, name][0] += 1
                counts[target, name][1] += value == r[target]
    expected = {}
    for target in CAR_LISTINGS.target_columns:
        fit = [(-same, name, pairs) for (of, name), (pairs, same) in counts.items() if of == target and same and 2 * same >= pairs]
        less, name, pairs = min(fit, default=(0, None, 0))
        expected[target] = (name, pairs, -less)
    got = propose_field_map(inputs, master).collect()
    assert len(got) == len(expected) and {r.target_column: tuple(r)[1:] for r in got} == expected
    assert sum(name is not None for name, _, _ in expected.values()) > 8


def test_no_listings_in_common(spark, tables):
    master = spark.read.schema(KEYED_MASTER_SCHEMA).parquet(table_path(tables, "keyed_master")).limit(0)
    inputs = listing_inputs(read_feed(spark, tables), read_color_codes(spark, tables))
    assert {tuple(r)[1:] for r in propose_field_map(inputs, master).collect()} == {(None, 0, 0)}
