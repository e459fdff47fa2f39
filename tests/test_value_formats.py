"""Patterns of values against the cheapest of all possible choices, found by trying each."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

from feedmerge.operators.formats import DIGIT_BITS, LETTER_BITS, describe_values
from feedmerge.plans.value_formats import run_value_formats

KINDS = ("shape", "form", "any")


def patterns(value):
    shape = "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in value)
    shape = re.sub(r"([Aa])\1*", r"\1+", shape)
    return shape, re.sub("9+", "9+", shape), "*"


def bits(counts, choice):
    """Bits that the values take if each is described by the chosen kind; None if patterns overlap."""
    chosen = {(kind, patterns(value)[kind]) for value, kind in choice.items()}
    if any(sum((kind, patterns(value)[kind]) in chosen for kind in range(3)) != 1 for value in counts):
        return None
    used = Counter()
    total = 0.0
    for value, kind in choice.items():
        used[kind, patterns(value)[kind]] += counts[value]
        letters, digits = sum(c.isalpha() for c in value), sum(c.isdigit() for c in value)
        classes = letters * LETTER_BITS + digits * DIGIT_BITS
        total += counts[value] * (classes, classes + digits, 8 * (len(value) + 1))[kind]
    return total + sum(8 * (len(pattern) + 1) - n * math.log2(n) for (_, pattern), n in used.items())


def test_the_cheapest_patterns_are_chosen(spark):
    rows = []
    for group in range(40):
        draw = random.Random(group)
        pool = ["7.4 km", "17.4 km", "12.9 km", "3 km", "Ja", "Nein", "É1", "AB-12", "CD-34", "x", "2016", "2017", "(+) a"]
        for value in draw.sample(pool, 5):
            rows += [(group, value, None)] * draw.choice([1, 1, 3, 40])
    found = defaultdict(dict)
    for r in describe_values(spark.createDataFrame(rows, "g int, value string, recent boolean"), ["g"]).collect():
        found[r.g][r.kind, r.pattern] = r.n_rows
    kinds = set()
    for group in range(40):
        counts = Counter(value for g, value, _ in rows if g == group)
        possible = [bits(counts, dict(zip(counts, kinds))) for kinds in product(range(3), repeat=len(counts))]
        choice = {v: k for v in counts for k in range(3) if (KINDS[k], patterns(v)[k]) in found[group]}
        assert math.isclose(bits(counts, choice), min(b for b in possible if b is not None))
        assert sum(found[group].values()) == sum(counts.values())
        kinds |= {kind for kind, _ in found[group]}
    assert kinds >= {"shape", "form"}


def test_recent_values_of_a_new_form(spark):
    known = [(None, f"{10**n} km", False) for n in range(20)]
    recent = [(None, f"{10**30} km", True), (None, "12,5 km", True), (None, "12,5 km", True), (None, None, True), ("b", "x", True)]
    result = describe_values(spark.createDataFrame(known + recent, "g string, value string, recent boolean"), ["g"])
    assert {tuple(r) for r in result.where("kind = 'new'").collect()} == {(None, "new", "9+,9+ a+", 1, 2, "12,5 km"), ("b", "new", "a+", 1, 1, "x")}
    assert [tuple(r)[:5] for r in result.where("kind <> 'new'").collect()] == [(None, "form", "9+ a+", 21, 21)]


def test_every_value_of_the_feed_counts_once(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        result = run_value_formats(spark, folder).collect()
        feed = spark.read.parquet(f"{folder}/supplier_feed.parquet").where("attribute_name is not null")
        blank = feed.where(r"attribute_value is null or attribute_value rlike '^\\s*$'").count()
        assert sum(r.n_rows for r in result) == feed.count() - blank
        assert len({(r.supplier, r.attribute_name, r.kind, r.pattern) for r in result}) == len(result)
