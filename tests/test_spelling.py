"""Words within a distance, found by joining remainders, against all pairs."""

import random
from collections import Counter, defaultdict

from feedmerge.operators.spelling import similar_words
from feedmerge.plans.spelling import run_translate_misspelled_colors, translate_misspelled
from feedmerge.sources.tables import read_color_codes, read_feed, read_resale_feed


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_the_distance_are_found(spark):
    draw = random.Random(1)
    words, known = ({"".join(draw.choice("abü🙂") for _ in range(draw.randint(0, 6))) for _ in range(150)} for _ in range(2))
    words |= {"x" * 5000}
    found = similar_words(
        spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(w,) for w in known], "known_word string")
    )
    expected = {(a, b, distance(a, b)) for a in words for b in known if len(a) < 100 and distance(a, b) <= 2}
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def plain_translation(values, codes):
    meanings = defaultdict(set)
    for german, english in codes:
        if german is not None and english is not None:
            meanings[german.lower()].add(english)
    tokens = Counter((value or "").strip().lower().split(" ")[0] for value in values)
    out = set()
    for token, n_rows in tokens.items():
        near = {german: distance(token, german) for german in meanings}
        least = min(near.values(), default=9)
        if token and 0 < least <= 2:
            germans = sorted(german for german, away in near.items() if away == least)
            english = set().union(*(meanings[german] for german in germans))
            out.add((token, least, tuple(germans), min(english) if len(english) == 1 else None, n_rows))
    return out


def test_misspelled_colors(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        values = [
            r.attribute_value for read in (read_feed, read_resale_feed)
            for r in read(spark, folder).where("attribute_name = 'BodyColorText'").collect()
        ]
        got = {(r[0], r[1], tuple(r[2]), *r[3:]) for r in run_translate_misspelled_colors(spark, folder).collect()}
        assert got == plain_translation(values, [tuple(r) for r in read_color_codes(spark, folder).collect()]) and got


def test_ambiguous_and_repeated_codes(spark):
    values = spark.createDataFrame([("Schwraz mét.",), ("schwraz",), ("rat",), ("rot",), (None,), ("  ",)], "value string")
    codes = spark.createDataFrame(
        [("schwarz", "Black"), ("Schwarz", "Black"), ("rot", "Red"), ("rad", "Wheel"), (None, None), ("x", None)], "german string, english string"
    )
    assert {tuple(map(str, r)) for r in translate_misspelled(values, codes).collect()} == {
        ("schwraz", "2", "['schwarz']", "Black", "2"), ("rat", "1", "['rad', 'rot']", "None", "1")
    }
