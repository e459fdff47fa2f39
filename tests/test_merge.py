from collections import Counter

from feedmerge.operators.merge import merge_into_target

COLUMNS = "key string, model string, mileage string"


def literal_merge(source, target, sentinel="0.0"):
    """The merge as defined: anti joins both ways and every matching pair."""
    def match(a, b):
        return a[0] is not None and a[0] == b[0]

    out = set()
    for s in source:
        if not any(match(s, t) for t in target):
            out.add((*s, "insert"))
    for t in target:
        if not any(match(s, t) for s in source):
            out.add((*t, "retain"))
    for t in target:
        for s in source:
            if match(s, t):
                out.add((t[0], t[1], s[2] if t[2] == sentinel else t[2], "match"))
    return Counter(out)


SOURCE = [
    ("a", "s", "10"), ("a", "s", "10"),
    ("c", "s", "30"), ("d", "s", "40"),
    ("e", "s", "50"), ("e", "s2", "51"),
    ("f", "s", "60"), ("f", "s2", "61"),
    ("g", "s", None), ("h", "s", "80"), ("i", "s", "90"),
    (None, "x", "1"),
]
TARGET = [
    ("b", "t", "2.0"), ("b", "t", "2.0"),
    ("c", "t", "0.0"), ("d", "t", "4.0"), ("e", "t", "0.0"), ("f", "t", "6.0"),
    ("g", "t", "0.0"), ("h", "t", None), ("i", "t", "0"),
    (None, "x", "1"),
]


def test_merge_cases(spark):
    src = spark.createDataFrame(SOURCE, COLUMNS)
    tgt = spark.createDataFrame(TARGET, COLUMNS)
    got = Counter(tuple(r) for r in merge_into_target(src, tgt, ["key"], "mileage", "0.0").collect())
    assert got == literal_merge(SOURCE, TARGET)
    actions = Counter(a for *_, a in got.elements())
    assert actions == {"insert": 2, "retain": 2, "match": 8}
    assert ("c", "t", "30", "match") in got and ("g", "t", None, "match") in got
    assert ("i", "t", "0", "match") in got and ("h", "t", None, "match") in got


def test_merge_keeps_every_target_key(spark, tables):
    from feedmerge.plans.integrate import FeedInputs, conformed_rows, merge_into_master, prepare_master

    inputs = FeedInputs.from_tables(spark, tables)
    master = prepare_master(inputs.master)
    merged = merge_into_master(conformed_rows(inputs), master)
    target_rows = {tuple(r) for r in master.distinct().collect()}
    kept = {tuple(r)[:18] for r in merged.where("action <> 'insert'").collect()}
    keyed_target = {r for r in target_rows if r[9] != "0.0"}
    assert keyed_target <= kept


def test_alike_rows_meet_the_fill_values_once(spark):
    """Rows that differ in nothing but the sentinel aren't multiplied with every fill value, and
    a row that already has a fill value isn't doubled by one that gets it."""
    source = [("a", "s", str(n)) for n in range(20)] + [("a", "s", None)]
    target = [("a", "t", "0.0")] * 50 + [("a", "t", "7"), ("a", "t", None), ("a", None, "7"), ("a", None, "0.0"), ("a", "u", "7")]
    merged = merge_into_target(spark.createDataFrame(source, COLUMNS), spark.createDataFrame(target, COLUMNS), ["key"], "mileage", "0.0")
    assert Counter(tuple(r) for r in merged.collect()) == literal_merge(source, target)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert not plan.lstrip().startswith("Aggregate")  # filled rows are different without a comparison
