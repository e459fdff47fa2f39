"""Copies of delivered lines: neighbours are compared together, and hot lines are spread."""

from collections import Counter

import pytest

from feedmerge.plans import feed_checks
from helpers import feed_rows


def _feed(spark):
    # Made-up deliveries: line 5 came nine times, line 6 twice, the others once.
    lines = [5] * 9 + [6] * 2 + [1, 2, 3, 4, 7, 8]
    return feed_rows(spark, [("S1", "1", "BMW", "Km", "10", "f1", line, 0, 1) for line in lines])


@pytest.mark.parametrize("block_lines", [2, 100_000])
def test_copies_in_crowded_and_other_blocks(spark, monkeypatch, block_lines):
    monkeypatch.setattr(feed_checks, "BLOCK_LINES", block_lines)
    seen = spark.createDataFrame([("f1", 6), ("f1", 1), ("f2", 9)], "file_name string, line_no long")
    once = {(line, None): 1 for line in (2, 3, 4, 7, 8)}
    judged = Counter((r.line_no, r.reason) for r in feed_checks.judge_feed_rows(_feed(spark)).collect())
    assert judged == once | {(1, None): 1, (5, None): 1, (5, "repeated_line"): 8, (6, None): 1, (6, "repeated_line"): 1}
    later = Counter((r.line_no, r.reason) for r in feed_checks.judge_feed_rows(_feed(spark), seen).collect())
    assert later == once | {(1, "repeated_line"): 1, (5, None): 1, (5, "repeated_line"): 8, (6, "repeated_line"): 2}
    assert sorted(r.line_no for r in feed_checks.dedupe_feed_rows(_feed(spark)).collect()) == list(range(1, 9))
    assert sorted(r.line_no for r in feed_checks.dedupe_feed_rows(_feed(spark), seen).collect()) == [2, 3, 4, 5, 7, 8]


def test_only_files_with_copies_are_compared(spark, monkeypatch):
    compared = []
    collapse = feed_checks._collapse_lines
    monkeypatch.setattr(feed_checks, "_collapse_lines", lambda rows: compared.append({r.file_name for r in rows.collect()}) or collapse(rows))
    # Made-up deliveries: a line of f1 came twice, f2 came once, and nobody knows the lines of f3.
    rows = [("f1", 1), ("f1", 2), ("f1", 2), ("f2", 1), ("f2", 40_000), ("f3", None), ("f3", None), (None, 5)]
    feed = feed_rows(spark, [("S1", "1", "BMW", "Km", "10", file, line, 0, 1) for file, line in rows])
    found = feed_checks.dedupe_feed_rows(feed).collect()
    assert Counter((r.file_name, r.line_no) for r in found) == Counter(set(rows))
    assert compared == [{"f1", "f3"}]


@pytest.mark.parametrize("job", [feed_checks.judge_feed_rows, feed_checks.dedupe_feed_rows])
def test_feed_is_shuffled_once_in_blocks_of_neighbours(spark, job):
    plan = job(_feed(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(file_name" in plan and ", block" in plan
