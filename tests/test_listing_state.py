from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmerge.plans.listing_state import ListingsTable, listing_state
from helpers import feed_rows


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upserts_in_any_order_equal_the_batch_state(spark, tmp_path):
    # File f2 was sent after f1 but lands first; f1 must not override f2's values.
    feed = feed_rows(
        spark,
        [
            ("S1", "1", "BMW", "Km", "10", "f1", 1, 0, 500),
            ("S1", "1", "BMW", "City", "Zug", "f1", 2, 0, 500),
            ("S1", "1", "VW", "Km", "20", "f2", 1, 60, 61),
            ("S1", "1", "VW", "Km", None, "f2", 2, 60, 61),
            ("S1", "2", "VW", "Km", "7", "f2", 3, 60, 61),
            ("S1", None, "VW", "Km", "9", "f2", 4, 60, 61),
        ],
    )
    table = ListingsTable(spark, str(tmp_path / "listings"))
    table.upsert(feed.where(F.col("file_name") == "f2"))
    table.upsert(feed.where(F.col("file_name") == "f1"))
    table.upsert(feed)  # both files again change nothing
    got = table.table()
    expected = listing_state(feed)
    assert _rows(got) == _rows(expected)
    row = got.where("listing_id = '1'").collect()[0]
    assert (row.Km, row.City, row.make_text, row.n_files) == ("20", "Zug", "VW", 2)


def test_stream_style_batches_split_a_file(spark, tmp_path):
    feed = feed_rows(
        spark,
        [
            ("S1", "1", "BMW", "Km", "10", "f1", 1, 0, 1),
            ("S1", "1", "BMW", "City", "Zug", "f1", 2, 0, 2),
        ],
    )
    table = ListingsTable(spark, str(tmp_path / "listings"))
    table.upsert(feed.where("line_no = 1"), 1)
    table.upsert(feed.where("line_no = 2"), 2)
    table.upsert(feed.where("line_no = 2"), 2)
    assert _rows(table.table()) == _rows(listing_state(feed))


def test_a_stopped_upsert_continues_with_the_first_file_not_applied(spark, tmp_path, monkeypatch):
    day = 24 * 60
    rows = [("S1", str(n % 3), "BMW", "Km", str(n), f"f{n}", 1, n * 10 * day, n * 10 * day) for n in range(4)]
    feed = feed_rows(spark, [*rows, ("S1", None, "BMW", "Km", "5", "f9", 1, 50 * day, 50 * day)])
    upsert, applied = ListingsTable.upsert, []

    def stops_at_the_third(self, files):
        if len(applied) == 2:
            raise RuntimeError("made-up stop")
        applied.append(sorted(row.file_name for row in files.select("file_name").distinct().collect()))
        upsert(self, files)

    monkeypatch.setattr(ListingsTable, "upsert", stops_at_the_third)
    with pytest.raises(RuntimeError):
        ListingsTable(spark, str(tmp_path)).upsert_new_files(feed)
    assert applied == [["f0"], ["f1"]]
    applied.clear()
    monkeypatch.setattr(ListingsTable, "upsert", lambda self, files: (applied.append(files.count()), upsert(self, files)))
    table = ListingsTable(spark, str(tmp_path))
    table.upsert_new_files(feed)
    assert applied == [1, 1, 1]
    table.upsert_new_files(feed)
    assert len(applied) == 3 and _rows(table.table()) == _rows(listing_state(feed))


def test_history_of_a_hot_listing_is_split_by_day(spark):
    from feedmerge.plans.listing_state import attribute_history

    # Made-up deliveries of one listing's Km over three days, with repeats and
    # a change back to an earlier value; the small threshold forces the split.
    values = ["10", "10", "20", "20", "20", "10", "30", "30", "10", "10"]
    rows = [("S1", "1", "BMW", "Km", v, f"f{i}", 1, i * 600, i * 600 + 1) for i, v in enumerate(values)]
    feed = feed_rows(spark, rows)
    split = sorted(tuple(r) for r in attribute_history(feed, hot_group_rows=3).collect())
    plain = sorted(tuple(r) for r in attribute_history(feed).collect())
    assert split == plain
    assert [r[4] for r in split] == ["10", "20", "10", "30", "10"]
    assert [r[3] for r in split] == [1, 2, 3, 4, 5]
