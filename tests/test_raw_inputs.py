"""Deliveries as files: JSON Lines feeds and a delimited code table."""

import json
from collections import Counter

from pyspark.sql import functions as F

from feedmerge.plans.integrate import FeedInputs, conformed_rows, merge_into_master
from feedmerge.sources.delimited import RAW_FEED_COLUMNS


def test_files_give_the_same_merge_as_tables(spark, tables, tmp_path):
    inputs = FeedInputs.from_tables(spark, tables)
    one = inputs.feed.where("supplier = 'SUP-0007'").dropDuplicates(["file_name", "line_no"])
    lines = one.orderBy("sent_at", "file_name", "line_no").select(
        *(F.col(name).alias(raw) for raw, name in RAW_FEED_COLUMNS.items())
    )
    (tmp_path / "feed.jsonl").write_text("".join(json.dumps(row.asDict(), ensure_ascii=False) + "\n" for row in lines.collect()), "utf-8")
    codes = [f"{row.german or ''};{row.english or ''}" for row in inputs.codes.collect()]
    (tmp_path / "codes.csv").write_text("\n".join(["german;english", *codes, "", ""]), "utf-8")
    raw = FeedInputs.from_files(
        spark, str(tmp_path / "feed.jsonl"), str(tmp_path / "codes.csv"), inputs.field_map, inputs.master, "SUP-0007"
    )
    as_table = FeedInputs(one, inputs.codes, inputs.field_map, inputs.master)
    merged = [Counter(map(tuple, merge_into_master(conformed_rows(i), i.master).collect())) for i in (raw, as_table)]
    assert merged[0] == merged[1]
