"""The gates before a load store every feed row in one place."""

import pytest
from pyspark.sql import functions as F
from feedmerge.sources.stages import StageStore


def test_split_stages_are_complete_together(spark, tmp_path):
    rows = spark.range(4).withColumn("stage", F.when(F.col("id") > 0, "some").otherwise("one"))
    store = StageStore(spark, str(tmp_path))
    stored = store.materialize_split(rows, ["one", "some", "none"])
    assert [sorted(r.id for r in table.collect()) for table in stored] == [[0], [1, 2, 3], []]
    again = StageStore(spark, str(tmp_path))
    assert [table.count() for table in again.materialize_split(rows.limit(0), ["one", "some", "none"])] == [1, 3, 0]
    assert again.reused == ["one", "some", "none"]
    nothing = StageStore(spark, str(tmp_path / "nothing")).materialize_split(rows.limit(0), ["one", "some"])
    assert [(table.count(), table.columns) for table in nothing] == [(0, ["id"])] * 2
