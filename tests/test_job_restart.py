from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmerge.plans.integrate import FeedInputs, IntegrationJob, PhaseError
from feedmerge.sources.stages import StageStore


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_phase_stops_the_job_and_a_restart_finishes_it(spark, tables, tmp_path):
    inputs = FeedInputs.from_tables(spark, tables)
    broken_map = inputs.field_map.withColumn(
        "source_column",
        F.when(F.col("target_column") == "city", F.lit("NoSuchColumn")).otherwise(F.col("source_column")),
    )
    work = str(tmp_path / "run")
    job = IntegrationJob(spark, work)
    with pytest.raises(PhaseError) as err:
        job.run(FeedInputs(inputs.feed, inputs.codes, broken_map, inputs.master))
    assert err.value.phase == "conformed"
    assert set(job.store.published()) == {"listings", "normalized", "extracted"}

    restarted = IntegrationJob(spark, work)
    result = restarted.run(inputs)
    assert restarted.store.reused[:3] == ["listings", "normalized", "extracted"]
    assert "conformed" in restarted.store.written

    fresh = IntegrationJob(spark, str(tmp_path / "fresh")).run(inputs)
    assert _rows(result.merged) == _rows(fresh.merged)
    again = IntegrationJob(spark, work).run(inputs)
    assert _rows(again.merged) == _rows(fresh.merged)
    counts = {r.stage: (r.n_rows, r.n_columns) for r in fresh.stage_counts.collect()}
    assert counts["merged"] == (fresh.merged.count(), 19)
    assert counts["feed"][1] == 13 and counts["listings"][1] == 16 and counts["extracted"][1] == 18


def test_half_written_stage_is_ignored(spark, tmp_path):
    """A copy that stopped half-way may have its success file already; only a marker counts."""
    whole = spark.range(100).repartition(4)
    whole.write.parquet(str(tmp_path / "stage" / "attempt=stopped"))
    next((tmp_path / "stage" / "attempt=stopped").glob("part-*")).unlink()
    store = StageStore(spark, str(tmp_path))
    assert not store.is_complete("stage")
    assert store.materialize("stage", whole).count() == 100
    assert StageStore(spark, str(tmp_path)).read("stage").count() == 100


def test_failed_write_leaves_nothing(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="made up"):
        store.materialize("stage", spark.range(3).select(F.raise_error(F.lit("made up")).cast("int").alias("x")))
    assert not store.is_complete("stage") and not list(tmp_path.glob("stage/attempt=*"))
