"""Tasks that store rows read small parts of the tables, whatever the session's usual size is."""

from pyspark.sql import functions as F

from feedmerge.session import SHUFFLE_BYTES, SPLIT_BYTES, new_work_dir, small_splits
from feedmerge.sources.stages import StageStore

NAME = "spark.sql.files.maxPartitionBytes"


def test_large_splits_are_cut_and_small_ones_kept(spark):
    before = spark.conf.get(NAME)
    try:
        for usual, inside in [("134217728b", str(SPLIT_BYTES)), ("1g", str(SPLIT_BYTES)), ("16m", "16m"), ("4096", "4096")]:
            spark.conf.set(NAME, usual)
            with small_splits(spark):
                assert spark.conf.get(NAME) == inside
            assert spark.conf.get(NAME) == usual
    finally:
        spark.conf.set(NAME, before)


def test_tasks_do_not_grow_with_the_rows_that_are_shuffled(spark):
    """A stored table has more parts than the session has shuffle partitions, where rows need them."""
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    rows = spark.range(0, 400_000, 1, 4).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).groupBy("text").count()
    try:
        spark.conf.set(names[0], "1")
        stored = StageStore(spark, new_work_dir(spark, "parts")).materialize("rows", rows)
        assert spark.conf.get(names[1]) == before[1]
        assert len(stored.inputFiles()) >= 400_000 * 64 // SHUFFLE_BYTES and stored.count() == 400_000
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
