"""Load the files of a new supplier line by line, losing no line that can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmerge.session import new_work_dir
from feedmerge.sources.json_lines import split_lines
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_raw_lines


def load_raw_lines(lines: DataFrame, store: StageStore) -> tuple[DataFrame, DataFrame]:
    """Write readable lines as feed rows and malformed ones, with their text, as a quarantine table."""
    rows, malformed = split_lines(lines)
    return store.materialize("feed_rows", rows), store.materialize("malformed_lines", malformed)


def run_load_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed lines; the feed rows are written beside them."""
    store = StageStore(spark, new_work_dir(spark, "load_raw_lines"))
    return load_raw_lines(read_raw_lines(spark, tables_dir), store)[1].select("file_name", "line_no", "line")


# ------------------------------------------------------- reference SQL (DuckDB)

LOAD_RAW_LINES_SQL = """
SELECT file_name, line_no, line FROM raw_lines
WHERE NOT regexp_full_match(line, '[ \\t\\r\\n]*') AND NOT coalesce(json_valid(line) AND json_type(try_cast(line AS JSON)) = 'OBJECT', false)
"""
