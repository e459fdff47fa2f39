"""Stage tables: phase outputs persisted so that each is complete or absent.

Every attempt to write a stage has a folder of its own, where it stays. Once the Spark write
job has committed, an empty marker file that names the attempt publishes it. Creating one file
is a single step on every storage system, object stores included, while renaming a folder is
not. A reader or a restarted job therefore never sees half a table, and a stage that is
already published is read back instead of being recomputed. Writing a stage also cuts the
lineage of later phases, so a lost executor never recomputes earlier phases.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmerge.session import create_marker, delete_path, list_names, settings, small_splits


class StageStore:
    """A folder of named stage tables (Parquet), written by one job at a time.

    Data lies in ``<root>/<name>/attempt=<id>``, markers in ``<root>/_published``. Stages that are
    written together share a folder and a marker, both named ``<name>+<name>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []
        self.reused: list[str] = []

    def published(self) -> dict[str, str]:
        """The folder of each complete stage, by name."""
        folders = {}
        for marker in list_names(self.spark, f"{self.root}/_published"):
            names, _, attempt = marker.rpartition("@")
            folder = f"{self.root}/{names}/attempt={attempt}"
            folders |= {n: f"{folder}/stage={n}" for n in names.split("+")} if "+" in names else {names: folder}
        return folders

    def is_complete(self, name: str) -> bool:
        return name in self.published()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A complete stage. With ``schema``, a partitioned one may be empty, thus without files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        folder = self.published()[name]
        together = folder.removesuffix(f"/stage={name}")
        if together == folder:
            return reader.parquet(folder)
        # A stage without rows has no folder of its own.
        return reader.parquet(together).where(F.col("stage") == name).drop("stage")

    def materialize(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Persist ``df`` as stage ``name`` unless it is already complete; return
        the stored table."""
        if self.is_complete(name):
            self.reused.append(name)
            return self.read(name, df.schema)
        self._write(name, df, partition_by)
        self.written.append(name)
        return self.read(name, df.schema)

    def materialize_split(self, df: DataFrame, names: Sequence[str]) -> list[DataFrame]:
        """Persist the rows of ``df`` as several stages in one pass; the column ``stage`` names the
        stage of a row. All become complete at once. Returns the stored tables in the order of ``names``.
        """
        if all(map(self.is_complete, names)):
            self.reused += names
        else:
            # With a file open for each stage, tasks needn't sort their rows by stage.
            with settings(self.spark, {"spark.sql.maxConcurrentOutputFileWriters": len(names)}):
                self._write("+".join(names), df, ["stage"])
        return [self.read(name, df.schema) for name in names]

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        attempt = uuid.uuid4().hex
        folder = f"{self.root}/{name}/attempt={attempt}"
        try:
            with small_splits(df.sparkSession, shuffles=True):
                df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        except Exception:
            delete_path(self.spark, folder)
            raise
        create_marker(self.spark, f"{self.root}/_published/{name}@{attempt}")

    def remove(self, name: str) -> None:
        """Withdraw and delete a stage that this object wrote; others stay."""
        if name in self.written:
            folder = self.published()[name]
            delete_path(self.spark, f"{self.root}/_published/{name}@{folder.rpartition('=')[2]}")
            delete_path(self.spark, folder)
            self.written.remove(name)
