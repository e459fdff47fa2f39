"""Session-level helpers: the shared work folder and file-system operations.

Intermediate tables, stage outputs and streaming checkpoints go under the
folder the cluster names in ``spark.checkpoint.dir``. It must be on shared
storage (HDFS, object store, NFS) so that any executor, and a restarted job,
sees the same files. Only a local-mode session, which runs on one machine, falls
back to a local folder when the setting is missing.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Bytes of a table file that one task reads at most while a job stores rows.
SPLIT_BYTES = 16 * 1024**2

#: Bytes of shuffled rows that one task reads at most while a job stores rows, unless one key has
#: more, and the parts that a shuffle is cut into before small ones are put together again.
SHUFFLE_BYTES = 8 * 1024**2
SHUFFLE_PARTS = 200


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh local folder. On a cluster
    the job raises instead, because a job that cuts lineage or writes stage
    tables needs storage that every executor sees and that outlives a lost
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs on one machine, so a local folder is
        # shared by all of its tasks; clusters must name shared storage.
        root = tempfile.mkdtemp(prefix="feedmerge-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/feedmerge/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which happens in one step on every file system."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Used to key a restartable run: the same inputs give the same work folder,
    so a restarted job finds its completed stages, while changed inputs start
    a fresh run instead of reusing stale ones.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs(spark, path)
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:20]


def _in_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgt]?)", size.lower()).groups()
    return int(number) * 1024 ** " kmgt".index(unit or " ")


@contextmanager
def small_splits(spark: SparkSession, shuffles: bool = False) -> Iterator[None]:
    """Inside, tasks read at most ``SPLIT_BYTES`` of a file, and with ``shuffles`` about
    ``SHUFFLE_BYTES`` of a shuffle, or less where the session says so.

    Feed rows repeat their listing's texts. They take over 30 times the memory that they take in
    a Parquet file or a shuffle, so parts of Spark's usual size make a task sort gigabytes. With a
    fixed number of shuffle partitions, each would also grow with the table.
    A stream reads its files by the settings of this session while its batches run, so who waits
    for one to end does so inside. Leave ``shuffles`` out there: rows that a batch keeps in memory
    would stay in all the small parts that a shuffle is first cut into.
    """
    sizes = {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}
    if shuffles:
        sizes["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = SHUFFLE_BYTES
    inside = {name: most for name, most in sizes.items() if _in_bytes(spark.conf.get(name)) > most}
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if shuffles and int(spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")) < SHUFFLE_PARTS:
        inside[parts] = SHUFFLE_PARTS
    with settings(spark, inside):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Inside, the session has these settings; afterwards it has those from before."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def reuse(df):
    """Cut the lineage of a DataFrame that a job reads several times.

    The rows are written once to the shared checkpoint folder (a reliable
    checkpoint, not a local one), so later branches read them instead of
    recomputing the plan, and a lost executor does not force a recomputation
    from the source tables.
    """
    checkpoint_root(df.sparkSession)
    with small_splits(df.sparkSession, shuffles=True):
        return df.checkpoint(eager=True)
