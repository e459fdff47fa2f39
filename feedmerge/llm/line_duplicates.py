"""Remove lines that repeat across documents.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased. The
distinct keys that occur in two or more documents are indexed in shards. A shard holds a
minimal perfect hash, which gives each of its n keys a slot of its own from 0 to n - 1,
and arrays over these slots: a fingerprint, the number of documents and the document that
keeps the line. Documents probe these arrays with the 128-bit hashes of their lines; the
lines themselves are never joined.

The hash of a key is split into two halves. Each half modulo n gives a number, a and b,
and the key's bucket has a pair of displacements (x, y) found when the shard is built so
that (a + x * b + y) mod n is free for all keys of the bucket ("hash, displace").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import NO_ID, in_batches, rows, structs, utf8, write_once

#: Keys in a shard, on average: its arrays take about 1 MB.
SHARD_KEYS = 30_000
#: Keys in a bucket of the perfect hash, on average.
BUCKET_KEYS = 3

INDEX = (
    "shard int, shift int, displace_x array<int>, displace_y array<int>, "
    "fingerprints array<long>, counts array<long>, keepers array<long>"
)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What a line is compared by, or None if that is shorter than ``min_chars`` code points."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def key_hash(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, high, low) for each distinct line key of each row of ``docs``."""
    schema = pa.schema([("doc_id", pa.int64()), ("high", pa.int64()), ("low", pa.int64())])

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                for key in {line_key(line, min_chars) for line in text.split(b"\n")} - {None}:
                    high, low = np.frombuffer(key_hash(key), "<i8").tolist()
                    yield doc_id, high, low

        return in_batches(found(), schema)

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        of_each, "doc_id long, high long, low long"
    )


def perfect_hash(high: np.ndarray, low: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(shift, x, y, slots): displacements by bucket, and the slot of each key, for distinct
    128-bit keys. ``shift`` drops low bits of one half, should two keys be inseparable."""
    n = len(high)
    buckets = n // BUCKET_KEYS + 1
    bucket = (low % buckets).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    tries = np.arange(n, dtype=np.int64)
    for shift in range(32):
        a = (high % n).astype(np.int64)
        b = ((low >> np.uint64(8 + shift)) % n).astype(np.int64)
        x, y = np.zeros(buckets, np.int32), np.zeros(buckets, np.int32)
        slots, taken, done = np.full(n, -1), np.zeros(n, bool), True
        for k in np.argsort(-np.diff(bounds), kind="stable"):
            keys = order[bounds[k] : bounds[k + 1]]
            if len(keys) == 0:
                break
            for factor in range(n if len(keys) > 1 else 1):
                # all shifts y at once: column y holds the slots that it gives
                start = (a[keys] + factor * b[keys]) % n
                if len(np.unique(start)) < len(keys):
                    continue
                fits = ~taken
                for s in start - start[0]:
                    fits = fits & ~np.roll(taken, -s)
                free = tries[fits]
                if len(free):
                    x[k], y[k] = factor, (free[0] - start[0]) % n
                    slots[keys] = (start + y[k]) % n
                    taken[slots[keys]] = True
                    break
            else:
                done = False
                break
        if done:
            return shift, x, y, slots
    raise ValueError("these keys are not distinct")


def build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    """One row of ``INDEX`` from the rows (shard, high, low, documents, keeper) of a shard."""
    high, low = keys["high"].to_numpy().view(np.uint64), keys["low"].to_numpy().view(np.uint64)
    high, low = high >> np.uint64(1), low >> np.uint64(1)  # as numbers without sign, for either side
    shift, x, y, slots = perfect_hash(high, low)
    by_slot = np.argsort(slots)
    arrays = (x, y, keys["high"].to_numpy()[by_slot], keys["documents"].to_numpy()[by_slot], keys["keeper"].to_numpy()[by_slot])
    return pd.DataFrame([(keys["shard"].iloc[0], shift, *arrays)], columns=[c.split()[0] for c in INDEX.split(", ")])


def build_index(hashes: DataFrame) -> DataFrame:
    """The sharded index (columns of ``INDEX``) of the keys that two or more documents hold."""
    repeated = write_once(
        hashes.groupBy("high", "low")
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("documents"))
        .where("keeper < last")
        .drop("last"),
        "repeated_lines",
    )
    shards = repeated.count() // SHARD_KEYS + 1
    return write_once(
        repeated.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build_shard, INDEX), "line_index"
    ).withColumn("shards", F.lit(shards))


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("low"), F.lit(shards)).cast("int")


def probe(hashes: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``hashes`` that the index holds, with ``documents`` and ``keeper``.

    A shard is one row, so hashes meet few large rows, and Spark splits a shard that many
    hashes probe.
    """
    high, low = "shiftrightunsigned(high, 1)", "shiftrightunsigned(low, 1)"
    return (
        hashes.withColumn("shard", _shard(shards))
        .join(index, "shard")
        .withColumn("bucket", F.expr(f"cast({low} % size(displace_x) as int)"))
        .withColumn(
            "slot",
            F.expr(
                f"cast(({high} % size(fingerprints) + cast(displace_x[bucket] as long)"
                f" * (shiftrightunsigned({low}, 8 + shift) % size(fingerprints)) + displace_y[bucket])"
                " % size(fingerprints) as int)"
            ),
        )
        .where("fingerprints[slot] = high")
        .select(*hashes.columns, F.expr("counts[slot]").alias("documents"), F.expr("keepers[slot]").alias("keeper"))
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs(doc_id, text, ...)`` with all columns and ``lines``, a struct of text (the lines
    kept), n_lines and n_dropped. See ``drop_repeated_lines``."""
    hashes = write_once(line_hashes(docs, min_chars), "line_hashes")
    index = build_index(hashes)
    first = index.select("shards").first()
    dropped = (
        probe(hashes, index.drop("shards"), first.shards if first else 1)
        .where("keeper < doc_id")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_list(F.struct("high", "low")).alias("dropped"))
    )
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        def kept() -> Iterator[tuple]:
            for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
                lines = stay = text.split(b"\n")
                if gone:
                    gone = {np.array([pair["high"], pair["low"]], "<i8").tobytes() for pair in gone}
                    keys = (line_key(line, min_chars) for line in lines)
                    stay = [line for line, key in zip(lines, keys) if key is None or key_hash(key) not in gone]
                yield b"\n".join(stay).decode("utf-8", "replace"), len(lines), len(lines) - len(stay)

        return structs(kept(), kind)

    return docs.join(dropped, F.coalesce(docs["doc_id"], F.lit(NO_ID)) == F.col("of_doc"), "left").select(
        *(docs[name] for name in docs.columns), keep(utf8(docs["text"]), F.col("dropped")).alias("lines")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove each repeated line from all documents but the one with the smallest doc_id.

    Takes ``docs(doc_id, text)``; other columns are ignored. A line counts when its key has
    at least ``min_chars`` code points and two or more documents hold it. Returns one row
    per row of ``docs``: doc_id, text (the lines kept, joined by line breaks), n_lines,
    n_dropped. NULL text is one empty line. Rows with the same doc_id count as one document,
    and rows without an id as one document after all others. Repeats inside the document
    that keeps a line stay.
    """
    return without_repeated_lines(docs.select("doc_id", "text"), min_chars).select("doc_id", "lines.*")
