"""What several corpus operators share: words, window hashes, tables written once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.session import new_work_dir

#: Stands for a missing document id wherever ids are compared: it comes after every real id.
NO_ID = 2**63 - 1

#: Odd multipliers of the two polynomial window hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and read it back.

    For intermediates that several branches read: the rows are computed once, and
    a lost executor costs a re-read instead of a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str | Column) -> Column:
    """Text as UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(found: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from tuples of Python values."""
    pending: list[tuple] = []
    size = 0
    for row in found:
        pending.append(row)
        size += 40 + sum(len(value) for value in row if isinstance(value, str | bytes))
        if size >= most_bytes:
            yield _batch(pending, schema)
            pending, size = [], 0
    if pending:
        yield _batch(pending, schema)


def _batch(values: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*values), schema)], schema=schema
    )


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every run of ``width`` consecutive words."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for at in range(width):
        out *= np.uint64(base)
        out += hashes[at : at + count]
    return out


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` in order, as an array of
    (start, end, found): code points from 0, end exclusive. The pattern must not match the
    empty string. Texts without a match are searched once only."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.split(text, pattern, -1),  # what stands before, between and after the matches
        found,
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("found")),
    )
    none = F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = (start + F.coalesce(F.char_length(item["found"]), F.lit(0))).cast("int")
        match = F.struct(start.cast("int").alias("start"), end.alias("end"), item["found"].alias("found"))
        return F.struct(
            end.alias("at"),
            F.when(item["found"].isNull(), state["matches"]).otherwise(F.concat(state["matches"], F.array(match))).alias("matches"),
        )

    located = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("matches")), step, lambda state: state["matches"])
    return F.when(text.rlike(pattern), located).otherwise(none)


def structs(values: Iterable[tuple], kind: pa.StructType) -> pa.Array:
    """An Arrow array of structs from tuples."""
    columns = list(zip(*values)) or [()] * kind.num_fields
    return pa.StructArray.from_arrays(
        [pa.array(column, kind.field(n).type) for n, column in enumerate(columns)], fields=list(kind)
    )
