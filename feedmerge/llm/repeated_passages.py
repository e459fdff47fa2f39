"""Remove passages that repeat across documents, by fixed-length windows of words.

Every window of consecutive words gets two Rabin-Karp hashes. One deals the windows to
shards, the other identifies them there, so that the two together tell windows apart even
in a corpus of 10**13 words. A window is repeated in a document if another document with a
smaller id has it too; the repeated windows of a document merge into maximal intervals of
words, which are removed.

A task first compares the windows of its own documents. Of equal ones only the one of the
smallest document goes on to a shard, so a passage that a third of the corpus holds reaches
its shard once per task, not once per document. Windows travel packed: for a shard, one row
holds arrays of document keys, word positions and hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import BASES, NO_ID, in_batches, rows, utf8, window_hashes, word_hashes

#: Windows that a task compares and packs at a time, and windows in a shard, on average.
TASK_WINDOWS = 2_000_000
SHARD_WINDOWS = 2_000_000

#: Bytes of text that are restored together with their marks, on average.
BLOCK_BYTES = 8_000_000

PACKED = pa.schema([("part", pa.int32()), ("count", pa.int32()), ("places", pa.binary()), ("hashes", pa.binary())])
PACKED_SQL = "part int, count int, places binary, hashes binary"


def _squeeze(*columns: np.ndarray) -> bytes:
    """Columns of numbers, sorted as they are, as differences and compressed."""
    steps = [np.diff(column, prepend=np.int64(0)) for column in columns]
    planes = np.concatenate(steps).astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _restore(data: bytes, count: int, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 8 * count * columns, codec="zstd"), np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(planes.T).view("<i8").reshape(columns, count)
    return list(np.cumsum(steps, axis=1))


def _places(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, text checksums and word positions of all rows of ``PACKED``."""
    found = [_restore(places, count, 3) for count, places in zip(packed["count"].to_pylist(), packed["places"].to_pylist())]
    return tuple(np.concatenate([np.zeros(0, np.int64), *(columns[k] for columns in found)]) for k in range(3))


def _pack(part: np.ndarray, doc: np.ndarray, tag: np.ndarray, at: np.ndarray, hashes: np.ndarray | None = None) -> Iterator[tuple]:
    """A row of ``PACKED`` for each part."""
    order = np.argsort(part.astype(np.int16) if np.abs(part).max(initial=0) < 2**15 else part, kind="stable")
    part = part[order]
    bounds = [*np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part)] if len(part) else []
    for start, stop in zip(bounds, bounds[1:]):
        own = order[start:stop]
        yield int(part[start]), int(stop - start), _squeeze(doc[own], tag[own], at[own]), b"" if hashes is None else hashes[own].tobytes()


def _owners(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document with the same hash."""
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    owner = np.empty_like(doc)
    if len(order):
        least = np.minimum.reduceat(doc[order], starts)
        owner[order] = np.repeat(least, np.diff(np.r_[starts, len(order)]))
    return owner


def _compare_in_task(docs: DataFrame, window: int, shards: int, blocks: int) -> DataFrame:
    """Windows that a shard must judge (part: the shard), and places already known to be
    repeated (part: -1 - block of documents)."""

    def packed(held: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple]:
        lengths = [len(words) - window + 1 for _, _, words in held]
        doc, tag = (np.repeat(np.array([row[k] for row in held], np.int64), lengths) for k in (0, 1))
        at = np.concatenate([np.arange(n, dtype=np.int64) for n in lengths])
        low, high = (np.concatenate([window_hashes(words, window, base) for _, _, words in held]) for base in BASES)
        repeated = _owners(low ^ high, doc) < doc
        shard = ((high >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        open_ = ~repeated
        yield from _pack(shard[open_], doc[open_], tag[open_], at[open_], low[open_])
        yield from _pack(-1 - doc[repeated] % blocks, doc[repeated], tag[repeated], at[repeated])

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            held, size = [], 0
            for doc_id, text in rows(batches):
                words = text.split()
                if len(words) >= window:
                    held.append((doc_id, crc32(text), word_hashes(words)))
                    size += len(words)
                if size >= TASK_WINDOWS:
                    yield from packed(held)
                    held, size = [], 0
            if held:
                yield from packed(held)

        return in_batches(found(), PACKED)

    return docs.mapInArrow(of_each, PACKED_SQL)


def _compare_in_shard(packed: DataFrame, blocks: int) -> DataFrame:
    """The places of all repeated windows, packed by block of documents (part: the block)."""

    def of_part(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table.set_column(0, "part", pa.array([-1 - key[0].as_py()] * len(table), pa.int32()))
        doc, tag, at = _places(table)
        repeated = _owners(np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64), doc) < doc
        marks = _pack(doc[repeated] % blocks, doc[repeated], tag[repeated], at[repeated])
        return pa.Table.from_batches(in_batches(marks, PACKED), PACKED)

    return packed.groupBy("part").applyInArrow(of_part, PACKED_SQL)


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove words covered by a window that also starts in a document with a smaller id.

    Takes ``docs(doc_id, text)``; other columns are ignored. Words are split at ASCII white
    space and compared unchanged; windows are judged on the input, not on what is left.
    Returns one row per row of ``docs``: doc_id, text (the words kept, joined by single
    spaces), n_words, n_removed. NULL text has no words. Rows with the same id never remove
    each other's words; rows without an id come after all others. An empty table gives an
    empty result.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), utf8("text").alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first().bytes
    shards = size // (6 * SHARD_WINDOWS) + 1
    blocks = size // BLOCK_BYTES | 1  # odd: ids with an even stride still spread
    marks = _compare_in_shard(_compare_in_task(docs, window, shards, blocks), blocks)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def without_marked(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, tag, at = _places(marks)
        order = np.argsort(doc, kind="stable")
        doc, tag, at = doc[order], tag[order], at[order]

        def kept() -> Iterator[tuple]:
            for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
                words = stay = text.split()
                own = slice(np.searchsorted(doc, doc_id), np.searchsorted(doc, doc_id, "right"))
                starts = at[own][tag[own] == crc32(text)] if own.stop > own.start else at[:0]
                if len(starts):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    stay = [words[n] for n in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                yield None if doc_id == NO_ID else doc_id, b" ".join(stay).decode("utf-8", "replace"), len(words), len(words) - len(stay)

        return pa.Table.from_batches(in_batches(kept(), schema), schema)

    return (
        docs.withColumn("part", F.pmod("doc_id", F.lit(blocks)).cast("int"))
        .groupBy("part")
        .cogroup(marks.groupBy("part"))
        .applyInArrow(without_marked, "doc_id long, text string, n_words long, n_removed long")
    )
