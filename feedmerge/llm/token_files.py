"""Write tokenized documents as compact binary files, and read them back.

Ids are numbered anew by how often the corpus uses them, the most frequent first, so that most
take one byte. A document's ids take 1 to 4 bytes each, low byte first. Their sizes stand apart
from them, in control bytes that hold the sizes of four ids each, two bits an id. Decoding
looks up all control bytes in a table at once, which gives every id's place in the data.

A folder of token files holds

* ``ids``: a Parquet table (rank, id) of the ids in use;
* ``tokens``: files of blocks. A block holds consecutive documents, in ascending order of doc_id
  over the files by number and within them. It has a header (numbers of documents, control bytes
  and data bytes), each document's doc_id and number of ids, all control bytes, all data bytes
  and a line feed. Numbers are little-endian and take 8 bytes, numbers of ids 4. A document's
  control bytes are its own.

Spark writes and commits the files like a text table, so any store it can write to will do,
and a lost executor leaves no half file.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.llm.common import NO_ID, rows, write_once
from feedmerge.llm.packing import token_bytes

#: Average size of a file, ids in a block, and the most blocks in a file.
FILE_BYTES = 32_000_000
BLOCK_IDS = 1_000_000
FILE_BLOCKS = 100

#: Most words or parts of words whose ids a Python worker keeps, about 200 bytes each.
CACHED_WORDS = 500_000

#: Characters below this one belong to scripts whose letters all versions of Unicode agree on.
PLAIN = 0x530

#: Among them, combining marks and letters that may become other characters when texts are
#: normalized and lower-cased, and the capital sigma, whose lower case depends on its place.
CHANGING = "\u0300-\u036fȺȾΣ"

#: Most ids that a vocabulary may have: the ids in use are sent to every task.
MOST_IDS = 2_000_000

#: The sizes of the four ids that each control byte describes.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def _controls(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes of each document, and the place of each id's size among them all, in pairs of bits."""
    controls = -(-counts // 4)
    gaps = 4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts)
    return controls, np.arange(counts.sum()) + np.repeat(gaps, counts)


def encode_ids(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code the ids, below 2**32, of documents that have ``counts`` of them.

    Returns the control bytes and the data bytes of all documents, and how many of each a document has.
    """
    ids = ids.astype("<u4")
    sizes = 1 + (ids > 0xFF) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    controls, places = _controls(counts)
    pairs = np.zeros(4 * controls.sum(), np.uint8)
    pairs[places] = sizes - 1
    control = (pairs.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ids.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
    return control, data, controls, np.diff(ends, prepend=0)


def decode_ids(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ids that :func:`encode_ids` coded, of all documents."""
    sizes = SIZES[control].ravel()[_controls(counts)[1]]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    ids = data[starts].astype(np.uint32)
    for nth in range(1, 4):
        longer = np.flatnonzero(sizes > nth)
        ids[longer] |= data[starts[longer] + nth].astype(np.uint32) << np.uint32(8 * nth)
    return ids


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow column that cuts ``values`` into pieces of ``sizes`` bytes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), buffers).cast(pa.binary())


def _bytes(column: pa.Array) -> np.ndarray:
    """The bytes of all values of a binary column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


class PartIds(dict):
    """Token ids of the parts of words (letters, a digit, signs), in bytes, with a byte that no text has as end mark."""

    END = b"\xff"

    def __init__(self, merges):
        self.merges = merges

    def __missing__(self, part: str) -> bytes:
        found = array("I", self.merges._encode_single_piece(part.encode() + self.END)).tobytes()
        if len(part) < 100:
            self[part] = found
        return found


def _plain_pattern(pattern: str) -> re.Pattern:
    """A pattern with classes such as ``\\p{L}``, for texts of characters below ``PLAIN`` only, where
    the classes can be spelled out for the faster standard module."""
    import regex

    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(re.escape(char) for char in map(chr, range(PLAIN)) if regex.match(name, char))
        pattern = pattern.replace(f"[{name}]", f"[{members}]").replace(name, members)
    return re.compile(pattern)


class WordIds(dict):
    """Token ids of texts as little-endian 32-bit numbers, with a cache of words.

    A tokenizer that drops white space encodes each word by itself. For any other, whole texts
    are encoded. Byte-level tokenizers that lower-case and mark the ends of words have a faster
    encoder with the same result, for texts in plain scripts.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        one, two, both = self._encode(["a", "b", "a b"])
        self.by_word = both == one + two
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(tokenizer_json)
        steps = [step["type"] for name in ("normalizer", "pre_tokenizer") for step in (parts[name] or {}).get(f"{name}s", [{"type": None}])]
        self.parts = self.merges = None
        mark = parts["model"].get("end_of_word_suffix")
        if mark and steps[:3] == ["NFC", "Replace", "Lowercase"]:
            ranks = {}
            for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
                if token not in special:
                    word = token.removesuffix(mark)
                    ranks[token_bytes(word) + (PartIds.END if word != token else b"")] = rank
            self.parts = _plain_pattern(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
            self.merges = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
            self.part_ids = PartIds(self.merges)
            self.unusual = re.compile("|".join([f"[{CHANGING}{chr(PLAIN)}-\U0010ffff]", *map(re.escape, special)]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _plain(self, text: str) -> bytes:
        normal = text if text.isascii() else unicodedata.normalize("NFC", text)
        return b"".join(map(self.part_ids.__getitem__, self.parts.findall(normal.lower())))

    def __missing__(self, word: str) -> bytes:
        found = self._plain(word) if self.merges and not self.unusual.search(word) else self._encode([word])[0]
        if len(word) < 100:
            self[word] = found
        return found

    def of(self, text: str) -> bytes:
        if len(self) + (len(self.part_ids) if self.merges else 0) > CACHED_WORDS:
            self.clear()
            if self.merges:
                self.part_ids.clear()
        if self.merges and not self.unusual.search(text):
            return self._plain(text)
        return b"".join(map(self.__getitem__, text.split(" "))) if self.by_word else self._encode([text])[0]


_LOADED: dict[str, WordIds] = {}


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(doc_id, count, control, data): the coded ids of whole texts, each followed by ``end_id``. NULL text is empty."""
    end = np.array([end_id], "<u4").tobytes()

    def coded(doc_ids: list[int], ids: list[bytes]) -> pa.RecordBatch:
        counts = np.array([len(one) // 4 for one in ids])
        control, data, controls, sizes = encode_ids(np.frombuffer(b"".join(ids), "<u4"), counts)
        columns = [pa.array(doc_ids, pa.int64()), pa.array(counts), _binaries(control, controls), _binaries(data, sizes)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "count", "control", "data"])

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _LOADED.get(tokenizer_json) or _LOADED.setdefault(tokenizer_json, WordIds(tokenizer_json))
        doc_ids, ids, size = [], [], 0
        for doc_id, text in rows(batches):
            doc_ids.append(doc_id)
            ids.append(encoder.of(text) + end)
            size += len(ids[-1])
            if size >= 4 * BLOCK_IDS:
                yield coded(doc_ids, ids)
                doc_ids, ids, size = [], [], 0
        if ids:
            yield coded(doc_ids, ids)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        of_each, "doc_id long, count long, control binary, data binary"
    )


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of documents with about as many ids as a block, and their ids."""
    for batch in batches:
        blocks = np.cumsum(batch["count"].to_numpy()) // BLOCK_IDS
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for first, last in zip(cuts, cuts[1:]):
            if first < last:
                run = batch.slice(first, last - first)
                yield run, decode_ids(_bytes(run["control"]), _bytes(run["data"]), run["count"].to_numpy())


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(0, np.int64)
    for _, ids in _decoded(batches):
        found = np.bincount(ids, minlength=len(uses))
        found[: len(uses)] += uses
        uses = found
    used = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["id", "uses"])


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1) -> None:
    """Tokenize ``docs(doc_id, text)`` and write the token files to the new folder ``path``.

    Other columns are ignored. A document's ids are those of its whole text, then ``end_id``;
    NULL text is empty. Documents without an id come last; those that share one stand next to
    each other. An empty table gives files without documents.
    """
    spark = docs.sparkSession
    tokens = write_once(token_ids(docs, tokenizer_json, end_id), "token_ids")
    used = tokens.select("count", "control", "data").mapInArrow(_count_ids, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    # One row for each id of the vocabulary in use, whatever the corpus.
    by_use = used.orderBy(F.desc("uses"), "id").limit(MOST_IDS + 1).collect()
    if len(by_use) > MOST_IDS:
        raise ValueError(f"more than {MOST_IDS} different ids")
    ids = np.array([row.id for row in by_use], np.int64)
    spark.createDataFrame(
        pa.table({"rank": pa.array(range(len(ids)), pa.int64()), "id": pa.array(ids)}), "rank long, id long"
    ).coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(ids.max(initial=0) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, ids in _decoded(batches):
            counts = run["count"].to_numpy()
            control, data, *_ = encode_ids(ranks[ids], counts)
            header = np.array([len(counts), len(control), len(data)], "<i8")
            parts = header, run["doc_id"].to_numpy().astype("<i8"), counts.astype("<u4"), control, data
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(part.tobytes() for part in parts)])], ["block"])

    size = tokens.agg(F.sum(F.length("data"))).first()[0] or 0
    numbered = tokens.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    in_order = numbered.repartitionByRange(size // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    # A string column may hold any bytes: the text writer passes them on as they are.
    lines = in_order.mapInArrow(blocks, "block binary").select(F.col("block").cast("string").alias("value"))
    lines.write.option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/tokens")


def _blocks(files: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(path, doc_ids, counts, control bytes, data bytes) of each block in files of (path, content)."""
    for batch in files:
        for path, content in zip(*batch.columns):
            content, at = content.as_buffer(), 0
            while at < len(content):
                documents, controls, size = np.frombuffer(content, "<i8", 3, at).tolist()
                at += 24
                found = [str(path)]
                for kind, number in (("<i8", documents), ("<u4", documents), ("u1", controls), ("u1", size)):
                    found.append(np.frombuffer(content, kind, number, at))
                    at += found[-1].nbytes
                yield tuple(found)
                at += 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: doc_id, start (ids of all documents before it), n_tokens
    and token_ids (little-endian 32-bit numbers)."""
    ids = np.array([row.id for row in spark.read.parquet(f"{path}/ids").orderBy("rank").limit(MOST_IDS).collect()], "<u4")
    files = spark.read.format("binaryFile").load(f"{path}/tokens").select("path", "content")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, counts, *_ in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([int(counts.sum())])], ["path", "total"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start = None, 0
        for name, doc_ids, counts, control, data in _blocks(batches):
            now, start = name, start if name == now else 0
            counts = counts.astype(np.int64)
            found = ids[decode_ids(control, data, counts)]
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            columns = [pa.array([name] * len(counts)), pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(starts), pa.array(counts)]
            columns.append(_binaries(found.view(np.uint8), 4 * counts))
            yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "start", "n_tokens", "token_ids"])

    # Files are numbered by task and, within a task, in the order of writing.
    number = F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", 1).cast("long")
    part = F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", 2).cast("long")
    earlier = Window.orderBy(number, part).rowsBetween(Window.unboundedPreceding, -1)
    # One row a file of many megabytes: few enough for one task. Written, so that Spark knows the size and can broadcast it.
    totals = files.mapInArrow(count, "path string, total long").groupBy("path").agg(F.sum("total").alias("total"))
    before = write_once(totals.select("path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")), "file_starts")
    documents = files.mapInArrow(decode, "path string, doc_id long, start long, n_tokens long, token_ids binary")
    return documents.join(before, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids")
