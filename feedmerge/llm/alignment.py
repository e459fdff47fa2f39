"""Align the tokens that two tokenizers give for the same text.

Both token sequences cover the same bytes. Where a token of each ends at the same byte, they
can be cut there, which gives the smallest groups of tokens that stand for the same bytes.
Most groups are one token against one, in long stretches in which the index of the second
sequence is that of the first plus a constant shift. The search probes such a stretch 1, 2, 4,
... tokens at a time, so it jumps over it; then it walks through the next irregular group,
which gives the new shift.

Two tokens are linked where their bytes overlap. How often the ids of two tokens are linked in
the whole corpus tells how well they translate into each other. The counts are not sent to
every document but to every chunk of documents, once for each pair of ids in the chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import rows, write_once
from feedmerge.llm.packing import TokenIds, token_bytes

#: Links after which a task closes a chunk of documents.
CHUNK_LINKS = 2_000_000

#: Words whose pieces a worker remembers.
CACHED_PIECES = 200_000


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token is the last of its group: it ends where one of the other tokenizer does."""
    ends_at = np.zeros((2, a_ends[-1] + 1), bool)
    ends_at[0, a_ends] = ends_at[1, b_ends] = True
    return ends_at[1, a_ends], ends_at[0, b_ends]


def stretches(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Cut two rising lists of token ends, which have the same last element, into groups.

    Yields (first, end, first, end, one_to_one): tokens of ``a`` and tokens of ``b``, and whether
    it is one of each.
    """
    first = other = 0
    for end, other_end in zip(*((np.flatnonzero(last) + 1).tolist() for last in group_ends(np.array(a), np.array(b)))):
        yield first, end, other, other_end, end - first == other_end - other == 1
        first, other = end, other_end


def overlapping(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens whose bytes overlap. Cut at all ends, each piece belongs to one token of each."""
    ends_at = np.zeros((2, a_ends[-1] + 1), bool)
    ends_at[0, a_ends] = ends_at[1, b_ends] = True
    of_a, of_b = ends_at[:, ends_at[0] | ends_at[1]]
    return np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b


class PieceIds(dict):
    """Ids of a piece tokenizer, as little-endian 32-bit numbers, with a cache of words.

    Where no piece holds a space after another character, none reaches across the space
    before a word, so the ids of a text are those of its words. Other models, and texts with
    several spaces in a row, are encoded whole.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def _encode(self, text: str) -> bytes:
        return np.array(self.model.encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self._encode(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        words = text.split(" ")
        if self.by_word and "" not in words:
            return b"".join(map(self.__getitem__, words))
        return self._encode(text)


class Spellings:
    """The bytes of all tokens of a vocabulary, in one array."""

    def __init__(self, tokens: list[bytes]):
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def ends(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray | None:
        """Where each token ends in the text, or None if the tokens don't spell the text."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if sizes.sum() != len(text):
            return None
        places = np.arange(len(text)) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return ends if np.array_equal(self.joined[places], text) else None


class Aligner:
    """Tokenizes texts with a byte-level and a piece tokenizer, and aligns the tokens."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.byte_level = TokenIds(byte_level_json, plain=True)
        self.pieces = PieceIds(piece_model)
        of_id = {number: token for token, number in self.byte_level.tokenizer.get_vocab().items()}
        self.a_spellings = Spellings([token_bytes(of_id.get(number, "")) for number in range(max(of_id) + 1)])
        self.b_spellings = Spellings([self._piece_bytes(number) for number in range(self.pieces.model.get_piece_size())])
        self.size = max(len(self.a_spellings.sizes), len(self.b_spellings.sizes))
        # Each id as it is written inside a group, as the last of A in it and as the last of B.
        self.names = np.array([f"{number}{mark}" for mark in ",|;" for number in range(self.size)], object)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.model.id_to_piece(number)
        if self.pieces.model.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple[int, int, int, np.ndarray, str]:
        """Tokens of each tokenizer, groups, links (both ids in one number) and the groups as text."""
        nothing = 0, 0, 0, np.zeros(0, np.int64), ""
        if not text:
            return nothing
        a_ids = np.frombuffer(self.byte_level.of(" " + text), "<u4")
        b_ids = np.frombuffer(self.pieces.of(text), "<u4")
        whole = np.frombuffer(b" " + text.encode(), np.uint8)
        a_ends, b_ends = self.a_spellings.ends(a_ids, whole), self.b_spellings.ends(b_ids, whole)
        if a_ends is None or b_ends is None:
            return nothing
        a_last, b_last = group_ends(a_ends, b_ends)
        groups = self._written(a_ids, b_ids, a_last, b_last)
        a_links, b_links = overlapping(a_ends, b_ends)
        linked = (a_ids[a_links].astype(np.int64) << 32) | b_ids[b_links].astype(np.int64)
        return len(a_ids), len(b_ids), int(a_last.sum()), linked, groups

    def _written(self, a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """The groups as text. Before a token come those before it and the other tokenizer's: for A
        of all earlier groups, for B of its own group too."""
        a_ends, b_ends = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_places = np.arange(len(a_ids)) + np.append(0, b_ends)[np.cumsum(a_last) - a_last]
        b_places = np.arange(len(b_ids)) + a_ends[np.cumsum(b_last) - b_last]
        names = np.empty(len(a_ids) + len(b_ids), np.int64)
        names[a_places] = a_ids + self.size * a_last
        names[b_places] = b_ids + 2 * self.size * b_last
        return "".join(self.names[names].tolist())[:-1]


_LOADED: dict[tuple[str, bytes], Aligner] = {}

_ALIGNED = pa.schema(
    [
        ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("n_links", pa.int64()), ("groups", pa.string()), ("low", pa.binary()), ("high", pa.binary()),
        ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ]
)


def _chunk(number: int, documents: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each document and one for the chunk's pairs of ids, the most frequent first.

    A document's links are places in the list of pairs. Their low 16 bits and the rest are
    kept apart, as the rest is mostly zeros and compresses well.
    """
    places, pairs = pd.factorize(np.concatenate(links))
    counts = np.bincount(places, minlength=len(pairs))
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    places = rank[places]
    low, high = (places & 0xFFFF).astype("<u2"), (places >> 16).astype("<u2")
    ends = np.cumsum([len(found) for found in links])
    values = [
        (number, *document, low[end - len(found) : end].tobytes(), high[end - len(found) : end].tobytes(), None, None)
        for document, found, end in zip(documents, links, ends)
    ]
    values.append((number, *[None] * 8, pairs[order], counts[order]))
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*values), _ALIGNED)], schema=_ALIGNED)


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """Align the tokens of every whole text of ``docs(doc_id, text)``; other columns are ignored.

    ``byte_level_json`` is the content of a byte-level BPE tokenizer file (A), ``piece_model``
    that of a sentencepiece model with byte fallback (B). As B puts a space before the text, A
    gets the text with a space before it. Strings of special tokens are ordinary text.

    Returns, for each document: doc_id; n_a, n_b, the tokens; n_groups; n_links, the pairs of
    overlapping tokens; groups, like ``a1,a2|b1;a3|b2``, in ids (with ``digest`` its SHA-256 in
    hex); n_best, the links whose pair of ids is the most frequent of all with this B id in the
    corpus, ties included; count_sum, the sum over the links of how often their pairs occur.

    NULL and empty texts, and texts that a tokenizer doesn't reproduce (it changes some
    characters), count as without tokens: zeros and an empty ``groups``. Rows that repeat an id
    each give a row. An empty table gives an empty result.
    """

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_level_json, piece_model
        aligner = _LOADED.get(key) or _LOADED.setdefault(key, Aligner(*key))
        number = TaskContext.get().partitionId() << 32
        documents, links, size = [], [], 0
        for doc_id, text in rows(batches):
            n_a, n_b, n_groups, linked, groups = aligner.align(text)
            if digest and groups:
                groups = hashlib.sha256(groups.encode()).hexdigest()
            documents.append((doc_id, n_a, n_b, n_groups, len(linked), groups))
            links.append(linked)
            size += len(linked) + len(groups) // 8
            if size >= CHUNK_LINKS:
                yield _chunk(number, documents, links)
                documents, links, size, number = [], [], 0, number + 1
        if documents:
            yield _chunk(number, documents, links)

    aligned = write_once(
        docs.select("doc_id", "text").mapInArrow(
            of_each,
            "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, low binary, high binary, "
            "pairs array<long>, counts array<long>",
        ),
        "aligned_tokens",
    )
    in_chunks = aligned.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "of"))
    in_chunks = in_chunks.select("chunk", "place", F.col("of.pairs").alias("pair"), F.col("of.counts").alias("count"))
    totals = write_once(in_chunks.groupBy("pair").agg(F.sum("count").alias("total")), "linked_ids")
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # One row for each id of B's vocabulary, whatever the corpus.
    highest = totals.groupBy(b_id.alias("b_id")).agg(F.max("total").alias("highest"))
    scored = totals.withColumn("b_id", b_id).join(F.broadcast(highest), "b_id")
    scored = scored.select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = in_chunks.join(scored, "pair").select(F.col("chunk").alias("in_chunk"), "place", "total", "best")
    documents = aligned.where("pairs is null").drop("pairs", "counts")
    return documents.groupBy("chunk").cogroup(answers.groupBy("in_chunk")).applyInArrow(
        _sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )


def _sum_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up what the chunk's pairs are worth over each document's links."""
    total = np.zeros(answers.num_rows, np.int64)
    best = np.zeros(answers.num_rows, np.int64)
    places = answers["place"].to_numpy()
    total[places] = answers["total"].to_numpy()
    best[places] = answers["best"].to_numpy()
    n_best, count_sum = [], []
    for low, high in zip(documents["low"], documents["high"]):
        links = np.frombuffer(high.as_buffer(), "<u2").astype(np.int64) << 16 | np.frombuffer(low.as_buffer(), "<u2")
        n_best.append(int(best[links].sum()))
        count_sum.append(int(total[links].sum()))
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
