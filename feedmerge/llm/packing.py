"""Tokenize documents and pack them into training sequences of fixed capacity.

Packing is best-fit in bulk-synchronous rounds, from the longest pieces to the shortest.
Pieces of one length are interchangeable, and so are sequences with the same gap, so a
round works on sorted classes with counts instead of single rows: there are never more
classes than tokens in a sequence. A round sends all pieces of a length to the successor
gap, the smallest that holds them; where there are more pieces than room, the lowest ranks
go first and the rest take the next gap; then the gaps are updated. The rounds yield runs
("pieces of this length, ranks r to r + n, go to sequences s to s + n"), and Spark gives
every piece its rank and its place from the runs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.llm.common import in_batches, rows, write_once

#: Most words whose ids a Python worker keeps.
CACHED_WORDS = 1_000_000

#: Most pieces of one length that one task ranks, on average.
RANKED_ROWS = 1_000_000

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space too long for the faster of two equal encoders, whose pattern search runs out of stack.
LONG_SPACE = re.compile(r"\s{10000}")

# A byte-level vocabulary writes each byte as a character: printable ones as themselves, the
# others in order from code point 256.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [byte for byte in range(256) if byte not in _SHOWN]
_TO_BYTE = {chr(byte): byte for byte in _SHOWN} | {chr(256 + n): byte for n, byte in enumerate(_HIDDEN)}


def token_bytes(token: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return bytes(_TO_BYTE[c] for c in token)


class TokenIds(dict):
    """Token ids of texts, as little-endian 32-bit numbers, with a cache of words.

    A byte-level tokenizer never merges across a space that stands before a word. The ids
    of a text are therefore those of its words, each with the space before it; the dict
    holds them by word. Texts with other white space after a space are split by pattern.
    With ``plain``, the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [] if plain else added
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {token_bytes(token): rank for token, rank in vocabulary.items() if token not in added}
        self.merges = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        if any(token in text for token in self.special) or (len(text) > 10_000 and LONG_SPACE.search(text)):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merges.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("white space after a space")
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self._encode(" " + word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        first, *others = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, others))
        except ValueError:
            return b"".join(map(self._encode, re.split(r"(?<=\S)(?= \S)", text)))


_LOADED: dict[str, TokenIds] = {}


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts and cut those that exceed a sequence.

    Takes ``docs(doc_id, text)``; other columns are ignored. ``tokenizer_json`` is the
    content of a byte-level BPE tokenizer file. A document's tokens are its ids and then
    ``end_id``. More than ``capacity`` tokens are cut into pieces of ``capacity``, of which
    the first may be shorter. Returns doc_id, piece (from 0), start (tokens before it),
    length, token_ids (little-endian 32-bit numbers). NULL text is empty: one token.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())]
    )
    end = np.array([end_id], "<u4").tobytes()

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _LOADED.get(tokenizer_json) or _LOADED.setdefault(tokenizer_json, TokenIds(tokenizer_json))

        def found() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                ids = encoder.of(text) + end
                count = len(ids) // 4
                starts = [0, *range(count % capacity or capacity, count, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], count])):
                    yield doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]

        return in_batches(found(), schema)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        of_each, "doc_id long, piece int, start long, length long, token_ids binary"
    )


def best_fit_runs(pieces: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces, counted by length, in as few sequences as best-fit takes.

    Returns runs (length, first_rank, count, first_sequence, offset): of the pieces of this
    length, those ranked ``first_rank`` and after go, one each, to ``count`` consecutive
    sequences, at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []  # sorted sizes of gaps that some sequence has
    having: dict[int, deque] = defaultdict(deque)  # by gap: (first sequence, sequences)
    opened = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not having[gap]:
                insort(gaps, gap)
            having[gap].append((first, count))

    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, room = having[gap].popleft()
                if not having[gap]:
                    gaps.pop(at)
            else:
                gap, first, room = capacity, opened, -(-left // (capacity // length))
                opened += room
            # Best-fit returns to the same sequence while the piece fits: fill `each` at a time.
            each = gap // length
            full = min(room, left // each)
            rest = min(left - full * each, each) if full < room else 0
            for nth in range(each):
                if full:
                    runs.append((length, rank, full, first, capacity - gap + nth * length))
                    rank += full
            for nth in range(rest):
                runs.append((length, rank, 1, first + full, capacity - gap + nth * length))
                rank += 1
            left -= full * each + rest
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, 1 if rest else 0)
            used = full + (1 if rest else 0)
            leave(gap, first + used, room - used)
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces(doc_id, piece, length, ...)``.

    Sequences are filled from offset 0 without holes and hold at most ``capacity`` tokens.
    ``pieces`` should be a written table, as it is read several times. Its other columns
    stay. An empty table gives an empty result.
    """
    slices = pieces.count() // RANKED_ROWS + 1
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = write_once(sliced.groupBy("length", "_slice").count(), "piece_lengths")
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit_runs(counts, capacity),
        "length long, _first_rank long, _count long, _first_sequence long, _offset long",
    )
    in_slice = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    ranked = (
        sliced.withColumn("_nth", F.row_number().over(in_slice) - 1)
        .join(before, ["length", "_slice"])
        .withColumn("_rank", F.col("_nth") + F.col("_before"))
    )
    in_run = (F.col("_rank") >= F.col("_first_rank")) & (F.col("_rank") < F.col("_first_rank") + F.col("_count"))
    # The runs number at most the pairs of a length and a gap, whatever the input's size.
    return (
        ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & in_run)
        .select(
            *pieces.columns,
            (F.col("_first_sequence") + F.col("_rank") - F.col("_first_rank")).alias("sequence_id"),
            F.col("_offset").alias("offset"),
        )
    )
