"""Find documents that contain benchmark items, exactly or with a few edits.

An item with an error budget of k edits is split into k + 1 pieces. Wherever a text has the
item with at most k edits, at least one piece is untouched (pigeonhole). One pass over the
text with an Aho-Corasick automaton finds all pieces of all items; around each hit, Myers'
bit-parallel algorithm computes the least edit distance between the item and any passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed, as a share of an item's characters.
ERROR_RATE = 0.05

#: Shorter items resemble other texts by chance. They are found as whole words without edits only.
LEAST_CHARS = 30

#: Characters of benchmark items that a pass over the documents searches for.
BLOCK_CHARS = 4_000_000


def normalize(text: str) -> str:
    """Case and white space don't matter."""
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length that make up ``item``, with their starts."""
    bounds = [len(item) * n // (budget + 1) for n in range(budget + 2)]
    for start, end in zip(bounds, bounds[1:]):
        yield start, item[start:end]


def least_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any passage of ``text`` (Myers, 1999).

    Bit n of the numbers describes row n of the usual matrix: whether the value rises
    (``up``) or falls (``down``) there against the row above.
    """
    where: dict[str, int] = {}
    for n, character in enumerate(item):
        where[character] = where.get(character, 0) | 1 << n
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    least = distance
    for character in text:
        equal = where.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises = down | ~(diagonal | up) & full
        falls = up & diagonal
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
        rises, falls = rises << 1 & full, falls << 1 & full
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        least = min(least, distance)
    return least


class ItemFinder:
    """Finds the items of a block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_chars: int):
        import ahocorasick

        self.least_chars = least_chars
        self.items = [(item_id, text, int(error_rate * len(text)) if len(text) >= least_chars else 0) for item_id, text in items]
        starts: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for start, piece in pieces(text, budget):
                starts.setdefault(piece, []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in starts.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """(item_id, edits) for each item that ``text`` has within the item's budget."""
        text = normalize(text)
        least: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for n, start in places:
                _, item, budget = self.items[n]
                begin = end + 1 - length - start  # where the item would begin without edits before
                if least.get(n) == 0 or (n, begin) in tried:
                    continue
                tried.add((n, begin))
                if len(item) < self.least_chars and (text[max(0, begin - 1) : begin].isalnum() or text[end + 1 : end + 2].isalnum()):
                    continue
                passage = text[max(0, begin - budget) : begin + len(item) + budget]
                distance = 0 if item in passage else least_distance(item, passage)
                if distance <= budget:
                    least[n] = min(distance, least.get(n, distance))
        for n, distance in least.items():
            yield self.items[n][0], distance


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The normalized items in blocks of bounded size, however large the benchmark is."""
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        text = normalize(row.text)
        if not text:
            continue
        if size + len(text) > block_chars and block:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, least_chars: int = LEAST_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs(text, ...)`` with all columns and ``leaks``, an array of (item_id, edits). See
    ``find_leaks``."""

    def search(block: list[tuple[int, str]]) -> Column:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

        @F.arrow_udf("array<struct<item_id: long, edits: int>>")
        def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = ItemFinder(block, error_rate, least_chars)
            for texts in batches:
                found = ([{"item_id": item, "edits": edits} for item, edits in finder.find(text)] for text in texts.to_pylist())
                yield pa.array(list(found), kind)

        return leaks(F.coalesce(F.col("text"), F.lit("")))

    none = F.expr("cast(array() as array<struct<item_id: long, edits: int>>)")
    found = [search(block) for block in item_blocks(benchmark, block_chars)]
    return docs.withColumn("leaks", F.concat(none, *found))


def find_leaks(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """(doc_id, item_id, edits) for each item of ``benchmark(item_id, text)`` that a row of
    ``docs(doc_id, text)`` contains with at most ``error_rate`` edits per character.

    Other columns are ignored. Case and white space don't matter; ``edits`` is the least
    distance found. Items of fewer than ``least_chars`` characters count only where they stand
    unchanged between characters that are neither letters nor digits. Empty and NULL items are
    not searched for, and NULL texts contain nothing. Repeated rows give repeated results.
    """
    return with_leaks(docs.select("doc_id", "text"), benchmark, **limits).select("doc_id", F.inline("leaks"))
