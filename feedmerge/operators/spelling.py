"""Find known words that differ from a word by a few typing mistakes.

Two words within ``distance`` insertions, deletions and replacements have a common remainder
after deleting at most that many characters from each. Words are joined on these remainders, so
no word is compared with all known words, and the distance of those that meet is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_less(word: Column) -> Column:
    """The word without each of its characters in turn."""
    places = F.when(F.char_length(word) > 0, F.sequence(F.lit(1), F.char_length(word)))
    shorter = F.transform(places, lambda at: F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.char_length(word))))
    return F.coalesce(shorter, F.array().cast("array<string>"))


def remainders(word: Column, distance: int) -> Column:
    """The word and all that is left of it after deleting up to ``distance`` characters."""
    found = F.array(word)
    for _ in range(distance):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, _one_less))))
    return found


def similar_words(words: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """(word, known_word, distance) for all pairs of ``words(word)`` and ``known(known_word)``
    within ``distance``, the equal ones included. Both hold each word once, without NULLs.

    Words too long to be near a known word are left out before their remainders are made.
    """
    longest = known.agg(F.max(F.char_length("known_word")).alias("longest"))
    near = words.join(F.broadcast(longest), F.char_length("word") <= F.col("longest") + distance)
    ours = near.select("word", F.explode(remainders(F.col("word"), distance)).alias("remainder"))
    theirs = known.select("known_word", F.explode(remainders(F.col("known_word"), distance)).alias("remainder"))
    met = ours.join(theirs, "remainder").select("word", "known_word").distinct()
    return met.withColumn("distance", F.levenshtein("word", "known_word")).where(F.col("distance") <= distance)
