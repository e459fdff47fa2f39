"""Translate colour words that the code table misses only because they are misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import blank_to_null, first_token
from feedmerge.operators.spelling import similar_words
from feedmerge.session import reuse
from feedmerge.sources.tables import read_color_codes, read_feed, read_resale_feed
from feedmerge.spec import CAR_LISTINGS


def translate_misspelled(values: DataFrame, codes: DataFrame, distance: int = 2) -> DataFrame:
    """One row per first word of ``values(value)`` that no code has but some code nearly has.

    ``distance``: that of the nearest codes, ``germans``: those codes; ``english``: their
    translation if they share one, else NULL; ``n_rows``: the rows with this word. Upper and
    lower case don't differ.
    """
    tokens = values.select(F.lower(first_token(blank_to_null("value"))).alias("token")).where("token is not null")
    counted = reuse(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_rows")))
    usable = codes.where("german is not null and english is not null").select(F.lower("german").alias("german"), "english").distinct()
    known = reuse(usable.groupBy("german").agg(F.collect_set("english").alias("meanings")))
    words = counted.select(F.col("token").alias("word"))
    near = similar_words(words, known.select(F.col("german").alias("known_word")), distance)
    with_meaning = near.join(known, near.known_word == known.german)
    # A word has few neighbours: at most the codes within the distance.
    by_word = with_meaning.groupBy("word").agg(
        F.min("distance").alias("distance"), F.collect_list(F.struct("german", F.col("distance").alias("away"), "meanings")).alias("near")
    )
    nearest = by_word.where("distance > 0").withColumn("near", F.filter("near", lambda code: code["away"] == F.col("distance")))
    meanings = F.array_distinct(F.flatten("near.meanings"))
    return nearest.join(counted, nearest.word == counted.token).select(
        "token",
        "distance",
        F.sort_array("near.german").alias("germans"),
        F.when(F.size(meanings) == 1, F.get(meanings, F.lit(0))).alias("english"),
        "n_rows",
    )


def run_translate_misspelled_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelled colour words of both feeds."""
    colors = [
        feed.where(F.col("attribute_name") == CAR_LISTINGS.color_column).select(F.col("attribute_value").alias("value"))
        for feed in (read_feed(spark, tables_dir), read_resale_feed(spark, tables_dir))
    ]
    return translate_misspelled(colors[0].unionByName(colors[1]), read_color_codes(spark, tables_dir))
