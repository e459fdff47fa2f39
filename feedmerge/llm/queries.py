"""Each corpus operator applied to the tables in a folder, with production parameters.

The queries return digests (counts, hashes, spans) of what the operators return, so that
results can be compared without keeping texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm import (
    alignment,
    contamination,
    credentials,
    extraction,
    line_duplicates,
    near_duplicates,
    packing,
    privacy,
    quality,
    repeated_passages,
    token_files,
    urls,
)
from feedmerge.llm.common import write_once
from feedmerge.session import new_work_dir


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by form, and where they are."""
    found = credentials.find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    by_form = credentials.KINDS[:3]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(F.filter("secrets", credentials.is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in by_form),
        F.sha2(listed(F.filter("secrets", credentials.is_kind(*by_form))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to crawl or keep each page, by its URL."""
    return urls.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))


def replace_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    secret = os.environ.get("SURROGATE_KEY", "feedmerge")
    return privacy.replace_personal_data(spark.read.parquet(f"{tables}/documents.parquet"), secret)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash."""
    groups = near_duplicates.near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    kept = line_duplicates.drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every tokenized document in the training sequences."""
    return packing_plan(spark.read.parquet(f"{tables}/documents.parquet"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Token pieces with their places; a checksum stands for the ids."""
    pieces = packing.token_pieces(docs, tokenizer_file())
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(write_once(pieces, "token_pieces"))


def deduplicate_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    kept = repeated_passages.drop_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality signals of every document, and whether it is kept."""
    judged = quality.judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
    return judged.select("doc_id", *quality.SIGNALS, "base_failed", "kept", *quality.DISTANCES)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document contains."""
    read = spark.read.parquet
    return contamination.find_leaks(read(f"{tables}/documents.parquet"), read(f"{tables}/benchmark.parquet"))


def extract_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = extraction.extract_articles(spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def align_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = alignment.align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(), model, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def write_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in token files, and a checksum of its ids, as read back from them."""
    path = new_work_dir(spark, "token_files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
