"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, that is 8 byte positions. Two fingerprints that differ in at
most ``max_bits`` bits agree in at least ``8 - max_bits`` of these bytes. The inverted
index therefore has one posting list for each choice of that many positions and their
values: fingerprints in one list share the guaranteed minimum of positional bytes, and
every pair within the distance meets in at least one list. What remains is to verify the
distance in the other bytes.

A list cannot outgrow the values of the open bytes (65,536 for two bits), however large
the corpus or a group of copies is. Inside a list no pairs are written: each fingerprint
is attached to its linked cluster, and the clusters of all lists are joined into
connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import NO_ID, in_batches, rows, utf8, write_once
from feedmerge.operators.graph import connected_components

SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set when more
    than half of all shingle hashes have it. A text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[start:] for start in range(shingle_words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in_most = 2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)
    return int(np.packbits(set_in_most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for each row of ``docs(doc_id, text)``; NULL text is empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64())

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(utf8("text")).alias("fingerprint"))


def linked_clusters(members: list[int], max_bits: int) -> Iterator[list[int]]:
    """Clusters of two or more numbers connected by steps of at most ``max_bits`` bits.

    ``members`` differ in a few bytes only. A number looks for its neighbours either
    among the members left or by flipping the open bits, whichever is less work.
    """
    left = set(members)
    differing = 0
    for member in members:
        differing |= member ^ members[0]
    open_bits = [1 << bit for bit in range(64) if differing >> bit & 1]
    flips = [sum(chosen) for size in range(1, max_bits + 1) for chosen in combinations(open_bits, size)]
    while left:
        cluster = [left.pop()]
        for member in cluster:
            if len(left) <= len(flips):
                near = [other for other in left if (other ^ member).bit_count() <= max_bits]
            else:
                near = [member ^ flip for flip in flips if member ^ flip in left]
            left.difference_update(near)
            cluster.extend(near)
        if len(cluster) > 1:
            yield cluster


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, label) for the distinct ``prints(fingerprint)`` that have a link;
    connected fingerprints have the same label."""
    masks = [
        sum(0xFF << 8 * position for position in chosen)
        for chosen in combinations(range(8), 8 - max_bits)
    ]
    signed = [mask - 2**64 if mask >> 63 else mask for mask in masks]
    lists = (
        prints.select(
            "fingerprint",
            F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))).alias("positions", "bytes"),
        )
        .groupBy("positions", "bytes")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("positions", "members")
    )
    schema = pa.schema([("fingerprint", pa.int64()), ("positions", pa.int32()), ("first", pa.int64())])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for positions, members in rows(batches):
                for cluster in linked_clusters([member % 2**64 for member in members], max_bits):
                    as_signed = [member - 2**64 if member >> 63 else member for member in cluster]
                    first = min(as_signed)
                    for member in as_signed:
                        yield member, positions, first

        return in_batches(found(), schema)

    clusters = lists.mapInArrow(verified, "fingerprint long, positions int, first long").select(
        "fingerprint", F.struct("positions", "first").alias("cluster")
    )
    return connected_components(clusters, "fingerprint", "cluster")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes ``docs(doc_id, text)``; other columns are ignored. Returns one row per row of
    ``docs``: doc_id, text_hash, fingerprint (signed 64-bit), component_id (the smallest
    doc_id of the group; the document's own where it has no partner). Empty and NULL texts
    have fingerprint 0 and are grouped like any other. Rows without an id belong to their
    group but never name it; ``label`` tells groups apart where rows share an id. An empty
    table gives an empty result.
    """
    prints = write_once(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_once(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    labels = link_fingerprints(distinct.select("fingerprint"), max_bits)
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    named = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    groups = write_once(labelled.join(named, "label").select("fingerprint", "label", "component_id"), "fingerprint_groups")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "label")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs(doc_id, text, ...)`` with all columns, but only one row of each group: that of
    the smallest doc_id. Rows without an id stay only where all of their group lack one."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("first_id"), F.col("text_hash").alias("first_hash")))
    firsts = groups.groupBy("label").agg(first.alias("first")).select("first.*")
    keyed = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(NO_ID)), "_hash": F.xxhash64("text")})
    return (
        keyed.join(firsts, (F.col("_id") == F.col("first_id")) & (F.col("_hash") == F.col("first_hash")), "left_semi")
        .dropDuplicates(["_id", "_hash"])
        .select(*docs.columns)
    )
