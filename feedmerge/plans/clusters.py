"""Duplicate cars across suppliers, and suppliers that resell the same cars.

A listing node is (supplier, listing_id). Its fingerprints are
(make, model, first registration year and month, mileage) of its typed rows,
with all parts present and mileage of at least 1000 km. Nodes sharing a
fingerprint describe the same physical car; clusters are the connected
components of that relation, found transitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.operators.graph import connected_components
from feedmerge.plans.listing_analytics import only_attributes, typed_listings
from feedmerge.session import reuse
from feedmerge.sources.tables import read_feed

MIN_KM = 1000


def listing_fingerprints(typed: DataFrame, min_km: int = MIN_KM) -> DataFrame:
    """Distinct (node, fingerprint) pairs of typed listings."""
    parts = ["make", "model_text", "first_reg_year", "first_reg_month", "km"]
    cond = F.col("listing_id").isNotNull() & (F.col("km") >= min_km)
    for p in parts:
        cond = cond & F.col(p).isNotNull()
    return (
        typed.where(cond)
        .select(
            F.struct("supplier", "listing_id").alias("node"),
            F.struct(*parts).alias("fingerprint"),
        )
        .distinct()
    )


def datable_listings(feed: DataFrame) -> DataFrame:
    """Typed listings with the attributes that a fingerprint needs; others stay NULL."""
    return typed_listings(only_attributes(feed, "FirstRegYear", "FirstRegMonth", "Km"))


def duplicate_car_clusters(typed: DataFrame, min_km: int = MIN_KM) -> DataFrame:
    """Nodes in clusters of two or more, with the cluster's least node and size."""
    pairs = reuse(listing_fingerprints(typed, min_km))
    # A fingerprint of one listing links nothing.
    shared = reuse(pairs.groupBy("fingerprint").count().where("count > 1").select("fingerprint"))
    labels = connected_components(pairs.join(shared, "fingerprint", "left_semi"), "node", "fingerprint")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select(
            F.col("node.supplier").alias("supplier"),
            F.col("node.listing_id").alias("listing_id"),
            F.col("label.supplier").alias("cluster_supplier"),
            F.col("label.listing_id").alias("cluster_id"),
            "cluster_size",
        )
    )


def supplier_overlap_components(clusters: DataFrame) -> DataFrame:
    """Suppliers linked by shared duplicate clusters, as connected components."""
    edges = clusters.select(
        "supplier", F.struct("cluster_supplier", "cluster_id").alias("cluster")
    ).distinct()
    labels = connected_components(edges, "supplier", "cluster")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_suppliers"))
    return labels.join(sizes.where(F.col("n_suppliers") >= 2), "label").select(
        "supplier", F.col("label").alias("component"), "n_suppliers"
    )


def run_duplicate_car_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_car_clusters(datable_listings(read_feed(spark, tables_dir)))


def run_supplier_overlap_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    clusters = duplicate_car_clusters(datable_listings(read_feed(spark, tables_dir)))
    return supplier_overlap_components(clusters)
