"""Jobs on the offers of resellers, who hand the same cars on and disagree about them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions.text import is_usable_text, strip_whitespace
from feedmerge.plans.listing_analytics import parse_km
from feedmerge.session import reuse
from feedmerge.sources.tables import read_resale_feed
from feedmerge.spec import CAR_LISTINGS

#: What resellers claim about a car that doesn't change with time or place.
CLAIMED = ("BodyColorText", "BodyTypeText", "ConsumptionTotalText", "FirstRegMonth", "FirstRegYear", "TransmissionTypeText")

#: Sums of trust that differ by no more are equal: they depend on the order of adding.
SAME_TRUST = 1e-9


def latest_claims(feed: DataFrame, attributes: Sequence[str] = CLAIMED) -> DataFrame:
    """(chassis_no, attribute_name, supplier, value): what each supplier last said, trimmed and in lower case."""
    usable = feed.where(F.col("chassis_no").isNotNull() & F.col("attribute_name").isin(*attributes) & is_usable_text("attribute_value"))
    last = F.max(F.struct(*CAR_LISTINGS.order_columns, F.lower(strip_whitespace("attribute_value")).alias("value")))
    return usable.groupBy("chassis_no", "attribute_name", "supplier").agg(last.alias("last")).select(
        "chassis_no", "attribute_name", "supplier", F.col("last.value").alias("value")
    )


def choose_values(claims: DataFrame, trust: DataFrame) -> DataFrame:
    """For each car and attribute the value whose claimants are trusted most, on a tie the least text."""
    votes = claims.join(trust, "supplier").groupBy("chassis_no", "attribute_name", "value").agg(F.sum("trust").alias("trust"))
    # A car has as many votes here as there are different values, not claims.
    by_car = votes.groupBy("chassis_no", "attribute_name").agg(F.max("trust").alias("most"), F.collect_list(F.struct("trust", "value")).alias("votes"))
    best = F.filter("votes", lambda vote: vote["trust"] >= F.col("most") - SAME_TRUST)
    return by_car.select("chassis_no", "attribute_name", F.array_min(F.transform(best, lambda vote: vote["value"])).alias("choice"))


def trusted_values(claims: DataFrame, most_rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Weigh suppliers by how often they are right: (chosen values, trust by supplier).

    All suppliers start equal. Each round chooses values by trust, then a supplier's trust
    becomes the share of its claims that were chosen. Rounds end when no choice changes.

    What all suppliers of a car agree on is chosen in any case, so those claims are counted
    once and only disputed ones take part in the rounds.
    """
    place = ["chassis_no", "attribute_name"]
    spread = claims.groupBy(*place).agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    spread = reuse(spread)
    agreed = spread.where("least = greatest").select(*place, F.col("least").alias("choice"))
    disputed = reuse(claims.join(spread.where("least != greatest").select(*place), place))
    totals = claims.groupBy("supplier").agg(F.count(F.lit(1)).alias("claims"))
    open_claims = disputed.groupBy("supplier").agg(F.count(F.lit(1)).alias("open"))
    known = reuse(totals.join(open_claims, "supplier", "left").select("supplier", "claims", (F.col("claims") - F.coalesce("open", F.lit(0))).alias("right")))
    trust = known.select("supplier", F.lit(1.0).alias("trust"))
    choices = None
    for _ in range(most_rounds):
        chosen = reuse(choose_values(disputed, trust))
        if choices is not None:
            changed = chosen.join(choices.withColumnRenamed("choice", "before"), place).where("choice != before")
            if changed.isEmpty():
                break
        choices = chosen
        right = disputed.join(choices, place).where("value = choice").groupBy("supplier").agg(F.count(F.lit(1)).alias("won"))
        share = (F.col("right") + F.coalesce("won", F.lit(0))) / F.col("claims")
        trust = reuse(known.join(right, "supplier", "left").select("supplier", share.alias("trust")))
    return agreed.unionByName(choices), trust


def fuse_resold_cars(feed: DataFrame) -> DataFrame:
    """One record for each car with a claim, of the values that the most trusted suppliers claim."""
    choices, _ = trusted_values(reuse(latest_claims(feed)))
    values = (F.max(F.when(F.col("attribute_name") == name, F.col("choice"))).alias(name) for name in CLAIMED)
    return choices.groupBy("chassis_no").agg(*values)


def rising_fit(values: np.ndarray) -> np.ndarray:
    """The series that never falls with the least sum of squared differences from ``values``.

    Neighbours that violate the order are pooled into their mean, which may violate the order
    with the pool before, and so on.
    """
    pools: list[list[float]] = []  # sum and size
    for value in values.tolist():
        pools.append([value, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]:
            total, size = pools.pop()
            pools[-1][0] += total
            pools[-1][1] += size
    return np.repeat([total / size for total, size in pools], [size for _, size in pools])


def odometer_rollbacks(feed: DataFrame) -> DataFrame:
    """All readings of cars whose mileage falls from one reading to the next.

    ``fall`` is how much a reading is below the one before it, else 0. ``fitted_km`` is the
    nearest series that never falls. Lines that arrived twice count once. Only cars with a fall
    reach Python; a task holds the readings of a car, a few for each reseller that had it.
    """
    line = ["file_name", "line_no"]
    read = feed.where(F.col("chassis_no").isNotNull() & (F.col("attribute_name") == "Km")).withColumn("km", parse_km("attribute_value"))
    readings = read.where("km is not null").select("chassis_no", *line, "sent_at", "km").dropDuplicates(line)
    in_time = Window.partitionBy("chassis_no").orderBy("sent_at", *line)
    falls = readings.withColumn("fall", F.greatest(F.coalesce(F.lag("km").over(in_time) - F.col("km"), F.lit(0)), F.lit(0)))
    fallen = falls.withColumn("most", F.max("fall").over(Window.partitionBy("chassis_no"))).where("most > 0").drop("most")

    def fit(car: pd.DataFrame) -> pd.DataFrame:
        car = car.sort_values(["sent_at", *line])
        return car.assign(fitted_km=rising_fit(car["km"].to_numpy()))

    columns = "chassis_no long, file_name string, line_no long, sent_at timestamp, km long, fall long, fitted_km double"
    return fallen.groupBy("chassis_no").applyInPandas(fit, columns)


# ------------------------------------------------------------- queries


def run_odometer_rollbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odometer_rollbacks(read_resale_feed(spark, tables_dir))


def run_fuse_resold_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuse_resold_cars(read_resale_feed(spark, tables_dir))
