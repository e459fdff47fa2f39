"""Learn from reviewed pairs how likely a listing and a master row are the same car.

The match key of the merge is coarse: it joins different cars that agree in its five parts,
and misses the same car where one part was mistyped. The score looks at more columns, and
weighs for each whether the two sides agree, differ or don't say.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain, combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.operators.master import clean_master
from feedmerge.plans.car_identity import current_listings
from feedmerge.plans.listing_state import ID
from feedmerge.session import reuse
from feedmerge.sources.tables import read_color_codes, read_feed, read_field_map, read_master_table
from feedmerge.spec import CAR_LISTINGS

SPEC = CAR_LISTINGS
ROW = ["workbook", "sheet_row"]

#: Columns compared as text. Mileage is compared as a number besides.
NAMED = (*SPEC.match_keys, "model", "model_variant")
COMPARED = (*NAMED, "km")

#: Where both mileages are known, the same car has the same one.
BY_MILEAGE = ["model", "km"]

#: Where a side lacks the mileage, a pair must agree in other columns to be scored. Each entry
#: names columns of which each is unknown on some side, and the columns that must agree then.
BY_NAME = (
    (("km",), ("model", "model_variant", "city", "manufacture_year")),
    (("km", "city"), ("model", "model_variant", "manufacture_year", "manufacture_month")),
    (("km", "city"), ("model", "model_variant", "manufacture_year", "color")),
    (("km", "manufacture_year"), ("model", "model_variant", "city", "manufacture_month")),
    (("km", "manufacture_year"), ("model", "model_variant", "city", "color")),
    (("km", "city", "manufacture_year"), ("model", "model_variant", "manufacture_month", "color")),
)


def comparable(cars: DataFrame) -> DataFrame:
    """``cars`` with ``km``, the mileage as a number: NULL where unknown or a placeholder."""
    return cars.withColumn("km", F.nullif(F.col("mileage").try_cast("double"), F.lit(0.0)))


def _pairs(listings: DataFrame, rows: DataFrame, on: list[str]) -> DataFrame:
    """Listings beside the rows that agree in ``on``, whose columns are named ``row_...``.

    Both sides are shuffled. Spark's estimate doesn't count the keys that a row is repeated for,
    so it would take rows of gigabytes for a table small enough to broadcast.
    """
    renamed = rows.select(*(F.col(c).alias(f"row_{c}") for c in rows.columns)).hint("merge")
    return listings.join(renamed, reduce(lambda a, b: a & b, (F.col(c) == F.col(f"row_{c}") for c in on)))


def _with_keys(cars: DataFrame, offers: bool) -> DataFrame:
    """``cars`` once for each ``key`` by which ``BY_NAME`` pairs them.

    A key holds the columns that agree, and which unknown columns one side asks of the other:
    those that it knows itself. The other side offers every choice of those that it lacks, so
    only pairs that ``BY_NAME`` allows have equal keys.
    """
    keys = []
    for unknown, agreeing in BY_NAME:
        complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in agreeing))
        values = F.array(F.lit(",".join(unknown)), F.lit(",".join(agreeing)), *agreeing)
        if offers:
            for lacking in chain.from_iterable(combinations(unknown, n) for n in range(len(unknown) + 1)):
                fits = reduce(lambda a, b: a & b, (F.col(c).isNull() for c in lacking), complete)
                keys.append(F.when(fits, F.struct(values.alias("agreeing"), F.lit(",".join(lacking)).alias("asked"))))
        else:
            asked = F.concat_ws(",", *(F.when(F.col(c).isNotNull(), F.lit(c)) for c in unknown))
            keys.append(F.when(complete, F.struct(values.alias("agreeing"), asked.alias("asked"))))
    return cars.withColumn("key", F.explode(F.array_compact(F.array(*keys))))


def agreement(pairs: DataFrame) -> DataFrame:
    """``pairs`` with two numbers for each compared column: ``same_...`` and ``other_...``,
    both 0 where a side is NULL."""

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    same = {f"same_{c}": flag(F.col(c) == F.col(f"row_{c}")) for c in COMPARED}
    return pairs.withColumns(same | {f"other_{c}": flag(F.col(c) != F.col(f"row_{c}")) for c in COMPARED})


def reviewed_pairs(listings: DataFrame, master: DataFrame, reviews: DataFrame) -> DataFrame:
    """Agreement of the pairs that a person decided, with ``label`` 1 for the same car."""
    decided = reviews.where(F.col("same_car").isNotNull()).select(*ID, *ROW, F.col("same_car").cast("double").alias("label"))
    return agreement(_pairs(decided.join(listings.select(*ID, *COMPARED), ID), master.select(*ROW, *COMPARED), ROW))


def fit_match_model(pairs: DataFrame) -> PipelineModel:
    """A logistic regression of ``label`` on the agreement of each column."""
    features = [f"{kind}_{c}" for c in COMPARED for kind in ("same", "other")]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(labelCol="label", regParam=0.001)]).fit(pairs)


def scored(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """``pairs`` with ``score``, the probability of being the same car."""
    return model.transform(pairs).withColumn("score", vector_to_array("probability")[1])


def match_listings(listings: DataFrame, master: DataFrame, model: PipelineModel) -> DataFrame:
    """The most likely master row of each listing, and what the match key says.

    Returns for every row of ``listings``: supplier, listing_id, workbook, sheet_row, score
    (these three NULL where no row comes into question), ``same_car`` (a score of at least
    one half) and ``key_matches`` (the match key meets some master row). A listing with
    ``key_matches`` but not ``same_car`` is likely a false match of the merge, the opposite a
    false insert. Master rows that look the same are scored once, as the first of them, so the
    pairs of a listing don't grow with copies in the master.
    """
    first = F.min(F.struct(*ROW)).alias("first")
    by_mileage = reuse(master.where("km IS NOT NULL").groupBy(*COMPARED).agg(first).select("first.*", *COMPARED))
    has_km = F.col("km").isNotNull().alias("has_km")
    by_name = reuse(master.groupBy(*NAMED, has_km).agg(first).select("first.*", *NAMED, "has_km"))
    sides = listings.select(*ID, *COMPARED)
    some_km = by_name.withColumn("km", F.when(F.col("has_km"), F.lit(0.0))).drop("has_km")  # never compared: such pairs lack a mileage
    named = _pairs(_with_keys(sides, offers=False), _with_keys(some_km, offers=True), ["key"]).drop("key", "row_key")
    pairs = _pairs(sides, by_mileage, BY_MILEAGE).unionByName(named)
    best = (
        scored(agreement(pairs), model)
        .groupBy(*ID)
        .agg(F.min(F.struct((-F.col("score")).alias("against"), *(F.col(f"row_{c}").alias(c) for c in ROW))).alias("best"))
    )
    keys = list(SPEC.match_keys)
    met = reuse(master.select(*keys).dropna().distinct()).withColumn("met", F.lit(True))
    score = -F.col("best.against")
    return listings.join(met, keys, "left").join(reuse(best), ID, "left").select(
        *ID, "best.workbook", "best.sheet_row", score.alias("score"),
        F.coalesce(score >= 0.5, F.lit(False)).alias("same_car"), F.coalesce("met", F.lit(False)).alias("key_matches"),
    )


def comparable_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current listings and the master rows of a folder, ready to be compared."""
    codes, field_map = read_color_codes(spark, tables_dir), read_field_map(spark, tables_dir)
    listings = reuse(comparable(current_listings(read_feed(spark, tables_dir), codes, field_map)))
    master = clean_master(read_master_table(spark, tables_dir), SPEC.decimal_suffix_columns)
    return listings, reuse(comparable(master))


def run_listing_master_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, master = comparable_tables(spark, tables_dir)
    reviews = spark.read.parquet(f"{tables_dir}/match_reviews.parquet")
    return match_listings(listings, master, fit_match_model(reuse(reviewed_pairs(listings, master, reviews))))
