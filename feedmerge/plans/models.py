"""Models learned from the feed with Spark ML, for data-quality work on listings.

* ``sentinel_mileage``: a linear model of mileage from brand, model and
  registration date, applied to master rows holding the placeholder mileage.
* ``price_estimates``: a linear model of asking prices, to flag mispriced listings.
* ``colour_votes``: English colours for colour words the code table lacks, voted by
  the master rows that share the listing's other match-key parts.

Training and scoring are distributed Spark ML jobs on listings aggregated from
the feed; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import clean_brand, first_token, strip_whitespace
from feedmerge.operators.reshape import pivot_attributes
from feedmerge.plans.listing_analytics import parse_km, parse_month, parse_year
from feedmerge.plans.master_checks import cleaned_master
from feedmerge.session import reuse
from feedmerge.sources.tables import read_color_codes, read_feed, read_master_table
from feedmerge.spec import CAR_LISTINGS

SPEC = CAR_LISTINGS
ENTITY = list(SPEC.entity_columns)
# Vehicle ages are counted in months up to the start of this year.
REFERENCE_YEAR = 2026


def listing_features(feed: DataFrame) -> DataFrame:
    """One row per listing with the typed attributes the models use."""
    wide = pivot_attributes(
        feed,
        SPEC.entity_columns,
        SPEC.name_column,
        SPEC.value_column,
        ("FirstRegMonth", "FirstRegYear", "Km"),
        SPEC.order_columns,
    )
    return wide.select(
        *ENTITY,
        clean_brand(SPEC.make_column, SPEC.brand_rules).alias("make"),
        parse_year("FirstRegYear").alias("year"),
        parse_month("FirstRegMonth").alias("month"),
        parse_km("Km").alias("km"),
    )


def _regression(label: str, categorical: list[str], numeric: list[str], reg: float = 0.05) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features", handleInvalid="skip"
    )
    model = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _age_months(year: str | Column, month: str | Column) -> Column:
    """Months between the registration date and the start of the reference year."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return ((F.lit(REFERENCE_YEAR) - year) * 12 + (F.lit(1) - F.coalesce(month, F.lit(6)))).cast("double")


def mileage_training_rows(feed: DataFrame) -> DataFrame:
    """(make, model, age_months, km) for every feed listing with the needed parts."""
    return (
        listing_features(feed)
        .where("km IS NOT NULL AND make IS NOT NULL AND year IS NOT NULL")
        .select(
            *ENTITY,
            "make",
            F.col("model_text").alias("model"),
            _age_months("year", "month").alias("age_months"),
            F.col("km").cast("double").alias("km"),
        )
    )


def fit_mileage_model(rows: DataFrame):
    return _regression("km", ["make", "model"], ["age_months"]).fit(rows)


def sentinel_mileage(feed: DataFrame, master: DataFrame, sentinel: str = SPEC.sentinel) -> DataFrame:
    """Predicted mileage for master rows whose mileage is the placeholder.

    The model learns kilometres from brand, model and vehicle age in months on
    the feed's typed listings, then scores the master rows. For rows without a
    readable year a second model uses brand and model alone.
    """
    training = reuse(mileage_training_rows(feed))
    by_age = fit_mileage_model(training)
    by_name = _regression("km", ["make", "model"], []).fit(training)
    targets = cleaned_master(master).where(F.col("mileage") == sentinel).select(
        "workbook",
        "sheet_row",
        "make",
        "model",
        parse_year("manufacture_year").alias("year"),
        parse_month("manufacture_month").alias("month"),
    )
    columns = [*targets.columns, "prediction"]
    dated = by_age.transform(targets.where("year IS NOT NULL").withColumn("age_months", _age_months("year", "month")))
    undated = by_name.transform(targets.where("year IS NULL"))
    scored = dated.select(*columns).unionByName(undated.select(*columns))
    return scored.select(
        "workbook",
        "sheet_row",
        "make",
        "model",
        F.col("year").alias("manufacture_year"),
        F.col("month").alias("manufacture_month"),
        F.greatest(F.round("prediction"), F.lit(0.0)).cast("bigint").alias("predicted_mileage"),
    )


def colour_votes(feed: DataFrame, codes: DataFrame, master: DataFrame, least_share: float = 0.5) -> DataFrame:
    """English colour for each colour word missing from the code table.

    A word that the table has in another case is translated by it. For any other, every
    feed listing with the word votes with the colours of the master rows sharing its
    city, brand, model, year and month; where the best colour has no more than
    ``least_share`` of the votes, or nobody votes, no colour is suggested. Both sides are
    aggregated per key before they meet (master: colour counts per key; feed:
    word counts per key), so no pair of rows is ever built. The winning colour,
    its share of the votes and the number of votes are returned per word.
    """
    keys = ["city", "make", "model", "year", "month"]
    known = codes.where("german is not null and english is not null")
    exact = known.select(F.col("german").alias("token")).distinct()
    any_case = known.groupBy(F.lower("german").alias("folded")).agg(F.min("english").alias("translated"))
    wide = pivot_attributes(
        feed, SPEC.entity_columns, SPEC.name_column, SPEC.value_column, SPEC.attributes, SPEC.order_columns
    )
    words = (
        wide.where(F.col("BodyColorText").isNotNull())
        .select(
            first_token(strip_whitespace("BodyColorText")).alias("token"),
            strip_whitespace("City").alias("city"),
            clean_brand(SPEC.make_column, SPEC.brand_rules).alias("make"),
            strip_whitespace("model_text").alias("model"),
            strip_whitespace("FirstRegYear").alias("year"),
            strip_whitespace("FirstRegMonth").alias("month"),
        )
        .where(F.col("token") != "")
        .join(exact, "token", "left_anti")
        .groupBy("token", *keys)
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )
    colours = (
        cleaned_master(master)
        .where(F.col("color").isNotNull())
        .select(
            "color",
            "city",
            "make",
            "model",
            F.col("manufacture_year").alias("year"),
            F.col("manufacture_month").alias("month"),
        )
        .groupBy(*keys, "color")
        .agg(F.count(F.lit(1)).alias("n_master"))
    )
    votes = (
        words.join(colours, keys)
        .groupBy("token", "color")
        .agg(F.sum(F.col("n_listings") * F.col("n_master")).alias("votes"))
    )
    totals = votes.groupBy("token").agg(
        F.sum("votes").alias("n_votes"),
        F.max(F.struct("votes", F.col("color"))).alias("best"),
    )
    share = F.col("best.votes") / F.col("n_votes")
    by_case = F.col("translated").isNotNull()
    return (
        words.select("token", F.lower("token").alias("folded")).distinct()
        .join(any_case, "folded", "left")
        .join(totals, "token", "left")
        .select(
            "token",
            F.when(by_case, F.col("translated")).when(share > least_share, F.col("best.color")).alias("english"),
            F.when(by_case, F.lit(1.0)).otherwise(share).alias("confidence"),
            F.coalesce("n_votes", F.lit(0)).cast("bigint").alias("n_votes"),
        )
    )


# A price this many times above or below the estimate counts as wrong.
MISPRICED_FACTOR = 2.5


def price_features(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per listing with an asking price: brand, model, age, mileage, power and
    number of extras, and the logarithm of the price."""
    identity = ["supplier", "listing_id"]
    values = pivot_attributes(
        feed, identity, SPEC.name_column, SPEC.value_column,
        ("FirstRegMonth", "FirstRegYear", "Km", "Hp", "Properties"), SPEC.order_columns,
    )
    names = feed.groupBy(*identity).agg(
        F.min(clean_brand(SPEC.make_column, SPEC.brand_rules)).alias("make"), F.min(strip_whitespace("model_text")).alias("model")
    )
    extras = F.when(F.col("Properties").isNull(), 0).otherwise(F.size(F.split("Properties", "[,;|]")))
    return (
        prices.where("asking_price > 0")
        .join(values, identity)
        .join(names, identity)
        .select(
            *identity, "asking_price", "make", "model",
            _age_months(parse_year("FirstRegYear"), parse_month("FirstRegMonth")).alias("age_months"),
            parse_km("Km").cast("double").alias("km"),
            F.regexp_extract("Hp", "[0-9]+", 0).try_cast("double").alias("power"),
            extras.cast("double").alias("extras"),
            F.log(F.col("asking_price").cast("double")).alias("log_price"),
        )
    )


def price_estimates(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimated price of every listing with an asking price, and whether that price is off.

    A linear model of the logarithm of the price is fitted twice: the second time without the
    listings that the first one finds mispriced, so that wrong prices don't pull the estimate.
    Unknown numbers are replaced by their average.
    """
    numeric = ["age_months", "km", "power", "extras"]
    rows = reuse(price_features(feed, prices))
    means = rows.agg(*(F.avg(c).alias(c) for c in numeric)).first().asDict()
    rows = rows.fillna({name: mean if mean is not None else 0.0 for name, mean in means.items()})
    off = F.abs(F.col("log_price") - F.col("prediction")) > F.log(F.lit(MISPRICED_FACTOR))
    pipeline = _regression("log_price", ["make", "model"], numeric, reg=0.001)
    first = pipeline.fit(rows).transform(rows)
    final = pipeline.fit(first.where(~off).select(*rows.columns))
    return final.transform(rows).select(
        "supplier", "listing_id", "make", "model", "asking_price",
        F.round(F.exp("prediction")).cast("bigint").alias("estimated_price"), off.alias("mispriced"),
    )


# ------------------------------------------------------------- queries


def run_price_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_estimates(read_feed(spark, tables_dir), spark.read.parquet(f"{tables_dir}/asking_prices.parquet"))


def run_predict_sentinel_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentinel_mileage(read_feed(spark, tables_dir), read_master_table(spark, tables_dir))


def run_classify_unmapped_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_votes(
        read_feed(spark, tables_dir), read_color_codes(spark, tables_dir), read_master_table(spark, tables_dir)
    )
