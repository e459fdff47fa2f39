"""Typed listing attributes and the market reports built on them.

Listings come from phase one (one row per listing); their text attributes are
parsed into typed year, month, mileage, consumption and price with built-in
expressions only. Medians are exact (see :func:`feedmerge.operators.stats.lower_median`),
per-group top lists use a ranking window that Spark limits per group before the
shuffle, and quantiles use Spark's approximate percentile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.text import (
    clean_brand,
    first_token,
    is_usable_text,
    rest_after_first,
    strip_whitespace,
)
from feedmerge.operators.reshape import pivot_attributes
from feedmerge.operators.stats import lower_median, top_n_per_group
from feedmerge.plans.integrate import FEED_TO_LISTINGS_SQL, feed_to_listings
from feedmerge.session import reuse
from feedmerge.sources.tables import read_events, read_feed
from feedmerge.spec import CAR_LISTINGS, FeedSpec

SPEC = CAR_LISTINGS
ENTITY = list(SPEC.entity_columns)
PRICE_ATTRIBUTE = "Price"


def parse_year(c) -> F.Column:
    """Four digits between 1900 and 2100, after trimming; else NULL."""
    t = strip_whitespace(c)
    v = t.try_cast("int")
    return F.when(t.rlike(r"^[0-9]{4}\z") & v.between(1900, 2100), v)


def parse_month(c) -> F.Column:
    """One or two digits with value 1 to 12 ('03' is 3); else NULL."""
    t = strip_whitespace(c)
    v = t.try_cast("int")
    return F.when(t.rlike(r"^[0-9]{1,2}\z") & v.between(1, 12), v)


def parse_km(c) -> F.Column:
    """Mileage with thousands apostrophes and inner spaces removed, 1 to 18 digits."""
    t = F.regexp_replace(strip_whitespace(c), "['’ ]", "")
    return F.when(t.rlike(r"^[0-9]{1,18}\z"), t.try_cast("bigint"))


def parse_consumption(c) -> tuple[F.Column, F.Column]:
    """(value, unit) of a consumption text: the first word with a decimal comma
    read as a point, and the rest with all spaces removed."""
    t = strip_whitespace(c)
    token = F.regexp_replace(first_token(t), ",", ".")
    value = F.when(token.rlike(r"^[0-9]+(\.[0-9]+)?\z"), token.try_cast("double"))
    unit = F.regexp_replace(rest_after_first(t), " ", "")
    return value, F.when(value.isNotNull() & (unit != ""), unit)


def parse_price(c) -> F.Column:
    """Asking price: 'CHF', white space and apostrophes removed, a trailing '.-'
    dropped; a bigint when only digits remain ('auf Anfrage' is NULL)."""
    t = F.regexp_replace(F.col(c) if isinstance(c, str) else c, "CHF|\\s|['’]", "")
    t = F.regexp_replace(t, r"\.-\z", "")
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def typed_columns(spec: FeedSpec = SPEC) -> list:
    value, unit = parse_consumption("ConsumptionTotalText")
    return [
        clean_brand(spec.make_column, spec.brand_rules).alias("make"),
        parse_year("FirstRegYear").alias("first_reg_year"),
        parse_month("FirstRegMonth").alias("first_reg_month"),
        parse_km("Km").alias("km"),
        value.alias("consumption"),
        unit.alias("consumption_unit"),
    ]


def only_attributes(feed: DataFrame, *names: str) -> DataFrame:
    """The feed rows of some attributes. For reports on listings that have these attributes,
    other rows change nothing, and the filter reaches the scan."""
    return feed.where(F.col(SPEC.name_column).isin(*names))


def typed_listings(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Phase-one listings with typed year, month, mileage and consumption."""
    return feed_to_listings(feed, spec).select(*spec.entity_columns, *typed_columns(spec))


def priced_listings(feed: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Typed listings plus their asking price, from one pivot over the feed."""
    wide = pivot_attributes(
        feed,
        spec.entity_columns,
        spec.name_column,
        spec.value_column,
        tuple(spec.attributes) + (PRICE_ATTRIBUTE,),
        spec.order_columns,
    )
    return wide.select(
        *spec.entity_columns, *typed_columns(spec), parse_price(PRICE_ATTRIBUTE).alias("price")
    )


def consumption_by_make(typed: DataFrame) -> DataFrame:
    """Fuel consumption in l/100km per cleaned brand (electric units excluded)."""
    c = F.col("consumption")
    return (
        typed.where(
            F.col("make").isNotNull() & c.isNotNull() & (F.col("consumption_unit") == "l/100km")
        )
        .groupBy("make")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.avg(c).alias("avg_consumption"),
            F.min(c).alias("min_consumption"),
            F.max(c).alias("max_consumption"),
        )
    )


def price_by_make_year(priced: DataFrame) -> DataFrame:
    """Asking-price count, exact median, minimum and maximum per brand and year."""
    groups = ["make", "first_reg_year"]
    rows = reuse(
        priced.where(
            F.col("price").isNotNull() & F.col("make").isNotNull() & F.col("first_reg_year").isNotNull()
        ).select(*groups, "price")
    )
    stats = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    med = lower_median(rows, groups, "price", "median_price")
    return stats.join(med, groups).select(
        *groups, "n_listings", "median_price", "min_price", "max_price"
    )


def price_outliers(priced: DataFrame, min_group: int = 5, threshold: float = 3.0) -> DataFrame:
    """Listings whose price is more than ``threshold`` median absolute deviations
    from the median of comparable listings (same brand, model and year).

    Figures of a group are written before listings join them, so that Spark can split the
    listings of a popular model.
    """
    groups = ["make", "model_text", "first_reg_year"]
    peers = priced.where(
        F.col("price").isNotNull()
        & F.col("make").isNotNull()
        & F.col("model_text").isNotNull()
        & F.col("first_reg_year").isNotNull()
    )
    peers = reuse(peers.select(*ENTITY, "make", "first_reg_year", "price"))
    big = peers.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_group)
    med = reuse(lower_median(peers, groups, "price", "group_median").join(big, groups, "left_semi"))
    dev = peers.join(med, groups).withColumn(
        "__dev", F.abs(F.col("price") - F.col("group_median"))
    )
    mad = reuse(lower_median(dev, groups, "__dev", "group_mad"))
    return (
        dev.join(mad, groups)
        .where((F.col("group_mad") > 0) & (F.col("__dev") > F.col("group_mad") * threshold))
        .select(*ENTITY, "make", "price", "group_median", "group_mad")
    )


def cheapest_listings_per_model(priced: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` cheapest listings of each brand and model."""
    rows = priced.where(
        F.col("price").isNotNull() & F.col("make").isNotNull() & F.col("model_text").isNotNull()
    )
    order = [F.col(c).asc_nulls_first() for c in ["price", "supplier", "listing_id", "make_text",
                                                   "model_type_text", "type_name", "type_name_full"]]
    return top_n_per_group(rows, ["make", "model_text"], order, n).select(
        *ENTITY, "make", "price", F.col("rank").cast("int")
    )


def top_models_per_city(listings: DataFrame, n: int = 3) -> DataFrame:
    """Models with the ``n`` highest listing counts per city, ties kept (dense rank)."""
    counts = (
        listings.where(F.col("City").isNotNull() & F.col("model_text").isNotNull())
        .groupBy(strip_whitespace("City").alias("city"), "model_text")
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )
    return top_n_per_group(
        counts, ["city"], [F.col("n_listings").desc()], n, rank_function=F.dense_rank
    ).select("city", "model_text", "n_listings", F.col("rank").cast("int"))


def approx_km_quantiles_by_make(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile mileage per brand (rank error
    at most 1/accuracy of the group size)."""
    q = F.percentile_approx("km", [0.5, 0.9], accuracy)
    return (
        typed.where(F.col("make").isNotNull() & F.col("km").isNotNull())
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("n_listings"), q.alias("__q"))
        .select(
            "make",
            "n_listings",
            F.col("__q")[0].cast("bigint").alias("km_p50"),
            F.col("__q")[1].cast("bigint").alias("km_p90"),
        )
    )


def sample_listings_for_review(listings: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``k`` listings per supplier, drawn without replacement.

    Each listing gets a seeded hash of its identity as its random key, so the
    sample is the same for the same seed and input however the data is
    partitioned; the per-group limit is applied before the shuffle.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in ENTITY])
    order = [key] + [F.col(c).asc_nulls_first() for c in ENTITY]
    return top_n_per_group(listings, ["supplier"], order, k, rank_column="__r").drop("__r")


def attribute_completeness(listings: DataFrame, spec: FeedSpec = SPEC) -> DataFrame:
    """Per supplier and declared attribute, the share of listings with a usable value."""
    counts = listings.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("n_listings"),
        *[F.count_if(is_usable_text(F.col(a))).alias(a) for a in spec.attributes],
    )
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("attribute_name"), F.col(a).alias("n_filled"))
            for a in spec.attributes
        ]
    )
    return counts.select("supplier", "n_listings", F.inline(rows)).select(
        "supplier",
        "attribute_name",
        "n_listings",
        "n_filled",
        (F.col("n_filled").cast("double") / F.col("n_listings")).alias("share"),
    )


EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def pivot_events_by_user(events: DataFrame) -> DataFrame:
    """The attribute pivot on an event table: one row per user, one column per
    event type holding the value of the earliest such event."""
    return pivot_attributes(
        events, ["user_id"], "event_type", "value", EVENT_TYPES, ["ts", "event_id", "value"]
    )


# ------------------------------------------------------------- queries


def run_typed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_listings(read_feed(spark, tables_dir))


def run_consumption_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption_by_make(typed_listings(only_attributes(read_feed(spark, tables_dir), "ConsumptionTotalText")))


def run_price_by_make_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_make_year(priced_listings(only_attributes(read_feed(spark, tables_dir), "FirstRegYear", PRICE_ATTRIBUTE)))


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers(priced_listings(only_attributes(read_feed(spark, tables_dir), "FirstRegYear", PRICE_ATTRIBUTE)))


def run_cheapest_listings_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_listings_per_model(priced_listings(only_attributes(read_feed(spark, tables_dir), PRICE_ATTRIBUTE)))


def run_top_models_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_models_per_city(feed_to_listings(only_attributes(read_feed(spark, tables_dir), "City")))


def run_approx_km_quantiles_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_km_quantiles_by_make(typed_listings(only_attributes(read_feed(spark, tables_dir), "Km")))


def run_sample_listings_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_listings_for_review(feed_to_listings(read_feed(spark, tables_dir)))


def run_attribute_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_completeness(feed_to_listings(read_feed(spark, tables_dir)))


def run_pivot_events_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_events_by_user(read_events(spark, tables_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_ENT = ", ".join(ENTITY)
_WS = "'^\\s+|\\s+$'"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_WS}, '', 'g')"


_BRAND = (
    "regexp_replace(replace(replace(array_to_string(list_transform(string_split(lower(trim(make_text)), ' '), "
    "lambda w: upper(w[1]) || w[2:]), ' '), 'Bmw', 'BMW'), 'Vw', 'VW'), '(?i)mercedes-benz', 'Mercedes Benz', 'g')"
)
_CONS_TOKEN = f"replace(split_part({_trim('ConsumptionTotalText')}, ' ', 1), ',', '.')"
_CONS_VALUE = (
    f"CASE WHEN regexp_full_match({_CONS_TOKEN}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({_CONS_TOKEN} AS DOUBLE) END"
)
_CONS_REST = (
    f"CASE WHEN strpos({_trim('ConsumptionTotalText')}, ' ') > 0 THEN "
    f"replace(substr({_trim('ConsumptionTotalText')}, strpos({_trim('ConsumptionTotalText')}, ' ') + 1), ' ', '') END"
)
_KM = f"regexp_replace({_trim('Km')}, '[''’ ]', '', 'g')"

TYPED_SELECT = f"""
  {_BRAND} AS make,
  CASE WHEN regexp_full_match({_trim('FirstRegYear')}, '[0-9]{{4}}') AND TRY_CAST({_trim('FirstRegYear')} AS INTEGER) BETWEEN 1900 AND 2100
       THEN TRY_CAST({_trim('FirstRegYear')} AS INTEGER) END AS first_reg_year,
  CASE WHEN regexp_full_match({_trim('FirstRegMonth')}, '[0-9]{{1,2}}') AND TRY_CAST({_trim('FirstRegMonth')} AS INTEGER) BETWEEN 1 AND 12
       THEN TRY_CAST({_trim('FirstRegMonth')} AS INTEGER) END AS first_reg_month,
  CASE WHEN regexp_full_match({_KM}, '[0-9]{{1,18}}') THEN TRY_CAST({_KM} AS BIGINT) END AS km,
  {_CONS_VALUE} AS consumption,
  CASE WHEN {_CONS_VALUE} IS NOT NULL AND {_CONS_REST} <> '' THEN {_CONS_REST} END AS consumption_unit
"""

TYPED_LISTINGS_SQL = f"WITH l AS ({FEED_TO_LISTINGS_SQL}) SELECT {_ENT}, {TYPED_SELECT} FROM l"

_PRICE_RAW = (
    "first(attribute_value ORDER BY sent_at, file_name, line_no) "
    "FILTER (WHERE attribute_name = 'Price' AND attribute_value IS NOT NULL)"
)
_PRICE_TEXT = "regexp_replace(regexp_replace(price_text, 'CHF|\\s|[''’]', '', 'g'), '\\.-$', '')"
_PRICED = f"""
WITH l AS ({FEED_TO_LISTINGS_SQL.replace(" FROM supplier_feed GROUP BY", f", {_PRICE_RAW} AS price_text FROM supplier_feed GROUP BY")}),
priced AS (
  SELECT {_ENT}, {TYPED_SELECT},
    CASE WHEN regexp_full_match({_PRICE_TEXT}, '[0-9]+') THEN TRY_CAST({_PRICE_TEXT} AS BIGINT) END AS price
  FROM l
)
"""

CONSUMPTION_BY_MAKE_SQL = f"""
WITH l AS ({FEED_TO_LISTINGS_SQL}), t AS (SELECT {TYPED_SELECT} FROM l)
SELECT make, count(*) AS n_listings, avg(consumption) AS avg_consumption,
  min(consumption) AS min_consumption, max(consumption) AS max_consumption
FROM t WHERE make IS NOT NULL AND consumption IS NOT NULL AND consumption_unit = 'l/100km'
GROUP BY make
"""

PRICE_BY_MAKE_YEAR_SQL = f"""
{_PRICED}
SELECT make, first_reg_year, count(*) AS n_listings,
  quantile_disc(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price
FROM priced WHERE price IS NOT NULL AND make IS NOT NULL AND first_reg_year IS NOT NULL
GROUP BY make, first_reg_year
"""

PRICE_OUTLIERS_SQL = f"""
{_PRICED},
peers AS (
  SELECT * FROM priced WHERE price IS NOT NULL AND make IS NOT NULL AND model_text IS NOT NULL
    AND first_reg_year IS NOT NULL
),
g AS (
  SELECT make, model_text, first_reg_year, quantile_disc(price, 0.5) AS group_median
  FROM peers GROUP BY ALL HAVING count(*) >= 5
),
d AS (
  SELECT p.*, g.group_median, abs(p.price - g.group_median) AS dev FROM peers p
  JOIN g USING (make, model_text, first_reg_year)
),
m AS (SELECT make, model_text, first_reg_year, quantile_disc(dev, 0.5) AS group_mad FROM d GROUP BY ALL)
SELECT {_ENT}, make, price, group_median, group_mad
FROM d JOIN m USING (make, model_text, first_reg_year)
WHERE group_mad > 0 AND dev > 3 * group_mad
"""

CHEAPEST_LISTINGS_PER_MODEL_SQL = f"""
{_PRICED},
r AS (
  SELECT *, row_number() OVER (PARTITION BY make, model_text ORDER BY price, supplier NULLS FIRST,
    listing_id NULLS FIRST, make_text NULLS FIRST, model_type_text NULLS FIRST, type_name NULLS FIRST,
    type_name_full NULLS FIRST)::INTEGER AS rank
  FROM priced WHERE price IS NOT NULL AND make IS NOT NULL AND model_text IS NOT NULL
)
SELECT {_ENT}, make, price, rank FROM r WHERE rank <= 3
"""

TOP_MODELS_PER_CITY_SQL = f"""
WITH l AS ({FEED_TO_LISTINGS_SQL}),
c AS (SELECT {_trim('City')} AS city, model_text, count(*) AS n_listings FROM l
      WHERE City IS NOT NULL AND model_text IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY n_listings DESC)::INTEGER AS rank FROM c)
SELECT city, model_text, n_listings, rank FROM r WHERE rank <= 3
"""

ATTRIBUTE_COMPLETENESS_SQL = f"""
WITH l AS ({FEED_TO_LISTINGS_SQL}),
u AS ({" UNION ALL ".join(f"SELECT supplier, '{a}' AS attribute_name, {a} AS v FROM l" for a in SPEC.attributes)})
SELECT supplier, attribute_name, count(*) AS n_listings,
  count(*) FILTER (WHERE v IS NOT NULL AND {_trim('v')} <> '' AND lower({_trim('v')}) <> 'null') AS n_filled,
  n_filled / n_listings AS share
FROM u GROUP BY supplier, attribute_name
"""

PIVOT_EVENTS_BY_USER_SQL = "SELECT user_id, " + ", ".join(
    f"first(value ORDER BY ts, event_id, value) FILTER (WHERE event_type = '{e}' AND value IS NOT NULL) AS {e}"
    for e in EVENT_TYPES
) + " FROM events GROUP BY user_id"
