"""Learned models: held-out accuracy against a trivial predictor, and voting."""

from pyspark.sql import functions as F

from feedmerge.plans import models
from feedmerge.sources.tables import read_feed


def test_mileage_model_beats_the_mean_on_held_out_listings(spark, data_dir):
    rows = models.mileage_training_rows(read_feed(spark, f"{data_dir}/sf0.01"))
    hold = (F.abs(F.xxhash64(F.lit(3), "supplier", "listing_id", "make_text")) % 5) == 0
    train, test = rows.where(~hold), rows.where(hold)
    model = models.fit_mileage_model(train)
    mean_km = train.agg(F.avg("km")).first()[0]
    model_err, mean_err = model.transform(test).agg(
        F.avg(F.abs(F.col("prediction") - F.col("km"))), F.avg(F.abs(F.lit(mean_km) - F.col("km")))
    ).first()
    assert model_err < mean_err


def test_sentinel_rows_get_a_prediction(spark, tables):
    from feedmerge.plans.master_checks import cleaned_master
    from feedmerge.sources.tables import read_master_table

    out = models.run_predict_sentinel_mileage(spark, tables)
    master = cleaned_master(read_master_table(spark, tables))
    sentinel_rows = master.where("mileage = '0.0'").count()
    assert out.count() == sentinel_rows
    assert out.where("predicted_mileage < 0").count() == 0


def test_colour_votes_follow_the_master(spark):
    from feedmerge.spec import FEED_SCHEMA, MASTER_SCHEMA
    from helpers import ts

    def listing(lid, colour):
        base = ("S1", lid, "BMW", "X1", "X1 a", "a", "BMW X1 a")
        rows = [("BodyColorText", colour), ("City", "Zug"), ("FirstRegYear", "2019"), ("FirstRegMonth", "3")]
        return [(*base, n, v, "f1", i, ts(0), ts(1)) for i, (n, v) in enumerate(rows)]

    feed = spark.createDataFrame(listing("1", "hellrot mét.") + listing("2", "hellrot") + listing("3", "rot"), FEED_SCHEMA)
    codes = spark.createDataFrame([("rot", "Red")], "german string, english string")
    master_row = lambda n, c: ("m.xlsx", n, None, c, None, None, None, "Zug", None, "BMW", "2019.0", "0.0", None, "X1", None, None, None, None, "3.0", None)
    master = spark.createDataFrame([master_row(2, "Red"), master_row(3, "Red"), master_row(4, "Blue")], MASTER_SCHEMA)
    got = [tuple(r) for r in models.colour_votes(feed, codes, master).collect()]
    assert got == [("hellrot", "Red", 2 / 3, 6)]


def test_price_estimates_are_near_and_flag_wrong_prices(spark, data_dir):
    out = models.run_price_estimate_model(spark, f"{data_dir}/sf0.01").toPandas()
    ratio = (out["estimated_price"] / out["asking_price"]).where(lambda r: r > 1, out["asking_price"] / out["estimated_price"])
    assert ratio.median() < 1.3
    assert not out.duplicated(["supplier", "listing_id", "asking_price"]).any()
    assert 0 < out["mispriced"].mean() < 0.1
