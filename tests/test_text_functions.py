from pyspark.sql import functions as F

from feedmerge.functions.text import (
    blank_to_null,
    clean_brand,
    first_token,
    is_usable_text,
    last_token,
    normalize_unit,
    rest_after_first,
    strip_decimal_suffix,
)
from feedmerge.spec import CAR_LISTINGS


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_brand_cleaning(spark):
    values = [" VW ", "ALFA ROMEO", "MERCEDES-BENZ", "mercedes-benz", "BMW-ALPINA", "vw", "VOLKSWAGEN", "ŠKODA", None]
    got = _apply(spark, values, lambda c: clean_brand(c, CAR_LISTINGS.brand_rules))
    assert got == ["VW", "Alfa Romeo", "Mercedes Benz", "Mercedes Benz", "BMW-alpina", "VW", "Volkswagen", "Škoda", None]


def test_tokens(spark):
    values = ["7.5 l/100km", "7.5 l/100 km", "null", "", None, "a b c"]
    assert _apply(spark, values, first_token) == ["7.5", "7.5", "null", "", None, "a"]
    assert _apply(spark, values, last_token) == ["l/100km", "km", "null", "", None, "c"]
    assert _apply(spark, values, rest_after_first) == ["l/100km", "l/100 km", None, None, None, "b c"]


def test_unit_relabel(spark):
    got = _apply(spark, ["l/100km", "km", "kWh/100km", "null"], lambda c: normalize_unit(c, CAR_LISTINGS.unit_rules))
    assert got == ["l_km_consumption", "km_consumption", "kWh_km_consumption", "null"]


def test_decimal_suffix(spark):
    values = ["1.0", "10.0", "10", "10.00", "3.5", "03", "nan", "", None, "-2.0", "2016.0", "1.0.0"]
    got = _apply(spark, values, strip_decimal_suffix)
    assert got == ["1", "10", "10", "10", "3.5", "03", "nan", "", None, "-2", "2016", "1.0.0"]


def test_blank_and_usable(spark):
    values = [" a ", "", "  ", None, "null", " NULL ", "x"]
    assert _apply(spark, values, blank_to_null) == ["a", None, None, None, "null", "NULL", "x"]
    assert _apply(spark, values, is_usable_text) == [True, False, False, False, False, False, True]


def test_a_final_line_break_is_part_of_the_value(spark):
    assert _apply(spark, ["3.0\n", "3.0"], strip_decimal_suffix) == ["3.0\n", "3"]
