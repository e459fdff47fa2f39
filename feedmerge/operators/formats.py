"""The few text patterns that describe the values of each group, by least description length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.session import reuse

#: Bits that a letter and a digit take once their class is known. A letter's include one that
#: says whether the word goes on.
LETTER_BITS, DIGIT_BITS = 5.7, 3.3


def letters_as_classes(value: Column) -> Column:
    """Each letter as ``A`` or ``a`` and each digit as ``9``; other characters stay."""
    upper = F.regexp_replace(value, r"\p{Lu}", "A")
    return F.regexp_replace(F.regexp_replace(upper, r"[\p{L}&&[^\p{Lu}]]", "a"), r"\p{Nd}", "9")


def shape_of(classes: Column) -> Column:
    """Runs of letters of any length as ``A+`` and ``a+``. Numbers keep their digits: 7.4 km is ``9.9 a+``."""
    return F.regexp_replace(F.regexp_replace(classes, "A+", "A+"), "a+", "a+")


def form_of(shape: Column) -> Column:
    """A shape whose numbers may have any length, too: ``9+.9+ a+``."""
    return F.regexp_replace(shape, "9+", "9+")


def _text_bits(text: str) -> Column:
    return 8.0 * (F.char_length(text) + 1)


def _level(below: DataFrame, by: list[str], pattern_bits: Column, data_bits: str) -> DataFrame:
    """Sum up the patterns below and see whether one pattern for all of them is shorter."""
    sums = [F.sum(c).alias(c) for c in ("n_known", "form_bits", "any_bits", "bits")]
    added = below.groupBy(*by).agg(*sums)
    own = pattern_bits + F.col(data_bits) - F.col("n_known") * F.log2("n_known")
    return reuse(added.withColumn("whole", own <= F.col("bits")).withColumn("bits", F.least(own, "bits")))


def describe_values(rows: DataFrame, by: list[str]) -> DataFrame:
    """Learn patterns from the known rows of each group, and find recent values that fit none.

    Takes ``rows`` with the columns ``by``, value and recent (boolean; NULL counts as known). NULL
    values take no part. A value can be described by its shape (``99.9 a+``), by its form
    (``9+.9+ a+``) or as any text. Each choice costs the bits of its patterns, of the values
    given their patterns, and of telling which pattern a value has. Patterns contain each other like
    a tree, so the cheapest set is found level by level, from shapes up.

    Returns the columns ``by``, kind (shape, form, any, or new: recent values that
    no pattern of the group fits, by form), pattern, n_values, n_rows and example.
    """
    recent = F.coalesce("recent", F.lit(False))
    counted = rows.where("value is not null").groupBy(*by, "value").agg(F.count_if(~recent).alias("n_known"), F.count(F.lit(1)).alias("n_rows"))
    classes = counted.withColumn("classes", letters_as_classes(F.col("value")))
    letters, digits = (F.char_length(F.regexp_replace("classes", f"[^{kept}]", "")) for kept in ("Aa", "9"))
    measured = classes.select("*", letters.alias("letters"), digits.alias("digits"), shape_of(F.col("classes")).alias("shape"))
    values = reuse(measured.drop("classes").withColumn("form", form_of(F.col("shape"))))

    shape_bits = F.col("n_known") * (F.col("letters") * LETTER_BITS + F.col("digits") * DIGIT_BITS)
    known = values.where("n_known > 0").select(
        *by, "form", "shape", "n_known",
        shape_bits.alias("shape_bits"),
        # After each digit, a bit says whether the number goes on.
        (shape_bits + F.col("n_known") * F.col("digits")).alias("form_bits"),
        (F.col("n_known") * _text_bits("value")).alias("any_bits"),
    )
    summed = known.groupBy(*by, "form", "shape").agg(*(F.sum(c).alias(c) for c in ("n_known", "shape_bits", "form_bits", "any_bits")))
    shapes = reuse(summed.withColumn("bits", _text_bits("shape") + F.col("shape_bits") - F.col("n_known") * F.log2("n_known")))
    forms = _level(shapes, [*by, "form"], _text_bits("form"), "form_bits")
    groups = _level(forms, by, F.lit(16.0), "any_bits")

    found = values
    levels = (groups, by, "is_any"), (forms, [*by, "form"], "is_form"), (shapes.withColumn("whole", F.lit(True)), [*by, "form", "shape"], "is_shape")
    for level, keys, name in levels:
        flags = level.select(*(F.col(c).alias(f"{name}_{c}") for c in keys), F.col("whole").alias(name))
        found = found.join(flags, [F.col(c).eqNullSafe(F.col(f"{name}_{c}")) for c in keys], "left")
    kind = F.when(F.col("is_any"), "any").when(F.col("is_form"), "form").when(F.col("is_shape"), "shape").otherwise("new")
    pattern = F.when(kind == "any", "*").when(kind == "shape", F.col("shape")).otherwise(F.col("form"))
    return found.groupBy(*by, kind.alias("kind"), pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("n_rows").alias("n_rows"), F.min("value").alias("example")
    )
