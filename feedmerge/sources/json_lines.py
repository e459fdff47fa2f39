"""Read JSON Lines strictly: a line is one object, or it is kept as malformed with its text.

Spark's JSON reader turns a damaged line into a row of NULLs, and reads only the first of two
objects that ran together. A line is therefore parsed twice, as the only element of an array and
as the only value of an object. Text that closes one of these early breaks the other, so a line
that fits both is a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.sources.delimited import RAW_FEED_COLUMNS

#: Only what the JSON standard allows.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: From the last match on: whole strings and signs, then a number.
NUMBER = r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'

#: Lines of nothing else are blank.
BLANK = r"^[ \t\r\n]*\z"


def is_object(line: Column) -> Column:
    """Whether a text is exactly one JSON object, apart from white space around it."""
    element = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", STRICT)
    value = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), "line string", STRICT)
    whole = (F.size(element) == 1) & F.get(element, F.lit(0)).isNotNull() & value["line"].isNotNull()
    return line.rlike(r"^[ \t\r\n]*\{") & F.coalesce(whole, F.lit(False))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feed rows, malformed lines) of ``lines(line, ...)``; blank lines are dropped.

    Feed rows have the columns of a supplier feed that lines carry, in place of ``line``; keys
    that are missing or null give NULL, and a number its text (so numbers inside a nested value
    come out in quotes). Malformed lines stay as they are.
    The other columns are kept with both.
    """
    others = [c for c in lines.columns if c != "line"]
    filled = lines.where(~F.col("line").rlike(BLANK)).withColumn("_sound", is_object(F.col("line")))
    schema = ", ".join(f"`{name}` string" for name in RAW_FEED_COLUMNS)
    parsed = filled.where("_sound").withColumn("_of", F.from_json(F.regexp_replace("line", NUMBER, '$1"$2"'), schema, STRICT))
    sound = parsed.select(*(F.col(f"_of.`{raw}`").alias(name) for raw, name in RAW_FEED_COLUMNS.items()), *others)
    return sound, filled.where("not _sound").select(*lines.columns)
