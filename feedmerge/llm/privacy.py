"""Replace personal data by surrogates, with SQL functions only.

Every distinct entity of the corpus gets one surrogate, so what referred to one person,
machine or card still does. Surrogates are drawn with a secret key: each letter becomes a
letter of the same script and case, each digit a digit, and all else stays, so that formats
survive. Given names become given names of the same gender and script. Where two entities
draw the same surrogate, or a surrogate is itself an entity of the corpus, all but the first
draw again, until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import write_once

#: Entities by type, in order of precedence where two could start at the same place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # by the numbers that card issuers start with; the check digit is tested afterwards
    "card": r"(?<![\w.-])(?:(?:4[0-9]{3}|5[1-5][0-9]{2}|2[2-7][0-9]{2}|6(?:011|4[4-9][0-9]|5[0-9]{2}))(?:[ -]?[0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\w]|\.[0-9])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w])"
    r"|(?<![\w+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![\w])",
    "person": r"(?<![\w])(?:Mrs|Mr|Ms|Herr|Frau|Monsieur|Madame|Señora|Señor|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}

FEMALE_TITLE = r"^(Mrs|Ms|Frau|Madame|Señora|Госпожа)\b"

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("latin", "male"): ("Anton", "David", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Simon"),
    ("cyrillic", "female"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Никита", "Олег", "Павел"),
}

#: Characters that replace each other: vowels, consonants and digits, by script and case.
ALPHABETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "0123456789",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "АЕИОУЫЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)

#: Draws after which a surrogate gives up its format: too few others are free.
FORMATTED_DRAWS = 8


def _number(*parts: Column) -> Column:
    """A keyed number from 0 to 2**60, the same for the same parts."""
    digest = F.sha2(F.concat_ws("\u0000", *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _redraw(text: Column, key: Column) -> Column:
    """Each letter and digit of ``text`` replaced by another of its alphabet, or by itself."""

    def other(seed: Column, character: Column, at: Column) -> Column:
        replaced = character
        for alphabet in ALPHABETS:
            drawn = _number(seed, at.cast("string")) % len(alphabet) + 1
            inside = F.instr(F.lit(alphabet), character) > 0
            replaced = F.when(inside, F.substring(F.lit(alphabet), drawn.cast("int"), F.lit(1))).otherwise(replaced)
        return replaced

    def redrawn(seed: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda character, at: other(seed, character, at)), "")

    # The text is hashed once, as a lambda's argument, and not for each of its characters.
    seeds = F.array(F.sha2(F.concat_ws("\u0000", key, text), 256))
    return F.get(F.transform(seeds, redrawn), F.lit(0))


def _person(entity: Column, key: Column) -> Column:
    """The title stays, a given name becomes one of the same gender and script, and the
    family name is redrawn."""
    words = F.split(entity, " ")
    gender = F.when(entity.rlike(FEMALE_TITLE), "female").otherwise("male")
    script = F.when(F.element_at(words, -1).rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    given = F.element_at(words, 2)
    for (of_script, of_gender), names in GIVEN_NAMES.items():
        name = F.get(F.array(*map(F.lit, names)), (_number(key, F.element_at(words, 2)) % len(names)).cast("int"))
        given = F.when((script == of_script) & (gender == of_gender), name).otherwise(given)
    family = _redraw(F.element_at(words, -1), key)
    return F.when(F.size(words) > 2, F.concat_ws(" ", words[0], given, family)).otherwise(F.concat_ws(" ", words[0], family))


def _valid_card(number: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(number, "[ -]", ""))


def _with_check_digit(number: Column) -> Column:
    """A card number with the last digit that makes it valid."""
    body = F.left(number, F.length(number) - 1)
    candidates = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: F.concat(body, digit.cast("string")))
    return F.filter(candidates, _valid_card)[0]


def surrogate(entity: Column, kind: Column, draw: Column, secret: str) -> Column:
    """The ``draw``-th surrogate of an entity, in its format."""
    key = F.concat_ws("\u0000", F.lit(secret), draw.cast("string"))
    octets = F.transform(F.split(entity, r"\."), lambda octet, at: (_number(key, entity, at.cast("string")) % 254 + 1).cast("string"))
    kept_end = F.regexp_extract(entity, r"\.[A-Za-z0-9-]+$", 0)  # an address keeps its top-level domain
    kept_start = F.regexp_extract(entity, r"^(\+[0-9]{1,3}|[0-9]{2}|)", 1)  # country code, kind of card
    redrawn = F.concat(kept_start, _redraw(F.substring(entity, F.length(kept_start) + 1, F.length(entity)), key))
    return (
        F.when(draw >= FORMATTED_DRAWS, F.concat_ws("-", kind, F.substring(F.sha2(F.concat_ws("\u0000", key, entity), 256), 1, 24)))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "person", _person(entity, key))
        .when(kind == "email", F.concat(_redraw(F.left(entity, F.length(entity) - F.length(kept_end)), key), kept_end))
        .when(kind == "card", _with_check_digit(redrawn))
        .otherwise(redrawn)
    )


def draw_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(entity, kind, surrogate) for the distinct ``entities(entity, kind)``: no surrogate
    serves two entities or is an entity itself."""
    real = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    drawn = entities.withColumn("draw", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), F.col("draw"), secret))
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("draw", "entity")).alias("first"))
        checked = write_once(
            drawn.join(first, "surrogate")
            .join(real, "surrogate", "left")
            .withColumn("clash", F.col("real").isNotNull() | (F.col("first.entity") != F.col("entity")))
            .select("entity", "kind", "surrogate", "draw", "clash"),
            "surrogates",
        )
        if checked.where("clash").isEmpty():
            return checked.select("entity", "kind", "surrogate")
        drawn = checked.select("entity", "kind", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace e-mail addresses, card, phone and IP numbers and titled names in whole texts.

    A number counts as a card's only if its check digit is right, and so are its surrogates'.

    Takes ``docs(doc_id, text)``; other columns are ignored. ``secret`` keys the surrogates:
    the same secret and entity give the same surrogate, unless it clashes in this corpus.
    Returns one row per row of ``docs``: doc_id, text, n_replaced. NULL text stays NULL.
    """
    pattern = "|".join(f"(?:{one})" for one in PATTERNS.values())
    # Rows without an id are known by their text. Rows that share a key share their entities,
    # which changes nothing: an entity has one surrogate everywhere.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("key"))
    found = write_once(
        docs.select("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))).alias("entity")),
        "entities",
    )
    kind = F.coalesce(*(F.when(F.col("entity").rlike(f"^(?:{one})$"), name) for name, one in PATTERNS.items()), F.lit("person"))
    entities = found.select("entity").distinct().withColumn("kind", kind)
    entities = write_once(entities.where((F.col("kind") != "card") | _valid_card(F.col("entity"))), "distinct_entities")
    surrogates = draw_surrogates(entities, secret)
    by_document = (
        found.distinct().join(surrogates, "entity")
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))
    )
    matched = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.split("text", pattern, -1),
        matched,
        lambda gap, entity: F.concat(gap, F.coalesce(F.element_at("surrogates", entity), entity, F.lit(""))),
    )
    replaced = F.size(F.filter(matched, lambda entity: F.map_contains_key("surrogates", entity)))
    has_some = F.col("surrogates").isNotNull()
    return docs.join(by_document, "key", "left").select(
        "doc_id",
        F.when(has_some, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
        F.when(has_some, replaced).otherwise(0).cast("long").alias("n_replaced"),
    )
