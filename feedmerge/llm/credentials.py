"""Find credentials in texts with SQL functions only.

Three patterns find secrets by form: assignments to a name like ``password``, access key
ids and long hexadecimal numbers. What has no known form is found by randomness: a window
slides over each long token, and the Shannon entropy of its characters is compared with a
threshold for the token's character class.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import matches

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_NUMBER = r"[0-9a-f]{24,}"

#: A whole token of 20 or more characters that holds a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"

#: Characters that the sliding window holds.
WINDOW = 20

#: Windows that are judged in one go. Long tokens are cut into pieces that overlap by a window.
PIECE_WINDOWS = 200

#: (kind, characters of the whole token, bits of entropy per character in some window):
#: the first class that fits a token judges it. 20 random hexadecimal digits have 3.3 bits on
#: average, 20 random letters and digits 4.1; words and numbers written out have less.
CLASSES = (
    ("entropy_hex", r"^[0-9A-Fa-f-]+$", 3.0),
    ("entropy_base64", r"^[A-Za-z0-9+/_=-]+$", 3.7),
)

#: Tokens that look random and are no secrets: UUIDs, placeholders, runs of one character,
#: numbers, and words or numbers joined by dashes, underscores or slashes. Placeholders are short;
#: in a long token such letters meet by chance.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)^(?=.{1,200}$).*(?:example|placeholder|changeme|xxxx)",
    r"(.)\1{7}",
    r"^[0-9+/_=-]+$",
    r"^(?:[A-Za-z]++|[0-9]++)(?:[-_/=+]++(?:[A-Za-z]++|[0-9]++))*+$",
)

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", *(kind for kind, _, _ in CLASSES))


def peak_entropy(token: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window in ``token``."""
    pieces = F.sequence(F.lit(0), F.floor((F.char_length(token) - window) / PIECE_WINDOWS).cast("int"))

    def of_piece(number: Column) -> Column:
        return _peak_entropy(F.substring(token, number * PIECE_WINDOWS + 1, F.lit(PIECE_WINDOWS + window - 1)), window)

    return F.array_max(F.transform(pieces, of_piece))


def _peak_entropy(token: Column, window: int) -> Column:
    """The same for a short token.

    For a window of w characters that holds character c n(c) times, the entropy is
    log2(w) - sum(n(c) * log2(n(c))) / w. When the window moves by one, only the counts of
    the character that leaves and of the one that enters change, and so do their terms.
    """
    # As a lambda's argument, the characters are split once and not at each use.
    return F.get(F.transform(F.array(F.split(token, "")), lambda characters: _least_even(characters, window)), F.lit(0))


def _least_even(characters: Column, window: int) -> Column:
    """The same for an array of characters."""

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def count_in(start: Column, character: Column) -> Column:
        return F.size(F.filter(F.slice(characters, start, window), lambda other: other == character)).cast("double")

    def enter(sums: Column, at: Column) -> Column:
        """The first window grows by the character at ``at`` (from 1)."""
        before = F.size(F.filter(F.slice(characters, F.lit(1), at - 1), lambda c: c == F.element_at(characters, at)))
        return sums + term(before.cast("double") + 1) - term(before.cast("double"))

    def move(state: Column, start: Column) -> Column:
        """The window that began at ``start`` moves on by one character."""
        leaving, entering = F.element_at(characters, start), F.element_at(characters, start + window)
        left, entered = count_in(start, leaving), count_in(start + 1, entering)
        changed = state["sum"] - term(left) + term(left - 1) + term(entered) - term(entered - 1)
        total = F.when(leaving == entering, state["sum"]).otherwise(changed)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    first = F.aggregate(F.sequence(F.lit(1), F.lit(window)), F.lit(0.0), enter)
    moves = F.filter(F.sequence(F.lit(0), F.size(characters) - window), lambda start: start > 0)
    least = F.aggregate(moves, F.struct(first.alias("sum"), first.alias("least")), move, lambda state: state["least"])
    return F.lit(math.log2(window)) - least / window


def _of_kind(kind: str, found: Column) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def is_kind(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(*kinds)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in whole texts.

    Takes ``docs(doc_id, text)``; other columns are ignored. Returns one row per row of
    ``docs``: doc_id and ``secrets``, an array of (start, rank, end, kind) sorted by start and
    kind. start and end count code points from 0, end exclusive. Spans found by entropy alone
    are left out where a pattern's span already covers them. NULL and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.filter(
        matches(text, ASSIGNMENT), lambda m: F.char_length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= 6
    )
    located = docs.select(
        "doc_id",
        F.concat(
            _of_kind("assign", named),
            _of_kind("access", matches(text, ACCESS_KEY)),
            _of_kind("hex", matches(text, HEX_NUMBER)),
        ).alias("by_form"),
        F.filter(
            matches(text, CANDIDATE), lambda m: ~F.greatest(F.lit(False), *(m["found"].rlike(rule) for rule in ALLOWED))
        ).alias("candidates"),
    )

    def uncovered(m: Column) -> Column:
        return ~F.exists("by_form", lambda s: (s["start"] <= m["start"]) & (s["end"] >= m["end"]))

    def judged(m: Column) -> Column:
        """The span with the first class that fits its characters, NULL if it isn't random enough."""
        entropy = peak_entropy(m["found"])
        kind = F.lit(None).cast("string")
        for name, characters, threshold in reversed(CLASSES):
            kind = F.when(m["found"].rlike(characters), F.when(entropy >= threshold, name)).otherwise(kind)
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), kind.alias("kind"))

    spans = located.withColumn("judged", F.transform(F.filter("candidates", uncovered), judged))
    by_entropy = [_of_kind(kind, F.filter("judged", is_kind(kind))) for kind, _, _ in CLASSES]
    return spans.select("doc_id", F.array_sort(F.concat("by_form", *by_entropy)).alias("secrets"))
