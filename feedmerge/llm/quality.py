"""Quality rules: counted signals, and how far a text diverges from its language.

Each language of the corpus has two references, histograms over all of its documents: how
often each class of characters occurs, and how often each common word does. A document is
compared with those of its language by Jensen-Shannon distance, which is 0 for equal and 1
for disjoint distributions. Prose of a language stays near its references whatever it is
about; tables, symbol noise, shouting and machine output do not.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.llm.common import in_batches, rows, structs, utf8, window_hashes, word_hashes, write_once

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DISTANCES = ("character_distance", "word_distance")

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Bytes by class: lower-case letters, capitals, digits, white space, symbols, other ASCII,
#: characters beyond ASCII (by their first byte).
CLASSES = 7
CLASS_OF = np.full(256, 5)
CLASS_OF[ord("a") : ord("z") + 1] = 0
CLASS_OF[ord("A") : ord("Z") + 1] = 1
CLASS_OF[ord("0") : ord("9") + 1] = 2
CLASS_OF[list(WHITE_SPACE)] = 3
CLASS_OF[list(SYMBOLS)] = 4
CLASS_OF[0xC0:] = 6
CONTINUATION = slice(0x80, 0xC0)

#: Words in a language's reference.
COMMON_WORDS = 100

#: Words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000

#: A document of fewer words says too little about a distribution.
LEAST_WORDS = 50

#: A language of few documents borrows what it lacks: its reference starts with so many
#: characters in the classes of the whole corpus, and with so many words as the document at
#: hand has them, since no other language can stand in for its words.
BORROWED_CHARACTERS = 50_000
BORROWED_WORDS = 500

#: Distances beyond which a document is rejected. Short texts stray further from any
#: reference by chance alone, so the limits rise by CHANCE / sqrt(words).
MOST_CHARACTER_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.5
CHANCE = 0.3


def _histogram(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def _classes(histogram: np.ndarray) -> np.ndarray:
    histogram = histogram.copy()
    histogram[CONTINUATION] = 0
    return np.bincount(CLASS_OF, histogram, CLASSES)


def signals(text: bytes, words: list[bytes], histogram: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    characters = int(histogram.sum() - histogram[CONTINUATION].sum())
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    covered = np.zeros(len(words), bool)
    if len(words) > 3:
        _, which, counts = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        for shift in range(3):
            covered[starts + shift] = True
    return (
        len(words),
        characters - int(histogram[list(WHITE_SPACE)].sum()),
        int(histogram[list(SYMBOLS)].sum()),
        repeated_lines,
        int(covered.sum()),
    )


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    p, q = counts / max(counts.sum(), 1), reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(terms.sum() / 2, 0)))


def language_references(docs: DataFrame, common: int = COMMON_WORDS) -> DataFrame:
    """(lang, reference) for each language of ``docs(text, lang)``, from all of its documents.

    ``reference`` is JSON: n_words, classes (count of each character class, with the borrowed
    ones), common (the most frequent words, lower-cased) and counts (how often each occurs).
    """
    schema = pa.schema([("lang", pa.string()), ("class", pa.int32()), ("word", pa.string()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            words: dict[str | None, Counter] = defaultdict(Counter)
            classes: dict[str | None, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES))

            def passed_on() -> Iterator[tuple]:
                for lang, counts in words.items():
                    yield from ((lang, None, word.decode("utf-8", "replace"), n) for word, n in counts.items())
                words.clear()

            for lang, text in rows(batches):
                words[lang].update(text.lower().split())
                classes[lang] += _classes(_histogram(text))
                if sum(map(len, words.values())) > COUNTED_WORDS:
                    yield from passed_on()
            yield from passed_on()
            for lang, counts in classes.items():
                yield from ((lang, k, None, int(n)) for k, n in enumerate(counts))

        return in_batches(found(), schema)

    counts = write_once(
        docs.select("lang", utf8("text").alias("text"))
        .mapInArrow(counted, "lang string, class int, word string, n long")
        .groupBy("lang", "class", "word")
        .agg(F.sum("n").alias("n")),
        "word_counts",
    )
    by_class = dict(counts.where("class is not null").groupBy("class").agg(F.sum("n")).collect())
    all_characters = max(sum(by_class.values()), 1)
    borrowed = F.array(*(F.lit(BORROWED_CHARACTERS * by_class.get(k, 0) / all_characters) for k in range(CLASSES)))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    frequent = (
        counts.where("class is null").withColumn("nth", F.row_number().over(most)).where(F.col("nth") <= common)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("nth", "word", "n"))).alias("top"))
    )
    totals = counts.groupBy("lang").agg(
        F.coalesce(F.sum(F.when(F.col("class").isNull(), F.col("n"))), F.lit(0)).alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("class").isNotNull(), F.struct("class", "n")))).alias("classes"),
    )
    return write_once(
        totals.join(frequent, totals["lang"].eqNullSafe(frequent["lang"]), "left").select(
            totals["lang"],
            F.to_json(
                F.struct(
                    "n_words",
                    F.zip_with("classes.n", borrowed, lambda own, lent: own + lent).alias("classes"),
                    F.col("top.word").alias("common"),
                    F.col("top.n").alias("counts"),
                )
            ).alias("reference"),
        ),
        "language_references",
    )


def divergence(words: list[bytes], histogram: np.ndarray, reference: dict) -> tuple[float, float]:
    """Distances of a text from its language: by character classes, by common words."""
    counts = Counter(words)
    common = [counts[word] for word in reference["common"]]
    own = np.array([*common, len(words) - sum(common)])
    language = np.array([*reference["counts"], reference["n_words"] - sum(reference["counts"])])
    return (
        distance(_classes(histogram), np.array(reference["classes"])),
        distance(own, language + own * (BORROWED_WORDS / len(words))),
    )


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs(text, lang, ...)`` with all columns and ``quality``, a struct of the signals,
    distances and verdict that ``judge_quality`` describes."""
    references = language_references(docs).withColumnRenamed("lang", "of_lang")
    kind = pa.struct([(name, pa.int64()) for name in SIGNALS] + [(name, pa.float64()) for name in DISTANCES])

    @F.arrow_udf(", ".join([f"{name} long" for name in SIGNALS] + [f"{name} double" for name in DISTANCES]))
    def measure(texts: pa.Array, references: pa.Array) -> pa.Array:
        known: dict[str, dict] = {}

        def measured() -> Iterator[tuple]:
            for text, packed in zip(texts.to_pylist(), references.to_pylist()):
                if packed not in known:
                    reference = json.loads(packed)
                    common = [word.encode() for word in reference.get("common", [])]
                    known[packed] = {"counts": []} | reference | {"common": common}
                reference, words, histogram = known[packed], text.split(), _histogram(text)
                distances: tuple = (None, None)
                if len(words) >= LEAST_WORDS:
                    distances = divergence(text.lower().split(), histogram, reference)
                yield *signals(text, words, histogram), *distances

        return structs(measured(), kind)

    n_words, n_repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    base_failed = (n_words < 50) | (100 * n_repeated > 50 * n_words)
    by_chance = CHANCE / F.sqrt(F.greatest(n_words, F.lit(1)))
    near = (F.coalesce("quality.character_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE + by_chance) & (
        F.coalesce("quality.word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE + by_chance
    )
    return (
        docs.join(references, docs["lang"].eqNullSafe(references["of_lang"]), "left")
        .select(*(docs[name] for name in docs.columns), measure(utf8(docs["text"]), F.col("reference")).alias("quality"))
        .withColumn("quality", F.col("quality").withField("base_failed", base_failed).withField("kept", ~base_failed & near))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Signals and verdict for every row of ``docs(doc_id, text, lang)``.

    Other columns are ignored. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, character_distance, word_distance, base_failed, kept. A text fails at once
    with fewer than 50 words or when more than half of its words stand in 3-word windows that
    it repeats. Others are rejected when they diverge from their language. The distances are
    NULL, and reject nothing, for texts with too few words to tell. NULL text has no words;
    documents without a language form one of their own.
    """
    return with_quality(docs.select("doc_id", "text", "lang")).select("doc_id", "quality.*")
