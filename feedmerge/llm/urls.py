"""Allow or block URLs by rules and, where none fits, by gradient-boosted trees.

The trees see lexical features only: lengths, depth, share of digits, entropy, parameter
counts, and how often labelled URLs under the same host suffix are blocked. A suffix whose
labels all agree counts as unknown: a rule that names only its bad pages says nothing about the
others. All of it runs as SQL functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import write_once


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Labelled URLs from which the trees are grown, at most.
TRAINING_URLS = 20_000

FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio",
    "entropy", "parameters", "hyphens", "has_fragment", "suffix_blocked",
)

AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for URLs without ``://``."""
    url = F.coalesce(url, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), upper, lower), F.regexp_extract(url, AFTER_SCHEME, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        of_host = (host == rule.host) | host.endswith(f".{rule.host}")
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(of_host & path.startswith(rule.path), found).otherwise(fitting)
    return fitting


def _host_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    characters = F.split(text, "")
    share = lambda c: F.size(F.filter(characters, lambda other: other == c)) / F.size(characters)
    return F.aggregate(
        F.array_distinct(characters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))
    )


def lexical_features(urls: DataFrame, suffixes: DataFrame, usual: float) -> DataFrame:
    """``urls(url, host, path)`` with a number for each of ``FEATURES``. ``suffixes`` holds the
    blocked share of known host suffixes; ``usual`` stands for that of others. The other features
    leave the suffix out, as its letters would give it away."""
    url = F.coalesce("url", F.lit(""))
    name = F.regexp_replace("host", r"[^.]*$", "")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return (
        urls.withColumn("suffix", _host_suffix(F.col("host")))
        .join(suffixes, "suffix", "left")
        .withColumns(
            {
                "url_length": F.length(url).cast("double"),
                "host_length": F.length(name).cast("double"),
                "path_length": F.length("path").cast("double"),
                "host_labels": F.size(F.split("host", r"\.")).cast("double"),
                "depth": F.length(F.regexp_replace("path", "[^/]", "")).cast("double"),
                "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
                "entropy": _entropy(F.concat(name, "path")),
                "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
                "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
                "has_fragment": F.instr(url, "#").cast("boolean").cast("double"),
                "suffix_blocked": F.coalesce("blocked_share", F.lit(usual)),
            }
        )
    )


class UrlModel(NamedTuple):
    """Without ``trees``, ``usual`` is the answer for every URL."""

    trees: PipelineModel | None
    suffixes: DataFrame | None
    usual: float


def suffix_shares(labelled: DataFrame) -> tuple[DataFrame, float]:
    """(suffix, blocked_share) of the host suffixes with both labels, from all rows, and the share
    that stands for other suffixes.

    That is the share nearest to the usual one that some suffix has: with a value of their own,
    the trees could tell the suffixes whose labels all agree, and block or allow them whole.
    """
    counts = write_once(
        labelled.groupBy(_host_suffix(F.col("host")).alias("suffix"))
        .agg(F.sum("blocked").alias("n_blocked"), F.count(F.lit(1)).alias("n"))
        .where("n_blocked > 0 and n_blocked < n"),
        "suffix_counts",
    )
    usual = counts.agg((F.sum("n_blocked") / F.sum("n")).alias("share")).first().share
    if usual is None:
        usual = 0.5
    shares = counts.select("suffix", ((F.col("n_blocked") + 10 * usual) / (F.col("n") + 10)).alias("blocked_share"))
    nearest = shares.agg(F.min_by("blocked_share", F.struct(F.abs(F.col("blocked_share") - usual), "suffix")).alias("share")).first().share
    return shares, usual if nearest is None else nearest


def train(labelled: DataFrame, most: int = TRAINING_URLS) -> UrlModel:
    """Grow trees from ``labelled(url, host, path, blocked)``, ``blocked`` being 0 or 1.

    At most ``most`` distinct URLs are used, taken in the order of a hash; the shares of suffixes
    come from all rows. Both labels weigh the same, as their numbers follow from what the labels
    were made for, not from how common bad URLs are. If all URLs have the same label there are no
    trees, and that label is the answer (0 if there are none).
    """
    sample = write_once(
        labelled.groupBy("url", "host", "path").agg(F.max("blocked").cast("double").alias("blocked")).orderBy(F.xxhash64("url"), "url").limit(most),
        "labelled_urls",
    )
    share = sample.agg(F.avg("blocked").alias("share")).first().share or 0.0
    if share in (0.0, 1.0):
        return UrlModel(None, None, share)
    suffixes, usual = suffix_shares(labelled)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    weight = F.when(F.col("blocked") == 1, 0.5 / share).otherwise(0.5 / (1 - share)).alias("weight")
    rows = assembler.transform(lexical_features(sample, suffixes, usual)).select("features", "blocked", weight).coalesce(1)
    trees = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(rows)
    return UrlModel(PipelineModel([assembler, trees]), suffixes, usual)


def classify(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls(url, host, path, ...)`` with ``blocked``, 0.0 or 1.0, by the trees."""
    if model.trees is None:
        return urls.withColumn("blocked", F.lit(model.usual))
    return model.trees.transform(lexical_features(urls, model.suffixes, model.usual)).select(
        *urls.columns, F.col("prediction").alias("blocked")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``; other columns are ignored.

    The longest fitting rule decides. URLs that a rule decides are the labelled ones from
    which the trees are grown; the trees judge the rest. Returns page_id, host, path, rule
    (NULL if none fits), verdict ("allow" or "block"). NULL URLs have an empty host and path
    and are judged by the trees like others.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = urls.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("ruled is not null").withColumn("blocked", (F.col("ruled.verdict") == "block").cast("int"))
    judged = classify(ruled, train(labelled))
    by_trees = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", by_trees).alias("verdict")
    )
