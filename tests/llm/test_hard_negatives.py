"""Hard negatives against a search through all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmerge.llm import hard_negatives
from feedmerge.llm.hard_negatives import Bucket, mine_hard_negatives


def brute_force(rows, every):
    vectors = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector, *_ in rows
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for anchor, label, vector in vectors:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id, other_label) for vec_id, other_label, other in vectors)
        positives = [(-score, vec_id) for score, vec_id, other in scored if other == label and vec_id != anchor][:5]
        for positive_score, positive in positives:
            fit = [(-s, vec_id) for s, vec_id, other in scored if other != label and 30 * positive_score <= -100 * s <= 90 * positive_score]
            out += [(anchor, positive, rank + 1, vec_id, positive_score, score) for rank, (score, vec_id) in enumerate(fit[:10])]
    return sorted(out)


def made_up(seed, count, width, spread):
    """Vectors around a few centres, of lengths that differ by ``spread``; some repeat others."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    rows = []
    for vec_id in range(count):
        vector = centres[draw.integers(6)] + draw.normal(size=width) * draw.choice([0, 0.05, 1])
        rows.append((vec_id, int(draw.integers(3)), (vector / np.linalg.norm(vector) * spread ** draw.random()).astype(np.float32).tolist(), "a"))
    return rows


SCHEMA = "vec_id long, label int, embedding array<float>, length string"


@pytest.mark.parametrize("spread", [1, 30])
def test_hard_negatives(spark, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = made_up(spread, 500, 12, spread)
    rows += [(None, 1, [0.1] * 12, "b"), (600, None, [0.1] * 12, None), (610, 1, None, None), (620, 1, [None] * 12, None)]
    rows += [(630, 1, [float("nan")] + [0.1] * 11, None), (640, 1, [float("inf")] * 12, None), (650, 2, [0.0] * 12, None), (660, 2, [1.0, 0.5], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    with_length = df.withColumnRenamed("length", "task")
    found = sorted(map(tuple, mine_hard_negatives(with_length, lambda vec_id: vec_id % 10 == 0).collect()))
    assert found == brute_force(rows, 10)
    assert len(found) > 500


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), lambda vec_id: F.lit(True)).count() == 0


def test_focus_coordinates_lose_nothing_and_prune():
    draw = random.Random(1)
    rows = made_up(4, 2000, 16, 1.5)
    vectors = np.floor(256 * np.array([row[2] for row in rows]))
    bucket = Bucket(np.arange(2000), np.zeros(2000), vectors)
    pruned = 0
    for _ in range(200):
        anchor = vectors[draw.randrange(2000)]
        scores = vectors @ anchor
        bound = float(draw.choice([np.quantile(scores, 0.999), np.quantile(scores, 0.9), scores.max(), 1.0]))
        places = bucket.candidates(anchor, float(np.sqrt((anchor**2).sum())), bound)
        kept = np.arange(2000)[places]
        assert set(np.flatnonzero(scores >= bound)) <= set(kept)
        pruned += len(kept) < 500
    assert pruned > 50
    assert bucket.candidates(vectors[0], 1.0, 1e9) is None
