"""Find hard negatives: texts of another label that are almost as close as a positive.

Every anchor is searched against all vectors by inner product. Vectors are read from the
longest to the shortest, in buckets of similar length. An anchor's search has a bound that a
score must reach: its present k-th best score, or the least score that a negative may have.
Bound and lengths give, for each coordinate, the range in which a vector's value must lie. A
bucket holds its vectors sorted by each coordinate, so that the ranges of the anchor's largest
coordinates (its focus) cut out candidates, of which those in all ranges are scored exactly. A
bucket whose longest vector can't reach the bound ends the anchor's search.

The anchors are dealt to blocks and the vectors to slices. A task searches one block in one
slice and keeps the best rows of each anchor only, so results grow with the anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.llm.common import in_batches, write_once

#: Anchors in a block, and vectors in a slice. Small tables have some slices too, to use all cores.
BLOCK_ANCHORS = 50_000
SLICE_VECTORS = 1_000_000
LEAST_SLICES = 8

#: How many of an anchor's largest coordinates cut out candidates.
FOCUS = 4


class Bucket:
    """Vectors of similar length, with a sorted list for each coordinate in use."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(np.sqrt((vectors**2).sum(axis=1).max(initial=0)))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_by(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.vectors[:, coordinate])
            self.lists[coordinate] = order, self.vectors[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, length: float, bound: float) -> np.ndarray | slice | None:
        """Places of all vectors that may score ``bound`` or more; None if no vector can.

        A vector x of length at most r splits into its value on a coordinate and the rest, which
        adds at most the product of the rests' lengths. With c the anchor's value there and s the
        length of its rest, x scores at most c*x + s*sqrt(r*r - x*x). Where that reaches the
        bound is an interval around the bound's own projection.
        """
        reach = length * self.longest
        if bound > reach * (1 + 1e-9):
            return None
        if bound <= 0 or not reach:
            return slice(None)
        hits, used = np.zeros(len(self.ids), np.uint8), 0
        for coordinate in np.argsort(-np.abs(anchor))[:FOCUS]:
            c = anchor[coordinate]
            rest = np.sqrt(max(0.0, length**2 - c**2))
            centre = bound * c / length**2
            width = rest * np.sqrt(max(0.0, reach**2 - bound**2)) / length**2
            slack = 1e-6 * (1 + self.longest)
            # Beyond the interval, the end of the sphere in the anchor's direction counts too.
            low = -np.inf if -self.longest * c >= bound else centre - width - slack
            high = np.inf if self.longest * c >= bound else centre + width + slack
            order, values = self.sorted_by(int(coordinate))
            first, last = np.searchsorted(values, low, "left"), np.searchsorted(values, high, "right")
            if last - first < len(values):
                hits[order[first:last]] += 1
                used += 1
        return np.flatnonzero(hits == used) if used else slice(None)


class Search:
    """An anchor's rows so far: the best ``count`` of each band of scores."""

    def __init__(self, anchor_id: int, label: int, vector: np.ndarray, bands: list[tuple[float, float]], count: int, same: bool):
        self.id, self.label, self.vector, self.bands, self.count, self.same = anchor_id, label, vector, bands, count, same
        self.length = float(np.sqrt((vector**2).sum()))
        none = np.zeros(0, np.int64)
        self.found = [(none, none)] * len(bands)
        self.done = not bands

    def bound(self) -> float:
        """The least score that could still change a band."""
        return min(
            max(low, float(scores[-1])) if len(scores) == self.count else low
            for (low, _), (scores, _) in zip(self.bands, self.found)
        )

    def visit(self, bucket: Bucket) -> None:
        bound = self.bound()
        places = bucket.candidates(self.vector, self.length, bound)
        if places is None:
            self.done = True
            return
        scores = (bucket.vectors[places] @ self.vector).astype(np.int64)
        ids, labels = bucket.ids[places], bucket.labels[places]
        fit = (scores >= bound) & ((labels == self.label) == self.same)
        if self.same:
            fit &= ids != self.id
        scores, ids = scores[fit], ids[fit]
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        for number, (low, high) in enumerate(self.bands):
            first, last = np.searchsorted(-scores, -high, "left"), np.searchsorted(-scores, -low, "right")
            best = slice(first, min(last, first + self.count))
            if best.stop > first:
                had_scores, had_ids = self.found[number]
                merged, merged_ids = np.concatenate([had_scores, scores[best]]), np.concatenate([had_ids, ids[best]])
                order = np.lexsort((merged_ids, -merged))[: self.count]
                self.found[number] = merged[order], merged_ids[order]


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector, length): rows with a label and a finite vector, in whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    numbers = kept.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return numbers.withColumn("length", F.sqrt(squares))


def _search(anchors: DataFrame, vectors: DataFrame, count: int, same: bool) -> DataFrame:
    """The best ``count`` rows in each band of each anchor, by slice: (anchor_id, band, score, vec_id).

    ``anchors`` has vec_id, label, vector, length and bands, an array of (low, high) scores.
    """
    n_anchors, n_vectors = anchors.count(), vectors.count()
    blocks, slices = n_anchors // BLOCK_ANCHORS + 1, n_vectors // SLICE_VECTORS + LEAST_SLICES

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def task(block: str, part: str) -> Column:
        return (F.col(block) * slices + F.col(part)).alias("task")

    columns = ["vec_id", "label", "vector", "length"]
    queries = anchors.withColumn("block", dealt(blocks)).withColumn("part", each(slices)).select(task("block", "part"), *columns, "bands")
    searched = vectors.withColumn("part", dealt(slices)).withColumn("block", each(blocks)).select(
        task("block", "part"), *columns, F.lit(None).cast("array<struct<low: double, high: double>>").alias("bands")
    )
    # A task gets its anchors first, then the vectors from the longest to the shortest.
    in_order = queries.unionByName(searched).repartitionById(blocks * slices, "task").sortWithinPartitions(
        "task", F.col("bands").isNull(), F.desc("length"), "vec_id"
    )

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor_id", pa.int64()), ("band", pa.int32()), ("score", pa.int64()), ("vec_id", pa.int64())])
        return in_batches(_best_rows(batches, count, same), schema)

    return in_order.mapInArrow(of_each, "anchor_id long, band int, score long, vec_id long")


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _best_rows(batches: Iterator[pa.RecordBatch], count: int, same: bool) -> Iterator[tuple]:
    searches: list[Search] = []
    now, searching, width = None, False, 0

    def results() -> Iterator[tuple]:
        for search in searches:
            for band, (scores, ids) in enumerate(search.found):
                for score, vec_id in zip(scores.tolist(), ids.tolist()):
                    yield search.id, band, score, vec_id

    for batch in batches:
        tasks = batch["task"].to_numpy()
        is_vector = np.array(batch["bands"].is_null())
        cuts = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(is_vector) != 0)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(tasks)]):
            if last == first:
                continue
            if tasks[first] != now or (searching and not is_vector[first]):
                yield from results()
                searches, now, width = [], tasks[first], 0
            searching = bool(is_vector[first])
            part = batch.slice(first, last - first)
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            vectors = _matrix(part["vector"], width)
            if not searching:
                for vec_id, label, vector, bands in zip(ids.tolist(), labels.tolist(), vectors, part["bands"].to_pylist()):
                    searches.append(Search(vec_id, label, vector, [(band["low"], band["high"]) for band in bands], count, same))
                width = max([width, *(len(search.vector) for search in searches)])
                continue
            bucket = Bucket(ids, labels, vectors)
            for search in searches:
                if not search.done:
                    missing = vectors.shape[1] - len(search.vector)
                    if missing > 0:
                        search.vector = np.pad(search.vector, (0, missing))
                    search.visit(bucket)
    yield from results()


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Positives and hard negatives of each anchor in ``vectors(vec_id, label, embedding)``.

    Components count as whole numbers, floor(scale * x), so that scores, the inner products, are
    exact. Ranks go by score, ties by the smaller vec_id. Anchors are the rows for whose vec_id
    ``is_anchor`` holds. An anchor's positives are its first ``positives`` other rows of the same
    label. A negative has another label and between ``least`` and ``most`` percent of the
    positive's score; of these the first ``negatives`` are returned, one row each: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows without id, label or vector, or with a NULL or non-finite component, take no part. Rows
    that repeat an id each count, but never as positives of their own id; one of them is the anchor. Shorter vectors end in
    zeros. Other columns are ignored. An empty table gives an empty result.
    """
    rows = write_once(usable(vectors, scale), "usable_vectors")
    values = F.struct("label", "vector", "length")
    anchors = rows.where(is_anchor(F.col("vec_id"))).groupBy("vec_id").agg(F.min(values).alias("of")).select("vec_id", "of.*")
    band = "struct<low: double, high: double>"
    any_score = anchors.withColumn("bands", F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")).cast(band)))
    best_first = [F.desc("score"), "vec_id"]
    near = _search(any_score, rows, positives, same=True)
    by_anchor = Window.partitionBy("anchor_id").orderBy(*best_first)
    chosen = near.withColumn("nth", F.row_number().over(by_anchor)).where(F.col("nth") <= positives)
    listed = F.array_sort(F.collect_list(F.struct("nth", F.col("vec_id").alias("positive_id"), "score")))
    pairs = write_once(chosen.groupBy("anchor_id").agg(listed.alias("positives")), "positives")

    # Scores are whole numbers, so whole limits are exact.
    def limits(positive: Column) -> Column:
        low, high = F.ceil(positive["score"] * least / 100), F.floor(positive["score"] * most / 100)
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    with_bands = anchors.join(pairs, anchors.vec_id == pairs.anchor_id).withColumn("bands", F.transform("positives", limits))
    far = _search(with_bands.select(*anchors.columns, "bands"), rows, negatives, same=False)
    by_positive = Window.partitionBy("anchor_id", "band").orderBy(*best_first)
    ranked = far.withColumn("rank", F.row_number().over(by_positive)).where(F.col("rank") <= negatives)
    positive = F.get("positives", F.col("band"))
    return ranked.join(pairs, "anchor_id").select(
        "anchor_id",
        positive["positive_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
