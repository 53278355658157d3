"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are made whole numbers, so scores are exact.  Every row is stored with
its norm and its angles to a few reference directions, sorted by label, nearest
reference and angle.  The angle between two vectors is at least the difference
and at most the sum of their angles to any reference (triangle inequality).  So
a run of stored rows gets a cosine interval for each anchor which, times the
norms, bounds its scores.  Only runs whose bounds overlap the window that an
anchor still searches are scored; bounds are widened by more than rounding can
cost.  How many runs that leaves out depends on how the vectors cluster; the
result does not.

Anchors are taken in blocks of bounded size.  Each block passes over the stored
rows twice: for the positives, then for the negatives near each positive.

Rows without an id, label or vector, or with a null or non-finite component,
take no part, nor do vectors so long that a score would not fit 64 bits.
Shorter vectors count as ending in zeros.  Repeated rows count once, as do rows
of one id with equal scores; rows of one id never meet as anchor and partner.
"""

from __future__ import annotations

import pickle
import sys
from dataclasses import dataclass
from functools import reduce
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from jobloom.session import materialized

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows bounded together, and anchors taken together.
RUN, BLOCK = 256, 2048
#: Radians by which rounding may shift an angle, generously.
SLACK = 1e-6


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers, cut or filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    row, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact whatever their size."""
    if (np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)) < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors far from one another, each the farthest from those before."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((0, sample.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def bounds(self, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with any row of a run."""
        low, high = angles.min(0), angles.max(0)
        near = np.maximum(low - self.angles, self.angles - high).max(1, initial=0) - SLACK
        far = np.where(np.pi - self.angles > high, self.angles + high, np.where(np.pi - self.angles < low, 2 * np.pi - self.angles - low, np.pi))
        most, least = np.cos(np.clip(near, 0, np.pi)), np.cos(np.clip(far.min(1, initial=np.pi) + SLACK, 0, np.pi))
        short, long = norms.min(), norms.max()
        spare = 1 + 1e-9 * self.norms * long
        return (self.norms * least * np.where(least < 0, long, short) - spare, self.norms * most * np.where(most > 0, long, short) + spare)


def best(anchor: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Which entries are among their anchor's first ``count``; repeated ones count once."""
    order = np.lexsort((row, -score, anchor))
    a, s, r = anchor[order], score[order], row[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (s[1:] != s[:-1]) | (r[1:] != r[:-1])
    order, a = order[fresh], a[fresh]
    begins = np.searchsorted(a, a)
    return order[np.arange(len(a)) - begins < count]


def top_scores(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each line's highest allowed scores, with all that tie with the last."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > count:
        allowed = allowed & (held >= np.partition(held, -count, axis=1)[:, -count][:, None])
    return np.nonzero(allowed)


def runs(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels, vectors, norms and angles of neighbouring rows, repeated ones once."""
    ids, labels, norms = (batch.column(c).to_numpy() for c in ("id", "label", "norm"))
    vectors, angles = matrix(batch.column("vector"), width), np.array(batch.column("angles").flatten()).reshape(len(ids), -1)
    again = np.flatnonzero((ids[1:] == ids[:-1]) & (labels[1:] == labels[:-1]) & (norms[1:] == norms[:-1]))
    again = again[(vectors[again] == vectors[again + 1]).all(1)]
    rows = [np.delete(x, again, axis=0) for x in (ids, labels, vectors, norms, angles)]
    for lo in range(0, len(rows[0]), RUN):
        yield tuple(x[lo:lo + RUN] for x in rows)


def _positives(batches: Iterable[pa.RecordBatch], shared, count: int) -> Iterator[pa.RecordBatch]:
    anchors = pickle.loads(shared.value)
    found, floor = [np.zeros(0, np.int64)] * 3, np.full(len(anchors.ids), np.iinfo(np.int64).min)
    for batch in batches:
        for ids, labels, vectors, norms, angles in runs(batch, anchors.vectors.shape[1]):
            active = np.flatnonzero((anchors.bounds(norms, angles)[1] >= floor) & np.isin(anchors.labels, labels))
            scores = products(anchors.vectors[active], vectors)
            allowed = (anchors.labels[active, None] == labels) & (anchors.ids[active, None] != ids) & (scores >= floor[active, None])
            a, r = top_scores(scores, allowed, count)
            found = [np.concatenate(x) for x in zip(found, (active[a], scores[a, r], ids[r]))]
            if len(found[0]) > 8 * count * len(anchors.ids):
                found = [x[best(*found, count)] for x in found]
                full = np.bincount(found[0], minlength=len(floor)) >= count
                floor = np.where(full, np.minimum.reduceat(np.append(found[1], 0), np.searchsorted(found[0], np.arange(len(floor)))), floor)
    found = [x[best(*found, count)] for x in found]
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["anchor", "score", "id"])


def _negatives(batches: Iterable[pa.RecordBatch], shared, count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    anchors, anchor, positive, top = pickle.loads(shared.value)  # one entry per pair of anchor and positive
    least, most = -(-low * top // 100), high * top // 100
    every = np.arange(len(anchors.ids))
    lowest, highest = np.full(len(every), np.inf), np.full(len(every), -np.inf)
    np.minimum.at(lowest, anchor, least)
    np.maximum.at(highest, anchor, most)
    found = [np.zeros(0, np.int64)] * 3

    def settle(found: list[np.ndarray]) -> list[np.ndarray]:
        return [x[best(*found, count)] for x in found]

    for batch in batches:
        for ids, labels, vectors, norms, angles in runs(batch, anchors.vectors.shape[1]):
            under, over = anchors.bounds(norms, angles)
            overlaps = (over >= lowest) & (under <= highest) & ~((anchors.labels == labels[0]) & (labels == labels[0]).all())
            pairs = np.flatnonzero(overlaps[anchor])
            if not len(pairs):
                continue
            active, line = np.unique(anchor[pairs], return_inverse=True)
            scores = products(anchors.vectors[active], vectors)
            other = (anchors.labels[active, None] != labels) & (anchors.ids[active, None] != ids)
            scores, other = scores[line], other[line]
            p, r = top_scores(scores, other & (scores >= least[pairs, None]) & (scores <= most[pairs, None]), count)
            found = [np.concatenate(x) for x in zip(found, (pairs[p], scores[p, r], ids[r]))]
        found = settle(found)
    pair, score, row = found
    yield pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()) for x in (anchor[pair], anchors.ids[anchor[pair]], positive[pair], row, top[pair], score)],
        names=["anchor", "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def stored_rows(vectors: DataFrame, scale: int, references: int, sample: int) -> tuple[DataFrame, np.ndarray]:
    """Usable rows as whole numbers with norm and angles, neighbours together.
    Reference directions come from up to ``sample`` rows; they bear on speed only."""
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
            .where("id is not null and label is not null and embedding is not null").where(~unfit)
            .select("id", "label", scaled.alias("vector")).withColumn("norm", norm).where(F.col("norm") < 2.0**31))
    some = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow().column("vector").combine_chunks()
    some = some.chunk(0) if isinstance(some, pa.ChunkedArray) else some
    directions = reference_directions(matrix(some, int(np.diff(some.offsets.to_numpy()).max(initial=0))), references)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(matrix(batch.column("vector"), directions.shape[1]), batch.column("norm").to_numpy(), directions)
            nearest = angles.argmin(1) if angles.shape[1] else np.zeros(len(angles), int)
            closest = angles[np.arange(len(angles)), nearest] if angles.shape[1] else np.zeros(len(angles))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(angles), pa.list_(pa.float64())), pa.array(nearest, pa.int32()),
                                              pa.array(closest, pa.float64())], names=[*batch.schema.names, "angles", "nearest", "angle"])

    schema = rows.select("*").schema.add("angles", ArrayType(DoubleType())).add("nearest", "integer").add("angle", "double")
    place: list[Column] = [F.col("label"), F.col("nearest"), F.col("angle"), F.xxhash64("id")]
    placed = rows.mapInArrow(measure, schema).repartitionByRange(*place).sortWithinPartitions(*place)
    return materialized(placed.drop("nearest", "angle"), "vectors"), directions


def anchor_blocks(rows: DataFrame, directions: np.ndarray, is_anchor: Column) -> Iterator[Anchors]:
    """The anchors, about ``BLOCK`` at a time."""
    chosen = materialized(rows.where(is_anchor).select("id", "label", "vector", "norm").dropDuplicates(["id", "label", "vector"]), "anchors")
    blocks = -(-chosen.count() // BLOCK)
    for n in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id", "label"), F.lit(blocks)) == n).orderBy("id", "label", "vector").toArrow().combine_chunks()
        if part.num_rows:
            ids, labels, norms = (part.column(c).to_numpy() for c in ("id", "label", "norm"))
            lists = part.column("vector").chunk(0)
            vectors = matrix(lists, int(np.diff(lists.offsets.to_numpy()).max()))
            yield Anchors(ids, labels, vectors, norms, angles_to(matrix(lists, directions.shape[1]), norms, directions))


def first_by_score(found: DataFrame, key: list[str], score: str, row: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key with their ``rank``; repeated rows count once."""
    order = Window.partitionBy(*key).orderBy(F.col(score).desc(), row)
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= count).dropDuplicates([*key, "rank"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: int = 256, references: int = 16, sample: int = 2000) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` is a condition
    on ``id``.  Positives are an anchor's highest-scoring rows of its own label.
    For each, the highest-scoring rows of other labels follow whose score lies
    between ``low`` and ``high`` per cent of the positive's.  Ties go to the
    smaller id.
    """
    context = vectors.sparkSession.sparkContext
    rows, directions = stored_rows(vectors, scale, references, sample)
    parts = []
    for anchors in anchor_blocks(rows, directions, is_anchor):
        shared = context.broadcast(cloudpickle.dumps(anchors))
        near = rows.mapInArrow(lambda b, s=shared: _positives(b, s, positives), "anchor long, score long, id long")
        pairs = first_by_score(near, ["anchor"], "score", "id", positives).select("anchor", "id", "score").toArrow()
        known = context.broadcast(cloudpickle.dumps((anchors, *(pairs.column(c).to_numpy() for c in ("anchor", "id", "score")))))
        close = rows.mapInArrow(
            lambda b, s=known: _negatives(b, s, negatives, low, high),
            "anchor long, anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
        parts.append(materialized(first_by_score(close, ["anchor", "positive_id"], "negative_score", "negative_id", negatives), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not parts:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, parts).select(*columns)
