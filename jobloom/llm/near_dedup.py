"""Near-duplicate classes by ProbMinHash sketches, banding and exact checks.

Documents are weighted sets of five-word shingles; a shingle that repeats
weighs a little more.  Each shingle is a Poisson process whose rate is its
weight, and every arrival falls on one of the sketch's components.  The first
arrival of each component makes the sketch, so arrivals later than all of them
are never drawn.  Two sketches agree in a component with the probability
Jaccard similarity of their sets.

Documents that agree in all components of a band meet in a bucket.  There each
is compared with one pivot, the member with the most company over all bands,
and linked if the plain Jaccard similarity of the whole shingle sets reaches
the threshold.  Members that fail get a new pivot among themselves, for as long
as that finds links.  This joins most of a large group at one comparison per
member.  Buckets that still hold several classes are then compared in full,
member by member across classes, in blocks of bounded size that return only
links.  So every two documents that meet in a bucket and reach the threshold
share a class.  Classes are the connected components.

Equal texts are one document from the start.  Texts without words match only
their exact copies; texts of fewer than five words are one shingle.  Null texts
and rows without an id get no class.
"""

from __future__ import annotations

import sys
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from jobloom.llm import wordscan as ws
from jobloom.session import bounded_broadcast, materialized

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
#: Bytes of shingles, and what each member counts besides them, in one block of a bucket.
BLOCK_BYTES, MEMBER_BYTES = 4 << 20, 4 << 10
_HASH = 0x5851F42D4C957F2D


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, hash and count, in this order."""
    words = ws.scan(ws.LOWER[data], offsets, ws.ALNUM)
    n = np.diff(words.bounds)
    starts = ws.window_starts(words.bounds, SHINGLE)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    begin = np.concatenate([starts, words.bounds[short]])
    end = np.concatenate([starts + SHINGLE, words.bounds[short + 1]])
    text = np.searchsorted(words.bounds, begin, "right") - 1
    value = ws.span_hashes(words.hashes, begin, end, _HASH)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    fresh = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (value[1:] != value[:-1])])[:len(text)])
    return text[fresh], value[fresh], np.diff(np.append(fresh, len(text)))


def prob_minhash(text: np.ndarray, value: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The sketch of each text: for each component the shingle that arrives first."""
    total = np.bincount(text, weight, minlength=n_texts)
    limit = size * (np.log(size) + 2) / np.maximum(total, 1e-9)  # most components have an arrival by then
    first = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    turn = np.zeros(len(text), np.uint64)
    draw = lambda v, k: ws.mix(v + (k + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    gap = lambda bits, w: -np.log(((bits >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / w
    bits = draw(value, turn)
    time = gap(bits, weight)
    open_ = np.arange(len(text))
    while len(open_):
        now = open_[time[open_] <= limit[text[open_]]]
        while len(now):
            # The component comes from bits of its own, so it does not depend on the time.
            part = (ws.mix(bits[now] ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)) % np.uint64(size)
            cell = text[now] * size + part.astype(np.int64)
            np.minimum.at(first, cell, time[now])
            best = time[now] == first[cell]
            winner[cell[best]] = value[now[best]]
            turn[now] += np.uint64(1)
            bits[now] = draw(value[now], turn[now])
            time[now] += gap(bits[now], weight[now])
            now = now[time[now] <= limit[text[now]]]
        missing = np.isinf(first).reshape(n_texts, size).any(axis=1)
        limit[missing] *= 2
        open_ = open_[missing[text[open_]]]
    return winner.reshape(n_texts, size)


def band_keys(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc, band``: one hash per band of each document that has words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
                text, value, count = shingles(data, offsets)
                some, text = np.unique(text, return_inverse=True)
                if not len(some):
                    continue
                sketch = prob_minhash(text, value, 1 + np.log(count), len(some), bands * rows).ravel()
                start = np.arange(0, len(sketch), rows)
                key = ws.span_hashes(sketch, start, start + rows, _HASH) + np.tile(np.arange(bands, dtype=np.uint64), len(some))
                yield pa.RecordBatch.from_pydict({"doc": np.repeat(ids[lo:hi][some], bands), "band": ws.mix(key).view(np.int64)})

    return docs.select("doc", "text").mapInArrow(run, "doc long, band long")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc, shingles``: each document's distinct shingles as sorted 32-bit hashes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
                text, value, _ = shingles(data, offsets)
                cut = np.searchsorted(text, np.arange(hi - lo + 1))
                short = (value >> np.uint64(32)).astype(np.uint32)  # sorted, as the hashes are
                sets = [short[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc")[lo:hi], pa.array(sets, pa.binary())],
                                                 names=["doc", "shingles"])

    return docs.select("doc", "text").mapInArrow(run, "doc long, shingles binary")


def _similar(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("a"), batch.column("b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            both = 0
            if min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                merged = np.concatenate([a, b])
                merged.sort(kind="stable")
                both = int((merged[1:] == merged[:-1]).sum())
            keep.append(both >= threshold * (len(a) + len(b) - both))
        yield batch.select(["doc", "pivot"]).filter(pa.array(keep, pa.bool_()))


def _links_between_classes(rows: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks of a bucket, or one with itself, and return links
    that join all classes with similar members."""
    sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in rows.column("shingles").combine_chunks()]
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, sets = size[order], [sets[k] for k in order]
    doc, own = rows.column("doc").to_numpy()[order], rows.column("own").to_numpy()[order]
    label = np.unique(rows.column("root").to_numpy()[order], return_inverse=True)[1]
    same = rows.column("i")[0].as_py() == rows.column("j")[0].as_py()
    left = np.arange(len(doc)) if same else np.flatnonzero(own == rows.column("i")[0].as_py())
    right = left if same else np.flatnonzero(own == rows.column("j")[0].as_py())
    links = []
    if len(left) and len(right):
        values, index = np.unique(np.concatenate(sets), return_inverse=True)
        index = np.split(index, np.cumsum(size)[:-1])
        others, begin = np.concatenate([index[k] for k in right]), np.concatenate([[0], np.cumsum(size[right])])
        held = np.zeros(len(values), np.int32)
        for at, a in enumerate(left):
            # Similar sets have similar sizes, and members are in order of size.
            lo = at + 1 if same else np.searchsorted(size[right], threshold * size[a] - 1)
            hi = np.searchsorted(size[right], size[a] / threshold + 1, "right")
            if lo >= hi or (label[right[lo:hi]] == label[a]).all():
                continue
            held[index[a]] = 1
            both = np.add.reduceat(held[others[begin[lo]:begin[hi]]], begin[lo:hi] - begin[lo])
            held[index[a]] = 0
            for b in right[lo:hi][both >= threshold * (size[a] + size[right[lo:hi]] - both)]:
                if label[b] != label[a]:
                    links.append((doc[a], doc[b]))
                    label[label == label[b]] = label[a]
    return pa.table({"doc": pa.array([a for a, _ in links], pa.int64()), "pivot": pa.array([b for _, b in links], pa.int64())})


def links_between_classes(members: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``doc, pivot``: links between classes that meet in a bucket of ``members``
    (``doc, band``).  The only pair of a bucket of two is taken as compared."""
    sized = sets.select("doc", (F.octet_length("shingles") + MEMBER_BYTES).alias("size"))
    placed = materialized(members.select("doc", "band").join(roots, "doc", "left").join(sized, "doc")
                          .select("doc", "band", "size", F.coalesce("root", "doc").alias("root")), "placed")
    mixed = (placed.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("who"), F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks"))
        .where("n > 2 and low < high")
        .groupBy("who", "n").agg(F.min(F.struct("band", "blocks")).alias("one"))  # equal buckets are compared once
        .select("one.*"))
    own = F.pmod(F.xxhash64("doc", "band"), F.col("blocks")).cast("int")
    met = (placed.join(mixed, "band").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("band", "doc", "root", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return (met.join(sets, "doc").groupBy("band", "i", "j")
            .applyInArrow(lambda rows: _links_between_classes(rows, threshold), "doc long, pivot long"))


def components(links: DataFrame) -> DataFrame:
    """``doc, root``: the smallest id each linked document is connected to.

    Every step hangs a node's neighbours on the smallest of them, first the
    larger ones and then the smaller ones, until nothing moves.
    """
    edges = materialized(links.select(F.greatest("doc", "pivot").alias("doc"), F.least("doc", "pivot").alias("root"))
                         .where("doc <> root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "doc"))
        lowest = both.groupBy("doc").agg(F.least(F.min("root"), F.col("doc")).alias("low"))
        large = (both.where("root > doc").join(lowest, "doc").select(F.col("root").alias("doc"), F.col("low").alias("root"))
                 .union(edges.join(lowest, "doc").where("root <> low and doc <> low").select("doc", F.col("low").alias("root")))
                 .distinct())
        low = large.groupBy("doc").agg(F.min("root").alias("low"))
        edges = materialized(large.join(low, "doc").where("root <> low").select(F.col("root").alias("doc"), F.col("low").alias("root"))
                             .union(low).where("doc <> root").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("doc", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 25, rows: int = 5) -> DataFrame:
    """``doc_id, class_id`` for each row of ``docs`` (``doc_id, text``); the
    class id is the smallest id of the class.

    With the defaults a pair at a similarity of 0.8 misses all common buckets
    once in 20,000 times.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null and text is not null")
    keys = materialized(texts.select("doc", F.md5("text").alias("key")), "text-keys")
    first = keys.groupBy("key").agg(F.min("doc").alias("first"))
    twins = materialized(keys.join(first, "key").select("doc", "first").where("doc > first").distinct(), "twins")
    single = texts.join(bounded_broadcast(twins, 1_000_000), "doc", "left_anti")

    banded = materialized(band_keys(single, bands, rows), "bands")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialized(banded.join(shared, "band"), "buckets")
    company = met.groupBy("doc").agg(F.sum("n").alias("company"))
    members = materialized(met.drop("n").join(company, "doc"), "members")
    sets = materialized(shingle_sets(single.join(bounded_broadcast(company.select("doc"), 1_000_000), "doc", "left_semi")),
                        "shingles")

    links, every = None, members
    while True:
        pivots = members.groupBy("band").agg(
            F.max(F.struct("company", (-F.col("doc")).alias("doc"))).alias("top"), F.count(F.lit(1)).alias("n"))
        pairs = members.join(pivots.where("n > 1").select("band", (-F.col("top.doc")).alias("pivot")), "band").where("doc <> pivot")
        pairs = materialized(pairs, "pairs")
        found = materialized(
            pairs.select("doc", "pivot").distinct()
            .join(sets.withColumnRenamed("shingles", "a"), "doc")
            .join(sets.select(F.col("doc").alias("pivot"), F.col("shingles").alias("b")), "pivot")
            .select("doc", "pivot", "a", "b")
            .mapInArrow(lambda b: _similar(b, threshold), "doc long, pivot long"), "links")
        links = found if links is None else links.union(found)
        if found.isEmpty():
            break
        members = pairs.join(found, ["doc", "pivot"], "left_anti").drop("pivot")

    roots = components(links)
    missed = materialized(links_between_classes(every, roots, sets, threshold), "links")
    if not missed.isEmpty():
        roots = components(roots.select("doc", F.col("root").alias("pivot")).union(missed))
    classes = (twins.join(roots, twins["first"] == roots["doc"], "left")
               .select(twins["doc"], F.coalesce("root", "first").alias("class_id")).union(roots))
    return (docs.select("doc_id").join(classes.withColumnRenamed("doc", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
            .select("doc_id", F.coalesce("class_id", F.col("doc_id").cast("long")).alias("class_id")))
