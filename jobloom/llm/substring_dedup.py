"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document.  A word goes if it
lies in a window whose exact word sequence also starts in a document with a
smaller id.  All windows are judged on the input.

1. Of documents with equal texts only the first is searched; in the others
   every window has an earlier twin.
2. Each task counts its windows in a count-min sketch.  Equal windows have an
   equal anchor (the smallest hash among their shorter word groups), so a run
   of neighbouring windows with one anchor is counted once, and the merged
   count never falls below the number of documents that hold a window.
3. Windows counted twice or more are counted again in a second sketch, by all
   their words, which leaves out those that only share part of a passage.
4. A last pass emits only windows that both sketches counted twice or more and
   groups them exactly, by two independent 64-bit hashes.  A sketch that is too
   small for its input lets more windows through; it never loses one.

Null and empty texts have no words and stay as they are; texts shorter than a
window lose nothing.  Equal ids never remove from each other.  Documents
without an id count as the last ones.  Different texts under one id, or without
one, are told apart by ``part``, a hash of the text; it is 0 for all other rows.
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

LAST_ID = 2**63 - 1
SLICE_BITS = 20
_GROUP, _FIRST, _SECOND, _CELL = 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0xDA942042E4DD58B5, 0xC2B2AE3D27D4EB4F


def anchors(words: ws.Words, starts: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window: the smallest hash of the groups of a third of
    its words, so windows a few words apart mostly share one."""
    size = max(1, window // 3)
    n = len(words.hashes) - size + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    low = ws.span_hashes(words.hashes, at, at + size, _GROUP)
    span, reach = window - size + 1, 1
    while reach * 2 <= span:
        low[:-reach] = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[starts], low[starts + span - reach])


def cells(anchor: np.ndarray, bits: int) -> np.ndarray:
    """The anchor's cell in each of the sketch's two rows, which share one array."""
    other = ws.mix(anchor * np.uint64(_CELL))
    return np.stack([anchor, other]) >> np.uint64(64 - bits)


def counted_twice(sketch: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """Which keys both rows of a merged sketch counted twice or more."""
    cell = cells(keys, bits)
    return ((sketch[cell >> np.uint64(3)] << (cell & np.uint64(7)).astype(np.uint8)) & 0x80).all(axis=0)


def _count(batches: Iterable[pa.RecordBatch], window: int, bits: int, first=None) -> Iterator[pa.RecordBatch]:
    """One task's sketch, as the cells it counted once or more, by slice: of
    anchors, or of whole windows whose anchors the ``first`` sketch lets through."""
    found = []
    for batch in batches:
        for _, _, data, offsets in ws.text_blocks(batch.column("text")):
            words = ws.scan(data, offsets, ws.NON_SPACE)
            starts = ws.window_starts(words.bounds, window)
            anchor = anchors(words, starts, window)
            if first is not None:
                starts = starts[counted_twice(first.value, anchor, bits)]
                found.append(cells(ws.span_hashes(words.hashes, starts, starts + window, _FIRST), bits).ravel())
                continue
            fresh = np.ones(len(starts), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
            found.append(cells(anchor[fresh], bits).ravel())
    if not found:
        return
    cell, n = np.unique(np.concatenate(found), return_counts=True)
    code = ((cell & np.uint64((1 << SLICE_BITS) - 1)) * np.uint64(2) + (n > 1)).astype(np.uint32)
    part = (cell >> np.uint64(SLICE_BITS)).astype(np.int32)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for lo, hi in zip(edges[:-1], edges[1:]):
        yield pa.RecordBatch.from_pydict({"slice": pa.array([part[lo]], pa.int32()), "codes": [code[lo:hi].tobytes()]})


def _merge(rows: pa.Table) -> pa.Table:
    """Add up one slice of all sketches; keep which cells reached two."""
    total = np.zeros(1 << SLICE_BITS, np.uint8)
    for codes in rows.column("codes").to_pylist():
        code = np.frombuffer(codes, np.uint32)
        total[code >> 1] = np.minimum(total[code >> 1] + 1 + (code & 1), 2)
    return pa.table({"slice": rows.column("slice").slice(0, 1), "bits": [np.packbits(total > 1).tobytes()]})


def repeated_cells(docs: DataFrame, window: int, bits: int, first=None) -> np.ndarray:
    """The merged sketch, as one bit per cell: counted twice or more."""
    merged = (docs.select("text").mapInArrow(lambda b: _count(b, window, bits, first), "slice int, codes binary")
              .groupBy("slice").applyInArrow(_merge, "slice int, bits binary"))
    out = np.zeros((max(1, 1 << (bits - SLICE_BITS)), (1 << SLICE_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def repeated_windows(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """``(h1, h2, doc, part, pos)`` of every window that both sketches counted twice or more."""
    share = docs.sparkSession.sparkContext.broadcast
    coarse = share(repeated_cells(docs, window, bits))
    fine = share(repeated_cells(docs, window, bits, coarse))

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "part"))
            for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
                words = ws.scan(data, offsets, ws.NON_SPACE)
                starts = ws.window_starts(words.bounds, window)
                starts = starts[counted_twice(coarse.value, anchors(words, starts, window), bits)]
                starts = starts[counted_twice(fine.value, ws.span_hashes(words.hashes, starts, starts + window, _FIRST), bits)]
                row = np.searchsorted(words.bounds, starts, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "h1": ws.span_hashes(words.hashes, starts, starts + window, _FIRST).view(np.int64),
                    "h2": ws.span_hashes(words.hashes, starts, starts + window, _SECOND).view(np.int64),
                    "doc": ids[lo:hi][row], "part": parts[lo:hi][row], "pos": (starts - words.bounds[row]).astype(np.int32)})

    return docs.select("doc", "part", "text").mapInArrow(emit, "h1 long, h2 long, doc long, part long, pos int")


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copy = batch.column("copy").to_numpy(zero_copy_only=False)
        found = batch.column("found")
        spots = found.flatten().to_numpy(zero_copy_only=False)
        counts = np.diff(found.offsets.to_numpy()) if len(found) else np.zeros(0, int)
        ends = np.cumsum(counts)
        for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
            words = ws.scan(data, offsets, ws.NON_SPACE)
            n = np.diff(words.bounds)
            mine = spots[ends[lo] - counts[lo]:ends[hi - 1]] + np.repeat(words.bounds[:-1], counts[lo:hi])
            gone = ws.covered(mine, window, len(words.starts)) | np.repeat(copy[lo:hi] & (n >= window), n)
            removed = np.add.reduceat(np.append(gone, 0).astype(np.int64), words.bounds[:-1]) * (n > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row")[lo:hi], pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 ws.without_words(words, gone)], names=["row", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, max_sketch_bits: int = 30,
                             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row, n_words, n_removed, kept_text`` for each row of ``docs``
    (``doc_id, text``); ``row`` is a struct of the columns named in ``keep``.

    ``kept_text`` is the text without the removed words and the white space
    after them.  The sketch has about eight cells per anchor, up to
    ``2**max_sketch_bits`` cells; one bit of each goes to every task.
    """
    docs = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), "text")
    part = F.xxhash64(F.coalesce("text", F.lit("")))
    keys = materialized(docs.select("doc", part.alias("part"), F.md5("text").alias("key"), F.octet_length("text").alias("size")),
                        "text-keys")
    several = keys.groupBy("doc").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    several = bounded_broadcast(materialized(several.select("doc", F.lit(True).alias("several")), "shared-ids"), 1_000_000)
    docs = docs.join(several, "doc", "left").withColumn("part", F.when(F.col("several"), part).otherwise(0)).drop("several")
    keys = (keys.where("size > 0").join(several, "doc", "left")
            .withColumn("part", F.when(F.col("several"), F.col("part")).otherwise(0)).drop("several"))
    n_bytes = keys.agg(F.sum("size")).first()[0] or 0
    bits = min(max_sketch_bits, max(SLICE_BITS, (8 * n_bytes // 100).bit_length()))
    first = keys.groupBy("key").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = keys.join(first, "key").where("doc > first").select("doc", "part").distinct()
    copies = bounded_broadcast(materialized(copies, "text-copies"), 1_000_000)

    found = materialized(repeated_windows(docs.join(copies, ["doc", "part"], "left_anti"), window, bits), "windows")
    earliest = (found.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                .where("first < last").drop("last"))
    spots = (found.join(earliest, ["h1", "h2"]).where("doc > first")
             .groupBy("doc", "part").agg(F.collect_set("pos").alias("found")))
    marks = copies.withColumn("copy", F.lit(True)).join(spots, ["doc", "part"], "full_outer")
    return (docs.join(marks, ["doc", "part"], "left")
            .select("row", "text", F.coalesce("copy", F.lit(False)).alias("copy"),
                    F.coalesce("found", F.array().cast("array<int>")).alias("found"))
            .mapInArrow(lambda b: _cut(b, window), docs.select("row").schema.add("n_words", "long")
                        .add("n_removed", "long").add("kept_text", "string")))
