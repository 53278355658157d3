"""Packing of tokenised texts into training windows with minimum slack.

Texts longer than a window fill windows of their own; what remains of each is
shorter than a window.  These remainders are packed by length: the longest one
left opens a window, and subset sums over a bitset (bit ``s`` is set if some of
the other lengths add up to ``s``) find the lengths that fill it closest to
capacity.  Tracing the sums back gives how many of each length to take, and the
same choice serves as many windows as the counts allow.  If more than a
tolerated slack stays, the longest remainder left is cut to fill it.

The plan works on counts per length, so its size depends on the window and not
on the texts.  A text finds its place by its rank among the texts of its
length.  Null and empty texts consist of the end mark alone.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict, deque
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from jobloom.llm.tokens import WordTokenizer, word_tokenizer
from jobloom.session import bounded_broadcast, materialized

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closest_fill(left: dict[int, int], space: int) -> tuple[Counter, int]:
    """The multiset of lengths with the largest sum up to ``space``; its sum."""
    reach, steps = 1, []
    for length in sorted((x for x in left if x <= space), reverse=True):
        count, group = min(left[length], space // length), 1
        while count:
            group = min(group, count)
            wider = (reach | reach << group * length) & ((2 << space) - 1)
            if wider != reach:
                steps.append((length, group, reach))
                reach = wider
            count, group = count - group, group * 2
        if reach >> space:
            break
    best = at = reach.bit_length() - 1
    taken = Counter()
    for length, group, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += group
            at -= group * length
    return taken, best


def plan_windows(counts: dict[int, int], capacity: int, tolerated: int) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` remainders of each length, and the number
    of windows.  A row ``(length, first, count, start, size, window, offset,
    piece)`` puts tokens ``start`` to ``start + size`` of the remainders ranked
    ``first`` to ``first + count`` into successive windows from ``window`` on."""
    pool = defaultdict(deque)
    for length, count in counts.items():
        pool[length].append((length, 0, count, 0, 0))
    left = {length: count for length, count in counts.items() if count}
    places, window = [], 0

    def place(length: int, times: int, size: int, offset: int) -> None:
        """Put the first ``size`` tokens of ``times`` remainders at ``offset``."""
        at = window
        left[length] -= times
        if not left[length]:
            del left[length]
        while times:
            origin, first, count, start, piece = pool[length].popleft()
            used = min(count, times)
            if used < count:
                pool[length].appendleft((origin, first + used, count - used, start, piece))
            places.append((origin, first, used, start, size, at, offset, piece))
            if size < length:
                pool[length - size].append((origin, first, used, start + size, piece + 1))
                left[length - size] = left.get(length - size, 0) + used
            at, times = at + used, times - used

    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items() if length != longest or n > 1}
        taken, filled = closest_fill(others, capacity - longest)
        taken[longest] += 1
        slack = capacity - longest - filled
        spare = [length for length, n in left.items() if n > taken[length] and length > slack]
        cut = max(spare) if slack > tolerated and spare else None
        times = min(left[length] // (n + (length == cut)) for length, n in taken.items())
        if cut is not None:
            times = min(times, left[cut] // (taken[cut] + 1))
        offset = 0
        for length, n in taken.items():
            for _ in range(n):
                place(length, times, length, offset)
                offset += length
        if cut is not None:
            place(cut, times, slack, offset)
        window += times
    return np.array(places, np.int64).reshape(-1, 8), window


def _encode(batches: Iterable[pa.RecordBatch], definition, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Ids of each text, with its rank among this task's texts whose remainder
    has the same length, and the number of full windows before it."""
    tokenizer = word_tokenizer(definition)
    end = np.array([end_id], tokenizer.kind).tobytes()
    part, seen, full = TaskContext.get().partitionId(), Counter(), 0
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            rows = batch.slice(lo, 256)
            ids = [tokenizer.encode(text or "") + end for text in rows.column("text").to_pylist()]
            size = [len(x) // tokenizer.width for x in ids]
            rank, before = [], []
            for n in size:
                rank.append(seen[n % capacity]), before.append(full)
                seen[n % capacity] += 1
                full += n // capacity
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(size, pa.int64()),
                 pa.array([n % capacity for n in size], pa.int32()), pa.array(rank, pa.int64()),
                 pa.array(before, pa.int64()), pa.array([part] * len(ids), pa.int32())],
                names=["doc_id", "ids", "doc_tokens", "rest", "rank", "full_before", "part"])


def _pieces(batches: Iterable[pa.RecordBatch], plan, capacity: int, width: int) -> Iterator[pa.RecordBatch]:
    places, windows = plan.value
    levels = []
    for piece in range(places[:, 7].max() + 1 if len(places) else 0):
        own = places[places[:, 7] == piece]
        own = own[np.lexsort((own[:, 1], own[:, 0]))]
        levels.append((own, own[:, 0] << 44 | own[:, 1]))
    for batch in batches:
        number = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_tokens", "rest", "rank", "full_before")}
        fulls = number["doc_tokens"] // capacity
        row = np.repeat(np.arange(batch.num_rows), fulls)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(fulls) - fulls, fulls)
        found = [(row, nth * capacity, np.full(len(row), capacity), windows + number["full_before"][row] + nth, np.zeros(len(row), int))]
        for own, key in levels:
            at = np.searchsorted(key, number["rest"].astype(np.int64) << 44 | number["rank"], "right") - 1
            mine = own[np.maximum(at, 0)]
            nth = number["rank"] - mine[:, 1]
            row = np.flatnonzero((at >= 0) & (mine[:, 0] == number["rest"]) & (nth < mine[:, 2]))
            mine = mine[row]
            found.append((row, fulls[row] * capacity + mine[:, 3], mine[:, 4], mine[:, 5] + nth[row], mine[:, 6]))
        row, start, length, window, offset = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, row))
        column = batch.column("ids")
        for lo in range(0, len(order), 2048):
            some = order[lo:lo + 2048]
            ids = [np.frombuffer(column[r].as_buffer(), f"<u{width}", n, s * width).astype("<u4").tobytes()
                   for r, s, n in zip(row[some].tolist(), start[some].tolist(), length[some].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[some])), pa.array(start[some]), pa.array(length[some]), pa.array(ids, pa.binary()),
                 pa.array(number["doc_tokens"][row[some]]), pa.array(window[some]), pa.array(offset[some])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, tolerated: int = 16) -> DataFrame:
    """One row per piece of a text: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``.  ``ids`` holds little-endian unsigned 32-bit ids;
    each text ends with ``end_id``.  Only the last windows can have more than
    ``tolerated`` places free."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = WordTokenizer(definition).width
    shared = spark.sparkContext.broadcast({"definition": definition})
    schema = docs.select("doc_id").schema
    encoded = docs.select("doc_id", "text").mapInArrow(
        lambda b: _encode(b, shared, end_id, capacity),
        f"doc_id {schema[0].dataType.simpleString()}, ids binary, doc_tokens long, rest int, rank long, full_before long, part int")
    encoded = materialized(encoded, "token-ids")

    groups = encoded.groupBy("part", "rest").agg(F.count(F.lit(1)).alias("n"))
    before = lambda *by: Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    fulls = (encoded.groupBy("part").agg(F.sum(F.floor(F.col("doc_tokens") / capacity)).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before(F.lit(0))), F.lit(0)).alias("fulls")))
    shift = materialized(groups.withColumn("ranks", F.coalesce(F.sum("n").over(before("rest")), F.lit(0))).join(fulls, "part"),
                         "token-ranks")
    # At most one row per length below the window's.
    counts = {r[0]: r[1] for r in shift.where("rest > 0").groupBy("rest").agg(F.sum("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_windows(counts, capacity, tolerated))
    ranked = (encoded.join(bounded_broadcast(shift.drop("n"), 1_000_000), ["part", "rest"])
              .select("doc_id", "ids", "doc_tokens", "rest", (F.col("rank") + F.col("ranks")).alias("rank"),
                      (F.col("full_before") + F.col("fulls")).alias("full_before")))
    return ranked.mapInArrow(
        lambda b: _pieces(b, plan, capacity, width),
        f"doc_id {schema[0].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
