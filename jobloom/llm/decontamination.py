"""Finding benchmark passages in training texts with suffix arrays.

Each task builds suffix arrays over the words of its texts, one per shard of
about a megabyte, and binary-searches every benchmark suffix in them.  Only
suffixes that start with two words standing side by side somewhere in the
benchmark are kept in the array: no other suffix can match.  A search compares
``window`` words (the whole item if it is shorter), so every training suffix in
the found range is an occurrence; occurrences that continue one another are
joined into maximal verbatim matches.

Words are runs of letters and digits after lower-casing A-Z.  Null and empty
texts have no words and no matches; items without words match nothing; items
without an id mark words but are not listed.  Nothing is shuffled.
"""

from __future__ import annotations

import pickle
import sys
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from jobloom.llm import wordscan as ws

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_BYTES = 1 << 20
PAIR_BITS = 22
MATCH = StructType().add("item_id", "long").add("item_start", "integer").add("doc_start", "integer").add("n_words", "integer")


class Benchmark:
    """The words of a set of items as small numbers, and their search windows."""

    def __init__(self, item_ids: list, texts: list, window: int):
        streams, self.items, self.item_starts, at, lengths = [], [], [], [], []
        base = 0
        for lo, hi, data, offsets in ws.text_blocks(pa.array(texts, pa.string())):
            words = ws.scan(ws.LOWER[data], offsets, ws.ALNUM)
            for item, a, b in zip(item_ids[lo:hi], words.bounds[:-1], words.bounds[1:]):
                size = min(window, b - a)
                for start in range(a, b - size + 1 if size else a):
                    at.append(base + start)
                    lengths.append(size)
                    self.items.append(item)
                    self.item_starts.append(start - a)
            streams.append(words.hashes)
            base += len(words.hashes)
        stream = np.concatenate(streams) if streams else np.zeros(0, np.uint64)
        self.vocabulary, ids = np.unique(stream, return_inverse=True)
        self.bits = int(len(self.vocabulary) + 1).bit_length()
        self.lengths = np.array(lengths, np.int64)
        self.known = np.zeros(1 << 16, bool)
        self.known[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        ids = np.append(ids + 1, np.zeros(window + 64, np.int64)).astype(np.uint64)
        self.queries = keys(ids, np.array(at, np.int64), window, self.bits)
        self.single = bool(len(self.lengths)) and self.lengths.min() < 2
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.pairs[pair_cells(ids[:-1], ids[1:])] = True

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, 0 for words that no item holds."""
        out = np.zeros(len(hashes), np.uint64)
        maybe = np.flatnonzero(self.known[(hashes >> np.uint64(48)).astype(np.int64)])
        spot = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[spot] == hashes[maybe]
        out[maybe[same]] = spot[same] + 1
        return out


def pair_cells(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (ws.mix(a * np.uint64(0x9E3779B1) + b) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def keys(ids: np.ndarray, at: np.ndarray, window: int, bits: int) -> np.ndarray:
    """The next ``window`` words after each position, several to an integer."""
    per = 64 // bits
    out = np.zeros((-(-window // per), len(at)), np.uint64)
    for k in range(window):
        out[k // per] |= ids[at + k] << np.uint64(64 - bits * (k % per + 1))
    return out


def search(array: np.ndarray, queries: np.ndarray, lengths: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Range of the sorted suffixes that begin with the first ``lengths`` words
    of each query, by binary search on one key after the other."""
    per = 64 // bits
    lo = np.zeros(queries.shape[1], np.int64)
    hi = np.full(queries.shape[1], array.shape[1])
    for level, (row, wanted) in enumerate(zip(array, queries)):
        used = np.clip(lengths - level * per, 0, per) * bits
        mask = np.where(used > 0, ~np.uint64(0) << (64 - np.maximum(used, 1)).astype(np.uint64), np.uint64(0))
        wanted = wanted & mask
        edges = []
        for upper in (False, True):
            a, b = lo.copy(), hi.copy()
            while (open_ := a < b).any():
                mid = (a + b) // 2
                seen = row[np.minimum(mid, len(row) - 1)] & mask
                right = open_ & ((seen <= wanted) if upper else (seen < wanted))
                a, b = np.where(right, mid + 1, a), np.where(open_ & ~right, mid, b)
            edges.append(a)
        lo, hi = edges
    return lo, hi


def shard_matches(words: ws.Words, bench: Benchmark, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the suffix array of one shard and look up every benchmark window:
    position of each occurrence, index of its window, and the words' texts."""
    text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    # One empty place after each text keeps matches inside it.
    place = np.arange(len(words.hashes)) + text_of
    ids = np.zeros(len(words.hashes) + len(words.bounds) + window + 64, np.uint64)
    ids[place] = bench.ids(words.hashes)
    begins = ids[:-1] > 0
    if not bench.single:
        both = np.flatnonzero(begins & (ids[1:] > 0))
        begins = both[bench.pairs[pair_cells(ids[both], ids[both + 1])]]
    else:
        begins = np.flatnonzero(begins)
    array = keys(ids, begins, window, bench.bits)
    order = np.lexsort(array[::-1])
    lo, hi = search(array[:, order], bench.queries, bench.lengths, bench.bits)
    size = hi - lo
    which = np.repeat(np.arange(len(size)), size)
    spot = begins[order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(lo, size)]]
    word_at = np.zeros(len(ids), np.int64)
    word_at[place] = np.arange(len(place))
    return word_at[spot], which, text_of


def _search(batches: Iterable[pa.RecordBatch], shared, window: int) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("doc_start", pa.int32()),
                      ("n_words", pa.int32())])
    bench = pickle.loads(shared.value)
    for batch in batches:
        for lo, hi, data, offsets in ws.text_blocks(batch.column("text"), SHARD_BYTES):
            words = ws.scan(ws.LOWER[data], offsets, ws.ALNUM)
            n = np.diff(words.bounds)
            hit, matches = np.zeros(hi - lo, np.int64), [[] for _ in range(lo, hi)]
            if len(bench.lengths) and len(words.hashes):
                at, which, text_of = shard_matches(words, bench, window)
                step = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(step, at, 1)
                np.add.at(step, at + bench.lengths[which], -1)
                hit = np.bincount(text_of[np.cumsum(step[:-1]) > 0], minlength=hi - lo)
                _join(at, which, text_of, words.bounds, bench, matches)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[lo:hi], batch.column("text")[lo:hi], pa.array(n, pa.int64()), pa.array(hit, pa.int64()),
                 pa.array(matches, pa.list_(kind))], names=["doc_id", "text", "n_words", "n_hit", "matches"])


def _join(at, which, text_of, bounds, bench: Benchmark, matches: list) -> None:
    """Join occurrences whose neighbours match too into maximal matches."""
    # Windows of one item that stand one word apart in both texts continue a match.
    shift = at - which
    order = np.lexsort((at, shift))
    at, which, shift = at[order], which[order], shift[order]
    item_start = np.array(bench.item_starts, np.int64)[which]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1) | (item_start[1:] == 0) | (text_of[at[1:]] != text_of[at[:-1]])
    first = np.flatnonzero(fresh)
    for a, b in zip(first, np.append(first[1:], len(at)) - 1):
        text = text_of[at[a]]
        matches[text].append({"item_id": bench.items[which[a]], "item_start": item_start[a],
                              "doc_start": at[a] - bounds[text], "n_words": b - a + bench.lengths[which[a]]})


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_hit, matches`` for each row of ``docs``.

    ``n_hit`` counts the words inside any match; ``matches`` lists each maximal
    verbatim match with its item, both positions and its length in words.  The
    benchmark (``item_id, text``) goes to every task: it is a test set, which
    does not grow with the training texts.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(Benchmark([r[0] for r in rows], [r[1] for r in rows], window)))
    schema = docs.select("doc_id", "text").schema.add("n_words", "long").add("n_hit", "long").add("matches", ArrayType(MATCH))
    return docs.select("doc_id", "text").mapInArrow(lambda b: _search(b, shared, window), schema)


def is_contaminated(n_hit: Column, n_words: Column, per_hit: int = 20) -> Column:
    """At least one word in ``per_hit`` lies in a benchmark passage."""
    return (n_hit > 0) & (n_hit * per_hit >= n_words)
