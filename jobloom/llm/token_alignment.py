"""Where two tokenizers cut the same text at the same place.

A text is encoded by a byte-level vocabulary and by a vocabulary of pieces.
Each gives a rising list of byte offsets at which tokens end.  The shorter list
drives a galloping search into the longer: from where its neighbour was found,
steps double until they pass the wanted offset, then a binary search closes in.
Offsets found in both lists cut the tokens into groups of equal bytes, and the
difference between neighbouring finds is the range of tokens in a group.

The two tokens that end a group are linked.  How often an id pair is linked is
counted over all texts, and each text is told how its links fare in that count.

Both encoders see the text after one space.  Null and empty texts, and texts
that the pieces cannot spell exactly, have no tokens.  Every row is aligned
alone; repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import json
import sys
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from jobloom.llm.tokens import byte_characters
from jobloom.operators.extract import small_batches
from jobloom.session import materialized

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the byte-level vocabulary splits a text before it is encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered per worker and their greatest length; characters aligned at once.
REMEMBERED, LONGEST, TOGETHER = 200_000, 64, 1 << 19
#: Id pairs that go to every task at once.
PAIRS = 4_000_000


class Encoder:
    """Token ids of a text by both vocabularies, little-endian in four bytes.

    No token of either spans the end of a word and a space after it, so a text
    is encoded word by word and frequent words are remembered.
    """

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = {bytes(byte_of[c] for c in token): n for token, n in json.loads(definition)["model"]["vocab"].items()
                      if all(c in byte_of for c in token) and not token.startswith("<|")}
        self.left = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.right.id_to_piece(n) for n in range(self.right.get_piece_size())]
        self.left_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, n in vocabulary.items():
            self.left_bytes[n] = token
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(n) else p.replace("▁", " ").encode()
                            for n, p in enumerate(pieces)]
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def spelled(self, text: str) -> tuple[bytes, bytes] | None:
        """Ids of a space and ``text``, or None if their bytes differ from it."""
        left, right = self.left.encode_ordinary(" " + text), self.right.encode(text, num_threads=1)
        whole = (" " + text).encode()
        if b"".join(map(self.left_bytes.__getitem__, left)) != whole or b"".join(map(self.right_bytes.__getitem__, right)) != whole:
            return None
        return np.array(left, "<u4").tobytes(), np.array(right, "<u4").tobytes()

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        words, known = text.split(" "), self.known
        for word in set(words).difference(known):
            if not word or word[-1].isspace() or len(word) > LONGEST or (ids := self.spelled(word)) is None:
                return self.spelled(text)
            known[word] = ids
        found = [known[word] for word in words]
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join([ids[0] for ids in found]), b"".join([ids[1] for ids in found])


def encoder(shared) -> Encoder:
    """The worker's encoder, kept in the broadcast value from task to task."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = Encoder(held["definition"], held["model"])
    return held["encoder"]


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Index of the first of ``ends`` not below each of ``wanted``; both rise.

    Entries far apart are sought first, then those halfway between, each from
    where its left neighbour was found.
    """
    found = np.zeros(len(wanted) + 1, np.int64)  # the first stands for a neighbour before all
    stride = (1 << max(0, len(wanted) - 1).bit_length()) if len(ends) else 0
    while stride:
        at = np.arange(stride, len(found), 2 * stride) if stride < len(found) else np.zeros(0, np.int64)
        value, low = wanted[at - 1], found[at - stride] - 1
        high, going, step = low + 1, np.arange(len(at)), 1
        while len(going):
            probe = low[going] + step
            below = (probe < len(ends)) & (ends[np.minimum(probe, len(ends) - 1)] < value[going])
            high[going] = probe
            going = going[below]
            low[going] = probe[below]
            step *= 2
        high = np.minimum(high, len(ends))
        while len(going := np.flatnonzero(high - low > 1)):
            middle = (low[going] + high[going]) // 2
            below = ends[middle] < value[going]
            low[going[below]], high[going[~below]] = middle[below], middle[~below]
        found[at] = high
        stride //= 2
    return found[1:]


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in both lists of the offsets that they share."""
    short, long = (left, right) if len(left) <= len(right) else (right, left)
    at = gallop(short, long)
    same = np.flatnonzero(at < len(long))
    same = same[long[at[same]] == short[same]]
    return (same, at[same]) if short is left else (at[same], same)


class Digits:
    """Writes groups of ids as text: ``a1,a2|b1;a3|b2,b3;``"""

    def __init__(self, left: int, right: int):
        texts = [f"{n}{mark}".encode() for size, marks in ((left, ",|"), (right, ",;")) for n in range(size) for mark in marks]
        width = max(map(len, texts))
        self.left, self.cells = left, np.frombuffer(b"".join(t.rjust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)

    def write(self, left: np.ndarray, right: np.ndarray, left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all groups, and how many bytes each token's text begins with before it."""
        code = np.zeros(len(left) + len(right), np.int64)
        in_left, in_right = np.diff(left_ends, prepend=-1), np.diff(right_ends, prepend=-1)
        last_left, last_right = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
        last_left[left_ends] = last_right[right_ends] = 1
        code[np.arange(len(left)) + np.repeat(right_ends + 1 - in_right, in_left)] = left * 2 + last_left
        code[np.arange(len(right)) + np.repeat(left_ends + 1, in_right)] = (self.left + right) * 2 + last_right
        cells = self.cells[code]
        written = cells != 0
        return cells[written], np.concatenate([[0], np.cumsum(written.sum(1))])


def _align(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    tool = encoder(shared)
    sizes = [np.array(list(map(len, x)), np.int64) for x in (tool.left_bytes, tool.right_bytes)]
    digits = Digits(len(sizes[0]), len(sizes[1]))

    def aligned(ids: list, encoded: list) -> pa.RecordBatch:
        left, right = (np.frombuffer(b"".join([e[k] for e in encoded]), "<u4").astype(np.int64) for k in (0, 1))
        bounds = [np.concatenate([[0], np.cumsum([len(e[k]) // 4 for e in encoded], dtype=np.int64)]) for k in (0, 1)]
        a, b = common_ends(np.cumsum(sizes[0][left]), np.cumsum(sizes[1][right]))
        groups = np.searchsorted(a, bounds[0])
        links = (right[b] * len(sizes[0]) + left[a]).astype("<u8")
        text, at = digits.write(left, right, a, b)
        places = at[bounds[0] + bounds[1]]
        digest = [hashlib.sha256(text[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(places[:-1], places[1:])]
        flat = pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(links.view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(np.diff(x), pa.int64()) for x in (*bounds, groups)),
                                           flat, pa.array(digest)], names=["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"])

    for batch in batches:
        ids, encoded, held = [], [], 0
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py()
            ids.append(doc)
            encoded.append(text and tool.encode(text) or (b"", b""))
            held += len(text or "")
            if held >= TOGETHER:
                yield aligned(ids, encoded)
                ids, encoded, held = [], [], 0
        if ids:
            yield aligned(ids, encoded)
        pa.default_memory_pool().release_unused()  # else the largest batch so far stays in the worker


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's distinct links with their counts."""
    pair, n, waiting, held = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate([*waiting, pair[:0]]), return_counts=True)
        both, spot = np.unique(np.concatenate([pair, new]), return_inverse=True)
        return both, np.bincount(spot, np.concatenate([n, times]), len(both)).astype(np.int64)

    for batch in (piece for whole in batches for piece in small_batches(whole)):
        waiting.append(batch.column("links").flatten().to_numpy())
        held += len(waiting[-1])
        if held >= 1 << 21:
            (pair, n), waiting, held = merged(), [], 0
    pair, n = merged()
    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])


def _rate(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Rates a small piece of each batch at a time: looking links up takes several times their memory."""
    pair, n, best = shared.value
    for batch in (piece for whole in batches for piece in small_batches(whole)):
        links = batch.column("links")
        values, sizes = links.flatten().to_numpy(), np.diff(links.offsets.to_numpy())
        distinct, back = np.unique(values, return_inverse=True)
        at = np.minimum(np.searchsorted(pair, distinct), max(0, len(pair) - 1))
        here = pair[at] == distinct if len(pair) else np.zeros(len(distinct), bool)
        of = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda found: np.concatenate([[0], np.cumsum(np.where(here, found[at], 0)[back], dtype=np.int64)]) if len(pair) else np.zeros(len(of) + 1, np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        added = [batch.column(name).to_numpy() + np.diff(total(found)[ends]) for name, found in (("n_best", best), ("count_sum", n))]
        columns = {name: batch.column(name) for name in batch.schema.names} | dict(zip(("n_best", "count_sum"), map(pa.array, added)))
        yield pa.RecordBatch.from_pydict(columns)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, links, groups_sha256, n_best, count_sum``
    for each row of ``docs`` (``doc_id, text``).

    ``byte_tokenizer`` and ``piece_model`` are vocabulary files (A and B).
    ``links`` holds the linked pairs as ``b * size of A + a``.  ``n_best``
    counts the links no other id of A beats for their id of B, ``count_sum``
    adds up all links' counts.  Counts go to the tasks in blocks of bounded
    size, one pass over the stored links for each.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as left, open(piece_model, "rb") as right:
        definition, model = left.read(), right.read()
    size = max(json.loads(definition)["model"]["vocab"].values()) + 1
    files = context.broadcast({"definition": definition, "model": model})
    found = materialized(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _align(b, files), "doc_id long, n_a long, n_b long, n_groups long, links array<long>, groups_sha256 string"), "alignments")

    counts = materialized(found.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    best = counts.groupBy(F.floor(F.col("pair") / size).alias("b")).agg(F.max("n").alias("most"))
    rated = counts.join(best, F.floor(F.col("pair") / size) == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    out = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = max(1, -(-counts.count() // PAIRS))
    for block in range(blocks):
        part = rated.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        known = context.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "n", "best")))
        out = out.mapInArrow(lambda b, k=known: _rate(b, k), out.schema)
        if block < blocks - 1:
            out = materialized(out, "rated-alignments")
    return out
