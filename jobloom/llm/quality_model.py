"""A quality classifier that learns from document labels which passages count.

A text is a bag of passages of fifty words.  Each passage is described by its
hashed groups of three characters and by how its characters and words are made
up, and encoded by a small layer.  Gated
attention gives every passage a weight, and the weighted mean of the encoded
passages is scored (attention-based multiple-instance learning).  Only whole
texts are labelled; the weights are learned from them.

The model is fitted on a bounded sample; every passage of every text is scored.
Null and empty texts are one passage without words.
"""

from __future__ import annotations

import sys
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from jobloom.llm import wordscan as ws

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE = 50

#: Classes of bytes whose shares describe a passage; the last holds the rest.
BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",",
                b"!?", b"|<>", b"#*$%&", b"()[]{}=+/\\_~^@", b"-:;'\"`", bytes(range(0x80, 0x100))]
_CLASS = np.full(256, len(BYTE_CLASSES), np.int64)
for _n, _bytes in enumerate(BYTE_CLASSES):
    _CLASS[list(_bytes)] = _n
#: Cells that groups of three characters are hashed into.
GROUPS = 128
FEATURES = len(BYTE_CLASSES) + 1 + 5 + GROUPS


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the features of each passage of a block of texts."""
    words = ws.scan(data, offsets, ws.NON_SPACE)
    n = np.diff(words.bounds)
    passages = np.maximum(1, -(-n // PASSAGE))
    text = np.repeat(np.arange(len(n)), passages)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    first = words.bounds[text] + nth * PASSAGE
    count = np.minimum(PASSAGE, words.bounds[text + 1] - first)
    begin = np.where(nth == 0, offsets[text], np.append(words.starts, len(data))[first])
    size = np.diff(np.append(begin, len(data)))
    kinds = len(BYTE_CLASSES) + 1
    passage = np.repeat(np.arange(len(text)), size)
    shares = np.bincount(passage * kinds + _CLASS[data], minlength=len(text) * kinds)
    shares = shares.reshape(-1, kinds) / np.maximum(size, 1)[:, None]
    low = ws.LOWER[data].astype(np.uint32)
    group = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - GROUPS.bit_length() + 1)
    groups = np.bincount(passage[:len(group)] * GROUPS + group, minlength=len(text) * GROUPS).reshape(-1, GROUPS)
    groups = np.sqrt(groups / np.maximum(size, 1)[:, None])

    of = np.repeat(np.arange(len(text)), count)
    length = (words.ends - words.starts).astype(float)
    total = np.maximum(count, 1)
    mean = np.bincount(of, length, len(text)) / total
    spread = np.sqrt(np.maximum(0, np.bincount(of, length**2, len(text)) / total - mean**2))
    order = np.lexsort((words.hashes, of))
    fresh = np.ones(len(of), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order][fresh], minlength=len(text)) / total
    same = np.zeros(len(of), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    return text, np.column_stack([shares, count / PASSAGE, np.log1p(mean), np.log1p(spread), distinct,
                                  np.bincount(of[same], minlength=len(text)) / total, groups]).astype(np.float32)


class AttentionModel:
    """Gated attention over the encoded passages of each text."""

    def __init__(self, features: int, encoded: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        weights = lambda *shape: draw.normal(0, shape[0]**-0.5, shape)
        self.center, self.scale = np.zeros(features), np.ones(features)
        self.p = {"encode": weights(features, encoded), "encode_bias": np.zeros(encoded), "tanh": weights(encoded, gates),
                  "gate": weights(encoded, gates), "attend": weights(gates, 1), "score": weights(encoded, 1), "score_bias": np.zeros(1)}

    def forward(self, text: np.ndarray, features: np.ndarray, n: int) -> dict[str, np.ndarray]:
        p, o = self.p, {"x": np.clip((features - self.center) / self.scale, -8, 8)}
        o["h"] = np.tanh(o["x"] @ p["encode"] + p["encode_bias"])
        o["t"], o["g"] = np.tanh(o["h"] @ p["tanh"]), 1 / (1 + np.exp(-o["h"] @ p["gate"]))
        raw = np.exp(np.clip((o["t"] * o["g"]) @ p["attend"], -30, 30))[:, 0]
        o["a"] = (raw / np.bincount(text, raw, n)[text])[:, None]
        o["z"] = self.add(text, o["a"] * o["h"], n)
        o["y"] = 1 / (1 + np.exp(-np.clip(o["z"] @ p["score"] + p["score_bias"], -30, 30)))
        return o

    @staticmethod
    def add(text: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(text, column, n) for column in rows.T])

    def gradients(self, text: np.ndarray, o: dict, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.p, len(labels)
        dy = (o["y"] - labels[:, None]) / n
        dz = (dy @ p["score"].T)[text]
        da = (o["h"] * dz).sum(1, keepdims=True)
        ds = o["a"] * (da - self.add(text, o["a"] * da, n)[text])
        dtg = ds @ p["attend"].T
        dt, dg = dtg * o["g"] * (1 - o["t"]**2), dtg * o["t"] * o["g"] * (1 - o["g"])
        dh = (o["a"] * dz + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - o["h"]**2)
        return {"encode": o["x"].T @ dh, "encode_bias": dh.sum(0), "tanh": o["h"].T @ dt, "gate": o["h"].T @ dg,
                "attend": (o["t"] * o["g"]).T @ ds, "score": o["z"].T @ dy, "score_bias": dy.sum(0)}

    def fit(self, text: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.03) -> "AttentionModel":
        self.center, self.scale = features.mean(0), features.std(0) + 1e-3
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self.gradients(text, self.forward(text, features, len(labels)), labels).items():
                g = g + 1e-4 * self.p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_texts: int = 4000) -> AttentionModel:
    """Fit on the texts of ``docs`` (``doc_id, text``) under up to ``max_texts``
    rows of ``labels`` (``doc_id, quality``), in the order of a hash of their
    ids.  They are chosen before any text is read and sent to the texts."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
                text, features = describe(data, offsets)
                cut = np.searchsorted(text, np.arange(hi - lo + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality")[lo:hi], pa.array([features[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())],
                    names=["quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("quality").cast("double"), "text").mapInArrow(run, "quality double, features binary").collect())
    model = AttentionModel(FEATURES)
    if not rows:
        return model
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    return model.fit(np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.concatenate(bags).astype(float),
                     np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is better) for each row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
                text, features = describe(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[lo:hi], pa.array(model.forward(text, features, hi - lo)["y"][:, 0])], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id").schema.add("score", "double"))
