"""Quality rules whose thresholds follow each language and source.

Counts are taken over whole texts.  Their ratios go into mergeable quantile
sketches per language and source; a text fails when a ratio lies far outside
the middle half of its own group.  Where nearly all texts of a group are alike,
a small least width and a few spare occurrences keep single signs from failing
a text.  Sketches are merged from partial ones, so a source that holds most rows
costs no more than any other.

Null and empty texts have no words and fail the base rule.  Rows without a
language or source form groups of their own.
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

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE = np.ones(256, bool)
_LINE[0x0A] = False

#: What is counted for each ratio, and over what; the least width assumed for
#: the middle half; spare occurrences; whether low values fail too.
RATIOS = {
    "word_length": ("word_chars", "n_words", 0.05, 0, True),
    "symbol_share": ("n_symbols", "word_chars", 0.002, 3, False),
    "dup_line_share": ("n_dup_lines", "n_words", 0.005, 3, False),
}


def _first_seen(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each value, the index of the same text's first equal one."""
    order = np.lexsort((value, text))
    t, v = text[order], value[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    out = np.empty(len(order), np.int64)
    out[order] = order[fresh][np.cumsum(fresh) - 1]  # lexsort is stable: the first is the earliest
    return out


def text_counts(data: np.ndarray, offsets: np.ndarray, window: int) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block."""
    words = ws.scan(data, offsets, ws.NON_SPACE)
    texts = len(offsets) - 1
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])
    text_of = np.repeat(np.arange(texts), np.diff(words.bounds))

    lines = ws.scan(data, offsets, _LINE)
    line_text = np.repeat(np.arange(texts), np.diff(lines.bounds))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    repeated = _first_seen(line_text, lines.hashes) != np.arange(len(line_text))

    starts = ws.window_starts(words.bounds, window)
    first = _first_seen(text_of[starts], ws.span_hashes(words.hashes, starts, starts + window, 0x5851F42D4C957F2D))
    twice = np.zeros(len(starts), bool)
    later = first != np.arange(len(starts))
    twice[later] = twice[first[later]] = True
    in_twice = ws.covered(starts[twice], window, len(words.starts))
    return [np.diff(words.bounds),
            per_text(ws.NON_SPACE[data] & ((data & 0xC0) != 0x80)),
            per_text(_SYMBOL[data]),
            np.bincount(line_text[repeated & has_word], minlength=texts),
            np.bincount(text_of[in_twice], minlength=texts)]


def count_texts(docs: DataFrame, window: int = 8) -> DataFrame:
    """``doc_id, lang, source`` and the ``COUNTS`` of each row's whole text."""
    keys = ["doc_id", "lang", "source"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in ws.text_blocks(batch.column("text")):
                counts = text_counts(data, offsets, window)
                yield pa.RecordBatch.from_arrays([batch.column(k)[lo:hi] for k in keys]
                                                 + [pa.array(c, pa.int64()) for c in counts], names=keys + COUNTS)

    schema = docs.select(*keys).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(*keys, "text").mapInArrow(run, schema)


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_share: float = 0.3,
                  reach: float = 5.0) -> DataFrame:
    """Counts of each row, ``base_failed`` (too short or too repetitive) and
    ``kept``.  A ratio fails beyond ``reach`` times the middle half's width
    from its group's quartiles, taken from texts that pass the base rule."""
    counted = materialized(count_texts(docs), "text-counts")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeat_share))
    judged = counted.withColumn("base_failed", failed)
    for name, (count, over, *_) in RATIOS.items():
        judged = judged.withColumn(name, F.col(count) / F.greatest(F.lit(1), over))

    group = [F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source")]
    sketches = judged.where(~F.col("base_failed")).groupBy(*group).agg(
        *[F.kll_sketch_agg_double(name).alias(name) for name in RATIOS])
    limits = []
    for name, (_, _, least, _, both) in RATIOS.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        width = F.greatest(high - low, F.lit(least)) * reach
        limits.append((high + width).alias(f"_{name}_high"))
        limits.append((low - width if both else F.lit(-1.0)).alias(f"_{name}_low"))
    limits = bounded_broadcast(materialized(sketches.select("_lang", "_source", *limits), "limits"))

    fits = ~F.col("base_failed")
    for name, (count, over, _, spare, _) in RATIOS.items():
        fits &= (F.col(name) >= F.col(f"_{name}_low")) & (F.col(count) <= F.col(f"_{name}_high") * F.col(over) + spare)
    return (judged.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})
            .join(limits, ["_lang", "_source"], "left")
            .select("doc_id", "lang", "source", *COUNTS, "base_failed",
                    F.coalesce(fits, F.lit(False)).alias("kept")))
