"""Language identification by compression.

For each language a zstandard dictionary is filled with raw text of that
language.  A text is encoded with every dictionary, piece by piece so that a
long text cannot become its own dictionary, and the language whose dictionary
gives the fewest bytes wins.  When the runner-up comes close the answer is
marked as not accepted.

Null texts and texts without a letter are ``und`` with score 0; ties go to the
language that sorts first.
"""

from __future__ import annotations

import sys
from typing import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from jobloom.session import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
PIECE = 4096


def learn_dictionaries(labelled: DataFrame, max_texts: int = 1000, excerpt: int = 200,
                       max_bytes: int = 100_000) -> dict[str, bytes]:
    """A dictionary's content for each language of ``labelled`` (``doc_id,
    text, lang``).

    It is learned from a bounded sample: per language, an excerpt from the
    middle of up to ``max_texts`` rows, in the order of a hash of their ids.
    Labels may be wrong, so each half of the sample drops the excerpts that
    the other half's dictionaries take for another language; a language that
    only one half holds keeps its excerpts.
    """
    rows = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= max_texts)
    middle = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - excerpt // 2)
    sample = (rows.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id")
              .select("lang", "n", F.substring("text", middle, F.lit(excerpt)).alias("text")).orderBy("lang", "n").collect())
    halves = [[(r["lang"], prepared(r["text"])) for r in sample if r["n"] % 2 == k] for k in (0, 1)]
    kept = []
    for own, other in (halves, halves[::-1]):
        known = _contents(other, max_bytes)
        coders = language_coders(known)
        kept += [(lang, raw) for lang, raw in own if lang not in known or encoded_sizes(raw, coders)[0][1] == lang]
    return _contents(kept, max_bytes)


def _contents(texts: list[tuple[str, bytes]], max_bytes: int) -> dict[str, bytes]:
    content: dict[str, bytes] = {}
    for lang, raw in texts:
        content[lang] = (content.get(lang, b"") + raw + b"\n")[:max_bytes]
    return content


def prepared(text: str) -> bytes:
    return text.lower().encode()


def language_coders(content: dict[str, bytes]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    # Matches from four bytes on, so that syllables and short words count.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    return [(lang, zstandard.ZstdCompressor(compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(
        content[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for lang in sorted(content)]


def encoded_sizes(raw: bytes, coders: list) -> list[tuple[int, str]]:
    """Bytes that each language's dictionary needs for a text, fewest first."""
    pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
    return sorted((sum(len(coder.compress(p)) for p in pieces), lang) for lang, coder in coders)


def _identify(batches: Iterable[pa.RecordBatch], content: dict[str, bytes], min_margin: float) -> Iterator[pa.RecordBatch]:
    coders = language_coders(content)
    for batch in batches:
        langs, scores, accepted = [], [], []
        for text in map(pa.StringScalar.as_py, batch.column("text")):
            if not coders or text is None or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                continue
            sizes = encoded_sizes(prepared(text), coders)
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            langs.append(sizes[0][1]), scores.append(margin), accepted.append(margin >= min_margin)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                          pa.array(accepted, pa.bool_())],
                                         names=["doc_id", "text", "lang_pred", "score", "accepted"])


def identify_language(docs: DataFrame, content: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """``doc_id, text, lang_pred, score, accepted`` for each row of ``docs``; the
    score is the share of bytes saved against the runner-up."""
    schema = (docs.select("doc_id", "text").schema.add("lang_pred", "string").add("score", "double")
              .add("accepted", "boolean"))
    return docs.select("doc_id", "text").mapInArrow(lambda b: _identify(b, content, min_margin), schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
