"""Token alignment against a plain search over both token lists.  All texts are
made up for the tests; some hold characters that tokenizers treat in odd ways."""

import hashlib
import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobloom.llm import token_alignment
from jobloom.llm.tokens import byte_characters

TEXTS = [None, "", " ", "a  b", "x ", "▁a b", "tab\ta \n b\r\n", "日本語 テキスト🙂 é", "<|endoftext|> </s> <s> <0x41> <unk>", "it's don't 12345 ...",
         "x" * 300 + " y", "\x00q", "\xa0nb sp　 z", "a \r\n b\x1c c", "foo\n\n  bar", "the cat sat on the mat " * 200, "same words", "same words"]


def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows: list) -> dict:
    left, right = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    left.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    found, counts = {}, Counter()
    for doc, text in rows:
        a, b = (left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        a_bytes = [bytes(byte_of[c] for c in left.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(right.id_to_piece(x)[3:5], 16)]) if right.is_byte(x) else right.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = (np.cumsum([len(x) for x in y]).tolist() for y in (a_bytes, b_bytes))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links.append((a[p - 1], b[q - 1]))
            i, j = p, q
        counts.update(links)
        found[doc] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {doc: (*x[:3], len(x[3]), sum(counts[k] == most[k[1]] for k in x[3]), sum(counts[k] for k in x[3]), x[4]) for doc, x in found.items()}


def test_alignment_counts_and_groups(spark, monkeypatch):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("clashes")).repartition(3)
    for pairs in (token_alignment.PAIRS, 20):  # one block of pair counts, and many
        monkeypatch.setattr(token_alignment, "PAIRS", pairs)
        got = token_alignment.align_tokens(docs, *files()).select(
            "doc_id", "n_a", "n_b", "n_groups", F.size("links"), "n_best", "count_sum", "groups_sha256").collect()
        assert {r[0]: tuple(r)[1:] for r in got} == plain(rows)
    assert token_alignment.align_tokens(docs.limit(0), *files()).count() == 0


def test_gallop():
    draw = np.random.default_rng(0)
    for _ in range(200):
        short, long = (np.unique(draw.integers(0, 60, draw.integers(0, 40))) for _ in range(2))
        assert (token_alignment.gallop(short, long) == np.searchsorted(long, short)).all()


def test_links_are_rated_in_small_pieces():
    links = np.random.default_rng(0).integers(0, 50, (400, 1000))
    zeros = pa.array(np.zeros(400, np.int64))
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(400)), "links": pa.array(list(links), pa.list_(pa.int64())), "n_best": zeros, "count_sum": zeros})
    [counts] = token_alignment._count([batch.select(["links"])])
    pair, n = (counts.column(c).to_numpy() for c in ("pair", "n"))
    assert pair.tolist() == list(range(50)) and n.tolist() == np.bincount(links.ravel()).tolist()
    pieces = list(token_alignment._rate([batch], SimpleNamespace(value=(pair, n, np.ones(50, np.int64)))))
    assert max(piece.nbytes for piece in pieces) <= 1 << 20
    rated = pa.Table.from_batches(pieces).to_pydict()
    assert rated["doc_id"] == list(range(400)) and rated["n_best"] == [1000] * 400 and rated["count_sum"] == n[links].sum(1).tolist()
