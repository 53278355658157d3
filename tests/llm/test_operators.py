"""Corpus operators against brute force, exact round trips and held-out labels.
All texts are made up for the tests."""

import glob
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobloom.llm import decontamination, language_id, main_text, near_dedup, packing, queries, quality_model, quality_rules
from jobloom.llm import sharding, substring_dedup, training_order

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score double"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Shared passages, copies, near copies, odd rows; ``score`` clashes with results."""
    shared, long = sentence(1, 60), sentence(2, 400)
    texts = [sentence(3, 30) + "\n" + shared, shared, shared, "x " + shared + " y", long, long.replace(long[:20], "new words"),
             None, "", "  \n\t ", "one", "?!", "same line\n" * 40, sentence(4, 90) + " " + shared[:200], shared + " " + shared, long]
    return [(i, t, "en", None, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, empty, rows):
    size, first = 20, {}
    words = {r[0]: WORDS.findall(r[1] or "") for r in rows}
    for doc, w in words.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k:k + size]), doc)
    for r in substring_dedup.remove_repeated_passages(docs, size).select("row.*", "n_words", "n_removed", "kept_text").collect():
        w, gone = words[r.doc_id], set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < r.doc_id:
                gone |= set(range(k, k + size))
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert WORDS.findall(r.kept_text) == [x for k, x in enumerate(w) if k not in gone]
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    a, b, c, d = (sentence(k, 80) for k in range(20, 24))
    texts = [(1, a), (None, a), (None, b), (None, "new start " + a), (2, c), (2, a), (None, None), (2, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = substring_dedup.remove_repeated_passages(docs, keep=("doc_id", "text")).select("row.*", "n_removed", "kept_text").collect()
    want = {(None, a): (80, ""), (None, "new start " + a): (80, "new start "), (2, a): (80, "")}
    assert len(got) == len(texts)
    assert all((r.n_removed, r.kept_text) == want.get((r.doc_id, r.text), (0, r.text or "")) for r in got)

    texts = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, b), (None, d), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 5 and {tuple(r) for r in kept} == {(1, a), (2, b), (None, c), (None, d), (None, None)}


def test_contamination(spark, docs, empty, rows):
    items = [(1, rows[0][1][:150]), (2, "ONE"), (3, None), (4, "?!"), (None, sentence(4, 20)), (5, sentence(2, 50))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").lower())
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(item)
    for r in decontamination.find_contamination(docs, bench).collect():
        w, hit, found = word.findall((rows[r.doc_id][1] or "").lower()), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(w), len(hit), found)
    assert decontamination.find_contamination(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.find_contamination(empty, bench).count() == 0


def test_shards(spark, empty):
    sized = spark.createDataFrame([(i if i % 7 else None, i % 50 + 1) for i in range(500)], "doc_id long, size long")
    got = sharding.balanced_shards(sized, 8).collect()
    per = {s: [r for r in got if r.shard == s] for s in range(8)}
    assert len(got) == 500 and all(sorted(r.slot for r in v) == list(range(len(v))) for v in per.values())
    totals = [sum(r.size for r in v) for v in per.values()]
    assert max(totals) - min(totals) <= 100
    assert sharding.balanced_shards(sized.limit(0), 8).count() == 0


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == {i: {2: 1, 3: 1, 13: 1, 5: 4, 14: 4}.get(i, i) for i in range(15)}
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_meet_beside_the_pivot(spark, monkeypatch):
    """In one bucket, the third text is close to the second and not to the first."""
    monkeypatch.setattr(near_dedup, "band_keys", lambda docs, bands, rows: docs.select("doc", F.lit(1).cast("long").alias("band")))
    words = sentence(6, 130).split()
    texts = [(k, " ".join(words[10 * k:10 * k + 100])) for k in range(3)] + [(3, sentence(7, 100))]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {0: 0, 1: 0, 2: 0, 3: 3}


def test_links_between_blocks_of_a_bucket(spark, monkeypatch):
    sets = [np.arange(k, k + 100, dtype=np.uint32).tobytes() for k in (0, 500, 5, 505, 10, 900)]
    sets = spark.createDataFrame(list(enumerate(map(bytearray, sets))), "doc long, shingles binary")
    members, roots = sets.select("doc", F.lit(1).alias("band")), spark.createDataFrame([], "doc long, root long")
    for size in (near_dedup.BLOCK_BYTES, 9000):
        monkeypatch.setattr(near_dedup, "BLOCK_BYTES", size)
        links = near_dedup.links_between_classes(members, roots, sets, 0.8)
        assert {(r.doc, r.root) for r in near_dedup.components(links).collect()} == {(2, 0), (4, 0), (3, 1)}


def test_components(spark):
    draw, parent = random.Random(5), list(range(120))
    find = lambda x: x if parent[x] == x else find(parent[x])
    links = [(i, i + 1) for i in range(30)] + [(draw.randrange(31, 120), draw.randrange(31, 120)) for _ in range(50)]
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    got = {r.doc: r.root for r in near_dedup.components(spark.createDataFrame(links, "doc long, pivot long")).collect()}
    assert got == {i: find(i) for i in range(120) if find(i) != i}


def test_plan_fills_windows():
    draw = random.Random(3)
    for _ in range(200):
        capacity, tolerated = draw.choice([8, 16, 64]), draw.choice([0, 1, 3])
        counts = {draw.randrange(1, capacity): draw.randrange(1, 30) for _ in range(draw.randrange(8))}
        places, windows = packing.plan_windows(counts, capacity, tolerated)
        window, text = {}, {}
        for length, first, count, start, size, at, offset, _ in places.tolist():
            for i in range(count):
                window.setdefault(at + i, []).append((offset, size))
                text.setdefault((length, first + i), []).append((start, size))
        ends = lambda spans: [sum(s for _, s in sorted(spans)[:k]) for k in range(len(spans) + 1)]
        assert set(window) == set(range(windows)) and len(text) == sum(counts.values())
        assert all([a for a, _ in sorted(v)] == ends(v)[:-1] and ends(v)[-1] <= capacity for v in window.values())
        assert all([a for a, _ in sorted(v)] == ends(v)[:-1] and ends(v)[-1] == k[0] for k, v in text.items())


def test_packing_and_training_order_keep_every_id(docs, empty, rows, workdir):
    from tokenizers import Tokenizer
    tokenizer, file = Tokenizer.from_file(queries.tokenizer_file()), queries.tokenizer_file()
    want = {r[0]: np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4") for r in rows}
    pieces = packing.pack_texts(docs, file, 2, capacity=128).collect()
    for doc, ids in want.items():
        mine = sorted((r.start, bytes(r.ids)) for r in pieces if r.doc_id == doc)
        assert b"".join(b for _, b in mine) == ids.tobytes()
    assert packing.pack_texts(empty, file, 2).count() == 0

    placed = training_order.write_training_order(docs, file, 2, 9, f"{workdir}/order", length=64, shard_rows=5).collect()
    shards = [np.fromfile(f, [("ids", "<u2", 64), ("end", "u1")]) for f in sorted(glob.glob(f"{workdir}/order/part-*"))]
    for r in placed:
        ids = shards[r.shard][r.record]["ids"][r.offset:r.offset + r.length].astype("<u4")
        assert (ids == want[r.doc_id][r.start:r.start + r.length]).all() and zlib.crc32(ids.tobytes()) == r.ids_crc32
    assert sum(r.length for r in placed) == sum(map(len, want.values()))
    assert training_order.write_training_order(empty, file, 2, 9).count() == 0
    for n in (1, 2, 5, 1000):
        assert sorted(training_order.slots(np.arange(n), n, 7)) == list(range(n))


def test_quality_rules(docs, empty):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert (got[11].n_words, got[11].n_dup_lines, got[11].n_repeat_words, got[11].kept) == (80, 39, 80, False)
    assert all(got[i].n_words == 0 and got[i].base_failed for i in (6, 7, 8)) and got[4].kept and got[0].kept
    assert quality_rules.judge_quality(empty).count() == 0


def test_main_text():
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
            "<article><h1>Head</h1><p>A &lt; b <b>bold</b>\n x<br>next<div class=notice>note</div><p>Les.</article>"
            "<div id=comments><p>first!</p></div><footer>&copy; us</footer>")
    assert main_text.main_text(page) == "Head\nA < b bold x\nnext\nLes."
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_main_text_keeps_what_page_parts_do_not_hold():
    one, two = sentence(30, 120), sentence(31, 120)
    for name in ("content has-sidebar", "no-sidebar", "widget"):
        assert main_text.main_text(f"<nav>menu</nav><div class='{name}'><p>{one}</p><p>{two}</p></div>") == f"{one}\n{two}"
    for part in ("<p class=notice>note", "<ul><li class=share>share<li>item</ul>", "<div><p class=ad>buy</div>"):
        item = "item\n" if "item" in part else ""
        assert main_text.main_text(f"<article>{part}<p>{one}<p>{two}</article>") == f"{item}{one}\n{two}"
    assert main_text.main_text(f"<article><p>short</article><div class=comments><p>{one}<p>{two}</div>") == "short"


def test_main_text_goes_on_after_page_parts():
    one, two, three = (sentence(k, 120) for k in (32, 33, 34))
    advert = "<div class=ad>buy</div>"
    assert main_text.main_text(f"<div><p>{one}</p>{advert}<p>Short.</p>{advert}<p>{two}</p></div>") == f"{one}\nShort.\n{two}"
    assert main_text.main_text(f"<div><div>{one}</div><aside>x</aside><div>{two}</div></div>") == f"{one}\n{two}"
    pages = f"<article><p>{one}</article><div>{three}</div><article><p>{two}</article><article><a href=x>more</a></article>"
    assert main_text.main_text(pages) == f"{one}\n{two}"


def test_models_on_held_out_documents(spark, sf001, docs, empty):
    lang = {r.doc_id: r.lang for r in queries.table(spark, sf001, "documents").collect()}
    found = [r for r in queries.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in found) >= 0.95 * len(found)
    quality = {r.doc_id: r.quality for r in queries.table(spark, sf001, "labels").collect()}
    scored = [r for r in queries.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in quality]
    assert sum(r.predicted == quality[r.doc_id] for r in scored) >= 0.9 * len(scored)

    odd = {r.doc_id: r for r in language_id.identify_language(docs, {"en": b"one two"}).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0.0) for i in (6, 7, 8, 10)) and odd[9].lang_pred == "en"
    model = quality_model.AttentionModel(quality_model.FEATURES)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())
    assert quality_model.score_quality(empty, model).count() == language_id.identify_language(empty, {}).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = queries.table(spark, sf001, "documents").limit(120).withColumn("score", F.lit(1))  # few rows: only the columns matter
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
