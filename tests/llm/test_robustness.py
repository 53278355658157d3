"""Broken pages, changed letters, rare languages, odd column names and workers
without this package.  All texts are made up for the tests."""

import codecs
import random
import re
import subprocess
import sys
import time
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from jobloom.llm import (decontamination, hard_negatives, language_id, main_text, packing, quality_model, quality_rules, queries,
                         substring_dedup, token_alignment, training_order)
from tests.llm.test_operators import sentence


def test_main_text_of_plain_blocks_is_whole():
    one, two, advert = sentence(40, 90), sentence(41, 90), "<div class=ad>buy</div>"
    page = f"<div><div>Head</div>{advert}<div>{one}</div>{advert}<div>{two}</div>{advert}<div>End.</div></div>"
    assert main_text.main_text(page) == f"Head\n{one}\n{two}\nEnd."


def test_class_names_count_alike_at_every_length():
    for n in (1, 5, 50, 120, 5000):
        text = " ".join(["word"] * n)
        assert main_text.main_text(f"<nav>menu</nav><div class=widget><p>{text}</p></div>") == text


def test_broken_pages_take_time_in_proportion():
    for part in ("<a ", '<a "', "<div>", "<!", "<ul><li>", "<div></span>", "<article>", "</p>"):
        begun = time.process_time()
        main_text.main_text("<span>" + part * 50_000)
        assert time.process_time() - begun < 15, part  # minutes, if each tag searched the page


def test_quality_depends_on_the_words(spark, sf001):
    docs, labels = (queries.table(spark, sf001, name) for name in ("documents", "labels"))
    model = quality_model.fit_quality_model(docs, labels)
    good = labels.where("quality = 1").join(docs, "doc_id").select("doc_id", "text").limit(60).collect()  # few rows are enough to see a change
    turned = spark.createDataFrame([(r.doc_id, codecs.encode(r.text, "rot13")) for r in good], "doc_id long, text string")
    before = {r.doc_id: r.score for r in quality_model.score_quality(spark.createDataFrame(good), model).collect()}
    after = {r.doc_id: r.score for r in quality_model.score_quality(turned, model).collect()}
    assert sum(after[k] < before[k] for k in before) > 0.9 * len(before)


def test_a_language_with_one_labelled_row_is_learned(spark):
    words = "the dog eats meat and a cat drinks some milk in our old house while it rains outside".split()
    english = lambda seed, n: " ".join(random.Random(seed).choices(words, k=n))
    rows = [(n, english(n, 60), "en") for n in range(20)] + [(99, "el perro come la carne y el gato bebe la leche de la casa " * 4, "es")]
    content = language_id.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "el gato come la carne de la casa"), (2, english(50, 40))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_language(asked, content).collect()} == {1: "es", 2: "en"}


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n")]
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:n] for n, line in enumerate(lines))
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {k + i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_counts_and_group_limits(spark):
    long_words = lambda n: " ".join(sentence(n, 60).split()[k] + "xxxxxx" for k in range(60))
    rows = [(n, sentence(n, 60), "a", "s") for n in range(60)] + [(100 + n, long_words(n), "b", "s") for n in range(60)]
    rows += [(200, long_words(200), "a", "s"), (201, sentence(201, 60), "b", "s"), (202, sentence(202, 60) + " #$%" * 20, "a", None), (203, None, None, None),
             (204, "x y\nx y\n\n \nx y\n" * 9, "a", "s"), (205, sentence(205, 60) + " $", "a", "s")]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    for doc, text, *_ in rows:
        assert tuple(got[doc][c] for c in quality_rules.COUNTS) == plain_counts(text)
    # The same kind of text fits one group and not the other.
    assert sum(got[n].kept for n in (*range(60), *range(100, 160))) >= 118 and got[205].kept
    assert not any(got[n].kept for n in (200, 201, 203, 204))


def test_pipeline_stages_take_any_columns(spark, sf001):
    docs = (queries.table(spark, sf001, "documents").limit(80)  # few rows: only the columns matter
            .withColumn("n_chars", F.lit("many")).withColumns({"page-url": F.lit("u"), "a.b": F.lit(1), "row": F.lit(2), "_part": F.lit(3)}))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).dtypes == docs.dtypes


def test_task_functions_load_without_this_package():
    functions = [decontamination._search, hard_negatives._negatives, hard_negatives._positives, language_id._identify, packing._encode,
                 substring_dedup._count, token_alignment._align, training_order._sequences, main_text.main_text]
    load = "import sys, pickle; fs = pickle.load(sys.stdin.buffer); assert len(fs) == 9 and not any(m.startswith('jobloom') for m in sys.modules)"
    done = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(functions), capture_output=True, cwd="/", env={"PATH": ""})
    assert done.returncode == 0, done.stderr.decode()[-2000:]
