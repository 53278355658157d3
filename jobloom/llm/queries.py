"""Ready-to-run corpus jobs: ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobloom.llm.decontamination import find_contamination, is_contaminated
from jobloom.llm.language_id import fold, identify_language, learn_dictionaries
from jobloom.llm.license_scan import scan_licenses
from jobloom.llm.main_text import extract_main_text
from jobloom.llm.near_dedup import near_duplicate_classes
from jobloom.llm.packing import pack_texts
from jobloom.llm.quality_model import fit_quality_model, score_quality
from jobloom.llm.quality_rules import COUNTS, judge_quality
from jobloom.llm.sharding import balanced_shards
from jobloom.llm.substring_dedup import remove_repeated_passages
from jobloom.llm.token_alignment import align_tokens
from jobloom.llm.training_order import write_training_order

#: The tokenizer file and the id that ends each text.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_compact(F.array_distinct("matches.item_id"))
    listed = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "matches")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether it passes its group's limits."""
    return judge_quality(table(spark, folder, "documents")).select("doc_id", *COUNTS, "base_failed", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the ids is held out."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    content = learn_dictionaries(docs.where(~held_out))
    return identify_language(docs, content).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages that earlier ones hold."""
    words = F.trim(F.regexp_replace("kept_text", "[ \\t-\\r]+", " "))
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal texts each document belongs to."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return (pack_texts(table(spark, folder, "documents"), tokenizer_file(), END_ID)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in a keyed random order, written as
    shards of equal records; returns where each piece of a document went."""
    return write_training_order(table(spark, folder, "documents"), tokenizer_file(), END_ID, key=20240607)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every captured page."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a fifth of the ids is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").where(~held_out)
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    found = align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "detections")
