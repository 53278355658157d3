"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again before the next one starts, so a lost
executor never costs more than the stage at work.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobloom.llm.decontamination import find_contamination, is_contaminated
from jobloom.llm.language_id import identify_language, learn_dictionaries
from jobloom.llm.near_dedup import near_duplicate_classes
from jobloom.llm.packing import pack_texts
from jobloom.llm.queries import END_ID, table, tokenizer_file
from jobloom.llm.substring_dedup import remove_repeated_passages
from jobloom.session import bounded_broadcast, materialized


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row's other columns as a struct in the place of its id, beside its
    text: operators hand both through, so their verdicts need no join."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("doc_id"), "text")


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that went through as a struct and a text."""
    return found.select(*[F.col("text") if c == "text" else F.col("doc_id")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told; ``lang`` stays as it is."""
    found = identify_language(whole_rows(docs), learn_dictionaries(docs))
    return unpacked(found.where("accepted"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id of each class; rows without an id come
    last.  Ids may repeat, so each row gets a stored key of its own."""
    rows = materialized(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("key")), "rows")
    classes = materialized(near_duplicate_classes(rows.select(F.col("key").alias("doc_id"), "row.text")), "classes")
    shared = classes.where("doc_id <> class_id")
    shared = shared.union(shared.select("class_id", "class_id").distinct()).toDF("key", "class_id")
    ranked = materialized(rows.select("key", "row.doc_id").join(bounded_broadcast(shared, 1_000_000), "key")
                          .select("class_id", "key", F.struct(F.col("doc_id").isNull(), "doc_id", "key").alias("rank")), "ranked")
    first = ranked.groupBy("class_id").agg(F.min("rank").alias("first"))
    extra = materialized(ranked.join(first, "class_id").where("key <> first.key").select("key"), "near-duplicates")
    return rows.join(bounded_broadcast(extra, 1_000_000), "key", "left_anti").select("row.*")


def remove_passages_of_earlier_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs, keep=tuple(f"`{c}`" for c in docs.columns if c != "text"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a notable share of benchmark text."""
    found = find_contamination(whole_rows(docs), table(spark, folder, "benchmark"))
    return unpacked(found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all that is left, packed into sequences of 4096."""
    return pack_texts(docs, tokenizer_file(), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_passages_of_earlier_documents),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
