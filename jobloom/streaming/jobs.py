"""Continuous versions of the batch jobs, built on Structured Streaming.

Each job reads a folder of arriving parquet files as a file stream and
handles every micro-batch in ``foreachBatch``.  Arrived rows are kept in
append-only partitions ``batch=<id>``; derived tables are versioned by batch
id (see :mod:`jobloom.streaming.state`).  A batch recomputes only what its
rows can change: the sources it touched, the chains it touched, or the keys
it resolved.  The final tables equal the batch jobs over all arrived rows,
whatever the arrival order or batch boundaries.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobloom.functions.text import title_kept
from jobloom.operators.extract import explode_records, parse_detail_pages, parse_result_pages
from jobloom.operators.pages import reached_pages
from jobloom.operators.store_ops import described_rows, resolve_fetch_attempts, upsert_descriptions
from jobloom.plans.board import build_job_board, rank_board, recent_board_rows
from jobloom.operators.listings import hit_summaries, listings_from_summaries, merge_summaries
from jobloom.plans.source_listings import ranked_listings, source_listings
from jobloom.schemas import EXTRACTED_HIT_COLUMNS, STORE_SCHEMA
from jobloom.sources.store import _fs, conform_store, path_exists, versions
from jobloom.session import small_list
from jobloom.streaming.state import (append_available, read_before, read_latest, read_sources_before, read_stream,
                                     run_available, write_sources_version, write_version)


def _append(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def _arrived(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Rows of every batch up to ``batch_id`` (partition-pruned)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).filter(F.col("batch") <= batch_id).drop("batch")


def _schema_of(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


# -- staged rows to the published board -------------------------------------------

def stream_staged_to_board(spark: SparkSession, staged_path: str, work: str, as_of,
                           files_per_batch: Optional[int] = None) -> DataFrame:
    """Keep the board current as staged rows arrive; the board is published as
    version ``v=<batch>`` after every batch.  Returns the newest board.

    A batch conforms and date-filters only its own rows and appends them; the
    rank is then taken over every prepared row, since one new row can move
    every rank."""
    schema = _schema_of(spark, staged_path)
    rows_root, board_root = f"{work}/rows", f"{work}/board"
    rows_schema = recent_board_rows(spark.createDataFrame([], schema), as_of).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(recent_board_rows(batch, as_of), rows_root, batch_id)
        board = rank_board(_arrived(spark, rows_root, batch_id, rows_schema))
        if not board.isEmpty():
            write_version(board.orderBy("rank"), board_root, batch_id)

    run_available(spark, read_stream(spark, staged_path, schema, files_per_batch), handle, f"{work}/checkpoint")
    return read_latest(spark, board_root, build_job_board(spark.createDataFrame([], schema), as_of).schema)


# -- search hits to source listings -------------------------------------------------

def stream_hits_to_listings(spark: SparkSession, hits_path: str, queries: DataFrame, feeds: DataFrame,
                            patterns: Sequence[str], work: str,
                            files_per_batch: Optional[int] = None) -> DataFrame:
    """Maintain ranked source listings as hits arrive, late and repeated ones
    included.

    The state is the hit summary of every source (one row per listing and
    query: hit count and first hit), which merges associatively.  A batch
    summarises only its own hits, merges them into the summaries of the
    sources it touched, and rebuilds those sources' listings from their
    summaries (labels and ranks are per feed and per source); earlier hits are
    never read again.
    """
    schema = _schema_of(spark, hits_path)
    state_root, out_root = f"{work}/summaries", f"{work}/listings"
    empty_hits = spark.createDataFrame([], schema)
    state_schema = hit_summaries(empty_hits).schema
    out_schema = source_listings(empty_hits, queries, feeds, patterns).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = small_list(batch.select("source").distinct(), "source", "source")
        prior = read_sources_before(spark, state_root, batch_id, state_schema, touched)
        write_sources_version(merge_summaries(prior, hit_summaries(batch)), state_root, batch_id, touched)
        current = read_sources_before(spark, state_root, batch_id + 1, state_schema, touched)
        fresh = ranked_listings(listings_from_summaries(current, queries, feeds), patterns)
        write_sources_version(fresh, out_root, batch_id, touched)

    run_available(spark, read_stream(spark, hits_path, schema, files_per_batch), handle, f"{work}/checkpoint")
    return read_sources_before(spark, out_root, 1 << 62, out_schema)


# -- search hits to alerts -----------------------------------------------------------

ALERT_COLUMNS = ["source", "job_id", "channel", "title", "url", "captured_at"]


def stream_new_posting_alerts(spark: SparkSession, hits_path: str, boards: DataFrame, patterns: Sequence[str], work: str,
                              files_per_batch: Optional[int] = None) -> DataFrame:
    """One alert per posting that no published board has shown, as soon as a hit
    with an id and a wanted title arrives.  Returns all alerts sent so far.

    The keys alerted are the stream's state.  They have no watermark, because a
    hit may come however late; keep them in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``) where they outgrow
    memory.  Postings on a board are dropped before they reach the state.  The
    file sink logs each batch once, so a restart neither loses nor repeats nor
    changes an alert.
    """
    schema = _schema_of(spark, hits_path)
    shown_root = f"{work}/shown"
    if not path_exists(spark, f"{shown_root}/_SUCCESS"):
        boards.select(F.col("scraper").alias("source"), "job_id").distinct().write.mode("overwrite").parquet(shown_root)
    wanted = (read_stream(spark, hits_path, schema, files_per_batch).select(*ALERT_COLUMNS)
              .filter((F.col("job_id") != "") & title_kept(F.col("title"), patterns))
              .join(spark.read.parquet(shown_root), ["source", "job_id"], "left_anti")
              .dropDuplicates(["source", "job_id"]))
    return append_available(spark, wanted, f"{work}/alerts", f"{work}/checkpoint")


# -- result pages to hits ----------------------------------------------------------

def stream_result_pages_to_hits(spark: SparkSession, pages_path: str, feeds: DataFrame, work: str,
                                files_per_batch: Optional[int] = None) -> DataFrame:
    """Parse result pages as they arrive and append the hits of pages whose
    chain is complete up to them; a page's hits are appended exactly once per
    captured copy.

    Open chains are the stream's keyed state (see :func:`reached_pages`), so a
    batch parses its own pages and reads only the chains they belong to.
    """
    pages = read_stream(spark, pages_path, _schema_of(spark, pages_path), files_per_batch)
    reached = reached_pages(parse_result_pages(pages, feeds))
    hits = explode_records(reached, keep=["chain_id", "source", "channel", "query_pos", "page_no"])
    return append_available(spark, hits.select(*EXTRACTED_HIT_COLUMNS), f"{work}/hits", f"{work}/checkpoint")


# -- detail pages to the store -----------------------------------------------------

RESOLVED_DDL = ("source string, job_id string, attempt int, description string, deleted boolean, "
                "page_education string, fetched_at timestamp_ntz")


def _logged_batches(spark: SparkSession, root: str) -> list:
    """Batch ids with a partition under an append-only log, ascending."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(n[6:]) for n in names if n.startswith("batch=") and n[6:].isdigit())


def stream_detail_pages_to_store(spark: SparkSession, pages_path: str, store: DataFrame, work: str,
                                 files_per_batch: Optional[int] = None, snapshot_every: int = 10) -> DataFrame:
    """Upsert descriptions into the store as detail captures arrive.

    A batch parses only its own pages and appends the attempts it resolved to
    an append-only log (``batch=<id>``, rewritten if the batch is replayed),
    so its cost follows the batch, not the store.  The store as of any batch
    is the starting store upserted with the first resolving attempt per key
    over the log up to that batch (a smaller attempt arriving later replaces
    a larger one), ``fetched_date`` being the resolved capture's date.  A
    store snapshot is written every ``snapshot_every`` batches and at the end
    of each run; the returned store is the newest snapshot.
    """
    schema = _schema_of(spark, pages_path)
    log_root, store_root = f"{work}/resolved", f"{work}/store"
    rschema = spark.createDataFrame([], RESOLVED_DDL).schema
    base = conform_store(store)

    def store_as_of(batch_id: int) -> DataFrame:
        logged = _arrived(spark, log_root, batch_id, rschema).select(*rschema.fieldNames())
        first = resolve_fetch_attempts(logged.withColumn("resolved", F.lit(True)))
        return upsert_descriptions(base, described_rows(first, F.date_format("fetched_at", "yyyy-MM-dd")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = resolve_fetch_attempts(parse_detail_pages(batch))
        _append(fresh.select(*rschema.fieldNames()), log_root, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            write_version(store_as_of(batch_id), store_root, batch_id)

    run_available(spark, read_stream(spark, pages_path, schema, files_per_batch), handle, f"{work}/checkpoint")
    logged = _logged_batches(spark, log_root)
    if not logged:
        return base
    if logged[-1] not in versions(spark, store_root):
        write_version(store_as_of(logged[-1]), store_root, logged[-1])
    return read_latest(spark, store_root, STORE_SCHEMA)
