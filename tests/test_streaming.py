"""Streaming jobs equal their batch jobs whatever the arrival order, batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from jobloom import jobs
from jobloom.plans.board import build_job_board
from jobloom.plans.source_listings import page_hits, source_listings
from jobloom.operators.extract import parse_detail_pages
from jobloom.operators.store_ops import described_rows, resolve_fetch_attempts, upsert_descriptions
from jobloom.schemas import EXTRACTED_HIT_COLUMNS
from jobloom.streaming import jobs as streams
from tests.helpers import assert_same_bag


def _split(spark, df, folder, parts=4):
    """Write ``df`` as ``parts`` files, returned in reverse arrival order."""
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.filter(F.abs(F.xxhash64(*df.columns)) % parts == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return list(reversed(paths))


def _arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{i}-{f}"))


def _run_in_two_stops(spark, df, workdir, run):
    paths = _split(spark, df, os.path.join(workdir, "split"))
    inbox = os.path.join(workdir, "inbox")
    _arrive(paths, inbox, 2)
    run(inbox, os.path.join(workdir, "work"))
    _arrive(paths, inbox, len(paths))
    return run(inbox, os.path.join(workdir, "work"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def small(spark, sf001):
    return sf001


def test_staged_to_board(spark, small, workdir):
    staged = spark.read.parquet(f"{small}/staged_listings.parquet")
    got = _run_in_two_stops(spark, staged, workdir,
                            lambda inbox, work: streams.stream_staged_to_board(spark, inbox, work, jobs.AS_OF, 1))
    want = build_job_board(staged, jobs.AS_OF)
    assert got.columns == want.columns
    assert_same_bag(_rows(got), _rows(want))


def test_hits_to_listings(spark, small, workdir):
    hits = spark.read.parquet(f"{small}/search_hits.parquet")
    q = spark.read.parquet(f"{small}/search_queries.parquet")
    f = spark.read.parquet(f"{small}/search_feeds.parquet")
    pats = [r.pattern for r in spark.read.parquet(f"{small}/exclusion_stems.parquet").collect()]
    got = _run_in_two_stops(spark, hits, workdir,
                            lambda inbox, work: streams.stream_hits_to_listings(spark, inbox, q, f, pats, work, 1))
    want = source_listings(hits, q, f, pats)
    assert_same_bag(_rows(got.select(*want.columns)), _rows(want))


def test_result_pages_to_hits(spark, small, workdir):
    pages = spark.read.parquet(f"{small}/result_pages.parquet")
    f = spark.read.parquet(f"{small}/search_feeds.parquet")
    got = _run_in_two_stops(spark, pages, workdir,
                            lambda inbox, work: streams.stream_result_pages_to_hits(spark, inbox, f, work, 1))
    want = page_hits(pages, f).select(*EXTRACTED_HIT_COLUMNS)
    assert_same_bag(_rows(got.select(*EXTRACTED_HIT_COLUMNS)), _rows(want))


def test_detail_pages_to_store(spark, small, workdir):
    pages = spark.read.parquet(f"{small}/detail_pages.parquet")
    store = spark.read.parquet(f"{small}/description_store.parquet")
    got = _run_in_two_stops(spark, pages, workdir,
                            lambda inbox, work: streams.stream_detail_pages_to_store(spark, inbox, store, work, 1))
    resolved = resolve_fetch_attempts(parse_detail_pages(pages))
    want = upsert_descriptions(store, described_rows(resolved, F.date_format("fetched_at", "yyyy-MM-dd")))
    assert_same_bag(_rows(got.select(*want.columns)), _rows(want))


def test_detail_pages_to_store_with_a_snapshot_every_batch(spark, small, workdir):
    pages = spark.read.parquet(f"{small}/detail_pages.parquet")
    store = spark.read.parquet(f"{small}/description_store.parquet")
    got = _run_in_two_stops(spark, pages, workdir, lambda inbox, work: streams.stream_detail_pages_to_store(
        spark, inbox, store, work, 1, snapshot_every=1))
    resolved = resolve_fetch_attempts(parse_detail_pages(pages))
    want = upsert_descriptions(store, described_rows(resolved, F.date_format("fetched_at", "yyyy-MM-dd")))
    assert_same_bag(_rows(got.select(*want.columns)), _rows(want))


def test_a_batch_reads_only_its_own_pages(spark, small, workdir):
    """Pages of earlier batches may be gone; open chains go on from the state."""
    f = spark.read.parquet(f"{small}/search_feeds.parquet")
    pages = spark.read.parquet(f"{small}/result_pages.parquet")
    paths = _split(spark, pages, os.path.join(workdir, "split"))
    inbox, work = os.path.join(workdir, "inbox"), os.path.join(workdir, "work")
    _arrive(paths, inbox, 2)
    streams.stream_result_pages_to_hits(spark, inbox, f, work, 1)
    for name in os.listdir(inbox):
        os.unlink(os.path.join(inbox, name))
    for part in paths[2:]:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"later-{name}"))
    got = streams.stream_result_pages_to_hits(spark, inbox, f, work, 1)
    assert_same_bag(_rows(got), _rows(page_hits(pages, f).select(*EXTRACTED_HIT_COLUMNS)))
