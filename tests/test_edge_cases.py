"""Cases the given tables lack: extreme numbers, lone objects, stray markup,
unusual source names, repeated catch-ups."""

import datetime as dt
import os

from pyspark.sql import functions as F

from jobloom import jobs
from jobloom.functions.relevance import kw_idx1
from jobloom.sources.staged_csv import read_dataset, scan_staged, stage_listings
from jobloom.sources.store import write_description_store


def test_any_64_bit_keyword_number_counts(spark):
    cases = [("9223372036854775807, 1", 2**63 - 1), ("-9223372036854775808", -2**63), ("9223372036854775808", None), ("x", None)]
    df = spark.createDataFrame(cases, "raw string, want long")
    assert all(r.want == r.got for r in df.select("want", kw_idx1(F.col("raw")).alias("got")).collect())


def test_no_result_pages_no_requests(spark, sf001):
    assert jobs.build_search_requests(spark, sf001, max_pages=0).count() == 0


def test_any_source_name_survives_staging(spark, workdir):
    names = ["_a", ".b", "c/d", "e f", "g%2Fh", "k=1"]
    rows = spark.createDataFrame([(n, "1", "t") for n in names], "scraper string, job_id string, title string")
    stage_listings(rows, workdir, sources=["none"])
    assert sorted(r.scraper for r in scan_staged(spark, workdir, rows.columns).collect()) == sorted(names)
    assert read_dataset(spark, f"{workdir}/none").columns == rows.columns


def test_run_report_counts_feeds_without_a_channel(spark, sf001, odd):
    for folder in (sf001, odd):
        key = lambda r: (r["scraper"], r["remote_or_lab"])
        count = lambda df: {key(r): r["count"] for r in df.groupBy("scraper", "remote_or_lab").count().collect()}
        uncached, selected = count(jobs.select_uncached(spark, folder)), count(jobs.take_fetch_budget(spark, folder))
        for r in jobs.fetch_run_report(spark, folder).collect():
            assert (r.uncached, r.selected) == (uncached.get(key(r), 0), selected.get(key(r), 0))
            assert r.unresolved == r.selected - r.described - r.deleted
