"""Enriched source runs: the listings stay, the texts are the store's."""

from pyspark.sql import functions as F

from jobloom import jobs
from jobloom.sources.staged_csv import scan_staged, stage_listings

STORE = ("job_id string, source string, description string, summary string, education_requirements string, ai_summary string,"
         "ai_education_requirements string, ai_degree_level string, deleted boolean, fetched_date string")
LONG = "Teach algebra to first-year students. " * 4  # long enough to be analysed
PAGES = [("s", "2", 0, f'<div id="jobDesc">{LONG}</div>'), ("s", "3", 0, None), ("s", "4", 0, "position deleted"), ("s", "5", 0, '<div id="jobDesc">No url.</div>')]
ANSWER = '[{"type": "tool_use", "input": {"summary": "Teaches.", "degree_level": "Master"}}]'


def inputs(spark):
    store = spark.createDataFrame([("1", "s", "Old.", "Old.", "", None, None, None, False, "2026-01-01")], STORE)
    pages = spark.createDataFrame(PAGES, "source string, job_id string, attempt int, html string").withColumn("fetched_at", F.lit("2026-01-02").cast("timestamp_ntz"))
    return store, pages


def test_enrichment_keeps_the_listings(spark, sf001):
    plain, enriched = jobs.search_source_listings(spark, sf001), jobs.search_and_enrich_listings(spark, sf001)
    assert enriched.columns[:len(plain.columns)] == plain.columns and len(enriched.columns) == len(plain.columns) + 6
    same = enriched.select(*plain.columns)
    assert same.count() == plain.count() and same.exceptAll(plain).isEmpty()


def test_a_source_without_a_name_is_staged(spark, workdir):
    rows = spark.createDataFrame([("", "1", "t"), ("a", "2", "t")], "scraper string, job_id string, title string")
    stage_listings(rows, workdir)
    assert sorted((r.scraper, r.job_id) for r in scan_staged(spark, workdir, rows.columns).collect()) == [("", "1"), ("a", "2")]
