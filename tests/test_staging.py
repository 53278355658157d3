"""Staged CSV datasets: an exact round trip of text, empties and nulls."""

import os

from jobloom import jobs
from jobloom.schemas import STAGED_COLUMNS
from jobloom.sources.staged_csv import list_datasets, scan_staged, stage_listings
from tests.conftest import data_root
from tests.helpers import assert_same_bag


def _row(scraper, **values):
    return tuple([scraper] + [values.get(c) for c in STAGED_COLUMNS[1:]])


def test_round_trip_keeps_text_empty_and_null(spark, workdir):
    # Made-up rows with awkward text: separators, quotes, line breaks, edge spaces.
    rows = [
        _row("alpha", job_id="1", title='Analyst, "Senior"', url="u1", kw_idx="1, 2", location=""),
        _row("alpha", job_id="2", title="  padded  ", url="u2", description="line one\nline two"),
        _row("alpha", job_id="", title="No id", url="", summary='""'),
        _row("beta", job_id="7", title="Clerk", url="u7", remote_or_lab="lab", remote=""),
        _row("beta", job_id="7", title="Clerk", url="u7", remote_or_lab="lab", remote=""),
    ]
    schema = ", ".join(f"{c} string" for c in STAGED_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    root = f"{workdir}/staged"
    paths = stage_listings(df, root, sources=["alpha", "beta", "gamma"], columns=STAGED_COLUMNS)
    assert sorted(paths) == ["alpha", "beta", "gamma"]
    assert list_datasets(spark, root) == ["alpha", "beta", "gamma"]
    back = scan_staged(spark, root)
    assert back.columns == STAGED_COLUMNS
    assert_same_bag([tuple(r) for r in back.collect()], rows)
    header = spark.read.option("header", True).csv(f"{root}/beta").columns
    assert header == ["scraper", "job_id", "title", "remote", "url", "remote_or_lab"]


def test_restaging_one_source_leaves_the_others(spark, workdir):
    schema = ", ".join(f"{c} string" for c in STAGED_COLUMNS)
    root = f"{workdir}/staged"
    first = spark.createDataFrame([_row("alpha", job_id="1", title="a", url="u"),
                                   _row("beta", job_id="2", title="b", url="v")], schema)
    stage_listings(first, root, columns=STAGED_COLUMNS)
    again = spark.createDataFrame([_row("alpha", job_id="3", title="c", url="w")], schema)
    stage_listings(again, root, columns=STAGED_COLUMNS)
    got = {(r.scraper, r.job_id) for r in scan_staged(spark, root).collect()}
    assert got == {("alpha", "3"), ("beta", "2")}


def test_read_staged_feeds_returns_the_staged_rows(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = jobs.read_staged_feeds(spark, folder)
    want = spark.read.parquet(f"{folder}/staged_listings.parquet").select(*STAGED_COLUMNS)
    assert got.columns == STAGED_COLUMNS
    assert_same_bag([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
