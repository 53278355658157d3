"""Combining staged sources into one ranked board of recent postings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobloom.functions.dates import filter_recent
from jobloom.operators.listings import conform_listings, rank_listings
from jobloom.schemas import BOARD_COLUMNS, BOARD_TEXT_COLUMNS

BOARD_TIES = ("scraper", "remote_or_lab", "job_id")


def recent_board_rows(staged: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Staged rows conformed to the board's text columns, keeping those posted
    on or after ``as_of - days`` (dates as MM/dd/yyyy).  Each row depends on
    itself only, so rows can be prepared as they arrive."""
    board = conform_listings(staged, BOARD_TEXT_COLUMNS + ["scraper"])
    return filter_recent(board, as_of, days)


def rank_board(rows: DataFrame) -> DataFrame:
    """``kw_num``, ``kw_idx1`` and ``rank`` (first keyword ascending, hit count
    descending, then scraper, remote_or_lab, job_id) over prepared board rows."""
    return rank_listings(rows, BOARD_TIES).select(*BOARD_COLUMNS, "rank")


def build_job_board(staged: DataFrame, as_of, days: int = 90) -> DataFrame:
    """The ranked board: recent rows (posted on or after ``as_of - days``, dates as
    MM/dd/yyyy), ``kw_num``, ``kw_idx1`` and ``rank`` (first keyword ascending,
    hit count descending, then scraper, remote_or_lab, job_id)."""
    return rank_board(recent_board_rows(staged, as_of, days))


def require_rows(staged: DataFrame) -> None:
    """Fail the run when no source has any staged row."""
    if staged.isEmpty():
        raise RuntimeError("no staged source has any row; nothing to publish")
