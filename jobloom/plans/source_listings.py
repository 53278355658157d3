"""From search hits or captured result pages to ranked, staged source listings."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from jobloom.operators.extract import explode_records, parse_result_pages
from jobloom.operators.listings import (add_channel_labels, exclude_titles, listings_from_hits,
                                        rank_source_listings)
from jobloom.operators.pages import trim_page_chains
from jobloom.schemas import EXTRACTED_HIT_COLUMNS, SOURCE_LISTING_COLUMNS, STAGED_COLUMNS
from jobloom.session import checkpointed
from jobloom.sources.staged_csv import stage_listings


def source_listings(hits: DataFrame, queries: DataFrame, feeds: DataFrame,
                    patterns: Sequence[str], tie: str = "hit_uid") -> DataFrame:
    """Deduplicated, title-filtered, ranked listings of every feed.

    Tagging, the ordered merge per (source, channel, job_id), exclusion on the
    first hit's title, relevance, channel labels and the per-source rank.
    """
    return ranked_listings(listings_from_hits(hits, queries, feeds, tie=tie), patterns)


def ranked_listings(listings: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Exclusion, channel labels and the per-source rank of merged listings."""
    kept = exclude_titles(listings, patterns)
    return rank_source_listings(add_channel_labels(kept)).select(*SOURCE_LISTING_COLUMNS)


def parsed_kept_pages(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Parsed result pages a crawler would have reached, with their records.

    Parsing is the costly step, so its output (without the HTML) is
    checkpointed to the shared folder once and read by both the chain window
    and the record explosion.
    """
    parsed = checkpointed(parse_result_pages(pages, feeds))
    return trim_page_chains(parsed)


def page_hits(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Hits extracted from the kept result pages of every layout, ``job_code``
    already named ``job_id``; columns a layout lacks are null."""
    kept = parsed_kept_pages(pages, feeds)
    hits = explode_records(kept, keep=["chain_id", "source", "channel", "query_pos", "page_no",
                                       "captured_at"])
    return hits.select(*EXTRACTED_HIT_COLUMNS, "captured_at")


def stage_source_listings(listings: DataFrame, root: str, sources: Sequence[str], extra: Sequence[str] = ()) -> dict:
    """Stage listings as one CSV dataset per source (every source written, empty
    when it has no rows), with ``extra`` columns after the usual ones."""
    staged = listings.withColumn("scraper", F.col("source"))
    cols = [c for c in [*STAGED_COLUMNS, *extra] if c in staged.columns]
    return stage_listings(staged, root, sources=sources, columns=cols)
