"""The daily run: search, enrich, stage, combine, publish and report."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobloom.plans.board import build_job_board
from jobloom.plans.enrich import apply_answers
from jobloom.plans.refresh import refresh_once
from jobloom.plans.source_listings import page_hits, source_listings, stage_source_listings
from jobloom.operators.store_ops import attach_descriptions
from jobloom.schemas import STAGED_COLUMNS
from jobloom.session import checkpointed, small_list
from jobloom.sources import staged_csv
from jobloom.sources.publish import publish_board
from jobloom.sources.store import load_description_store, write_description_store


def run_daily_refresh(spark: SparkSession, pages: DataFrame, feeds: DataFrame, queries: DataFrame,
                      patterns: Sequence[str], detail_pages: DataFrame, store_root: str,
                      stage_root: str, board_root: str, as_of, limit: Optional[int] = 100,
                      enrich_sources: Sequence[str] = ("campus_board",), responses: Optional[DataFrame] = None) -> DataFrame:
    """Run every step of a day and return per-source counts.

    1. Search: listings of every feed from the captured result pages.
    2. Gate: stop when no source produced a listing.
    3. Enrich: the sources in ``enrich_sources`` get descriptions through a
       budgeted store refresh; answers of the model in ``responses`` are written
       in, and the new store is written as a new snapshot.
    4. Stage: one CSV dataset per searched source (other datasets under
       ``stage_root`` stay and are still combined).
    5. Combine and publish: all staged datasets become the ranked board,
       published as a new version unless it is empty.
    """
    listings = checkpointed(source_listings(page_hits(pages, feeds), queries, feeds, patterns,
                                            tie="chain_id"))
    if listings.isEmpty():
        raise RuntimeError("no source produced any listing; nothing to publish")

    staged_today = listings.withColumn("scraper", F.col("source"))
    store = load_description_store(spark, store_root)
    enrich = staged_today.filter(F.col("scraper").isin(*enrich_sources))
    new_store, _ = refresh_once(enrich, store, detail_pages, limit, as_of)
    write_description_store(new_store if responses is None else apply_answers(new_store, responses), store_root)
    described = attach_descriptions(enrich, load_description_store(spark, store_root))
    others = staged_today.filter(~F.col("scraper").isin(*enrich_sources))
    for c in ("description", "summary", "education_requirements"):
        if c not in others.columns:
            others = others.withColumn(c, F.lit(None).cast("string"))
    today = described.unionByName(others, allowMissingColumns=True)

    sources = small_list(feeds.select("source").distinct(), "source", "source")
    stage_source_listings(today, stage_root, sources)

    combined = staged_csv.scan_staged(spark, stage_root, STAGED_COLUMNS)
    board = checkpointed(build_job_board(combined, as_of))
    publish_board(board, board_root)

    found = listings.groupBy("source").agg(F.count(F.lit(1)).alias("listings"))
    staged = combined.groupBy(F.col("scraper").alias("source")).agg(F.count(F.lit(1)).alias("staged_rows"))
    on_board = board.groupBy(F.col("scraper").alias("source")).agg(F.count(F.lit(1)).alias("board_rows"))
    described_n = described.groupBy("source").agg(
        F.count_if(F.coalesce(F.col("description"), F.lit("")) != "").alias("described"))
    out = (staged.join(found, "source", "full").join(on_board, "source", "left")
           .join(described_n, "source", "left"))
    return out.select("source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("listings", "described", "staged_rows", "board_rows")])
