"""Listing operators: collapsing hits, exclusion, relevance, channel labels, order."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from jobloom.functions.relevance import rank_key, rank_order, with_relevance
from jobloom.functions.text import title_kept
from jobloom.operators.ordering import rank_over
from jobloom.operators.search import QUERY_KEY, identified, query_labels
from jobloom.schemas import LISTING_COLUMNS
from jobloom.session import bounded_broadcast

FEED = ["source", "channel"]
LISTING_KEY = FEED + ["job_id"]
FIRST_HIT_FIELDS = ["title", "organization", "department", "location", "url", "salary",
                    "category", "posted_date", "priority", "employment_type"]


def first_per_query(hits: DataFrame, key: Sequence[str], within: Sequence[str],
                    first_fields: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Per (``key``, query_pos, ``extra``): the hit count ``_n`` and ``_first``, the
    first hit's ``within`` and ``first_fields`` in ``within`` order.

    ``within`` leads the struct, so its minimum is the first hit (hits equal
    in ``within`` are copies).  Both are fixed-size aggregates, so they
    combine map-side before the shuffle, and the shuffle key includes the
    query, so even a key holding a large share of all hits (such as the
    shared empty id) spreads over tasks.
    """
    return hits.groupBy(*key, "query_pos", *extra).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*within, *first_fields)).alias("_first"))


def lists_per_key(per_query: DataFrame, key: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Per ``key``: ``_f`` (query_pos and the first hit of its first query) and
    ``_q``, the ``(query_pos, _n, *labels)`` entries sorted by query.

    All hits of one query carry the same label and lie next to each other in
    hit order (the query comes first in that order), so a key's keyword list
    is each query's label repeated by its hit count.  ``_q`` has one entry per
    query, bounded by the configured queries however many hits a key holds.
    """
    return per_query.groupBy(*key).agg(
        F.min(F.struct("query_pos", "_first")).alias("_f"),
        F.array_sort(F.collect_list(F.struct("query_pos", "_n", *labels))).alias("_q"))


def repeated_labels(parts: str, label: str) -> Column:
    """Each query's ``label`` repeated by its hit count, queries in order."""
    return F.flatten(F.transform(parts, lambda q: F.array_repeat(q[label], q["_n"].cast("int"))))


def _listing_columns(merged: DataFrame, feeds: DataFrame) -> DataFrame:
    seps = feeds.select(*FEED, "kw_sep").dropDuplicates(FEED)
    out = (merged.join(bounded_broadcast(seps, bounded_by=feeds), FEED, "left")
           .select(*LISTING_KEY,
                   F.array_join(repeated_labels("_q", "kw_idx"), ", ").alias("kw_idx"),
                   F.call_function("array_join", repeated_labels("_q", "kw"),
                                   F.coalesce(F.col("kw_sep"), F.lit(", "))).alias("kw"),
                   *[F.col("_f._first")[c].alias(c) for c in FIRST_HIT_FIELDS],
                   F.col("_f.query_pos").alias("query_pos"),
                   F.col("_f._first.page_no").alias("page_no"),
                   F.col("_f._first.row_pos").alias("row_pos")))
    return out.select(*LISTING_COLUMNS)


def collapse_hits(tagged: DataFrame, feeds: DataFrame, tie: str = "hit_uid",
                  when: str = "captured_at") -> DataFrame:
    """One listing per (source, channel, job_id) keeping every keyword that found it.

    Hit order is ``query_pos, page_no, row_pos, captured_at, <tie>``.  ``kw_idx``
    joins all hits' numbers with ', ' and ``kw`` their labels with the feed's
    ``kw_sep``, in hit order, repeats included; every other column comes from
    the first hit.  No task ever gathers the hits of one listing: see
    :func:`first_per_query` and :func:`lists_per_key`.
    """
    per_query = first_per_query(tagged, LISTING_KEY, ["page_no", "row_pos", when, tie], FIRST_HIT_FIELDS,
                                extra=["kw_idx", "kw"])
    return _listing_columns(lists_per_key(per_query, LISTING_KEY, ["kw_idx", "kw"]), feeds)


HIT_WITHIN = ["page_no", "row_pos"]


def hit_summaries(hits: DataFrame, tie: str = "hit_uid", when: str = "captured_at") -> DataFrame:
    """Identified hits reduced to one row per listing and query: the hit count
    ``_n`` and the first hit ``_first``.  Summaries of disjoint hit sets merge
    with :func:`merge_summaries`, so they can be kept as incremental state."""
    return first_per_query(identified(hits), LISTING_KEY, HIT_WITHIN + [when, tie], FIRST_HIT_FIELDS)


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """The summary of the union of two hit sets: counts add, first hits take
    the minimum."""
    return a.unionByName(b).groupBy(*LISTING_KEY, "query_pos").agg(
        F.sum("_n").cast("bigint").alias("_n"), F.min("_first").alias("_first"))


def listings_from_summaries(per_query: DataFrame, queries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Listings from hit summaries.  The productive queries that number the
    single-term labels are read off the summaries, and labels are attached to
    one row per listing and query rather than to every hit."""
    labels = query_labels(None, queries, productive=per_query.select(*QUERY_KEY).distinct())
    tagged = per_query.join(bounded_broadcast(labels, bounded_by=queries), QUERY_KEY, "inner")
    return _listing_columns(lists_per_key(tagged, LISTING_KEY, ["kw_idx", "kw"]), feeds)


def listings_from_hits(hits: DataFrame, queries: DataFrame, feeds: DataFrame, tie: str = "hit_uid",
                       when: str = "captured_at") -> DataFrame:
    """``collapse_hits(tag_search_hits(hits, queries), feeds)`` in one pass over
    the hits (the summaries' shuffle is reused for the productive queries)."""
    return listings_from_summaries(hit_summaries(hits, tie, when), queries, feeds)


def exclude_titles(df: DataFrame, patterns: Sequence[str], title: str = "title") -> DataFrame:
    """Drop rows whose lower-cased title matches any lower-cased pattern as an
    unanchored regular expression; null titles go, an empty list drops nothing else."""
    return df.filter(title_kept(F.col(title), patterns))


def add_channel_labels(df: DataFrame, channel_source: str = "campus_board") -> DataFrame:
    """``remote_or_lab`` is the channel of the two-channel source and null elsewhere;
    ``remote`` is 'True' for its remote channel, '' for lab, null elsewhere."""
    two = F.col("source") == channel_source
    return df.withColumns({
        "remote_or_lab": F.when(two, F.col("channel")),
        "remote": F.when(two & (F.col("channel") == "remote"), F.lit("True"))
                   .when(two, F.lit("")),
    })


def rank_source_listings(listings: DataFrame) -> DataFrame:
    """Add ``kw_num``, ``kw_idx1`` and ``rank`` within each source: first keyword
    ascending, hit count descending (nulls last), then channel and job_id."""
    return rank_over(with_relevance(listings), rank_order("channel", "job_id"), rank_key("channel", "job_id"),
                     within=["source"])


def rank_listings(df: DataFrame, ties: Sequence[str] = ("scraper", "remote_or_lab", "job_id"),
                  within: Sequence[str] = ()) -> DataFrame:
    """Add ``kw_num``, ``kw_idx1`` and the board ``rank`` (1 plus rows strictly before)."""
    return rank_over(with_relevance(df), rank_order(*ties), rank_key(*ties), within=list(within))


# Per-source export order of staged datasets, compared as text.
STAGED_SORT = {
    "campus_board": ["kw"],
    "state_univ": ["kw_idx", "department"],
    "coast_univ": ["kw_idx"],
    "civic_net": ["kw_idx"],
}
DEFAULT_STAGED_SORT = ["kw_idx"]


def sort_staged(df: DataFrame, by: dict | None = None) -> DataFrame:
    """Add ``pos``: the export position within each ``scraper``, comparing the
    source's sort columns as binary text, nulls first; ties share a position."""
    by = STAGED_SORT if by is None else by
    width = max([len(v) for v in by.values()] + [len(DEFAULT_STAGED_SORT)])

    def key(i: int):
        expr = None
        for scraper, cols in by.items():
            val = F.col(cols[i]) if i < len(cols) else F.lit(None).cast("string")
            expr = (expr.when(F.col("scraper") == scraper, val) if expr is not None
                    else F.when(F.col("scraper") == scraper, val))
        default = (F.col(DEFAULT_STAGED_SORT[i]) if i < len(DEFAULT_STAGED_SORT)
                   else F.lit(None).cast("string"))
        return expr.otherwise(default) if expr is not None else default

    keyed = df.withColumns({f"_k{i}": key(i) for i in range(width)})
    ranked = rank_over(keyed, [F.col(f"_k{i}").asc_nulls_first() for i in range(width)],
                       [f"_k{i}" for i in range(width)],
                       within=["scraper"], name="pos")
    return ranked.drop(*[f"_k{i}" for i in range(width)])


def conform_listings(df: DataFrame, columns: Sequence[str],
                     renames: dict | None = None) -> DataFrame:
    """Rename source-specific columns, then select ``columns`` in order as text;
    a missing column is null and extra columns are dropped."""
    renames = {"job_code": "job_id", "posting_date": "posted_date"} if renames is None else renames
    present = {k: v for k, v in renames.items() if k in df.columns and v not in df.columns}
    df = df.withColumnsRenamed(present)
    return df.select(*[(F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
                       for c in columns])
