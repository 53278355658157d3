"""Search operators: matching postings to keyword queries and labelling hits."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, Window, functions as F

from jobloom.session import bounded_broadcast

FEED = ["source", "channel"]
QUERY_KEY = FEED + ["query_pos"]


def queries_once(queries: DataFrame) -> DataFrame:
    """One row per (source, channel, query_pos); repeated rows are copies."""
    return queries.dropDuplicates(QUERY_KEY)


def prepared_term(t: Column) -> Column:
    """A search term with one pair of enclosing double quotes removed; inner
    and leading spaces stay."""
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def search_postings(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """One hit per (posting row, query of its feed) when any prepared term is a
    case-insensitive substring of the title or description.

    Queries are a small configuration table and are broadcast; the join is an
    equi-join on the feed with the term test as a join condition, so each
    posting meets only its own feed's queries.
    """
    q = queries_once(queries).select(
        *FEED, "query_pos",
        F.filter(F.transform("terms", lambda t: F.lower(prepared_term(t))),
                 lambda t: t != "").alias("_terms"))
    p = postings.select(*FEED, "row_pos", "job_id", "title", "posted_date", "url",
                        F.lower("title").alias("_lt"), F.lower("description").alias("_ld"))
    cond = [p["source"] == q["source"], p["channel"] == q["channel"],
            F.exists(q["_terms"], lambda t: F.coalesce(F.instr(p["_lt"], t) > 0, F.lit(False))
                     | F.coalesce(F.instr(p["_ld"], t) > 0, F.lit(False)))]
    return (p.join(bounded_broadcast(q, bounded_by=queries), cond, "inner")
            .select(p["source"], p["channel"], q["query_pos"], F.lit(0).alias("page_no"),
                    p["row_pos"], p["job_id"], p["title"], p["posted_date"], p["url"]))


def identified(hits: DataFrame) -> DataFrame:
    """Hits that carry a non-empty title or a non-empty id (null counts as empty,
    white space is not trimmed)."""
    return hits.filter((F.coalesce(F.col("title"), F.lit("")) != "")
                       | (F.coalesce(F.col("job_id"), F.lit("")) != ""))


def productive_queries(hits: DataFrame) -> DataFrame:
    """The distinct (source, channel, query_pos) of identified hits."""
    return identified(hits).select(*QUERY_KEY).distinct()


def number_productive_queries(hits: Optional[DataFrame], queries: DataFrame,
                              productive: Optional[DataFrame] = None) -> DataFrame:
    """For single-term queries: ``kw_idx`` numbers the feed's queries that have at
    least one identified hit 1, 2, ... in ``query_pos`` order; others get null.

    The hit side is reduced to distinct query keys (a partial aggregate before
    the shuffle), so the window runs over at most one row per query.  A caller
    that already holds those keys passes them as ``productive``.
    """
    single = queries_once(queries).filter(~F.col("grouped")).select(*QUERY_KEY)
    if productive is None:
        productive = productive_queries(hits)
    productive = productive.select(*QUERY_KEY).join(single, QUERY_KEY, "left_semi")
    numbered = productive.withColumn(
        "kw_idx", F.row_number().over(Window.partitionBy(*FEED).orderBy("query_pos")).cast("bigint"))
    return single.join(numbered, QUERY_KEY, "left")


def query_labels(hits: Optional[DataFrame], queries: DataFrame,
                 productive: Optional[DataFrame] = None) -> DataFrame:
    """Keyword number (text) and label of every query.

    A grouped query uses its own group number and the label ``[t1 | t2 ...]``;
    a single-term query its productive number and its only term.
    """
    q = queries_once(queries)
    numbers = number_productive_queries(hits, queries, productive).withColumnRenamed("kw_idx", "_num")
    return (q.join(numbers, QUERY_KEY, "left")
            .select(*QUERY_KEY,
                    F.when(F.col("grouped"), F.col("kw_idx").cast("string"))
                    .otherwise(F.col("_num").cast("string")).alias("kw_idx"),
                    F.when(F.col("grouped"),
                           F.concat(F.lit("["), F.array_join("terms", " | "), F.lit("]")))
                    .otherwise(F.element_at("terms", 1)).alias("kw")))


def tag_search_hits(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Identified hits with the ``kw_idx`` and ``kw`` of the query that found them;
    hits whose query is unknown are dropped."""
    labels = query_labels(hits, queries)
    return identified(hits).join(bounded_broadcast(labels, bounded_by=queries), QUERY_KEY, "inner")
