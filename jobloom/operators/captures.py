"""What all captures of the search pages tell together: when postings went up,
whether the sites' layouts still parse, and which searches are worth running."""

from __future__ import annotations

import itertools
from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from jobloom.functions.dates import posted_on
from jobloom.functions.text import title_kept
from jobloom.operators.search import FEED
from jobloom.session import materialized

POSTING = ["source", "job_id"]
CAPTURED_FIELDS = ["title", "organization", "department", "location", "url", "salary", "category", "posted_date",
                   "priority", "employment_type", "job_id"]


def date_postings_by_captures(hits: DataFrame) -> DataFrame:
    """When each posting went up, and the first and last day it was captured.

    A text such as "5 days ago" counts from the day of its own capture.  The
    earliest date any capture states is ``posted_on``; dates after the capture
    are no evidence, since a posting cannot be seen before it went up.  Hits
    without an id are left out.  All three are minima and maxima, which combine
    before the one shuffle.
    """
    day = F.to_date("captured_at")
    return (hits.filter(F.col("job_id") != "")
            .select(*POSTING, day.alias("day"), F.least(posted_on(F.col("posted_date"), day), day).alias("stated"))
            .groupBy(*POSTING).agg(F.min("stated").alias("posted_on"), F.min("day").alias("first_seen"),
                                   F.max("day").alias("last_seen")))


def field_fill_watch(hits: DataFrame, days_before: int = 7) -> DataFrame:
    """Per feed, day and field: how many captured listings have a value, and the
    share that had one over the ``days_before`` calendar days before.

    Null means that the layout lacks the field, which is not counted; '' means
    that the field was not found.  Each hit is first reduced to a mark per field,
    so repeated hits are told apart by a few bytes and no text is shuffled; what
    follows works on one row per feed, day and pattern of marks.
    """
    marks = F.concat(*[F.when(F.col(c).isNull(), "-").when(F.col(c) == "", "0").otherwise("1") for c in CAPTURED_FIELDS])
    patterns = (hits.select("hit_uid", *FEED, F.to_date("captured_at").alias("day"), marks.alias("marks")).distinct()
                .groupBy(*FEED, "day", "marks").agg(F.count(F.lit(1)).alias("n")))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.substring("marks", i, 1).alias("mark"))
                       for i, c in enumerate(CAPTURED_FIELDS, 1)])
    daily = (patterns.select(*FEED, "day", "n", F.inline(fields)).filter(F.col("mark") != "-")
             .groupBy(*FEED, "day", "field")
             .agg(F.sum("n").alias("listings"), F.sum(F.when(F.col("mark") == "1", F.col("n")).otherwise(0)).alias("filled")))
    before = Window.partitionBy(*FEED, "field").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    return daily.select(*FEED, "day", "field", "listings", "filled", (F.col("filled") / F.col("listings")).alias("share"),
                        (F.sum("filled").over(before) / F.sum("listings").over(before)).alias("share_before"))


def order_queries_by_gain(hits: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Each feed's queries in the order in which they add most new postings.

    Every step takes the query that finds most postings no earlier one finds
    (ties: the smallest ``query_pos``), until nothing is left to add.  Postings
    found by the same set of queries are alike here, so they are counted once
    per set and written; each step reads only these counts.  There is a step per
    query of the longest order, and all feeds take theirs together; only one
    number per query passes through the driver.
    """
    spark = hits.sparkSession
    found = (hits.filter((F.col("job_id") != "") & title_kept(F.col("title"), patterns))
             .groupBy(*FEED, "job_id").agg(F.array_sort(F.collect_set("query_pos")).alias("queries"))
             .groupBy(*FEED, "queries").agg(F.count(F.lit(1)).alias("postings")))
    # Names tell a query from those of other feeds, so one list holds all that are taken.
    name = lambda query_pos: F.to_json(F.struct(*FEED, query_pos.alias("query_pos")))
    sets = materialized(found.withColumn("names", F.transform("queries", name)), "query-sets")

    chosen, names = [], []
    for step in itertools.count(1):
        left = sets.filter(~F.arrays_overlap("names", F.lit(names))) if names else sets
        gains = (left.select(*FEED, "postings", F.inline(F.arrays_zip(F.col("queries").alias("query_pos"), F.col("names").alias("name"))))
                 .groupBy(*FEED, "query_pos", "name").agg(F.sum("postings").alias("added")).collect())  # a row per query
        if not gains:
            break
        best = {}
        for gain in sorted(gains, key=lambda g: (-g["added"], g["query_pos"])):
            best.setdefault((gain["source"], gain["channel"]), gain)
        chosen += [(*feed, gain["query_pos"], step, gain["added"]) for feed, gain in best.items()]
        names += [gain["name"] for gain in best.values()]

    taken = spark.createDataFrame(chosen, "source string, channel string, query_pos int, step bigint, added bigint")
    so_far = Window.partitionBy(*FEED).orderBy("step")
    return taken.withColumn("covered", F.sum("added").over(so_far)).select(
        *FEED, "step", "query_pos", "added", "covered",
        (F.col("covered") / F.sum("added").over(Window.partitionBy(*FEED))).alias("share"))
