"""Published boards over time: what changed, how long postings stayed, what came back.

All rows with one ``published_at`` form a version.  A posting is a ``(scraper,
job_id)`` with a non-empty id; it is on a version if any row there carries it,
so repeated rows and further channels change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from jobloom.functions.text import collapse_ws
from jobloom.session import bounded_broadcast

POSTING = ["scraper", "job_id"]


def board_versions(boards: DataFrame) -> DataFrame:
    """Versions in time order: ``version`` (from 1), ``published_at`` and the
    version after it (null for the newest).  There is one row per publication,
    so the ordering window is small however many rows each version holds."""
    order = Window.orderBy("published_at")
    return boards.select("published_at").distinct().select(
        "published_at", F.row_number().over(order).cast("bigint").alias("version"),
        F.lead("published_at").over(order).alias("next_at"))


def on_versions(boards: DataFrame) -> DataFrame:
    """Rows that carry a posting, with the number of their version."""
    return (boards.filter(F.coalesce("job_id", F.lit("")) != "")
            .join(bounded_broadcast(board_versions(boards)), "published_at"))


def board_diff(boards: DataFrame) -> DataFrame:
    """Postings added to or dropped from each version against the one before.

    Each posting row counts for its own version and against the next, so one
    grouping by version and posting holds both sides, and those with only one
    are the changes.  Title and url are the smallest pair in the version that
    has the posting.
    """
    rows = on_versions(boards)
    text = F.struct("title", "url")
    here = rows.filter(F.col("version") > 1).select("published_at", *POSTING, text.alias("now"), F.lit(None).cast(
        "struct<title:string,url:string>").alias("before"))
    after = rows.filter(F.col("next_at").isNotNull()).select(
        F.col("next_at").alias("published_at"), *POSTING, F.lit(None).cast("struct<title:string,url:string>").alias("now"), text.alias("before"))
    changes = (here.unionByName(after).groupBy("published_at", *POSTING)
               .agg(F.min("now").alias("now"), F.min("before").alias("before"))
               .filter(F.col("now").isNull() != F.col("before").isNull()))
    previous = board_versions(boards).select(F.col("next_at").alias("published_at"), F.col("published_at").alias("previous_at"))
    shown = F.coalesce("now", "before")
    return changes.join(bounded_broadcast(previous), "published_at").select(
        "published_at", "previous_at", *POSTING,
        F.when(F.col("now").isNotNull(), "added").otherwise("dropped").alias("change"),
        shown["title"].alias("title"), shown["url"].alias("url"))


def board_stays(boards: DataFrame) -> DataFrame:
    """One row per stay: a longest run of consecutive versions with the posting.

    A posting's versions are gathered as a set, which combines before the
    shuffle and is no longer than the list of versions.  In a run of consecutive
    versions, the version number minus its place in the set stays the same.
    """
    seen = on_versions(boards).groupBy(*POSTING).agg(
        F.array_sort(F.collect_set(F.struct("version", "published_at", F.col("next_at").isNull().alias("newest")))).alias("seen"))
    stays = (seen.select(*POSTING, F.posexplode("seen").alias("place", "at"))
             .groupBy(*POSTING, (F.col("at.version") - F.col("place")).alias("run"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("versions")))
    order = Window.partitionBy(*POSTING).orderBy("run")
    return stays.select(*POSTING, F.row_number().over(order).cast("bigint").alias("stay_no"),
                        F.col("first.published_at").alias("first_at"), F.col("last.published_at").alias("last_at"),
                        "versions", F.col("last.newest").alias("current"))


def reposted_postings(boards: DataFrame) -> DataFrame:
    """Postings that repeat the wording of one that had left the board before.

    For each wording, the ends of earlier postings and the starts of later ones
    are sorted by version and swept once: the last end before a start is the
    latest posting it repeats.  Of all ends of a wording in one version only the
    smallest id matters, and starts are asked for once per version, so a wording
    never has more than two entries per version however many postings share it.
    """
    wording = F.to_json(F.array(F.lower(collapse_ws(F.col("title"))), "organization", "department", "location"))  # null equals null
    postings = on_versions(boards).select(*POSTING, "version", "published_at", wording.alias("wording")).groupBy(*POSTING).agg(
        F.min(F.struct("version", "published_at")).alias("first"), F.max(F.struct("version", "published_at")).alias("last"),
        F.collect_set("wording").alias("wordings"))
    worded = postings.select("*", F.explode("wordings").alias("wording"))

    key = ["scraper", "wording"]
    ends = worded.groupBy(*key, F.col("last.version").alias("at")).agg(
        F.min(F.struct("job_id", F.col("last.published_at").alias("last_at"))).alias("ended"))
    starts = worded.select(*key, F.col("first.version").alias("at")).distinct()
    # A start comes before the ends of its own version: those are not earlier.
    sweep = Window.partitionBy(*key).orderBy("at", F.col("ended").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    latest = (ends.select(*key, "at", "ended").unionByName(starts.withColumn("ended", F.lit(None).cast(ends.schema["ended"].dataType)))
              .withColumn("previous", F.last(F.when(F.col("ended").isNotNull(), F.struct((-F.col("at")).alias("back"), "ended.*")), True).over(sweep))
              .filter(F.col("ended").isNull() & F.col("previous").isNotNull()).select(*key, "at", "previous"))
    found = (worded.withColumn("at", F.col("first.version")).join(latest, [*key, "at"])
             .groupBy(*POSTING).agg(F.min("first").alias("first"), F.min("previous").alias("previous")))
    return found.select(*POSTING, F.col("first.published_at").alias("first_at"),
                        F.col("previous.job_id").alias("previous_job_id"), F.col("previous.last_at").alias("previous_last_at"))
