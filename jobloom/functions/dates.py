"""Posted-date normalisation against a fixed as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from jobloom.functions.text import strip_ws

# Offsets that reach back further than this date give this date.
EARLIEST = "0001-01-01"


def as_date(as_of) -> Column:
    """A date literal from a ``date``, an ISO string or a Column."""
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")


def posted_on(raw: Column, as_of) -> Column:
    """The date a raw posted-date text stands for.

    After trimming (Unicode white space included) and lower-casing:
    ``today`` is ``as_of``; ``yesterday`` one day earlier; text containing
    ``day(s) ago``, ``week(s) ago`` or ``month(s) ago`` is ``as_of`` minus N,
    7N or 30N days, N being the first space-separated token as a
    non-negative integer; otherwise a real month/day/year date with a
    four-digit year.  Anything else (``''``, ISO dates, ``30+ days ago``,
    ``a week ago``) gives ``as_of``; null stays null.  No date lies before
    year 1, however large N is.
    """
    day0 = as_date(as_of)
    s = F.lower(strip_ws(raw))
    token = F.split(s, " ", 2).getItem(0)
    reach = F.datediff(day0, F.lit(EARLIEST).cast("date"))
    # A number too long for 64 bits reaches back to the earliest date as well.
    n = F.when(token.rlike("^[0-9]+$"), F.least(F.coalesce(token.try_cast("bigint"), reach), reach))

    def minus(days: Column) -> Column:
        return F.when(days.isNotNull(), F.date_sub(day0, F.least(days, reach).cast("int"))).otherwise(day0)

    mdy = F.when(s.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                 F.try_to_date(s, "M/d/yyyy"))
    return (
        F.when(raw.isNull(), F.lit(None).cast("date"))
        .when(s == "today", day0)
        .when(s == "yesterday", F.date_sub(day0, 1))
        .when(s.contains("day ago") | s.contains("days ago"), minus(n))
        .when(s.contains("week ago") | s.contains("weeks ago"), minus(n * 7))
        .when(s.contains("month ago") | s.contains("months ago"), minus(n * 30))
        .otherwise(F.coalesce(mdy, day0))
    )


def filter_recent(df, as_of, days: int = 90, raw: str = "posted_date"):
    """Keep rows posted on or after ``as_of - days`` (future dates kept, unknown
    dates dropped) and rewrite ``raw`` as ``MM/dd/yyyy``."""
    d = posted_on(F.col(raw), as_of)
    return (df.withColumn("_posted_on", d)
            .filter(F.col("_posted_on") >= F.date_sub(as_date(as_of), days))
            .withColumn(raw, F.date_format("_posted_on", "MM/dd/yyyy"))
            .drop("_posted_on"))
