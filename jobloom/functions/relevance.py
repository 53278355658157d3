"""Relevance scores derived from a listing's keyword provenance."""

from pyspark.sql import Column, functions as F


def kw_num(kw_idx: Column) -> Column:
    """How many keyword hits found the listing: commas in ``kw_idx`` plus one."""
    return (F.regexp_count(kw_idx, F.lit(",")) + 1).cast("bigint")


def kw_idx1(kw_idx: Column) -> Column:
    """The first keyword number (text before the first ', ') as a bigint.

    It is the first entry, not the smallest; anything but a plain decimal
    integer that fits 64 bits gives null.
    """
    first = F.substring_index(kw_idx, ", ", 1)
    return F.when(first.rlike("^-?[0-9]+$"), first.try_cast("bigint"))


def with_relevance(df, kw_idx: str = "kw_idx"):
    """Add ``kw_num`` and ``kw_idx1`` computed from ``kw_idx``."""
    return df.withColumns({"kw_num": kw_num(F.col(kw_idx)), "kw_idx1": kw_idx1(F.col(kw_idx))})


def rank_key(*tie_breakers: str) -> list:
    """Names of the columns the board order sorts on (see :func:`rank_order`)."""
    return ["kw_idx1", "kw_num", *tie_breakers]


def rank_order(*tie_breakers: str) -> list:
    """Sort keys of the board order: first keyword ascending, hit count descending,
    nulls last, then the given tie-breaking columns ascending, nulls last."""
    keys = [F.col("kw_idx1").asc_nulls_last(), F.col("kw_num").desc_nulls_last()]
    keys += [F.col(c).asc_nulls_last() for c in tie_breakers]
    return keys
