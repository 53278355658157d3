"""Page-chain operators: which captured result pages a crawler would have reached."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

CHAIN = ["chain_id", "source", "channel", "query_pos"]


def trim_page_chains(parsed: DataFrame) -> DataFrame:
    """Per chain, the pages kept: page 0 and each following page number in turn
    while the page exists, was fetched, has identified records, and the page
    before it links to a next page.  Repeated copies of a kept page all stay.

    ``parsed`` has one row per captured page with ``has_next`` (null for a failed
    fetch) and ``records``.  The window runs per chain, whose length is bounded
    by the number of result pages one query walks.
    """
    pages = parsed.withColumn("n_records", F.coalesce(F.size("records"), F.lit(0)).cast("bigint"))
    page_ok = pages.groupBy("chain_id", "page_no").agg(
        F.first("source").alias("source"), F.first("channel").alias("channel"),
        F.first("query_pos").alias("query_pos"),
        F.bool_and(F.col("has_next").isNotNull() & (F.col("n_records") > 0)).alias("_ok"),
        F.bool_and(F.coalesce(F.col("has_next"), F.lit(False))).alias("_next"))
    w = Window.partitionBy("chain_id").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    kept = (page_ok
            .withColumn("_idx", F.row_number().over(w) - 1)
            .withColumn("_chain_ok", F.coalesce(F.bool_and(F.col("_ok") & F.col("_next")).over(before),
                                                F.lit(True)))
            .filter((F.col("page_no") == F.col("_idx")) & F.col("_ok") & F.col("_chain_ok"))
            .select("chain_id", "page_no"))
    return pages.join(kept, ["chain_id", "page_no"], "left_semi")


def reached_pages(parsed: DataFrame) -> DataFrame:
    """The pages :func:`trim_page_chains` keeps, from a stream of parsed pages.

    The state of a chain is the number of pages reached, whether it goes on, and
    the pages that wait for one before them.  A page is given out as soon as all
    before it have arrived, a later copy of it at once.  Nothing waits for a
    chain that has ended.  Copies of a page are taken to be equal.
    """
    page = F.struct("source", "channel", "query_pos", "records")
    rows = parsed.select("chain_id", "page_no", (F.col("has_next").isNotNull() & (F.size("records") > 0)).alias("ok"),
                         F.coalesce("has_next", F.lit(False)).alias("linked"), F.to_json(page).alias("page"))

    # Defined here so that it travels to the workers with its code.
    def follow(chain, frames, state):
        reached, goes_on, waiting = state.get if state.exists else (0, True, "[]")
        arrived, out = defaultdict(list), []
        for number, *rest in json.loads(waiting):
            arrived[number].append(rest)
        for frame in frames:
            for number, ok, linked, text in zip(*(frame[c].tolist() for c in ("page_no", "ok", "linked", "page"))):
                if number < reached:
                    out.append((number, text))
                elif goes_on:
                    arrived[number].append([ok, linked, text])
        while goes_on and reached in arrived:
            copies = arrived.pop(reached)
            goes_on = all(ok for ok, _, _ in copies)
            if goes_on:
                out += [(reached, text) for _, _, text in copies]
                goes_on = all(linked for _, linked, _ in copies)
                reached += 1
        left = [[number, *copy] for number, copies in arrived.items() for copy in copies] if goes_on else []
        state.update((reached, goes_on, json.dumps(left)))
        yield pd.DataFrame({"chain_id": [chain[0]] * len(out), "page_no": [n for n, _ in out], "page": [text for _, text in out]})

    found = rows.groupBy("chain_id").applyInPandasWithState(
        follow, "chain_id bigint, page_no int, page string", "reached int, goes_on boolean, waiting string", "append", "NoTimeout")
    return found.select("chain_id", "page_no", F.inline(F.array(F.from_json("page", parsed.select(page.alias("page")).schema["page"].dataType))))


def page_columns(trimmed: DataFrame) -> DataFrame:
    """The public columns of kept pages."""
    return trimmed.select("chain_id", "source", "channel", "query_pos", "page_no", "has_next", "n_records")
