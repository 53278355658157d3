"""Extraction jobs: captured page tables to rows.

Python only turns a page into its nodes, inside Arrow-batched ``mapInArrow``
tasks with no shuffle; which nodes make which field is decided by Spark
expressions (:mod:`jobloom.functions.page_fields`).
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

import jobloom.functions.nodes as _nodes
from jobloom.functions.nodes import embedded_posting, read
from jobloom.functions.page_fields import (RECORD_FIELDS, body_place, description, has_next_link, page_records,
                                           withdrawn)
from jobloom.session import bounded_broadcast

# Ship the page reader with the task closures, so executors need no installed
# copy of this package.
for _m in (_nodes, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_m)


def _arrow(dt: T.DataType) -> pa.DataType:
    simple = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
              T.BooleanType: pa.bool_(), T.TimestampNTZType: pa.timestamp("us"),
              T.DoubleType: pa.float64(), T.MapType: pa.map_(pa.string(), pa.string())}
    for k, v in simple.items():
        if isinstance(dt, k):
            return v
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy Python work at least one task per core.

    Page tables usually arrive in many splits and need nothing.  A table whose
    estimated size fills fewer splits than the cluster has cores is dealt out
    round-robin first, since parsing costs far more than the move.  The
    estimate comes from the plan; nothing is run for it.  A stream's batches
    have no estimate and are always dealt out.
    """
    session = df.sparkSession
    cores = session.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores)
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if size < cores * session._jsparkSession.sessionState().conf().filesMaxPartitionBytes() else df


def small_batches(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of at most ``most`` bytes, or of one row."""
    if batch.num_rows > 1 and batch.nbytes > most:
        half = batch.num_rows // 2
        yield from small_batches(batch.slice(0, half), most)
        yield from small_batches(batch.slice(half), most)
    else:
        yield batch


def _map_rows(df: DataFrame, fn: Callable[[dict], dict], passthrough: list,
              inputs: list, extra: T.StructType) -> DataFrame:
    """Run ``fn`` over each row of ``df`` (as a dict of ``inputs``), keeping the
    ``passthrough`` columns and adding the ``extra`` fields it returns.

    What ``fn`` returns for a page can be many times the page's size, so only a
    small piece of each batch is held at a time.
    """
    src = df.select(*dict.fromkeys(passthrough + inputs))
    out_schema = T.StructType([src.schema[c] for c in passthrough] + list(extra.fields))
    arrow_schema = pa.schema([pa.field(f.name, _arrow(f.dataType)) for f in out_schema.fields])
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in small_batches(whole)):
            cols = batch.to_pydict()
            n = batch.num_rows
            out = {c: cols[c] for c in passthrough}
            added = {f.name: [] for f in extra.fields}
            for i in range(n):
                res = fn({c: cols[c][i] for c in inputs})
                for k in added:
                    added[k].append(res.get(k) if res else None)
            out.update(added)
            yield pa.RecordBatch.from_pydict({k: out[k] for k in names}, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)


NODES = T.ArrayType(T.StructType([
    T.StructField("at", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("up", T.IntegerType()),
    T.StructField("tag", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType()))]))
POSTING = T.StructType([T.StructField("description", T.StringType()), T.StructField("education", T.StringType())])
PAGE = T.StructType([T.StructField("nodes", NODES), T.StructField("embedded", POSTING)])


def _read_page(row: dict) -> dict:
    if row["html"] is None:
        return {}
    page = read(row["html"], row.get("base"))
    return {"nodes": [node | {"attrs": list(node["attrs"].items())} for node in page.nodes], "embedded": embedded_posting(page.scripts)}


def parse_result_pages(pages: DataFrame, feeds: DataFrame, keep: list | None = None) -> DataFrame:
    """One row per result page with ``layout``, ``has_next`` and its identified
    ``records`` (an array in page order; both null for a failed fetch).

    ``pages`` needs ``source, channel, base_url, html``; the layout comes from
    the feed.  ``keep`` names the page columns carried through.
    """
    keep = keep or ["chain_id", "source", "channel", "query_pos", "page_no", "captured_at"]
    layouts = feeds.select("source", "channel", "layout").dropDuplicates(["source", "channel"])
    needed = dict.fromkeys([*keep, "source", "channel", "base_url", "html"])
    joined = spread(pages.select(*needed)).join(bounded_broadcast(layouts, bounded_by=feeds), ["source", "channel"], "inner")
    # Links of table pages start at the site, those of others at the page.
    site = F.regexp_extract("base_url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    based = joined.withColumn("base", F.when(F.col("layout") == "table", site).otherwise(F.col("base_url")))
    read_pages = _map_rows(based, _read_page, [*keep, "layout", "base_url"], ["html", "base"], T.StructType(PAGE.fields[:1]))
    nodes = F.col("nodes")
    return read_pages.select(*keep, "layout", F.when(nodes.isNotNull(), has_next_link(nodes)).alias("has_next"),
                             page_records(F.col("layout"), nodes, F.col("base_url")).alias("records"))


def explode_records(parsed: DataFrame, keep: list | None = None) -> DataFrame:
    """Page rows with records to one row per record; fields become columns."""
    keep = keep or [c for c in parsed.columns if c not in ("records", "has_next")]
    return (parsed.select(*keep, F.explode("records").alias("r"))
            .select(*keep, *[F.col("r")[f].alias(f) for f in RECORD_FIELDS]))


def parse_detail_pages(pages: DataFrame, keep: list | None = None) -> DataFrame:
    """One row per detail page, all fields null for a failed fetch.

    ``description``, ``deleted`` and ``resolved`` say what the page tells of the
    posting, ``jsonld_*`` what its embedded JobPosting does (``page_education``
    too, unless the posting is withdrawn), ``sel_*`` which of the usual body
    elements it has.
    """
    keep = keep or ["source", "job_id", "attempt", "fetched_at"]
    read_pages = _map_rows(spread(pages.select(*dict.fromkeys([*keep, "html"]))), _read_page, keep, ["html"], PAGE)
    nodes, embedded = F.col("nodes"), F.col("embedded")
    there = lambda value: F.when(nodes.isNotNull(), value)
    text = lambda value: there(F.coalesce(value, F.lit("")))
    found = read_pages.select(
        *keep, there(withdrawn(nodes)).alias("deleted"), text(description(nodes, embedded["description"])).alias("body"),
        there(embedded.isNotNull()).alias("jsonld_found"), text(embedded["description"]).alias("jsonld_description"),
        text(embedded["education"]).alias("jsonld_education"), body_place(nodes).alias("place"), nodes.isNotNull().alias("fetched"))
    live = lambda value: F.when(F.col("deleted"), "").otherwise(value)
    return found.select(
        *keep, live(F.col("body")).alias("description"), "deleted", (F.col("deleted") | (F.col("body") != "")).alias("resolved"),
        live(F.col("jsonld_education")).alias("page_education"), "jsonld_found", "jsonld_description", "jsonld_education",
        F.col("place.matched").alias("sel_matched"), F.when(F.col("fetched"), F.coalesce("place.text", F.lit(""))).alias("sel_text"))


def extract_listings(pages: DataFrame, parser: Callable[[dict], list], schema: T.StructType,
                     inputs: list, keep: list) -> DataFrame:
    """Run a caller's page parser over a page table.

    ``parser`` receives one page as a dict of ``inputs`` and returns a list of
    records (dicts keyed by ``schema``'s field names).  The result has the
    ``keep`` columns, ``row_pos`` (the record's index in the parser's list) and
    the declared fields in order.
    """
    rec = T.StructType(list(schema.fields))
    pages = spread(pages.select(*dict.fromkeys([*keep, *inputs])))
    parsed = _map_rows(pages, lambda row: {"records": parser(row)}, keep, inputs,
                       T.StructType([T.StructField("records", T.ArrayType(rec))]))
    return (parsed.select(*keep, F.posexplode("records").alias("row_pos", "r"))
            .select(*keep, F.col("row_pos").cast("bigint"),
                    *[F.col("r")[f.name].alias(f.name) for f in schema.fields]))
