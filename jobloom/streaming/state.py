"""Exactly-once plumbing for ``foreachBatch`` jobs.

Every table a streaming job keeps is versioned by micro-batch id:
``<root>/v=<batch_id>``.  A batch reads the newest committed version *before*
its own id and overwrites its own version, so a batch that is replayed after
a failure or restart recomputes the same result from the same inputs; no row
is lost or counted twice.  Progress lives in the stream checkpoint, which
records which input files each batch read.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from jobloom.sources.store import _fs, path_exists, versions


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, and a single
    file as a one-file glob."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: Optional[int] = None):
    """A parquet file stream over ``path`` (a folder of arriving files, or one file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def version_before(spark: SparkSession, root: str, batch_id: int) -> Optional[int]:
    vs = [v for v in versions(spark, root) if v < batch_id]
    return vs[-1] if vs else None


def read_before(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The newest committed version of a state table older than ``batch_id``
    (an empty table when there is none)."""
    v = version_before(spark, root, batch_id)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={v}")


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    """Write ``df`` as the version of ``batch_id``, replacing a partial earlier try."""
    path = f"{root.rstrip('/')}/v={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version of a state table."""
    return read_before(spark, root, 1 << 62, schema)


def run_available(spark: SparkSession, stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every available input file in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def append_available(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Append what every available input file gives to the table at ``root``, then
    stop; returns the whole table.  The file sink logs each batch's files once, so
    a batch that is tried again after a stop neither repeats nor changes rows."""
    (stream.writeStream.format("parquet").option("path", root).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    if not path_exists(spark, root):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(root)


# -- state kept per source -----------------------------------------------------------
#
# Some state only ever changes for the sources a micro-batch touches.  Such a
# table is kept as ``<root>/data/v=<batch_id>`` (the touched sources' rows,
# partitioned by source) plus ``<root>/index/v=<batch_id>``, one row per known
# source naming the version that holds its current rows.  The index is small
# (one row per source) and is written last, so it is the commit point: a
# replayed batch reads the index before its own id and rewrites both parts.

def _index_before(spark: SparkSession, root: str, batch_id: int) -> dict:
    v = version_before(spark, f"{root}/index", batch_id)
    if v is None:
        return {}
    rows = spark.read.parquet(f"{root}/index/v={v}").collect()
    return {r["source"]: r["version"] for r in rows}


def read_sources_before(spark: SparkSession, root: str, batch_id: int, schema: StructType,
                        sources: Optional[list] = None) -> DataFrame:
    """The current rows of ``sources`` (all known sources when None) as of the
    last batch before ``batch_id``."""
    index = _index_before(spark, root, batch_id)
    by_version: dict = {}
    for s in (index if sources is None else sources):
        if s in index:
            by_version.setdefault(index[s], []).append(s)
    out = None
    for v, names in sorted(by_version.items()):
        part = spark.read.schema(schema).parquet(f"{root}/data/v={v}").filter(F.col("source").isin(*names))
        part = part.select(*schema.fieldNames())
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], schema)


def write_sources_version(df: DataFrame, root: str, batch_id: int, sources: list) -> None:
    """Replace the rows of ``sources`` with ``df`` (which holds only their rows)
    as of ``batch_id``; a source left without rows is recorded as empty."""
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy("source").parquet(f"{root}/data/v={batch_id}")
    index = _index_before(spark, root, batch_id)
    index.update({s: batch_id for s in sources})
    spark.createDataFrame(sorted(index.items()), "source string, version bigint") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/index/v={batch_id}")
