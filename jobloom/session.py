"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and snapshots go below it, so they
    survive the loss of any executor.  The setting must be present on a
    cluster; only where all tasks run in this process does a new temporary
    folder stand in for it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/jobloom/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def materialized(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where a costly plan feeds several later jobs.  With ``partition_by``
    each value gets its own folder, so a later job that filters on that
    column reads only its part.  The schema (and column order) is kept.
    """
    path = new_work_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000,
                      bounded_by: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is within ``max_rows``.

    Configuration tables (feeds, queries, stems, skills) are small by nature,
    but a caller may pass anything; beyond the bound the frame is returned
    unhinted and the planner shuffles instead (with AQE splitting skewed
    partitions).  ``bounded_by`` is a frame known to hold at least as many rows
    as ``df``, such as the configuration table ``df`` is derived from; it is
    counted instead, so a ``df`` that depends on large inputs is not computed
    twice.
    """
    if (bounded_by if bounded_by is not None else df).limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def small_list(df: DataFrame, column: str, order_by: str, max_rows: int = 10_000) -> list:
    """Read one column of a small configuration table as a Python list.

    Used for parameters such as exclusion stems and skill terms, which become
    literals in a single compiled expression.  The size is checked first.
    """
    rows = df.select(order_by, column).orderBy(order_by).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{column}: more than {max_rows} configuration rows")
    return [r[column] for r in rows]
