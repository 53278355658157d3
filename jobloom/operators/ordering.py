"""Ranks over large tables without a single-task window.

``rank`` here is 1 plus the number of rows strictly before a row in the
order, so rows equal on the sort key tie and share a rank.  A plain
``Window.orderBy`` would move every row into one task.  Instead rows are
range-partitioned on the sort key followed by a hash of the whole row, so
even a tie group holding a large share of all rows is spread over
consecutive partitions.  Each partition ranks its rows locally; a row's rank
is its local rank shifted by the row count of the partitions before it,
except in a tie group that began in an earlier partition, which takes the
rank it had where it began.  Only a table with a few rows per partition
(counts and the first and last key of each) is gathered and broadcast.
The partitioned rows are written once to the shared folder, so every later
step sees the same partition of every row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from jobloom.session import bounded_broadcast, materialized


def rank_over(df: DataFrame, order: Sequence[Column], key: Sequence[str], within: Sequence[str] = (),
              name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the rank of each row in ``order``, restarting per ``within``
    group.  ``key`` names the columns ``order`` sorts on; rows equal on all of
    them tie."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    spread = F.xxhash64(*[F.col(c) for c in cols]).alias("_h")
    range_keys = [F.col(c).asc_nulls_last() for c in within] + list(order) + [F.col("_h").asc()]
    ranged = (df.select(*cols, spread).repartitionByRange(n, *range_keys)
              .withColumn("_part", F.spark_partition_id()))

    # Range bounds come from sampling, which Spark may redo differently in a
    # second plan over the same rows, so the partitioned, locally ranked rows
    # are written once and both the partition table and the result read them.
    local = Window.partitionBy("_part", *within).orderBy(*order)
    ranked = materialized(ranged.withColumn("_local", F.rank().over(local)), "rank")

    sort_key = F.struct(*[F.col(c) for c in key])
    parts = ranked.groupBy("_part", *within).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_local").alias("_last_local"),
        F.min_by(sort_key, F.col("_local")).alias("_first_key"),
        F.max_by(sort_key, F.col("_local")).alias("_last_key"))
    seq = Window.partitionBy(*within).orderBy("_part")
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts
             .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             # The first tie group continues one that the previous partition ended with.
             .withColumn("_cont", F.coalesce(F.lag("_last_key").over(seq).eqNullSafe(F.col("_first_key")),
                                             F.lit(False))))
    # The rank of the last tie group where it began; null when the whole
    # partition only continues a group from before.
    starts = F.when(F.col("_cont") & F.col("_first_key").eqNullSafe(F.col("_last_key")), F.lit(None)) \
        .otherwise(F.col("_offset") + F.col("_last_local"))
    parts = (parts.withColumn("_start", starts)
             .withColumn("_carried", F.last("_start", ignorenulls=True).over(before))
             .select(F.col("_part").alias("_p"), *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)],
                     "_offset", "_cont", "_carried"))

    on = [F.col("_part") == F.col("_p")] + [F.col(c).eqNullSafe(F.col(f"_w{i}")) for i, c in enumerate(within)]
    # One row per partition and ``within`` group: tiny for the usual few
    # groups, but checked, since a caller may rank within many groups.
    out = ranked.join(bounded_broadcast(parts), on, "inner")
    rank = F.when(F.col("_cont") & (F.col("_local") == 1), F.col("_carried")) \
        .otherwise(F.col("_offset") + F.col("_local"))
    return out.select(*cols, rank.cast("bigint").alias(name))
