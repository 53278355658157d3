"""Contiguous shards of nearly equal size, from global prefix sums.

Rows are put in id order over many partitions.  Each partition's total, added
up over the partitions before it, gives every row its place on one line of
bytes, and the line is cut at equal distances.  Only one row per partition is
ever gathered.  A shard's size differs from the mean by no more than its
largest row.  Rows without an id come first; equal rows stay side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from jobloom.session import materialized


def balanced_shards(rows: DataFrame, n_shards: int, size: str = "size", order: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the row's place in
    its shard.  ``rows`` should be narrow: ids and sizes, not texts."""
    columns = rows.columns
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in dict.fromkeys([order, size, *columns])]
    # Written once, so that every step below sees the same partitions.
    placed = materialized(materialized(rows, "sizes").repartitionByRange(n, *keys)
                          .withColumn("_part", F.spark_partition_id()), "sizes-in-order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    parts = (placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
             .select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                     F.sum("_bytes").over(everything).alias("_total")))
    inside = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
    lined = (placed.join(F.broadcast(parts), "_part")
             .withColumn("shard", F.least(F.floor(middle * n_shards / F.greatest("_total", F.lit(1))),
                                          F.lit(n_shards - 1)).cast("int"))
             .withColumn("_row", F.col("_rows_before") + F.count(F.lit(1)).over(inside)))
    first = lined.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (lined.join(F.broadcast(first), "shard")
            .select(*columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")))
