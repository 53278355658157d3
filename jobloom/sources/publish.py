"""Publishing the board as versioned tables."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame

from jobloom.sources.store import latest_path, write_version


def publish_board(board: DataFrame, root: str, fmt: str = "parquet",
                  order_by: str = "rank") -> Optional[str]:
    """Publish ``board`` as a new version under ``root``, rows in ``order_by``
    order.  An empty board publishes nothing and leaves the previous version in
    place; the return value is the new version's path or None."""
    if board.isEmpty():
        return None
    ordered = board.orderBy(order_by) if order_by in board.columns else board
    return write_version(ordered, root, fmt)


def published(spark, root: str, fmt: str = "parquet") -> Optional[DataFrame]:
    """The newest published version, or None."""
    path = latest_path(spark, root)
    return spark.read.format(fmt).load(path) if path else None
