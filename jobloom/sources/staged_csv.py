"""Staged per-source listing datasets in CSV.

Each source is its own CSV dataset with a header of the columns that source
fills.  Values are written and read as text with quotes doubled, so commas,
quotes, newlines and leading or trailing spaces survive, and an empty string
(written as ``""``) stays apart from a missing value (an empty field).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from jobloom.schemas import STAGED_COLUMNS
from jobloom.session import materialized
from jobloom.sources.store import _fs

CSV_OPTIONS = dict(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                   escape='"', quote='"')
# A null marker no text value carries, so that a quoted empty field reads as ''
# while an empty field reads as null.
READ_NULL = "\u0000"


def folder_name(source: str) -> str:
    """A folder name that stands for any source name.  Spark and Hadoop skip
    folders that begin with a dot or an underscore, so these are encoded too."""
    name = quote(source, safe=" ")
    return "%" if not name else f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name


def source_name(folder: str) -> str:
    return "" if folder == "%" else unquote(folder)


def filled_columns(df: DataFrame, by: str, columns: Sequence[str]) -> dict:
    """Per value of ``by``: the columns with at least one non-null value, in order.

    One aggregate over the table; the result has one row per source.
    """
    aggs = [F.count(F.col(c)).alias(c) for c in columns]
    rows = df.groupBy(by).agg(*aggs).collect()
    return {r[by]: [c for c in columns if r[c] > 0] for r in rows}


def stage_listings(df: DataFrame, root: str, sources: Sequence[str] | None = None,
                   by: str = "scraper", columns: Sequence[str] | None = None) -> dict:
    """Write one CSV dataset per source under ``root/<source>``, replacing only
    the sources written.  Every name in ``sources`` gets a dataset, empty with
    all columns if it has no rows.  Returns the written paths.

    The rows are first written once, partitioned by source, so the plan that
    produced them runs once and each source's write reads only its own part;
    the per-source writes then run as concurrent jobs.
    """
    columns = [c for c in (columns or df.columns)]
    # An empty name cannot be a partition value, so every name gets a letter before it.
    named = df.select(*columns).filter(F.col(by).isNotNull()).withColumn("_dataset", F.concat(F.lit("s"), by))
    staged = materialized(named, "stage", partition_by="_dataset")
    present = filled_columns(staged, by, [c for c in columns if c != by])
    names = list(dict.fromkeys(list(sources or []) + sorted(k for k in present if k is not None)))

    def write(name: str) -> tuple:
        cols = [c for c in columns if c == by or c in present.get(name, columns)]
        if by not in cols:
            cols = [by] + cols
        path = f"{root.rstrip('/')}/{folder_name(name)}"
        staged.filter(F.col("_dataset") == "s" + name).select(*cols).write.mode("overwrite") \
            .options(**CSV_OPTIONS).csv(path)
        return name, path

    if not names:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        return dict(pool.map(write, names))


def list_datasets(spark: SparkSession, root: str) -> list:
    """Names of the staged datasets under ``root`` (sub-folders, sorted)."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(source_name(st.getPath().getName()) for st in fs.listStatus(p)
                  if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read one staged dataset by its own header, every column as text."""
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", True) \
        .option("nullValue", READ_NULL).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True)
            .option("nullValue", READ_NULL).option("enforceSchema", False).csv(path))


def scan_staged(spark: SparkSession, root: str, columns: Sequence[str] = STAGED_COLUMNS,
                by: str = "scraper") -> DataFrame:
    """All staged datasets as one table of ``columns``: each dataset is read by
    its own header, ``by`` is the dataset name, absent columns are null."""
    frames = []
    for name in list_datasets(spark, root):
        df = read_dataset(spark, f"{root.rstrip('/')}/{folder_name(name)}").withColumn(by, F.lit(name))
        frames.append(df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
                                  for c in columns]))
    if not frames:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
