"""The description store: versioned Parquet snapshots keyed by (source, job_id).

Each write goes to a new version folder ``<root>/v=<n>``; a version counts
once Spark's ``_SUCCESS`` marker is present, and readers take the newest
such version.  A job therefore never overwrites the snapshot it is reading,
and readers see either the old or the new snapshot, never a mix.  A plain
Parquet folder or file is also accepted as the store, for stores written by
other tools.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobloom.schemas import STORE_SCHEMA, STORE_COLUMNS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str) -> list:
    """Committed version numbers under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_path(spark: SparkSession, root: str) -> Optional[str]:
    """The newest committed snapshot under ``root``, the folder itself when it is
    plain Parquet, or None when nothing is stored yet."""
    vs = versions(spark, root)
    if vs:
        return f"{root.rstrip('/')}/v={vs[-1]}"
    return root if path_exists(spark, root) else None


def write_version(df: DataFrame, root: str, mode_format: str = "parquet") -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    spark = df.sparkSession
    vs = versions(spark, root)
    path = f"{root.rstrip('/')}/v={(vs[-1] + 1) if vs else 0}"
    df.write.mode("errorifexists").format(mode_format).save(path)
    return path


def conform_store(df: DataFrame) -> DataFrame:
    """The store's full typed schema: missing columns are typed nulls, the key is text."""
    cols = []
    for f in STORE_SCHEMA.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORE_SCHEMA)


def load_description_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest store snapshot with its full schema.

    A missing store is an empty typed table.  An unreadable one raises: it is
    never mistaken for an empty store and later overwritten.
    """
    found = latest_path(spark, path)
    if found is None:
        return empty_store(spark)
    return conform_store(spark.read.parquet(found))


def write_description_store(store: DataFrame, root: str) -> str:
    """Write a full store snapshot as a new version; returns its path."""
    return write_version(conform_store(store).select(*STORE_COLUMNS), root)
