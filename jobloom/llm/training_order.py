"""Token sequences in a shuffled order that is fixed by a key.

Texts are encoded, joined end to end and cut into sequences of equal length.
A keyed Feistel network permutes the sequence numbers: it is a bijection on the
next power of four, and a number that lands beyond the last sequence is sent
through again until it falls inside (cycle-walking).  So every sequence gets a
slot of its own, with no table of slots and no sort of random keys.

Slots are written in order, ``shard_rows`` to a file.  A record is the
sequence's ids as little-endian unsigned integers and one line feed, so all
records have one length: slot ``s`` is record ``s % shard_rows`` of file
``s // shard_rows``, and a reader resumes anywhere by seeking.  Spark's text
writer commits the files, so lost tasks leave nothing behind, on any storage.

Null and empty texts consist of the end mark alone.  Each task's last sequence
is filled up with end marks.
"""

from __future__ import annotations

import sys
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zlib
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from jobloom.llm.tokens import word_tokenizer
from jobloom.llm.wordscan import mix
from jobloom.session import materialized, new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 4


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each of ``total`` sequences, by a keyed Feistel permutation."""
    half = np.uint64(max(1, (int(total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.uint64(key % 2**64) + np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _sequences(batches: Iterable[pa.RecordBatch], definition, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """Cut one task's texts, joined end to end, into sequences."""
    tokenizer = word_tokenizer(definition)
    width, end = tokenizer.width, np.array([end_id], tokenizer.kind).tobytes()
    part, nth, held, pieces = TaskContext.get().partitionId(), 0, bytearray(), []
    packer = zstandard.ZstdCompressor(level=3)

    def record() -> dict:
        nonlocal nth, pieces
        row = {"part": part, "nth": nth, "ids": packer.compress(bytes(held)), "pieces": pieces}
        nth, pieces = nth + 1, []
        held.clear()
        return row

    kind = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("ids_crc32", pa.int64())])
    schema = pa.schema([("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(kind))])
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids, start = tokenizer.encode(text.as_py() or "") + end, 0
            while start < len(ids):
                some = ids[start:start + length * width - len(held)]
                pieces.append({"doc_id": doc, "start": start // width, "length": len(some) // width, "offset": len(held) // width,
                               "ids_crc32": zlib.crc32(np.frombuffer(some, tokenizer.kind).astype("<u4").tobytes())})
                held += some
                start += len(some)
                if len(held) == length * width:
                    rows.append(record())
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)
    if held:
        held += end * (length - len(held) // width)
        yield pa.RecordBatch.from_pylist([record()], schema)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            yield pa.RecordBatch.from_pydict({"ids": pa.array(
                [unpacker.decompress(x.as_buffer()) for x in batch.column("ids").slice(lo, 1000)], pa.binary())})


def write_training_order(docs: DataFrame, tokenizer_file: str, end_id: int, key: int, path: str | None = None,
                         length: int = 2048, shard_rows: int = 4096) -> DataFrame:
    """Write the shards below ``path`` (a new folder in the shared folder if
    not given) and return where each piece of a text went: ``doc_id, start,
    length, offset, ids_crc32, slot, shard, record``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast({"definition": file.read()})
    cut = materialized(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _sequences(b, definition, end_id, length),
        "part int, nth long, ids binary, pieces array<struct<doc_id:long,start:long,length:long,offset:long,ids_crc32:long>>"),
        "sequences")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    numbered = (cut.join(F.broadcast(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))), "part")
                .withColumn("number", F.col("first") + F.col("nth")))

    @F.pandas_udf("long")
    def slot(number):
        return type(number)(slots(number.to_numpy(), total, key))

    placed = numbered.withColumn("slot", slot("number")).withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int"))
    shards = max(1, -(-total // shard_rows))
    (placed.select("shard", "slot", "ids").repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
     .select("ids").mapInArrow(_unpack, "ids binary").select(F.col("ids").cast("string"))
     .write.option("lineSep", "\n").text(path or new_work_dir(spark, "training-order")))
    return (placed.select("slot", "shard", F.explode("pieces").alias("piece"))
            .select("piece.*", "slot", "shard", (F.col("slot") % shard_rows).alias("record")))
