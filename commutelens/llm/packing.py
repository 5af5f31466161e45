"""Pack tokenised documents into training sequences with as little padding as
possible.

Which lengths share a sequence is planned from the histogram of lengths (see
:mod:`commutelens.llm.packing_plan`). Each piece then finds its place by its
rank among the pieces of its length, so no task ever holds a whole length,
however many copies of one document there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from commutelens.llm.packing_plan import plan_sequences
from commutelens.llm.text_encoder import encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint"
PLACES = ["length", "first", "last", "sequence", "offset"]


def _cut(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(definition).encode, np.uint32(end_id).tobytes()
    part, ranks = TaskContext.get().partitionId(), [0] * (capacity + 1)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("ids_crc32", pa.int64()), ("part", pa.int32()), ("rank", pa.int64())]
    )
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = memoryview(encode(text.as_py()) + end)
            total = len(ids) // 4
            start, length = 0, total % capacity or capacity
            piece = 0
            while start < total:
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc_id, piece, start, length, crc, part, ranks[length]))
                ranks[length] += 1
                piece, start, length = piece + 1, start + length, capacity
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)] if rows else [[]] * 7, schema=schema)


def pack_documents(docs: DataFrame, folder: str, definition: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``capacity`` ids.

    Only documents longer than a sequence are cut, into full pieces after a
    first one that may be shorter. A null or empty text is its ``end_id`` alone.
    The lengths are written to the new folder ``folder`` first, so that ranks
    stay the same if an executor is lost.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    cut = partial(_cut, definition=definition, end_id=end_id, capacity=capacity)
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("count"))
    histogram = {row.length: row.count_ for row in counts.groupBy("length").agg(F.sum("count").alias("count_")).collect()}
    # A few runs for each length, whatever the number of documents.
    runs = np.array(plan_sequences(histogram, capacity), np.int64).reshape(-1, 5)
    # As an Arrow table, which Spark reads without Python workers.
    places = spark.createDataFrame(pa.table(list(runs.T), PLACES))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["part", "length"]).withColumn("rank", F.col("before") + F.col("rank"))
    return (
        ranked.join(F.broadcast(places), "length")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
        )
    )
