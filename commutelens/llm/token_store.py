"""Token ids of a corpus on disk: fixed-size blocks of ids, transposed into byte
planes and compressed with zstandard.

A store is a folder of two Parquet tables, so that Spark commits, lists and
reads them on any file system and repeats the tasks of a lost executor:

``chunks``
    One row per run of whole documents: ``part`` and ``chunk`` (its place in
    the order), ``first`` (ids before it in its part), ``n_ids``, ``doc_ids``
    and ``lengths`` of its documents, and ``planes``: for each block of
    :data:`BLOCK_IDS` ids its four byte planes, lowest byte first.
``index``
    One row per chunk, with the place of its first id in the whole corpus and
    its range of document ids, to find a chunk without opening its planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from commutelens.llm.text_encoder import encoder

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS

CHUNKS = """part int, chunk int, first bigint, n_ids bigint, doc_ids array<bigint>,
    lengths array<bigint>, planes array<binary>"""
DOCUMENTS = "part int, doc_id bigint, first bigint, n_tokens bigint, ids binary"


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Compressed byte planes of unsigned 32-bit ids, block by block."""
    squeeze = zstandard.ZstdCompressor(level=level)
    return [
        squeeze.compress(np.ascontiguousarray(plane))
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in ids[at : at + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T
    ]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    expand = zstandard.ZstdDecompressor()
    blocks = []
    for at in range(0, len(planes), 4):
        block = [np.frombuffer(expand.decompress(plane), np.uint8) for plane in planes[at : at + 4]]
        blocks.append(np.stack(block, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _pack(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(definition).encode, np.uint32(end_id).tobytes()
    part, chunk, first = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    texts: list[bytes] = []

    def packed() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        lengths = [len(text) // 4 for text in texts]
        row = [part, chunk, first, len(ids), doc_ids, lengths, to_planes(ids)]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        names = ["part", "chunk", "first", "n_ids", "doc_ids", "lengths", "planes"]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            doc_ids.append(doc_id)
            texts.append(ids)
            held += len(ids) // 4
            if held >= CHUNK_IDS:
                yield packed()
                chunk, first, held, doc_ids, texts = chunk + 1, first + held, 0, [], []
    if texts:
        yield packed()


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole ``text`` and write the ids in ascending ``doc_id``
    order to a new folder.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Rows without an id come first, and rows that share one follow each other.
    """
    spark = docs.sparkSession
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    chunks = ordered.mapInArrow(partial(_pack, definition=definition, end_id=end_id), CHUNKS)
    # The planes are compressed already.
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")
    stored = _chunks(spark, path)
    stored.join(F.broadcast(_part_starts(stored)), "part").select(
        "part", "chunk", (F.col("part_start") + F.col("first")).alias("start"), "n_ids",
        F.array_min("doc_ids").alias("first_doc_id"), F.array_max("doc_ids").alias("last_doc_id"),
    ).write.parquet(f"{path}/index")


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNKS).parquet(f"{path}/chunks")


def _part_starts(chunks: DataFrame) -> DataFrame:
    """Ids before each part: one row for each task that wrote the store."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    return parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, first, doc_ids, lengths, planes = (batch.column(at)[row].as_py() for at in range(5))
            ids = from_planes(planes)
            ends = np.cumsum(lengths)
            starts = ends - lengths
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(lengths), pa.int32()), pa.array(doc_ids, pa.int64()),
                    pa.array(first + starts, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["part", "doc_id", "first", "n_tokens", "ids"],
            )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    chunks = _chunks(spark, path)
    documents = chunks.select("part", "first", "doc_ids", "lengths", "planes").mapInArrow(_unpack, DOCUMENTS)
    start: Column = (F.col("part_start") + F.col("first")).alias("start")
    return documents.join(F.broadcast(_part_starts(chunks)), "part").select("doc_id", start, "n_tokens", "ids")
