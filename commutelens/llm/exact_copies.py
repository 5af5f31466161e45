"""Find documents with equal texts by sorting the corpus by content.

Splitters from a sample cut the sorted order into buckets of about the same
number of rows. Each bucket is sorted on its own, which places equal texts next
to each other, and neighbours are compared in full. The order ends with the
document id, so even a text that a third of all documents share is spread over
many buckets; such groups are joined up at the buckets' edges.

Texts are equal if they are identical after A-Z is lower-cased; null counts as
empty. Only DataFrame functions are used.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets for each shuffle partition, and sampled rows for each bucket.
BUCKETS = 4
SAMPLED = 25

#: Characters of a text that sort first; a digest of the whole text sorts next,
#: so that texts with a common opening are told apart without reading on.
HEAD = 32

NO_ID = -(2**63)
PLACE = "struct<head: string, digest: bigint, id: bigint>"


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased; null becomes empty."""
    return F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _place() -> Column:
    """A row's place in the order, from its columns ``norm`` and ``doc_id``."""
    return F.struct(
        F.substring("norm", 1, HEAD).alias("head"), F.xxhash64("norm").alias("digest"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
    )


def _splitters(rows: DataFrame, buckets: int) -> list[tuple[str, int, int]]:
    """Places that cut the order into ``buckets`` parts, from a sample whose
    size depends on the number of buckets alone."""
    count = rows.count()
    if not count:
        return []
    sample = rows.sample(min(1.0, buckets * SAMPLED / count), seed=7).select(_place().alias("place")).collect()
    places = sorted(((row.place.head, row.place.digest, row.place.id) for row in sample), key=lambda x: (x[0].encode(), *x[1:]))
    return places[SAMPLED // 2 :: SAMPLED]


def _bucket(splitters: list[tuple[str, int, int]]) -> Column:
    """The number of splitters up to a row's place, by binary search."""
    if not splitters:
        return F.lit(0)
    names = ("head", "digest", "id")
    known = F.from_json(F.lit(json.dumps([dict(zip(names, x)) for x in splitters])), f"array<{PLACE}>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(splitters).bit_length()))])
    start = F.struct(_place().alias("place"), F.lit(0).alias("at"))

    def step(state: Column, size: Column) -> Column:
        further = state.at + size
        return F.struct(
            state.place.alias("place"),
            F.when(F.get(known, further - 1) <= state.place, further).otherwise(state.at).alias("at"),
        )

    return F.aggregate(steps, start, step, lambda state: state.at)


def copy_groups(docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its group of equal texts.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the group's
    largest id), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text). Of rows that share both text and id, one is kept; rows without an id
    are kept only if no row of their group has one, and then one of them is.
    The groups are written to the new folder ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), normalised("text").alias("norm"))
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("bucket", _bucket(_splitters(rows, buckets))).repartition("bucket")

    content = Window.partitionBy("bucket").orderBy(F.substring("norm", 1, HEAD), F.xxhash64("norm"), "norm", "doc_id")
    compared = dealt.select(
        "bucket", "doc_id", F.sha2("norm", 256).alias("text_sha256"), F.row_number().over(content).alias("at"),
        F.coalesce(F.col("norm") == F.lag("norm").over(content), F.lit(False)).alias("same"),
    )
    so_far = Window.partitionBy("bucket").orderBy("at")
    run = Window.partitionBy("bucket", "run")
    runs = compared.withColumn("run", F.max(F.when(~F.col("same"), F.col("at"))).over(so_far)).select(
        "bucket", "run", "doc_id", "text_sha256",
        F.max("doc_id").over(run).alias("keep_id"), F.count("*").over(run).alias("group_size"),
        (F.col("at") == F.max("at").over(run)).alias("last"),
    )
    runs.write.parquet(folder)
    runs = spark.read.schema(runs.schema).parquet(folder)

    # A text may go on in the next bucket: join the first and last runs of all
    # buckets by the digest of the whole text. There are two for each bucket.
    ends = runs.groupBy("bucket").agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
    at_edge = (F.col("run") == F.col("first_run")) | (F.col("run") == F.col("last_run"))
    edges = runs.where("last").join(F.broadcast(ends), "bucket").where(at_edge)
    joined = edges.groupBy("text_sha256").agg(
        F.max("keep_id").alias("whole_keep_id"), F.sum("group_size").alias("whole_size"),
        F.max(F.struct(F.coalesce("keep_id", F.lit(NO_ID)), "bucket")).alias("top"), F.count("*").alias("parts"),
    )
    joined = joined.where("parts > 1").withColumn("top_bucket", F.col("top.bucket")).drop("top", "parts")
    here = F.col("whole_size").isNull()
    keep_id = F.when(here, F.col("keep_id")).otherwise(F.col("whole_keep_id"))
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("last") & (here | (F.col("bucket") == F.col("top_bucket")))).alias("kept"), "text_sha256",
    )


def remove_copies(docs: DataFrame, folder: str) -> DataFrame:
    """The documents that :func:`copy_groups` keeps, with all their columns."""
    kept = copy_groups(docs, folder).where("kept").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.col("text_sha256").alias("digest"))
    # Rows are carried whole, as their columns may have any names.
    keyed = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), F.sha2(normalised("text"), 256).alias("digest")
    )
    return keyed.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")
