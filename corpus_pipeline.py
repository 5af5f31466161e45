"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the last
return documents again. :func:`run` writes every stage's result as Parquet, so a
lost executor costs no more than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commutelens.llm.decontamination import remove_contaminated
from commutelens.llm.exact_copies import remove_copies
from commutelens.llm.near_copies import near_copies
from commutelens.llm.packing import pack_documents
from commutelens.llm.quality import keep_good, quality_model
from commutelens.llm.text_encoder import load_tokenizer
from commutelens.session import new_work_dir

END_ID = 2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like the ones labelled bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, quality_model(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return remove_copies(docs, new_work_dir(spark, "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may be missing or shared by different texts, so every row gets a number
    of its own. Numbers follow the ids; rows without one come last."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    # Rows are carried whole, as their columns may have any names.
    numbered = ordered.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    folder = new_work_dir(spark, "numbered")
    # Written, as numbers could differ when they are made again.
    numbered.write.parquet(folder)
    numbered = spark.read.schema(numbered.schema).parquet(folder)
    groups = near_copies(numbered.select(F.col("row").alias("doc_id"), "doc.text"), new_work_dir(spark, "near-copies"))
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("row"))
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return remove_contaminated(docs, benchmark, new_work_dir(spark, "benchmark-passages"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in sequences of 1024 tokens."""
    return pack_documents(docs, new_work_dir(spark, "pieces"), load_tokenizer("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; one row per packed
    piece (see :func:`commutelens.llm.packing.pack_documents`)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, f"pipeline-{name}")
        result = stage(spark, docs, sf_dir)
        result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
    return docs
