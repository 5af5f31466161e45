"""The text operators applied to the whole tables of a data folder.

Each function takes the session and a folder with Parquet tables, and returns
one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commutelens.llm.decontamination import contamination
from commutelens.llm.exact_copies import copy_groups
from commutelens.llm.labelled_text import fold
from commutelens.llm.language import identify_languages, language_profiles
from commutelens.llm.licenses import find_licenses, known_notices, known_texts
from commutelens.llm.near_copies import near_copies
from commutelens.llm.packing import pack_documents
from commutelens.llm.personal_data import personal_data
from commutelens.llm.phrases import collocations
from commutelens.llm.quality import quality_model, quality_scores
from commutelens.llm.repeated_runs import collapse_runs
from commutelens.llm.secrets import KNOWN, find_secrets
from commutelens.llm.text_encoder import load_tokenizer
from commutelens.llm.token_store import read_token_store, write_token_store
from commutelens.llm.toxicity import toxicity_model, toxicity_scores
from commutelens.session import new_work_dir

END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as a store of byte planes, read it
    back, and return each document's place and checksum in it."""
    folder = new_work_dir(spark, "token-store")
    write_token_store(_table(spark, data_dir, "documents"), folder, load_tokenizer("word_bpe_49k.json"), END_ID)
    stored = read_token_store(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece."""
    folder = new_work_dir(spark, "pieces")
    return pack_documents(_table(spark, data_dir, "documents"), folder, load_tokenizer("byte_bpe_50k.json"), END_ID)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one kept."""
    return copy_groups(_table(spark, data_dir, "documents"), new_work_dir(spark, "copies"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that the
    benchmark also has, which benchmark items these come from, and the longest
    verbatim matches with their places."""
    folder = new_work_dir(spark, "benchmark-passages")
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), folder)
    n_hit = F.size("hits").cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "matches",
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the
    labels outside the held-out third."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = quality_model(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scores = quality_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from toxic and
    unlabelled documents outside the held-out third."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = toxicity_model(docs.where(~held_out), labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by profiles of the documents outside the
    held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined by links of 0.9 or more between their sets of three-word
    shingles."""
    return near_copies(_table(spark, data_dir, "documents"), new_work_dir(spark, "near-copies"), size=3, least=0.9)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return personal_data(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents, or lines and paragraphs of them, consist
    of; one row per document and licence."""
    return find_licenses(_table(spark, data_dir, "documents"), known_notices(spark), known_texts(spark))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned passwords and tokens, access keys and other random strings in each
    document, as ``kind:start:end``."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda one: one["known"])
    kinds = F.transform(known, lambda one: one["kind"])

    def count(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda one: one == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    return found.select("doc_id", *map(count, KNOWN), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs each document has, the one with the most periods (the first
    of equal ones), and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs)
    # Compared as whole numbers, since close ratios of long runs could round alike.
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most; one row
    per phrase."""
    return collocations(_table(spark, data_dir, "documents"), new_work_dir(spark, "phrases"))
