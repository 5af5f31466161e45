"""How deep census tracts lie inside the commuting network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.plans.tracts import tract_flows


def commuting_core(od: DataFrame, folder: str, min_workers: int = 10) -> DataFrame:
    """The core number of every tract.

    Two tracts are linked if at least ``min_workers`` workers commute between them,
    both directions together.  ``core`` is the greatest k for which a tract belongs
    to a group whose members are each linked to k others of it; ``links`` is the
    number of linked tracts.

    Each tract starts with its number of links.  In every round it takes the greatest
    k for which k linked tracts still have k or more, until nothing changes: that is
    the core number.  Rounds are written below the new folder ``folder``."""
    spark = od.sparkSession
    flows = tract_flows(od)
    flows.write.parquet(f"{folder}/flows")
    flows = spark.read.schema("home string, work string, workers bigint").parquet(f"{folder}/flows")
    pairs = (flows.where("home <> work").groupBy(F.least("home", "work").alias("a"), F.greatest("home", "work").alias("b"))
             .agg(F.sum("workers").alias("workers")).where(F.col("workers") >= min_workers))
    pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select(
        F.col("x.a").alias("tract"), F.col("x.b").alias("other")).write.parquet(f"{folder}/links")
    links = spark.read.schema("tract string, other string").parquet(f"{folder}/links")

    schema = "tract string, links bigint, core bigint"
    links.groupBy("tract").agg(F.count("*").alias("links")).withColumn("core", F.col("links")).write.parquet(f"{folder}/0")
    turn = 0
    while True:
        cores = spark.read.schema(schema).parquet(f"{folder}/{turn}")
        around = links.join(cores.select(F.col("tract").alias("other"), "core"), "other")
        # Linked tracts by falling core: place k, from 1, counts if its core is k or more.
        sorted_cores = F.sort_array(F.collect_list("core"), asc=False)
        deep = F.size(F.filter(F.transform(sorted_cores, lambda core, at: core > at), lambda enough: enough)).cast("bigint")
        new = around.groupBy("tract").agg(deep.alias("new"))
        turn += 1
        cores.join(new, "tract").select("tract", "links", F.least("core", "new").alias("core")).write.parquet(f"{folder}/{turn}")
        after = spark.read.schema(schema).parquet(f"{folder}/{turn}")
        if after.agg(F.sum("core")).first() == cores.agg(F.sum("core")).first():
            break
    none = F.lit(0).cast("bigint")
    tracts = flows.select("home").union(flows.select("work")).distinct().withColumnRenamed("home", "tract")
    return tracts.join(after, "tract", "left").select("tract", F.coalesce("links", none).alias("links"), F.coalesce("core", none).alias("core"))
