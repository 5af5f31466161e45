"""Flows between census tracts: balances and commuting zones.

Only flows whose two codes are complete census blocks are used; a short code
has lost digits and its tract is not sure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.functions.geo import is_full_block, tract_of


def tract_flows(od: DataFrame) -> DataFrame:
    """Workers (``S000``) from each home tract to each work tract."""
    rows = od.where(is_full_block("h_geocode") & is_full_block("w_geocode"))
    return (rows.groupBy(tract_of("h_geocode").alias("home"), tract_of("w_geocode").alias("work"))
            .agg(F.coalesce(F.sum("S000"), F.lit(0)).cast("bigint").alias("workers")))


def tract_inflow_outflow(od: DataFrame) -> DataFrame:
    """Per tract, the workers who stay, leave and come in, and ``net``, the
    workers it gains by commuting.  Flows are summed per pair of tracts first,
    so a large employer does not weigh on one task."""
    within = F.col("home") == F.col("work")
    workers, none = F.col("workers"), F.lit(0).cast("bigint")
    sides = tract_flows(od).select(F.stack(
        F.lit(2),
        F.col("home"), F.when(within, workers).otherwise(none), F.when(within, none).otherwise(workers), none,
        F.col("work"), none, none, F.when(within, none).otherwise(workers),
    ).alias("tract", "stay", "outflow", "inflow"))
    sums = sides.groupBy("tract").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("stay", "outflow", "inflow")])
    return sums.withColumn("net", F.col("inflow") - F.col("outflow"))


def commuting_zones(od: DataFrame, folder: str) -> DataFrame:
    """Tracts grouped around employment centres.

    Each tract follows the largest flow of its residents to another tract
    (``main_destination``; the smaller code on a tie, null if no other tract gets
    any worker), as long as that tract is larger: more ``jobs``, or as many and the smaller code.  Where this ends is
    the centre that names the ``zone``.  Every step leads to a larger tract, so
    there are no circles.  Each round doubles the steps taken and is written
    below the new folder ``folder``.
    """
    spark = od.sparkSession
    tract_flows(od).write.parquet(f"{folder}/flows")
    flows = spark.read.schema("home string, work string, workers bigint").parquet(f"{folder}/flows")
    jobs = flows.select(F.explode(F.array(
        F.struct(F.col("home").alias("tract"), F.lit(0).cast("bigint").alias("n")),
        F.struct(F.col("work").alias("tract"), F.col("workers").alias("n")))).alias("x"))
    jobs = jobs.groupBy("x.tract").agg(F.sum("x.n").cast("bigint").alias("jobs"))
    main = (flows.where("home <> work AND workers > 0").groupBy("home")
            .agg(F.min(F.struct(-F.col("workers"), F.col("work").alias("work")))["work"].alias("main_destination")))
    there = jobs.select(F.col("tract").alias("main_destination"), F.col("jobs").alias("jobs_there"))
    larger = (F.col("jobs_there") > F.col("jobs")) | (
        (F.col("jobs_there") == F.col("jobs")) & (F.col("main_destination") < F.col("tract")))
    tracts = (jobs.join(main, jobs.tract == main.home, "left").join(there, "main_destination", "left")
              .select("tract", "main_destination", "jobs", F.when(larger, F.col("main_destination")).otherwise(F.col("tract")).alias("zone")))
    schema, turn = "tract string, main_destination string, jobs bigint, zone string", 0
    tracts.write.parquet(f"{folder}/0")
    while True:
        tracts = spark.read.schema(schema).parquet(f"{folder}/{turn}")
        onward = tracts.select(F.col("tract").alias("zone"), F.col("zone").alias("next"))
        if not tracts.join(onward.where("zone <> next"), "zone", "left_semi").limit(1).count():
            return tracts
        turn += 1
        tracts.join(onward, "zone").select("tract", "main_destination", "jobs", F.col("next").alias("zone")).write.parquet(f"{folder}/{turn}")
