"""Flows with the residence counts of their time, and flows between counties
scaled to the number of resident workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.functions.geo import county_of, is_full_block
from commutelens.operators.in_force import join_in_force

#: How far a county's balanced workers may be from its target, as a share of it.
TOLERANCE = 1e-6
MOST_ROUNDS = 1000

FACTORS = "county string, factor double"


def flow_residence_version(od: DataFrame, rac: DataFrame) -> DataFrame:
    """Every flow with the residence version in force when it was recorded.

    The version is the home block's with the latest ``createdate`` not after the
    flow's; of several with one ``createdate``, the one with most residents.
    ``rac_createdate`` and ``residents`` are null if the block has none."""
    versions = rac.groupBy("h_geocode", F.col("createdate").alias("rac_createdate")).agg(F.max("C000").alias("residents"))
    flows = od.select("w_geocode", "h_geocode", "createdate", "S000")
    return join_in_force(flows, versions, "h_geocode", at="createdate", since="rac_createdate")


def county_flows(od: DataFrame, rac: DataFrame) -> DataFrame:
    """Workers between counties: ``home_county``, ``work_county``, ``flow`` and the
    home county's ``residents``, where both are above 0.  Short codes are left
    out."""
    flows = (od.where(is_full_block("h_geocode") & is_full_block("w_geocode"))
             .groupBy(county_of("h_geocode").alias("home_county"), county_of("w_geocode").alias("work_county"))
             .agg(F.sum("S000").alias("flow")).where("flow > 0"))
    residents = (rac.where(is_full_block("h_geocode")).groupBy(county_of("h_geocode").alias("home_county"))
                 .agg(F.sum("C000").alias("residents")).where("residents > 0"))
    return flows.join(residents, "home_county").select("home_county", "work_county", "flow", "residents")


def balanced_flow_matrix(od: DataFrame, rac: DataFrame, folder: str, rounds: int = MOST_ROUNDS) -> DataFrame:
    """Flows between counties, scaled so that each home county sends out all its
    residents and each work county keeps its share of all workers.

    Iterative proportional fitting: each round scales the flows of every home
    county to its residents, then those of every work county to its share.  It ends
    when all home counties are within :data:`TOLERANCE` of their residents after
    that; if ``rounds`` rounds don't get there, the result has no rows.  Pairs of
    counties without workers stay without.

    The flows between counties are written to the new folder ``folder``, and each
    round sums them in Spark.  Only one factor for each county passes through the
    driver between rounds."""
    spark = od.sparkSession
    county_flows(od, rac).write.parquet(folder)
    flows = spark.read.parquet(folder)
    homes = {r.county: r.residents for r in flows.groupBy(F.col("home_county").alias("county")).agg(F.first("residents").alias("residents")).collect()}
    works = {r.county: r.flow for r in flows.groupBy(F.col("work_county").alias("county")).agg(F.sum("flow").alias("flow")).collect()}
    share = sum(homes.values()) / max(sum(works.values()), 1)
    works = {county: flow * share for county, flow in works.items()}

    def scaled(factors: dict[str, float], side: str) -> DataFrame:
        """The flows times the factor of their county on one side."""
        table = spark.createDataFrame(list(factors.items()), FACTORS).withColumnRenamed("county", side)
        return flows.join(F.broadcast(table), side)

    def fit(targets: dict[str, float], factors: dict[str, float], side: str, other: str) -> dict[str, float]:
        """The factors of one side that meet its targets, given those of the other."""
        sums = scaled(factors, other).groupBy(side).agg(F.sum(F.col("flow") * F.col("factor"))).collect()
        return {county: targets[county] / total for county, total in sums}

    home, work = dict.fromkeys(homes, 0.0), dict.fromkeys(works, 1.0)
    balanced = False
    for _ in range(rounds + 1):
        # What the home factors would have to be tells how far off they are.
        needed = fit(homes, work, "home_county", "work_county")
        balanced = all(abs(home[county] - factor) <= TOLERANCE * factor for county, factor in needed.items())
        if balanced:
            break
        home = needed
        work = fit(works, home, "work_county", "home_county")
    factors = spark.createDataFrame(list(work.items()), FACTORS).select(F.col("county").alias("work_county"), F.col("factor").alias("work_factor"))
    result = scaled(home, "home_county").join(F.broadcast(factors), "work_county").where(F.lit(balanced))
    return result.select("home_county", "work_county", "flow", (F.col("flow") * F.col("factor") * F.col("work_factor")).alias("balanced"))
