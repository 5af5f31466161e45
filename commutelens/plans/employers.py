"""The largest employers and where their workers live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commutelens.functions.geo import county_of, is_full_block, tract_of

#: Employers taken in every county.
EMPLOYERS = 10


def _largest(flows: DataFrame, employers: int) -> DataFrame:
    """Codes of the employers with the most workers in every county.

    Tracts with a negative sum don't count towards an employer, which shows only when
    flows are summed by tract.  So an employer with negative numbers, should there be
    any, is always among them."""
    each = (flows.groupBy("w_geocode").agg(F.sum("S000").alias("workers"), (F.min("S000") < 0).alias("unsure"))
            .where("workers > 0 or unsure"))
    place = F.row_number().over(Window.partitionBy(county_of("w_geocode")).orderBy(F.desc("workers"), "w_geocode"))
    return each.withColumn("place", place).where((F.col("place") <= employers) | F.col("unsure")).select("w_geocode")


def employer_catchments(od: DataFrame, employers: int = EMPLOYERS) -> DataFrame:
    """The largest employers of every county with the tracts that supply at least
    half of their workers.

    An employer is a work block with workers; ``place`` 1 is the largest of its
    ``county``, the smaller code first among equals.  ``n_tracts`` counts the home
    tracts that send it workers.  ``catchment`` lists the fewest of them that together
    send half, largest first.  Flows with a short code are left out and unknown
    numbers of workers count as none.

    The largest employers are found first, from one sum for each employer.  They are at
    most ``employers`` for each county, so they are sent to every task, and only their
    flows are summed by tract and shuffled."""
    flows = od.where(is_full_block("w_geocode") & is_full_block("h_geocode"))
    sent = (flows.join(F.broadcast(_largest(flows, employers)), "w_geocode", "left_semi")
            .groupBy("w_geocode", tract_of("h_geocode").alias("tract"))
            .agg(F.sum("S000").alias("sent")).where("sent > 0"))
    employer = Window.partitionBy("w_geocode")
    larger = employer.orderBy(F.desc("sent"), "tract").rowsBetween(Window.unboundedPreceding, -1)
    sent = sent.select("w_geocode", "tract", "sent", F.coalesce(F.sum("sent").over(larger), F.lit(0)).alias("before"),
                       F.sum("sent").over(employer).alias("workers"))
    needed = F.when(F.col("before") * 2 < F.col("workers"), F.struct("before", "tract"))
    each = sent.groupBy("w_geocode", "workers").agg(F.count("*").alias("n_tracts"), F.sort_array(F.collect_list(needed)).alias("needed"))
    each = each.withColumn("county", county_of("w_geocode"))
    place = F.row_number().over(Window.partitionBy("county").orderBy(F.desc("workers"), "w_geocode"))
    return each.withColumn("place", place).where(F.col("place") <= employers).select(
        "county", "place", "w_geocode", "workers", "n_tracts", F.col("needed.tract").alias("catchment"))
