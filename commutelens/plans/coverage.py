"""Coverage reports over the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE, SALARY
from commutelens.functions.geo import county_of, is_full_block, state_of, tract_of

# Size of the distinct-count sketch: 2^14 slots at most, a relative standard
# error of about 0.8%, so estimates stay well inside 5% of the exact count.
SKETCH_LG_K = 14


def approx_distinct_home_blocks(od: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct home blocks sending flows, per home county.

    Uses Spark's HLL sketches, merged map-side.  A sketch stays a short list
    of hashes while a county has few blocks and grows to at most ``2^lg_k``
    slots, so the partial aggregates shuffled per task and county are small
    however many tasks and counties there are; small counties come out exact.

    Spark sorts the input of such an aggregation once a task meets more groups
    than ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold`` (128).
    Set it above the number of counties (about 3,200) to keep it hashing.
    """
    sketches = od.groupBy(county_of("h_geocode").alias("county")).agg(
        F.hll_sketch_agg("h_geocode", lg_k).alias("sketch"))
    return sketches.select("county", F.hll_sketch_estimate("sketch").cast("double").alias("blocks"))


def county_flow_matrix(od: DataFrame) -> DataFrame:
    """Workers flowing from each home county to each work county, in total
    and by age band, over flows with complete block codes."""
    rows = od.where(is_full_block("h_geocode") & is_full_block("w_geocode"))
    return (rows.groupBy(county_of("h_geocode").alias("home_county"),
                         county_of("w_geocode").alias("work_county"))
            .agg(F.coalesce(F.sum("S000"), F.lit(0)).cast("bigint").alias("workers"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(a)
                   for c, a in zip(AGE.od_columns, AGE.aliases)]))


def top_work_blocks(od: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` work blocks employing the most workers (large employers),
    with their flow rows; ties broken by block code.

    Flows are summed per work block with partial aggregation (a block with a
    third of all rows costs one row per task), and the top ``k`` are taken
    per partition before the final merge, so no step sorts every block.
    """
    blocks = (od.groupBy("w_geocode")
              .agg(F.coalesce(F.sum("S000"), F.lit(0)).cast("bigint").alias("workers"),
                   F.count(F.lit(1)).alias("n_flows")))
    return blocks.orderBy(F.col("workers").desc(), F.col("w_geocode").asc()).limit(k)


def flow_distance_bands(od: DataFrame) -> DataFrame:
    """Workers by how far they commute, per age and earnings band.

    ``reach`` is ``same_tract`` when home and work tracts are equal, else
    ``same_county``, ``same_state`` or ``other_state`` by the first geocode
    prefix they share.  A flow with a code shorter than a census block has
    lost digits, perhaps its leading zero, so its reach is ``unknown``.
    Sums skip nulls and are 0 when nothing is summed; one row per reach
    present.  Partial aggregation leaves five rows per task to shuffle.
    """
    h, w = F.col("h_geocode"), F.col("w_geocode")
    reach = (F.when(~(is_full_block(h) & is_full_block(w)), F.lit("unknown"))
             .when(tract_of(h) == tract_of(w), F.lit("same_tract"))
             .when(county_of(h) == county_of(w), F.lit("same_county"))
             .when(state_of(h) == state_of(w), F.lit("same_state"))
             .otherwise(F.lit("other_state")))
    columns = ("S000",) + AGE.od_columns + SALARY.od_columns
    return (od.groupBy(reach.alias("reach"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]))
