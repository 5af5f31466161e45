"""How many resident workers blocks have, from summaries that later deliveries
can be added to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.functions.geo import county_of, is_full_block

#: Size of a summary; the rank of an estimate is off by about 0.3 % of the rows.
SKETCH_SIZE = 1000


def summarise_block_sizes(rac: DataFrame) -> DataFrame:
    """Per county, the number of residence rows with a complete code and a count,
    and a mergeable quantile sketch of their workers: ``county``, ``n_rows`` and
    ``summary``.  A county takes a few kilobytes, however many blocks it has."""
    rows = rac.where(is_full_block("h_geocode") & F.col("C000").isNotNull())
    return rows.groupBy(county_of("h_geocode").alias("county")).agg(
        F.count("*").alias("n_rows"), F.kll_sketch_agg_bigint("C000", F.lit(SKETCH_SIZE)).alias("summary"))


def add_summaries(one: DataFrame, two: DataFrame) -> DataFrame:
    """Summaries of the rows of two deliveries together."""
    merged = F.when(F.col("one.summary").isNull(), F.col("two.summary")).when(F.col("two.summary").isNull(), F.col("one.summary"))
    merged = merged.otherwise(F.kll_sketch_merge_bigint("one.summary", "two.summary"))
    n_rows = F.coalesce("one.n_rows", F.lit(0)) + F.coalesce("two.n_rows", F.lit(0))
    return one.alias("one").join(two.alias("two"), "county", "full").select("county", n_rows.alias("n_rows"), merged.alias("summary"))


def block_size_spread(summaries: DataFrame) -> DataFrame:
    """The median and the 90 % point of workers per block in every county."""
    points = {name: F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).cast("double").alias(name)
              for name, q in (("median_workers", 0.5), ("p90_workers", 0.9))}
    return summaries.select("county", "n_rows", *points.values())
