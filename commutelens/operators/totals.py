"""Table-wide totals.

Ungrouped sums are computed with Spark's partial aggregation: every task
reduces its rows to one, and only those single rows are exchanged.  Flow and
residence totals are paired by stacking both inputs and summing once, so no
join (not even a one-row one) is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE, BandDimension
from commutelens.functions.geo import leaves_tract


def _sum0(name: str):
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)


def band_totals(rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """One row: the residence band sums ``b1..b3`` (0 when nothing is summed)."""
    return (rac.select(*[F.col(c).alias(f"b{i}") for i, c in enumerate(dim.rac_columns, 1)])
            .agg(*[_sum0(f"b{i}") for i in (1, 2, 3)]))


def pair_totals(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """One row: commuter sums ``c1..c3`` over flows leaving their tract and
    resident sums ``t1..t3`` over all residence rows, tables not matched."""
    leaves = leaves_tract("h_geocode", "w_geocode")
    flows = od.select(*[F.when(leaves, F.col(c)).alias(f"c{i}") for i, c in enumerate(dim.od_columns, 1)])
    residences = rac.select(*[F.col(c).alias(f"t{i}") for i, c in enumerate(dim.rac_columns, 1)])
    stacked = flows.unionByName(residences, allowMissingColumns=True)
    return stacked.agg(*[_sum0(f"c{i}") for i in (1, 2, 3)], *[_sum0(f"t{i}") for i in (1, 2, 3)])


def band_rollup(blocks: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Per-block commuters ``c1..c3`` and residents ``t1..t3`` rolled up to
    one row per band (sums are 0 over no blocks)."""
    sums = blocks.agg(*[_sum0(f"c{i}") for i in (1, 2, 3)], *[_sum0(f"t{i}") for i in (1, 2, 3)])
    pairs = []
    for i, label in enumerate(dim.labels, 1):
        pairs += [F.lit(label), F.col(f"c{i}"), F.col(f"t{i}")]
    return sums.select(F.stack(F.lit(3), *pairs).alias("band", "commuters", "total"))
