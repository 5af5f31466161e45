"""Column selection and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE, BandDimension
from commutelens.functions.geo import county_of, tract_of


def bands_by_name(od: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Blocks and one dimension's counts under plain names
    (``young/middle/old`` or ``poor/middle/rich``)."""
    return od.select("h_geocode", "w_geocode",
                     *[F.col(c).alias(a) for c, a in zip(dim.od_columns, dim.aliases)])


def with_tracts(od: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Home and work tract codes of every flow next to its band counts."""
    return od.select(tract_of("h_geocode").alias("home"), tract_of("w_geocode").alias("work"),
                     *[F.col(c).alias(a) for c, a in zip(dim.od_columns, dim.aliases)])


def unpivot_bands(rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Three labelled rows per residence row, one per band; nulls stay."""
    pairs = []
    for label, c in zip(dim.labels, dim.rac_columns):
        pairs += [F.lit(label), F.col(c)]
    return rac.select("h_geocode", F.stack(F.lit(3), *pairs).alias("band", "count"))


def tagged_union(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Flow and residence rows stacked into one relation keyed by home block.

    Residence rows get an empty work block; ``side`` tells the sources apart.
    Nothing is removed or merged.
    """
    flows = od.select("h_geocode", "w_geocode",
                      *[F.col(c).alias(f"b{i}") for i, c in enumerate(dim.od_columns, 1)],
                      F.lit("od").alias("side"))
    residences = rac.select("h_geocode", F.lit("").alias("w_geocode"),
                            *[F.col(c).alias(f"b{i}") for i, c in enumerate(dim.rac_columns, 1)],
                            F.lit("rac").alias("side"))
    return flows.unionByName(residences)


def tract_codes(od: DataFrame) -> DataFrame:
    """Each distinct home block of the flow table with its census tract."""
    return od.select("h_geocode").distinct().select("h_geocode", tract_of("h_geocode").alias("tract"))


def county_codes(rac: DataFrame) -> DataFrame:
    """Each distinct home block of the residence table with its county."""
    return rac.select("h_geocode").distinct().select("h_geocode", county_of("h_geocode").alias("county"))
