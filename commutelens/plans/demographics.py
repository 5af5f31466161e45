"""Male and female residents by county and state.

Residence rows count when their block code is complete (15 characters) and
both gender counts are present; a row with either count missing is left out
whole.  Repeated rows and re-issued blocks each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commutelens.bands import DEFAULT_COUNTY
from commutelens.functions.geo import county_of, is_full_block, state_of
from commutelens.functions.ratio import safe_ratio


def _usable(rac: DataFrame) -> DataFrame:
    return rac.where(is_full_block("h_geocode") & F.col("male").isNotNull() & F.col("female").isNotNull())


def _gender_by(rows: DataFrame, key: Column, name: str) -> DataFrame:
    return (rows.groupBy(key.alias(name))
            .agg(F.sum("male").cast("bigint").alias("male"), F.sum("female").cast("bigint").alias("female"))
            .withColumn("ratio", safe_ratio("male", "female")))


def county_gender(rac: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Male and female residents of one county and their ratio; no row when
    nothing qualifies.  The prefix test is pushed into the Parquet scan."""
    rows = _usable(rac.where(F.col("h_geocode").startswith(county)))
    return _gender_by(rows, F.lit(county), "county")


def gender_all_counties(rac: DataFrame) -> DataFrame:
    """The single-county rules applied to every county at once."""
    return _gender_by(_usable(rac), county_of("h_geocode"), "county")


def state_gender(rac: DataFrame) -> DataFrame:
    """The county rules summed per state."""
    return _gender_by(_usable(rac), state_of("h_geocode"), "state")


def county_sums(rac: DataFrame) -> DataFrame:
    """Male and female counts summed by county prefix over every row; a row
    with one count missing still adds the other."""
    return (rac.groupBy(county_of("h_geocode").alias("county"))
            .agg(F.sum("male").cast("bigint").alias("male"), F.sum("female").cast("bigint").alias("female")))


def row_ratio(rac: DataFrame) -> DataFrame:
    """Male-to-female ratio of each residence row with both counts present."""
    return (rac.where(F.col("male").isNotNull() & F.col("female").isNotNull())
            .select("h_geocode", "male", "female", safe_ratio("male", "female").alias("ratio")))
