"""Row filters.  Each is a predicate Catalyst can push towards the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import DEFAULT_COUNTY
from commutelens.functions.geo import is_full_block, leaves_tract

_FLOW_OUTPUT = ("w_geocode", "h_geocode", "SA01", "SA02", "SA03", "SE01", "SE02", "SE03")


def valid_geocode(od: DataFrame) -> DataFrame:
    """Flows whose leading geocode, the work block, has the full block length.
    The home block is deliberately not checked."""
    return od.where(is_full_block("w_geocode")).select(*_FLOW_OUTPUT)


def cross_tract(od: DataFrame) -> DataFrame:
    """Flows whose home and work tracts differ: the commuters."""
    return od.where(leaves_tract("h_geocode", "w_geocode")).select(*_FLOW_OUTPUT)


def counts_present(rac: DataFrame) -> DataFrame:
    """Residence rows whose male and female counts are both present."""
    return (rac.where(F.col("male").isNotNull() & F.col("female").isNotNull())
            .select("h_geocode", "male", "female"))


def in_county(rac: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Residence rows of one county, by geocode prefix as given."""
    return rac.where(F.col("h_geocode").startswith(county)).select("h_geocode", "C000", "male", "female")


def select_side(tagged: DataFrame, side: str) -> DataFrame:
    """Records of the tagged flow-and-residence relation from one source."""
    return tagged.where(F.col("side") == side).drop("side")
