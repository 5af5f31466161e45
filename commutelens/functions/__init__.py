"""Column expressions: raw-line parsing, geocode prefixes and safe division.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation.
"""

from commutelens.functions.geo import (
    county_of,
    is_full_block,
    leaves_tract,
    state_of,
    tract_of,
)
from commutelens.functions.ratio import safe_ratio
from commutelens.functions.text import (
    field,
    field_count,
    first_field,
    geocode_length,
    is_blank,
    is_header,
    split_fields,
    strip_carriage_return,
    to_count,
)

__all__ = [
    "county_of", "is_full_block", "leaves_tract", "state_of", "tract_of",
    "safe_ratio",
    "field", "field_count", "first_field", "geocode_length", "is_blank",
    "is_header", "split_fields", "strip_carriage_return", "to_count",
]
