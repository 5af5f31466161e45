"""Readers of the census tables and of raw delivered lines, and the writers
of results (keyed text, typed tables)."""

from commutelens.sources.keyed_text import keyed_text_lines, write_keyed_text
from commutelens.sources.lines import (
    bands_by_position,
    classify_lines,
    drop_headers,
    field_access,
    min_width,
    route_by_width,
    scan_csv,
    scan_lines,
    to_count_fields,
)
from commutelens.sources.tables import (
    LANDED_LINES_SCHEMA,
    read_census_csv,
    read_landed_lines,
    read_od_main,
    read_rac,
)

__all__ = [
    "keyed_text_lines", "write_keyed_text",
    "bands_by_position", "classify_lines", "drop_headers", "field_access",
    "min_width", "route_by_width", "scan_csv", "scan_lines",
    "to_count_fields",
    "LANDED_LINES_SCHEMA", "read_census_csv", "read_landed_lines", "read_od_main",
    "read_rac",
]
