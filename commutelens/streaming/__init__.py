"""Structured Streaming versions of the audit, the shares, the gender totals
and the typed load, over delivered lines as they land."""

from commutelens.streaming.landing import landed_line_stream, landed_table_stream, run_to_completion
from commutelens.streaming.passed_once import late_lines, new_lines, start_new_lines
from commutelens.streaming.running import (
    audit_result,
    matched_result,
    read_result,
    start_county_gender,
    start_global_shares,
    start_input_audit,
    start_matched_shares,
    start_typed_load,
)

__all__ = [
    "audit_result", "matched_result",
    "late_lines", "new_lines", "start_new_lines",
    "landed_line_stream", "landed_table_stream", "read_result", "run_to_completion",
    "start_county_gender", "start_global_shares", "start_input_audit",
    "start_matched_shares", "start_typed_load",
]
