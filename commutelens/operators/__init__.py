"""Reusable relational steps over the typed ``od_main`` and ``rac`` tables:
projections, filters, per-block aggregation and table-wide totals."""

from commutelens.operators.blocks import (
    block_commuters,
    block_ledger,
    block_record_count,
    block_residents,
    complete_blocks,
    join_home_block,
    unmatched_blocks,
)
from commutelens.operators.filters import (
    counts_present,
    cross_tract,
    in_county,
    select_side,
    valid_geocode,
)
from commutelens.operators.projections import (
    bands_by_name,
    county_codes,
    tagged_union,
    tract_codes,
    unpivot_bands,
    with_tracts,
)
from commutelens.operators.totals import band_rollup, band_totals, pair_totals

__all__ = [
    "block_commuters", "block_ledger", "block_record_count", "block_residents",
    "complete_blocks", "join_home_block", "unmatched_blocks",
    "counts_present", "cross_tract", "in_county", "select_side", "valid_geocode",
    "bands_by_name", "county_codes", "tagged_union", "tract_codes", "unpivot_bands",
    "with_tracts",
    "band_rollup", "band_totals", "pair_totals",
]
