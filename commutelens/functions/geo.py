"""Geocode prefixes.  Geocodes are text: leading zeros are significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commutelens.bands import BLOCK_LENGTH, COUNTY_LENGTH, STATE_LENGTH, TRACT_LENGTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tract_of(geocode: Column | str) -> Column:
    """Census tract: the first 11 characters (the whole code if shorter)."""
    return F.substring(_col(geocode), 1, TRACT_LENGTH)


def county_of(geocode: Column | str) -> Column:
    """County: the first 5 characters (the whole code if shorter)."""
    return F.substring(_col(geocode), 1, COUNTY_LENGTH)


def state_of(geocode: Column | str) -> Column:
    """State: the first 2 characters."""
    return F.substring(_col(geocode), 1, STATE_LENGTH)


def is_full_block(geocode: Column | str) -> Column:
    """True when a code has at least the 15 characters of a census block."""
    return F.length(_col(geocode)) >= BLOCK_LENGTH


def leaves_tract(home: Column | str, work: Column | str) -> Column:
    """True for a commuter: home and work tracts differ as exact text."""
    return tract_of(home) != tract_of(work)
