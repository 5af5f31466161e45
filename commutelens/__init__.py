"""Census commuting analytics on Spark.

Reads origin-destination flows (``od_main``), residence-area counts (``rac``)
and raw delivered lines (``landed_lines``), audits them, and computes the
share of workers in each age and earnings band who commute out of their home
census tract, plus male and female resident totals by county and state.

Every analysis is a lazy DataFrame transformation built from Spark's own
expressions, so Catalyst plans the whole query and nothing passes through the
Python process until a caller collects a (small) result.
"""

from commutelens.bands import AGE, SALARY, BandDimension

__all__ = ["AGE", "SALARY", "BandDimension"]
