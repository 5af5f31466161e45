"""Commuter shares of two years side by side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE, SALARY, BandDimension
from commutelens.functions.geo import county_of
from commutelens.functions.ratio import safe_ratio
from commutelens.operators.blocks import block_ledger, kept_blocks
from commutelens.plans.jobs import line_block_counts


def yearly_share_change(od: DataFrame, rac: DataFrame, lines: DataFrame,
                        dims: Sequence[BandDimension] = (AGE, SALARY)) -> DataFrame:
    """Matched shares per county in the tables' year and in the later year of
    raw ``lines``, over the home blocks that the matched rules keep in both.

    Of lines that were sent again under the same file name and line number,
    only the last landed counts.  Both years are reduced to one row per block
    before they meet.
    """
    newest = F.max(F.struct("landed_at", "line_id", "value")).alias("newest")
    current = lines.groupBy("file_name", "line_no").agg(newest).select("newest.value")
    changes = []
    for d in dims:
        p = d.name
        before = kept_blocks(block_ledger(od, rac, [d]), d).select(
            "h_geocode", *[F.col(f"{p}_{k}{i}").alias(f"{k}{i}_before") for k in ("c", "t") for i in (1, 2, 3)])
        after = line_block_counts(current, d).where((F.col("n_rac") >= 1) & (F.col("n_rac") + F.col("n_od") >= 2))
        after = after.select("h_geocode", *[F.col(f"{k}{i}").alias(f"{k}{i}_after") for k in ("c", "t") for i in (1, 2, 3)])
        names = [f"{k}{i}_{year}" for year in ("before", "after") for k in ("c", "t") for i in (1, 2, 3)]
        sums = (before.join(after, "h_geocode").groupBy(county_of("h_geocode").alias("county"))
                .agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]))
        rows = [x for i, label in enumerate(d.labels, 1)
                for x in (F.lit(label), *[F.col(f"{k}{i}_{year}") for year in ("before", "after") for k in ("c", "t")])]
        changes.append(sums.select("county", F.stack(F.lit(3), *rows).alias(
            "band", "commuters_before", "total_before", "commuters_after", "total_after")))
    both = reduce(DataFrame.unionByName, changes)
    before, after = (safe_ratio(F.col(f"commuters_{x}"), F.col(f"total_{x}")) for x in ("before", "after"))
    return both.select("county", "band", "commuters_before", "total_before", before.alias("share_before"),
                       "commuters_after", "total_after", after.alias("share_after"), (after - before).alias("change"))
