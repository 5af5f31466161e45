"""Commuter shares by age or earnings band.

A commuter is a worker whose home and work blocks lie in different census
tracts (first 11 characters of the geocodes).  Two semantics exist:

* **global** — all cross-tract flows divided by all residents; the two tables
  are summed separately and never matched block by block;
* **matched** — only home blocks with a valid residence row and at least two
  valid records count; residents come from the block's greatest residence row,
  commuters from its valid flows that leave the tract.

Both produce one row per band: ``band, commuters, total, share`` with
``share = commuters / total`` (null when the total is 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE, SALARY, BandDimension
from commutelens.functions.geo import county_of, leaves_tract, state_of, tract_of
from commutelens.functions.ratio import safe_ratio
from commutelens.operators.blocks import block_ledger, kept_blocks


def _bigint0(c):
    return F.coalesce(c, F.lit(0)).cast("bigint")


def band_rows(wide: DataFrame, dims: Sequence[BandDimension], commuters: str, total: str,
               keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot per-dimension columns ``{dim}_{commuters}{i}`` and
    ``{dim}_{total}{i}`` into band rows with their share."""
    pairs = []
    for d in dims:
        for i, label in enumerate(d.labels, 1):
            pairs += [F.lit(label), F.col(f"{d.name}_{commuters}{i}"), F.col(f"{d.name}_{total}{i}")]
    n = len(pairs) // 3
    return (wide.select(*keys, F.stack(F.lit(n), *pairs).alias("band", "c", "t"))
            .select(*keys, "band",
                    _bigint0(F.col("c")).alias("commuters"),
                    _bigint0(F.col("t")).alias("total"),
                    safe_ratio(_bigint0(F.col("c")), F.col("t")).alias("share")))


def global_sums(od: DataFrame, rac: DataFrame, dims: Sequence[BandDimension]) -> DataFrame:
    """One row of table-wide sums: ``{dim}_c1..3`` over cross-tract flows and
    ``{dim}_t1..3`` over all residence rows (nulls skipped)."""
    leaves = leaves_tract("h_geocode", "w_geocode")
    flows = od.select(*[F.when(leaves, F.col(c)).alias(f"{d.name}_c{i}")
                        for d in dims for i, c in enumerate(d.od_columns, 1)])
    residences = rac.select(*[F.col(c).alias(f"{d.name}_t{i}")
                              for d in dims for i, c in enumerate(d.rac_columns, 1)])
    stacked = flows.unionByName(residences, allowMissingColumns=True)
    names = [f"{d.name}_{k}{i}" for d in dims for k in ("c", "t") for i in (1, 2, 3)]
    return stacked.agg(*[F.sum(n).alias(n) for n in names])


def commuter_share_global(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Global commuter share of one dimension: always three rows."""
    return band_rows(global_sums(od, rac, [dim]), [dim], "c", "t")


def commuter_share_matched(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Matched commuter share of one dimension: three rows, or none when no
    block is kept."""
    p = dim.name
    kept = kept_blocks(block_ledger(od, rac, [dim]), dim)
    names = [f"{p}_c{i}" for i in (1, 2, 3)] + [f"{p}_t{i}" for i in (1, 2, 3)]
    sums = kept.groupBy().agg(F.count(F.lit(1)).alias("n_blocks"), *[F.sum(n).alias(n) for n in names])
    return band_rows(sums.where(F.col("n_blocks") > 0), [dim], "c", "t")


def share_vector(shares: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """The three shares of a band result as one record in band order;
    null where a band is missing, one row even for an empty result."""
    return shares.agg(*[F.max(F.when(F.col("band") == label, F.col("share"))).alias(f"share_{i}")
                        for i, label in enumerate(dim.labels, 1)])


def all_band_shares(od: DataFrame, rac: DataFrame,
                    dims: Sequence[BandDimension] = (AGE, SALARY), keys: Sequence[str] = ()) -> DataFrame:
    """Global and matched shares of every dimension in one result; with
    ``keys`` (columns of both tables), for the rows of each key alone.

    One scan and one block-level shuffle of each table serve all of them: the
    block ledger carries the plain sums for the global rows next to the
    matched per-block values.
    """
    return _ledger_shares(block_ledger(od, rac, dims, with_global=True, keys=keys), dims, keys)


def share_levels(od: DataFrame, rac: DataFrame, dims: Sequence[BandDimension] = (AGE, SALARY)) -> DataFrame:
    """Global and matched shares of the nation and every state, county and tract in one
    result: ``level``, ``area`` (the code's first characters, none for the nation)
    and the columns of :func:`all_band_shares`.

    Both tables are read once and reduced to blocks once; every block then counts in
    the four areas it lies in."""
    home = F.col("h_geocode")
    areas = {"nation": F.lit(""), "state": state_of(home), "county": county_of(home), "tract": tract_of(home)}
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in areas.items()]))
    ledger = block_ledger(od, rac, dims, with_global=True).withColumn("in", levels).withColumns({"level": F.col("in.level"), "area": F.col("in.area")})
    return _ledger_shares(ledger, dims, ["level", "area"])


def _ledger_shares(ledger: DataFrame, dims: Sequence[BandDimension], keys: Sequence[str]) -> DataFrame:
    """Global and matched shares per ``keys`` from a block ledger with global sums."""
    aggs = [F.sum(f"{d.name}_g_{k}{i}").alias(f"{d.name}_g{k}{i}")
            for d in dims for k in ("c", "t") for i in (1, 2, 3)]
    for d in dims:
        keep = ((F.col(f"{d.name}_n_rac") >= 1)
                & (F.col(f"{d.name}_n_rac") + F.col(f"{d.name}_n_od") >= 2))
        aggs.append(F.sum(F.when(keep, F.lit(1)).otherwise(F.lit(0))).alias(f"{d.name}_kept"))
        aggs += [F.sum(F.when(keep, F.col(f"{d.name}_{k}{i}"))).alias(f"{d.name}_m{k}{i}")
                 for k in ("c", "t") for i in (1, 2, 3)]
    sums = ledger.groupBy(*keys).agg(*aggs)
    # All rows come from one projection of the single-row sums, so the ledger
    # is computed once; matched rows of a dimension without kept blocks drop.
    entries = []
    for d in dims:
        for i, label in enumerate(d.labels, 1):
            entries += [F.lit("global"), F.lit(label),
                        F.col(f"{d.name}_gc{i}"), F.col(f"{d.name}_gt{i}"), F.lit(1).cast("bigint")]
    for d in dims:
        for i, label in enumerate(d.labels, 1):
            entries += [F.lit("matched"), F.lit(label),
                        F.col(f"{d.name}_mc{i}"), F.col(f"{d.name}_mt{i}"), F.col(f"{d.name}_kept").cast("bigint")]
    rows = (sums.select(*keys, F.stack(F.lit(len(entries) // 5), *entries)
                        .alias("population", "band", "c", "t", "kept"))
            .where(F.col("kept") > 0))
    return rows.select(*keys, "population", "band",
                       _bigint0(F.col("c")).alias("commuters"),
                       _bigint0(F.col("t")).alias("total"),
                       safe_ratio(_bigint0(F.col("c")), F.col("t")).alias("share"))


def county_commuter_share(od: DataFrame, rac: DataFrame,
                          dims: Sequence[BandDimension] = (AGE, SALARY)) -> DataFrame:
    """Global shares by home county for every band: six rows per county found
    in either table.  Both tables are stacked and summed per county in one
    hash aggregation; no join."""
    leaves = leaves_tract("h_geocode", "w_geocode")
    flows = od.select(county_of("h_geocode").alias("county"),
                      *[F.when(leaves, F.col(c)).alias(f"{d.name}_c{i}")
                        for d in dims for i, c in enumerate(d.od_columns, 1)])
    residences = rac.select(county_of("h_geocode").alias("county"),
                            *[F.col(c).alias(f"{d.name}_t{i}")
                              for d in dims for i, c in enumerate(d.rac_columns, 1)])
    names = [f"{d.name}_{k}{i}" for d in dims for k in ("c", "t") for i in (1, 2, 3)]
    sums = (flows.unionByName(residences, allowMissingColumns=True)
            .groupBy("county").agg(*[F.sum(n).alias(n) for n in names]))
    return band_rows(sums, dims, "c", "t", keys=["county"])


def tract_share_matched(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Matched shares per home tract, from the blocks the matched rules keep."""
    p = dim.name
    kept = kept_blocks(block_ledger(od, rac, [dim]), dim)
    names = [f"{p}_c{i}" for i in (1, 2, 3)] + [f"{p}_t{i}" for i in (1, 2, 3)]
    sums = kept.groupBy(tract_of("h_geocode").alias("tract")).agg(*[F.sum(n).alias(n) for n in names])
    return band_rows(sums, [dim], "c", "t", keys=["tract"])


def county_share_matched(od: DataFrame, rac: DataFrame,
                         dims: Sequence[BandDimension] = (AGE, SALARY)) -> DataFrame:
    """Matched shares per home county for every band, from the blocks the
    matched rules keep (each dimension with its own validity rules).  A
    county has rows for a dimension when it has a kept block for it."""
    ledger = block_ledger(od, rac, dims)
    aggs = []
    for d in dims:
        keep = ((F.col(f"{d.name}_n_rac") >= 1)
                & (F.col(f"{d.name}_n_rac") + F.col(f"{d.name}_n_od") >= 2))
        aggs.append(F.sum(F.when(keep, F.lit(1)).otherwise(F.lit(0))).alias(f"{d.name}_kept"))
        aggs += [F.sum(F.when(keep, F.col(f"{d.name}_{k}{i}"))).alias(f"{d.name}_m{k}{i}")
                 for k in ("c", "t") for i in (1, 2, 3)]
    sums = ledger.groupBy(county_of("h_geocode").alias("county")).agg(*aggs)
    quads = []
    for d in dims:
        for i, label in enumerate(d.labels, 1):
            quads += [F.lit(label), F.col(f"{d.name}_mc{i}"), F.col(f"{d.name}_mt{i}"), F.col(f"{d.name}_kept").cast("bigint")]
    rows = (sums.select("county", F.stack(F.lit(len(quads) // 4), *quads).alias("band", "c", "t", "kept"))
            .where(F.col("kept") > 0))
    return rows.select("county", "band",
                       _bigint0(F.col("c")).alias("commuters"),
                       _bigint0(F.col("t")).alias("total"),
                       safe_ratio(_bigint0(F.col("c")), F.col("t")).alias("share"))


def shares_from_tables(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Global shares as one record ``share_1..share_3`` in band order."""
    return share_vector(commuter_share_global(od, rac, dim), dim)
