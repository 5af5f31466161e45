"""Per-home-block aggregation: the reduce-side join of flows and residents.

Both tables are keyed by home block.  Instead of joining raw rows (which would
count a block's residents once per flow), every step first reduces each table
to at most one row per block, with Spark's partial aggregation collapsing hot
blocks before the shuffle.  Flows and residents are then brought together by a
``unionByName`` and one more hash aggregation on the block key, so no join, no
sort and no per-block list is ever built, however many rows one block holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE, BandDimension
from commutelens.functions.geo import is_full_block, leaves_tract


def _all_present(columns: Sequence[str]) -> Column:
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any_of(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def od_valid(dim: BandDimension) -> Column:
    """A flow row usable by the matched rules: full work block, bands present."""
    return is_full_block("w_geocode") & _all_present(dim.od_columns)


def rac_valid(dim: BandDimension) -> Column:
    """A residence row usable by the matched rules: full block, bands present."""
    return is_full_block("h_geocode") & _all_present(dim.rac_columns)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def block_commuters(od: DataFrame, dim: BandDimension = AGE, valid_only: bool = False) -> DataFrame:
    """Per home block: its flow rows (``n_od``) and the band counts of its
    flows that leave the home tract (``c1..c3``, 0 when there are none)."""
    if valid_only:
        od = od.where(od_valid(dim))
    leaves = leaves_tract("h_geocode", "w_geocode")
    return od.groupBy("h_geocode").agg(
        F.count(F.lit(1)).alias("n_od"),
        *[_sum0(F.when(leaves, F.col(c))).alias(f"c{i}") for i, c in enumerate(dim.od_columns, 1)])


def block_residents(rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """One residence record per block: the greatest complete band row
    (compared band 1, then 2, then 3) and the number of complete rows.

    Counts are picked, not summed, so a re-issued or repeated row does not
    double a block's residents.
    """
    picked = F.max(F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate(dim.rac_columns, 1)]))
    return (rac.where(_all_present(dim.rac_columns))
            .groupBy("h_geocode")
            .agg(F.count(F.lit(1)).alias("n_rac"), picked.alias("pick"))
            .select("h_geocode", "n_rac", "pick.t1", "pick.t2", "pick.t3"))


def block_ledger(od: DataFrame, rac: DataFrame, dims: Sequence[BandDimension],
                 with_global: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """One row per home block holding everything the commuter shares need.
    With ``keys`` (columns of both tables), one row per block and key, from the
    rows with that key alone.

    For each dimension ``d`` (prefix ``{d.name}_``): ``n_od``/``n_rac`` count
    the block's valid flow and residence rows, ``c1..c3`` sum the bands of its
    valid flows that leave the home tract, ``t1..t3`` are the bands of its
    greatest valid residence row.  With ``with_global``, ``g_c*``/``g_t*``
    also carry the plain sums over all rows (nulls skipped, nothing dropped),
    so the global shares ride on the same scan.  Without it, only blocks with
    a valid residence row are meant to be used, and rows that cannot count
    are dropped before the shuffle.

    Plan: flows are projected and partially aggregated by block in the scan
    stage; residence rows are reduced to one row per block first (the pick
    needs an ordered max, which only the residence side pays for); both are
    unioned and summed per block in one hash aggregation.
    """
    leaves = leaves_tract("h_geocode", "w_geocode")
    od_parts, rac_aggs, final = [], [], []
    for d in dims:
        p = d.name
        valid_o, valid_r = od_valid(d), rac_valid(d)
        od_parts.append(F.when(valid_o, F.lit(1)).otherwise(F.lit(0)).alias(f"{p}_n_od"))
        for i, c in enumerate(d.od_columns, 1):
            od_parts.append(F.when(valid_o & leaves, F.col(c)).alias(f"{p}_c{i}"))
        rac_aggs.append(_count_if(valid_r).alias(f"{p}_n_rac"))
        rac_aggs.append(F.max(F.when(valid_r, F.struct(
            *[F.col(c).alias(f"t{i}") for i, c in enumerate(d.rac_columns, 1)]))).alias(f"{p}_pick"))
        final += [f"{p}_n_od", f"{p}_n_rac"] + [f"{p}_c{i}" for i in (1, 2, 3)] + [f"{p}_t{i}" for i in (1, 2, 3)]
        if with_global:
            for i, c in enumerate(d.od_columns, 1):
                od_parts.append(F.when(leaves, F.col(c)).alias(f"{p}_g_c{i}"))
            for i, c in enumerate(d.rac_columns, 1):
                rac_aggs.append(F.sum(c).alias(f"{p}_g_t{i}"))
            final += [f"{p}_g_c{i}" for i in (1, 2, 3)] + [f"{p}_g_t{i}" for i in (1, 2, 3)]

    if not with_global:
        # Only matched values are wanted: rows no dimension can use are
        # dropped before the shuffle (the null tests reach the Parquet scan),
        # and so are flows whose home code is too short to meet a valid
        # residence row.
        od = od.where(is_full_block("h_geocode") & _any_of([od_valid(d) for d in dims]))
        rac = rac.where(_any_of([rac_valid(d) for d in dims]))
    rac_blocks = rac.groupBy(*keys, "h_geocode").agg(*rac_aggs)
    rac_cols = [F.col(c) for c in (*keys, "h_geocode")]
    for d in dims:
        p = d.name
        rac_cols.append(F.col(f"{p}_n_rac"))
        rac_cols += [F.col(f"{p}_pick.t{i}").alias(f"{p}_t{i}") for i in (1, 2, 3)]
        if with_global:
            rac_cols += [F.col(f"{p}_g_t{i}") for i in (1, 2, 3)]
    rac_rows = rac_blocks.select(*rac_cols)
    od_rows = od.select(*keys, "h_geocode", *od_parts)

    stacked = od_rows.unionByName(rac_rows, allowMissingColumns=True)
    # Plain sums stay null when nothing was summed; matched values default to 0.
    sums = [F.sum(c).cast("bigint").alias(c) if "_g_" in c else _sum0(F.col(c)).alias(c) for c in final]
    return stacked.groupBy(*keys, "h_geocode").agg(*sums)


def join_home_block(od: DataFrame, rac: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Per home block with a valid residence row: its picked residents and
    its commuting flows side by side, single-record blocks still included."""
    p = dim.name
    ledger = block_ledger(od, rac, [dim])
    return (ledger.where(F.col(f"{p}_n_rac") >= 1)
            .select("h_geocode",
                    F.col(f"{p}_n_rac").alias("n_rac"), F.col(f"{p}_n_od").alias("n_od"),
                    *[F.col(f"{p}_c{i}").alias(f"c{i}") for i in (1, 2, 3)],
                    *[F.col(f"{p}_t{i}").alias(f"t{i}") for i in (1, 2, 3)]))


def kept_blocks(ledger: DataFrame, dim: BandDimension) -> DataFrame:
    """Blocks the matched rules keep: a valid residence row and at least two
    valid records in all."""
    p = dim.name
    return ledger.where((F.col(f"{p}_n_rac") >= 1) & (F.col(f"{p}_n_rac") + F.col(f"{p}_n_od") >= 2))


def _side_counts(od: DataFrame, rac: DataFrame) -> DataFrame:
    flows = od.select("h_geocode", F.lit(1).alias("is_od"))
    residences = rac.select("h_geocode", F.lit(0).alias("is_od"))
    return (flows.unionByName(residences).groupBy("h_geocode")
            .agg(F.sum("is_od").cast("bigint").alias("n_od"),
                 F.sum(1 - F.col("is_od")).cast("bigint").alias("n_rac")))


def block_record_count(od: DataFrame, rac: DataFrame) -> DataFrame:
    """Records per home block across both tables, repeats counted."""
    return _side_counts(od, rac).select("h_geocode", (F.col("n_od") + F.col("n_rac")).alias("n"))


def complete_blocks(od: DataFrame, rac: DataFrame) -> DataFrame:
    """Blocks with more than one record across both tables."""
    return (_side_counts(od, rac).where(F.col("n_od") + F.col("n_rac") > 1)
            .select("h_geocode", "n_rac", "n_od"))


def unmatched_blocks(od: DataFrame, rac: DataFrame) -> DataFrame:
    """Blocks present in only one of the two tables, with their row counts."""
    counts = _side_counts(od, rac)
    return (counts.where((F.col("n_od") == 0) | (F.col("n_rac") == 0))
            .select("h_geocode",
                    F.when(F.col("n_rac") == 0, F.lit("od_only")).otherwise(F.lit("rac_only")).alias("side"),
                    F.when(F.col("n_rac") == 0, F.col("n_od")).otherwise(F.col("n_rac")).alias("n_rows")))
