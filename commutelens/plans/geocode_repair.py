"""Damaged geocodes restored from the blocks that are known."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import BLOCK_LENGTH

#: Keys among which rows without a damaged code are dealt.
PARTS = 1000


def repair_geocodes(od: DataFrame, rac: DataFrame) -> DataFrame:
    """Every damaged code with the known block that it stands for, if only one fits.

    Codes with fewer than 15 characters are damaged, and blocks with a code of 15
    anywhere in the tables are known.  A block fits if it is ``0`` and the code, or
    starts with the code.  Returns ``geocode``, ``n_cells`` (its occurrences),
    ``n_fits``, ``repaired`` and ``decision``: ``leading_zero``, ``completed``,
    ``ambiguous`` or ``unknown``.

    Each known block lists the codes it fits, so both sides meet by equal codes."""
    columns = [od.select(F.col("w_geocode").alias("geocode")), od.select("h_geocode"), rac.select("h_geocode")]
    cells = reduce(DataFrame.union, columns).groupBy("geocode").agg(F.count("*").alias("n_cells"))
    damaged = cells.where(F.length("geocode") < BLOCK_LENGTH)
    known = cells.where(F.length("geocode") == BLOCK_LENGTH).select(F.col("geocode").alias("block"))
    fitting = F.array(*[F.substring("block", 1, length) for length in range(BLOCK_LENGTH)],
                      F.when(F.col("block").startswith("0"), F.substring("block", 2, BLOCK_LENGTH - 1)))
    fits = (known.select("block", F.explode(F.array_distinct(fitting)).alias("geocode"))
            .groupBy("geocode").agg(F.count("*").alias("n_fits"), F.min("block").alias("block")))
    code, repaired = F.col("geocode"), F.col("repaired")
    found = damaged.join(fits, "geocode", "left").select(
        "geocode", "n_cells", F.coalesce("n_fits", F.lit(0)).cast("bigint").alias("n_fits"), F.when(F.col("n_fits") == 1, F.col("block")).alias("repaired"))
    return found.withColumn("decision", F.when(repaired == F.concat(F.lit("0"), code), "leading_zero").when(repaired.isNotNull(), "completed")
                            .when(F.col("n_fits") > 1, "ambiguous").otherwise("unknown"))


def with_repaired_codes(table: DataFrame, repairs: DataFrame, columns: list[str]) -> DataFrame:
    """A table with the damaged codes of some columns replaced by their repairs
    (see :func:`repair_geocodes`); everything else stays as it is."""
    known = repairs.where("repaired is not null").select(F.col("geocode").alias("damaged"), "repaired")
    names = table.columns
    for column in columns:
        # Rows with a whole code match nothing; dealt out, they don't weigh on one task.
        whole = F.concat(F.lit("whole "), F.monotonically_increasing_id() % PARTS)
        keyed = table.withColumn("damaged", F.when(F.length(column) < BLOCK_LENGTH, F.col(column)).otherwise(whole))
        repaired = F.coalesce("repaired", column).alias(column)
        table = keyed.join(known, "damaged", "left").select(*[repaired if name == column else name for name in names])
    return table


def write_repaired_tables(od: DataFrame, rac: DataFrame, folder: str) -> DataFrame:
    """Write ``repairs`` and both tables with repaired codes (``flows``,
    ``residences``) below the new folder ``folder``; returns the repairs."""
    repair_geocodes(od, rac).write.parquet(f"{folder}/repairs")
    repairs = od.sparkSession.read.parquet(f"{folder}/repairs")
    with_repaired_codes(od, repairs, ["w_geocode", "h_geocode"]).write.parquet(f"{folder}/flows")
    with_repaired_codes(rac, repairs, ["h_geocode"]).write.parquet(f"{folder}/residences")
    return repairs
