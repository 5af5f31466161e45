"""Join rows with the version that was in force at their time (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread at least.
SPREAD = 16


def join_in_force(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, spread: int = SPREAD) -> DataFrame:
    """Every row of ``rows`` with the columns of its version.

    That is the row of ``versions`` with the same ``key`` and the latest ``since``
    that is not later than the row's ``at``; without one its columns are null.
    ``versions`` has one row per ``key`` and ``since`` and, ``key`` aside, no
    column that ``rows`` has.

    A version ends where the next one of its key starts, so a row meets one
    version at most.  The versions are repeated ``spread`` times and the rows dealt
    to these copies, so a key that holds a large part of all rows doesn't weigh on
    one task."""
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    periods = (versions.where(F.col(since).isNotNull()).withColumn("__until", until)
               .withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).alias("v"))
    dealt = rows.withColumn("__part", (F.monotonically_increasing_id() % spread).cast("int")).alias("r")
    in_force = (
        (F.col(f"r.{key}") == F.col(f"v.{key}")) & (F.col("r.__part") == F.col("v.__part"))
        & (F.col(f"v.{since}") <= F.col(f"r.{at}")) & (F.col("v.__until").isNull() | (F.col(f"r.{at}") < F.col("v.__until")))
    )
    added = [F.col(f"v.{name}") for name in versions.columns if name != key]
    return dealt.join(periods, in_force, "left").select(*[F.col(f"r.{name}") for name in rows.columns], *added)
