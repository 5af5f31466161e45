"""Input audit: report bad delivered lines instead of dropping them silently.

Every line gets the first status that applies.  Six statuses are judged from
the line alone (see :data:`~commutelens.sources.lines.LINE_STATUSES`); the
rest depend on the other clean lines of the same home block:

* ``duplicate_rac`` — a residence line whose home has several residence lines;
* ``od_without_rac`` — a flow line whose home has no residence line;
* ``rac_without_od`` — a residence line whose home has no flow line;
* ``ok`` — anything else.

The block statuses are counted without joining lines back to their blocks:
clean lines are reduced to ``(home, n_od, n_rac)`` with map-side partial
aggregation, and each block then contributes its lines to a status in bulk.
A block holding a third of all lines costs one row after the first stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commutelens.bands import RAC_COLUMNS
from commutelens.functions.text import is_header
from commutelens.sources.lines import QUARANTINE_STATUSES, classify_lines


def audit_line_counts(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First, map-side reducible step of the audit.

    Lines with a defect of their own are counted per ``line_status``; clean
    lines per home block, split into flow (``k_od``) and residence
    (``k_rac``) lines.  One row per (keys, line_status, home).
    """
    classified = classify_lines(lines)
    clean = F.col("line_status").isNull()
    is_od = clean & (F.col("side") == "od")
    is_rac = clean & (F.col("side") == "rac")
    return (classified
            .groupBy(*keys, "line_status", F.when(clean, F.col("home")).alias("home"))
            .agg(F.sum(F.when(is_od, 1).otherwise(0)).cast("bigint").alias("k_od"),
                 F.sum(F.when(is_rac, 1).otherwise(0)).cast("bigint").alias("k_rac"),
                 F.count(F.lit(1)).alias("k_lines")))


def audit_from_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Second step: statuses from the counts of :func:`audit_line_counts`.

    Without keys each home block has one row, so its totals are at hand; with
    keys (such as the file name) a window over the few rows of a home adds
    them up.  Every count row is turned into at most three (status, n) pairs
    in one projection, so the counts are read once.
    """
    local = F.col("line_status").isNotNull()
    if keys:
        # Defects have no home block; their keys spread them over the tasks.
        block = Window.partitionBy("home", *[F.when(local, F.col(k)) for k in keys])
        counts = (counts.withColumn("n_od", F.sum("k_od").over(block))
                  .withColumn("n_rac", F.sum("k_rac").over(block)))
    else:
        counts = counts.withColumn("n_od", F.col("k_od")).withColumn("n_rac", F.col("k_rac"))
    n_od, n_rac = F.col("n_od"), F.col("n_rac")
    rac_status = (F.when(n_rac >= 2, F.lit("duplicate_rac"))
                  .when(n_od == 0, F.lit("rac_without_od"))
                  .otherwise(F.lit("ok")))
    od_status = F.when(n_rac == 0, F.lit("od_without_rac")).otherwise(F.lit("ok"))
    pairs = F.stack(F.lit(3),
                    F.col("line_status"), F.when(local, F.col("k_lines")).otherwise(F.lit(0)),
                    od_status, F.when(local, F.lit(0)).otherwise(F.col("k_od")),
                    rac_status, F.when(local, F.lit(0)).otherwise(F.col("k_rac")))
    return (counts.select(*keys, pairs.alias("status", "n_lines"))
            .where(F.col("n_lines") > 0)
            .groupBy(*keys, "status").agg(F.sum("n_lines").cast("bigint").alias("n_lines")))


def _audit(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return audit_from_counts(audit_line_counts(lines, keys), keys)


def input_audit(lines: DataFrame) -> DataFrame:
    """Number of delivered lines per status: ``status, n_lines``."""
    return _audit(lines, [])


def audit_by_file(lines: DataFrame) -> DataFrame:
    """The audit counted per delivered file: ``file_name, status, n_lines``.

    Statuses are judged over the whole input (a block's lines may come from
    several files).  Clean lines are first reduced per (home, file); a window
    over those few rows per home gives the block totals.
    """
    return _audit(lines, ["file_name"])


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines with a defect of their own, tagged with it (headers excluded)."""
    classified = classify_lines(lines)
    return (classified.where(F.col("line_status").isin(*QUARANTINE_STATUSES))
            .select("line_id", "file_name", "line_no", F.col("line_status").alias("status"), "value"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor defective on their own."""
    classified = classify_lines(lines)
    return classified.where(F.col("line_status").isNull()).select(*lines.columns)


def write_quarantine(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Split delivered lines into a quarantine table and a clean table.

    Every input line lands in exactly one of: the quarantine (with its
    defect in ``status``), the clean table (``status`` null), or the dropped
    headers.  Lines are classified once and written in one pass, partitioned
    by destination; read them back with :func:`read_quarantine`.  An
    existing ``path`` is an error unless ``replace`` asks for Spark's
    overwrite.
    """
    classified = classify_lines(lines.where(~is_header("value")))
    bad = F.col("line_status").isin(*QUARANTINE_STATUSES)
    out = classified.select(
        *lines.columns, F.col("line_status").alias("status"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("destination"))
    out.write.mode("overwrite" if replace else "errorifexists").partitionBy("destination").parquet(path)


def read_quarantine(spark: SparkSession, path: str, destination: str = "quarantine") -> DataFrame:
    """The ``quarantine`` or ``clean`` table of :func:`write_quarantine`;
    empty if no line went there."""
    schema = "line_id bigint, file_name string, line_no int, status string, value string, destination string"
    return spark.read.schema(schema).parquet(path).where(F.col("destination") == destination).drop("destination")


def duplicate_rac_report(rac: DataFrame) -> DataFrame:
    """Residence blocks delivered more than once: rows and distinct versions.

    Rows are first grouped on all 53 columns (nulls compare equal), so
    identical repeats collapse map-side; the versions of a block are then
    counted from those few distinct rows.
    """
    versions = rac.groupBy(*RAC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("h_geocode")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


# Residence counts compared between the first and the last version of a block.
REISSUE_COLUMNS = ("C000", "CA01", "CA02", "CA03", "CE01", "CE02", "CE03", "male", "female")


def reissued_rac_changes(rac: DataFrame) -> DataFrame:
    """Residence blocks delivered under more than one ``createdate``, with
    the counts of their first and last version side by side.

    A version is the block's rows of one createdate; when it has several
    rows, the greatest (by the compared columns in order, a missing value
    lowest) stands for it.  One row per block with two or more createdates:
    ``first_date``, ``last_date``, ``n_dates`` and ``<column>_first`` /
    ``<column>_last`` for every compared column.  Versions are reduced per
    (block, date) before the per-block pick, so a block with many repeated
    rows costs one row per task.
    """
    counts = F.struct(*[F.col(c) for c in REISSUE_COLUMNS])
    versions = (rac.groupBy("h_geocode", "createdate")
                .agg(F.max(counts).alias("counts")))
    dated = F.struct(F.col("createdate"), F.col("counts"))
    blocks = (versions.groupBy("h_geocode")
              .agg(F.count(F.lit(1)).alias("n_dates"),
                   F.min(dated).alias("first"), F.max(dated).alias("last"))
              .where(F.col("n_dates") >= 2))
    return blocks.select(
        "h_geocode",
        F.col("first.createdate").alias("first_date"),
        F.col("last.createdate").alias("last_date"),
        "n_dates",
        *[F.col(f"{edge}.counts.{c}").alias(f"{c}_{edge}")
          for c in REISSUE_COLUMNS for edge in ("first", "last")])
