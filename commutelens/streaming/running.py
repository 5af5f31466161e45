"""Streaming queries over landed lines.

Every query keeps its running state in Spark's state store under its
checkpoint folder, so a restart after a stop resumes from the last committed
micro-batch and neither loses nor double counts lines.  Small
aggregates (table-wide sums, counties) run in complete mode and write each new
result under its batch id before they
name it the current one, so a reader (:func:`read_result`) always finds a whole
result; re-running a batch after a failure rewrites that batch's result.  Queries
with a row per home block write only the rows that a batch changed; their totals
are derived from the newest rows when asked for (:func:`audit_result`,
:func:`matched_result`), on any schedule; older changes are merged now and then
(see :mod:`commutelens.streaming.batches`).  The typed load writes each micro-batch under its own batch
id, overwriting only that batch's folder, which makes it exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commutelens.bands import AGE, BandDimension
from commutelens.functions.geo import county_of
from commutelens.functions.ratio import safe_ratio
from commutelens.plans.commuting import band_rows
from commutelens.plans.jobs import (
    gender_lines,
    line_block_versions,
    matched_band_rows,
    pick_block_counts,
    raw_line_band_sums,
)
from commutelens.plans.quality import audit_from_counts, audit_line_counts
from commutelens.sources.lines import typed_records
from commutelens.streaming.batches import newest_batch, publish, read_changes, write_changes

#: What the rows that streams keep for each home block are told apart by.
AUDIT_KEYS = ["line_status", "home"]
VERSION_KEYS = ["home", "t1", "t2", "t3"]


def _start(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
           finish: Callable[[DataFrame], DataFrame], out_dir: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    """Keep ``aggregate(lines)`` as state and publish ``finish`` of it after
    every batch.  The result over no lines is published before the first one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{out_dir}/results/{batch_id}")
        publish(batch.sparkSession, out_dir, batch_id)

    write(aggregate(lines.sparkSession.createDataFrame([], lines.schema)), -1)
    return start_batches(aggregate(lines), write, out_dir, available_now, processing_time, mode="complete")


def _start_changes(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: list[str], out_dir: str,
                   available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Keep ``aggregate(lines)`` as state, one row for each value of ``keys``, and
    write the rows that each batch changed."""
    changes = aggregate(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, out_dir, batch_id, lambda earlier: _newest(earlier, keys))
        publish(batch.sparkSession, out_dir, batch_id)

    write(lines.sparkSession.createDataFrame([], changes.schema), -1)
    return start_batches(changes, write, out_dir, available_now, processing_time, mode="update")


def _newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each value of ``keys`` with what the last batch that changed it wrote."""
    values = F.struct(*[c for c in changes.columns if c not in (*keys, "batch")])
    return changes.groupBy(*keys).agg(F.max_by(values, "batch").alias("newest")).select(*keys, "newest.*")


def _current(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    return _newest(read_changes(spark, out_dir, newest_batch(spark, out_dir)), keys)


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str, available_now: bool,
                  processing_time: str | None, mode: str = "append") -> StreamingQuery:
    """Start a stream that hands each batch and its number to ``write``."""
    writer = (rows.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest whole result that a stream published to ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/results/{newest_batch(spark, out_dir)}")


def start_global_shares(lines: DataFrame, out_dir: str, dim: BandDimension = AGE,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Running global shares: six running sums in state, three band rows
    (``band, commuters, total, share``) republished after every batch.

    Line rules as :func:`~commutelens.plans.jobs.raw_line_band_sums`.
    """
    return _start(lines, lambda x: raw_line_band_sums(x, dim), lambda sums: band_rows(sums, [dim], "c", "t"),
                  out_dir, available_now, processing_time)


def county_gender_sums(lines: DataFrame) -> DataFrame:
    """Male and female sums per county over the lines the gender rules count."""
    return (gender_lines(lines).groupBy(county_of("geocode").alias("county"))
            .agg(F.sum("male").cast("bigint").alias("male"), F.sum("female").cast("bigint").alias("female")))


def start_county_gender(lines: DataFrame, out_dir: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Running male and female totals per county, republished with their
    ratio."""
    return _start(lines, county_gender_sums, lambda sums: sums.withColumn("ratio", safe_ratio("male", "female")),
                  out_dir, available_now, processing_time)


def start_input_audit(lines: DataFrame, out_dir: str, available_now: bool = True,
                      processing_time: str | None = None, by_file: bool = False) -> StreamingQuery:
    """Keep the input audit current as lines land (per delivered file with
    ``by_file``).

    State holds one row per home block (its clean flow and residence line
    counts, per file with ``by_file``) plus one per line defect.  A late line can
    change a block's status, so statuses are derived by :func:`audit_result`.
    """
    keys = ["file_name"] if by_file else []
    return _start_changes(lines, lambda x: audit_line_counts(x, keys), [*keys, *AUDIT_KEYS], out_dir, available_now, processing_time)


def audit_result(spark: SparkSession, out_dir: str, by_file: bool = False) -> DataFrame:
    """The audit of all lines that :func:`start_input_audit` has taken in."""
    keys = ["file_name"] if by_file else []
    return audit_from_counts(_current(spark, out_dir, [*keys, *AUDIT_KEYS]), keys)


def start_matched_shares(lines: DataFrame, out_dir: str, dim: BandDimension = AGE,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Matched shares as lines land, with per-block state.

    The state is the hash-aggregated (home block, residence version) counts
    of :func:`~commutelens.plans.jobs.line_block_versions`, without the lines
    that never count.  A late line may change a block's residents or whether it
    is kept, so the shares are derived by :func:`matched_result`.
    """
    return _start_changes(lines, lambda x: line_block_versions(x, dim, valid_only=True), VERSION_KEYS,
                          out_dir, available_now, processing_time)


def matched_result(spark: SparkSession, out_dir: str, dim: BandDimension = AGE) -> DataFrame:
    """The matched shares (``label, commuters, total, share``) of all lines that
    :func:`start_matched_shares` has taken in."""
    versions = _current(spark, out_dir, VERSION_KEYS)
    return matched_band_rows(pick_block_counts(versions), dim)


def start_typed_load(lines: DataFrame, out_dir: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Parse landing lines into typed flow, residence and quarantine tables.

    Each micro-batch is parsed once and written to ``out_dir/tables`` under
    ``batch_id=<n>``, partitioned by table, with overwrite mode for that batch
    folder only: a batch re-run after a failure replaces its own output, so
    every line is written exactly once and none is skipped.  Read a table
    with :func:`~commutelens.sources.lines.read_typed_table`.
    """
    tables = f"{out_dir}/tables"

    def write(batch: DataFrame, batch_id: int) -> None:
        (typed_records(batch).write.mode("overwrite").partitionBy("table")
         .parquet(f"{tables}/batch_id={batch_id}"))

    typed_records(lines.sparkSession.createDataFrame([], lines.schema)).write.mode("ignore").partitionBy("table").parquet(tables)
    return start_batches(lines, write, out_dir, available_now, processing_time)
