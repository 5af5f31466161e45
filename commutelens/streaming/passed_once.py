"""Delivered lines passed on once, although files are sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commutelens.operators.in_force import join_in_force
from commutelens.streaming.batches import newest_batch, publish, read_changes, write_changes
from commutelens.streaming.running import start_batches

LINE = ["file_name", "line_no", "value"]


def _with_firsts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with ``first_at``, when the first line of their file landed."""
    timed = join_in_force(lines, files, "file_name", at="landed_at", since="first_at")
    # A line from before the first one taken in is in time.
    return timed.withColumn("first_at", F.coalesce("first_at", "landed_at"))


def start_new_lines(lines: DataFrame, out_dir: str, days: int = 14, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append every delivered line to a table once, as lines land.

    Lines with the same file name, line number and text are copies of one line.
    A line is late if it lands more than ``days`` days after the first line of its
    file; late lines go to a table of their own and never count as new.  Read the
    tables with :func:`new_lines` and :func:`late_lines`.

    Lines are to come in the order in which they landed.  The stream remembers when
    each file's first line landed, and the single lines of a file until its days are
    over.  A batch that runs again after a stop replaces what it wrote, so no line is
    repeated or skipped."""
    length = F.expr(f"INTERVAL '{days * 24}' HOUR")

    def is_open(now: Column) -> Column:
        return F.col("first_at") + length >= now

    def merge_files(changes: DataFrame) -> DataFrame:
        return changes.groupBy("file_name").agg(F.min("first_at").alias("first_at"))

    def merge_lines(changes: DataFrame) -> DataFrame:
        """The lines of files that were open when the last line landed."""
        latest = changes.agg(F.max("landed_at")).first()[0]
        return changes.drop("batch").where(is_open(F.lit(latest)))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*LINE, "landed_at")
        firsts = batch.groupBy("file_name").agg(F.min("landed_at").alias("first_at"))
        if batch_id >= 0:
            known = merge_files(read_changes(spark, f"{out_dir}/files", batch_id - 1))
            firsts = firsts.join(known.select("file_name"), "file_name", "left_anti")
        write_changes(firsts, f"{out_dir}/files", batch_id, merge_files)
        timed = _with_firsts(batch, merge_files(read_changes(spark, f"{out_dir}/files", batch_id)))
        late = F.col("landed_at") > F.col("first_at") + length
        timed.where(late).drop("first_at").write.mode("overwrite").parquet(f"{out_dir}/late_lines/batch={batch_id}")
        new = timed.where(~late).groupBy(*LINE).agg(F.min("landed_at").alias("landed_at"), F.min("first_at").alias("first_at"))
        if batch_id >= 0:
            seen = read_changes(spark, f"{out_dir}/lines", batch_id - 1).select(*LINE)
            new = new.join(seen, LINE, "left_anti")
        write_changes(new, f"{out_dir}/lines", batch_id, merge_lines)
        publish(spark, out_dir, batch_id)

    write(lines.sparkSession.createDataFrame([], lines.schema), -1)
    return start_batches(lines, write, out_dir, available_now, processing_time)


def _published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/{table}")
    return rows.where(F.col("batch") <= newest_batch(spark, out_dir)).select(*LINE, "landed_at")


def new_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_name``, ``line_no``, ``value`` and ``landed_at`` of every line that
    came in time, each once, as it landed first."""
    return _published(spark, out_dir, "lines/changes")


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines that landed after the days of their file, copies included."""
    return _published(spark, out_dir, "late_lines")
