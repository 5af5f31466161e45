"""The landing folder as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commutelens.sources.tables import LANDED_LINES_SCHEMA
from commutelens.streaming.batches import is_directory


def landed_line_stream(spark: SparkSession, path: str, file_pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of landed lines arriving in ``path``.

    ``file_pattern`` restricts the files read (a glob on the file name);
    ``max_files_per_trigger`` bounds each micro-batch.  Files are taken in the
    order they land.  The schema is fixed, never inferred.
    """
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_table_stream(spark: SparkSession, table_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed-lines table kept either as a folder of Parquet files
    (new files are picked up as they land) or as a single Parquet file (read
    through its parent folder, restricted to that file name)."""
    if is_directory(spark, table_path):
        return landed_line_stream(spark, table_path, max_files_per_trigger=max_files_per_trigger)
    parent, name = table_path.rstrip("/").rsplit("/", 1)
    pattern = "".join("\\" + ch if ch in "[]{}*?\\" else ch for ch in name)
    return landed_line_stream(spark, parent, file_pattern=pattern,
                              max_files_per_trigger=max_files_per_trigger)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish,
    raising its failure if it had one."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
