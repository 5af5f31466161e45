"""What the batches of a stream wrote, and which of them are whole.

A batch writes its output under its number and then names itself published, so
readers never see half a batch, and a batch that runs again after a stop replaces
its own output.  Batches are kept in groups.  The first batch of a group merges
all earlier ones into one table before it writes its own, so reading takes one
merged table and the batches of one group, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches in a group.
GROUP = 50


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as Spark's own file access sees them."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    files, hadoop_path = _hadoop_path(spark, path)
    return files.getFileStatus(hadoop_path).isDirectory()


def _group(batch_id: int) -> int:
    return max(batch_id, 0) // GROUP


def publish(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Name a batch whose output is whole."""
    files, path = _hadoop_path(spark, f"{folder}/published/{_group(batch_id)}/{batch_id}")
    files.create(path, True).close()


def newest_batch(spark: SparkSession, folder: str) -> int:
    """The last published batch."""

    def largest(path: str) -> int:
        files, hadoop_path = _hadoop_path(spark, path)
        return max(int(status.getPath().getName()) for status in files.listStatus(hadoop_path))

    return largest(f"{folder}/published/{largest(f'{folder}/published')}")


def read_changes(spark: SparkSession, folder: str, last: int) -> DataFrame:
    """The merged table and the changes since, up to batch ``last``, with the
    number of each row's ``batch``; merged rows have a smaller one than others."""
    changes = spark.read.parquet(f"{folder}/changes/group={_group(last)}").where(F.col("batch") <= last)
    if _group(last):
        merged = spark.read.parquet(f"{folder}/merged/{_group(last)}").withColumn("batch", F.lit(-2))
        changes = merged.unionByName(changes)
    return changes


def write_changes(changes: DataFrame, folder: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the changes of a batch; the first one of a group first writes what
    ``merge`` makes of all changes before it."""
    if _group(batch_id) > _group(batch_id - 1):
        merge(read_changes(changes.sparkSession, folder, batch_id - 1)).write.mode("overwrite").parquet(f"{folder}/merged/{_group(batch_id)}")
    changes.write.mode("overwrite").parquet(f"{folder}/changes/group={_group(batch_id)}/batch={batch_id}")
