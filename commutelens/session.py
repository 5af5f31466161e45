"""The shared work folder of a session.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``, which must be on a
file system every executor can reach.  Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate output (``spark.checkpoint.dir``).

    A local session without the setting gets a new temporary folder,
    registered as its checkpoint folder (the setting itself cannot change
    while the session runs).  Elsewhere the setting is
    required, since a machine-local folder is not visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    try:
        context = spark.sparkContext
    except NotImplementedError:
        # Spark Connect: only the configuration can name the folder.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
    base = context.getCheckpointDir()
    if not base:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="commutelens-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{shared_folder(spark)}/commutelens/{name}-{uuid.uuid4().hex}"
