"""Lines by the delivery that brought them: audited, and compared with those of the
delivery that it replaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commutelens.operators.in_force import join_in_force
from commutelens.plans.quality import audit_from_counts, audit_line_counts

#: Buckets into which the lines of a delivery are dealt by their text.
BUCKETS = 4096


def with_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every line with the ``delivery_id`` of the logged delivery that brought it:
    the last one of the file sent before the line landed, of several sent at once
    the one with the greatest id.  It is null if there is none."""
    sent = deliveries.groupBy("file_name", "sent_at").agg(F.max("delivery_id").alias("delivery_id"))
    return join_in_force(lines, sent, "file_name", at="landed_at", since="sent_at").drop("sent_at")


def delivery_audit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The input audit counted per logged delivery: ``delivery_id``, ``file_name``,
    ``state``, ``year``, ``status`` and ``n_lines``.

    A delivery without lines has one row with the status ``missing``.  Lines that no
    logged delivery brought are counted per file, without a delivery.  Statuses are
    judged over all lines, as in :func:`~commutelens.plans.quality.input_audit`."""
    keys = ["file_name", "delivery_id"]
    counted = audit_from_counts(audit_line_counts(with_delivery(lines, deliveries), keys), keys)
    known = deliveries.select("delivery_id", F.col("file_name").alias("sent_file"), "state", "year")
    return counted.join(known, "delivery_id", "full").select(
        "delivery_id", F.coalesce("file_name", "sent_file").alias("file_name"), "state", "year",
        F.coalesce("status", F.lit("missing")).alias("status"), F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def redelivery_difference(lines: DataFrame, deliveries: DataFrame, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Compare every re-sent delivery with the one it replaces.

    Lines are compared by their text, wherever they stand; a repeated line counts
    as often as both have it.  Returns ``file_name``, ``delivery_id``,
    ``replaced_id`` and the numbers of lines ``kept``, ``added`` and ``removed``.
    The added and removed lines are written to ``folder/changed_lines``, with
    ``added`` and ``removed`` saying how often.

    Each delivery is first summed up as digests of buckets of its lines.  Buckets
    with equal digests hold the same lines and are only counted; the text of
    others is compared.  Deliveries without lines are left out."""
    spark = lines.sparkSession
    digest = F.xxhash64("value", F.lit(1))
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket")
    landed = with_delivery(lines.select("file_name", "value", "landed_at"), deliveries)
    own = landed.where("delivery_id is not null").select("delivery_id", bucket, "value", digest.alias("digest"))
    own.write.parquet(f"{folder}/lines")
    own = spark.read.schema(own.schema).parquet(f"{folder}/lines")
    # Two sums of 32 bits each for both halves of the digest: they can't overflow.
    halves = [F.sum(F.shiftrightunsigned("digest", 32)), F.sum(F.col("digest").bitwiseAND(0xFFFFFFFF)), F.bit_xor("digest")]
    own.groupBy("delivery_id", "bucket").agg(F.count("*").alias("n"), F.struct(*halves).alias("digest")).write.parquet(f"{folder}/buckets")
    sums = spark.read.parquet(f"{folder}/buckets")

    order = Window.partitionBy("file_name").orderBy("sent_at", "delivery_id")
    arrived = deliveries.join(sums.select("delivery_id").distinct(), "delivery_id", "left_semi")
    pairs = arrived.select("file_name", "delivery_id", F.lag("delivery_id").over(order).alias("replaced_id")).where("replaced_id is not null")

    def both(table: DataFrame) -> DataFrame:
        """Rows of a table for each pair they belong to, as the later or earlier."""
        later = pairs.select("delivery_id", F.col("delivery_id").alias("pair"), F.lit(True).alias("later"))
        earlier = pairs.select(F.col("replaced_id").alias("delivery_id"), F.col("delivery_id").alias("pair"), F.lit(False).alias("later"))
        return table.join(later.union(earlier), "delivery_id").drop("delivery_id")

    def amount(later: bool, n: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.expr(n))), F.lit(0)).cast("bigint")

    compared = both(sums).groupBy("pair", "bucket").agg(
        amount(True, "n").alias("later_n"),
        ((F.count("*") == 2) & F.min("digest").eqNullSafe(F.max("digest")) & (F.min("n") == F.max("n"))).alias("same"),
    )
    compared.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    changed = both(own.select("delivery_id", "bucket", "value")).join(compared.where("not same").select("pair", "bucket"), ["pair", "bucket"], "left_semi")
    counted = changed.groupBy("pair", "value").agg(amount(True, "1").alias("now"), amount(False, "1").alias("before"))
    counted.select(
        F.col("pair").alias("delivery_id"), "value", F.least("now", "before").alias("kept"),
        F.greatest(F.col("now") - F.col("before"), F.lit(0)).cast("bigint").alias("added"),
        F.greatest(F.col("before") - F.col("now"), F.lit(0)).cast("bigint").alias("removed"),
    ).write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    counted.where("added + removed > 0").select("delivery_id", "value", "added", "removed").write.parquet(f"{folder}/changed_lines")

    none = F.lit(0).cast("bigint")
    parts = compared.where("same").select(F.col("pair").alias("delivery_id"), F.col("later_n").alias("kept"), none.alias("added"), none.alias("removed"))
    totals = parts.union(counted.select("delivery_id", "kept", "added", "removed")).groupBy("delivery_id").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in ("kept", "added", "removed")])
    return pairs.join(totals, "delivery_id").select("file_name", "delivery_id", "replaced_id", "kept", "added", "removed")
