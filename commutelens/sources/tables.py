"""Typed census tables.

The tables are Parquet; Spark prunes columns and pushes filters into the scan,
so callers select only what they use.  Comma-separated deliveries can be read
with :func:`read_census_csv`, which never infers types: geocodes such as
``090010101011000`` would otherwise become numbers and lose their leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commutelens.bands import HEADER_MARK, OD_COLUMNS, OD_COUNT_COLUMNS, RAC_COLUMNS, RAC_COUNT_COLUMNS
from commutelens.functions.text import strip_carriage_return, to_count

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_od_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination flows: one row per (work block, home block) as delivered."""
    return spark.read.parquet(table_path(data_dir, "od_main"))


def read_rac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence-area counts: one row per home block as delivered."""
    return spark.read.parquet(table_path(data_dir, "rac"))


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the delivered files with its file, position and landing time."""
    return spark.read.parquet(table_path(data_dir, "landed_lines"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of sent files: one row per delivery."""
    return spark.read.parquet(table_path(data_dir, "deliveries"))


def read_census_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read ``od_main`` or ``rac`` comma-separated files with a header row.

    Columns are found by their names in the header, in any order and among
    others; a missing or repeated name is an error, and so are files whose
    headers differ.  Everything is read as text, quotes have no meaning, header
    lines repeated inside concatenated files are dropped, and counts are
    converted with the strict :func:`~commutelens.functions.text.to_count`.
    """
    columns, counts = {
        "od_main": (OD_COLUMNS, OD_COUNT_COLUMNS),
        "rac": (RAC_COLUMNS, RAC_COUNT_COLUMNS),
    }[table]
    first = spark.read.text(path).where(F.col("value").contains(HEADER_MARK)).select(strip_carriage_return("value")).first()
    names = first[0].split(",") if first else []
    wrong = [c for c in columns if names.count(c) != 1]
    if wrong:
        raise ValueError(f"{table} files need a header that names each column once; wrong: {', '.join(wrong)}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    raw = (spark.read.schema(schema)
           .option("header", True)
           .option("enforceSchema", False)
           .option("quote", "")
           .csv(path))
    return (raw
            .where(~F.coalesce(F.col(columns[0]).contains(HEADER_MARK), F.lit(False)))
            .select(*[to_count(c).alias(c) if c in counts else strip_carriage_return(c).alias(c)
                      for c in columns]))
