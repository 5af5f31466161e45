"""Raw delivered lines: scanning, routing, validation and typed parsing.

Flow files (13 fields) and residence files (more than 13) may arrive mixed in
one folder.  Lines are told apart by width, never by file name, and every rule
here is a per-line expression, so these steps are narrow (no shuffle) and run
in the scan's own stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commutelens.bands import (
    AGE,
    BLOCK_LENGTH,
    FEMALE_POSITION,
    GENDER_WIDTH,
    MALE_POSITION,
    OD_COLUMNS,
    OD_WIDTH,
    RAC_COLUMNS,
    BandDimension,
)
from commutelens.functions.text import (
    field,
    field_count,
    first_field,
    is_blank,
    is_header,
    split_fields,
    strip_carriage_return,
    to_count,
)

# Statuses given by a line on its own, in the order they are tested.
LINE_STATUSES = (
    "header", "bad_width", "short_geocode", "truncated_rac", "blank_count",
    "non_numeric_count",
)
# Statuses that need the other lines of the same home block.
BLOCK_STATUSES = ("duplicate_rac", "od_without_rac", "rac_without_od", "ok")
# Line defects that send a line to quarantine.
QUARANTINE_STATUSES = LINE_STATUSES[1:]

# Count fields checked by the audit: flow lines 3-8 (age and earnings bands),
# residence lines 2-7 (age and earnings bands) plus male and female.
OD_AUDITED_POSITIONS = (3, 4, 5, 6, 7, 8)
RAC_AUDITED_POSITIONS = (2, 3, 4, 5, 6, 7, MALE_POSITION, FEMALE_POSITION)


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files from a folder or any Hadoop file system path.

    One row per line: ``file_name`` (the file's base name) and ``value``.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value")))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (every comma-separated field) and ``n_fields``.

    The width is counted from the commas rather than from the array, so a
    width filter that Catalyst pushes towards the scan stays cheap and never
    splits the line.
    """
    return (lines
            .withColumn("fields", split_fields("value"))
            .withColumn("n_fields", field_count("value")))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Remove header lines wherever they occur, judged by their first field."""
    return lines.where(~is_header("value"))


def min_width(lines: DataFrame, width: int = GENDER_WIDTH) -> DataFrame:
    """Keep lines with at least ``width`` fields (by default wide enough to
    hold the male and female counts)."""
    return (lines.withColumn("n_fields", field_count("value"))
            .where(F.col("n_fields") >= width))


def side_of(n_fields: Column) -> Column:
    """``od`` for 13 fields, ``rac`` for more, null for fewer."""
    return (F.when(n_fields == OD_WIDTH, F.lit("od"))
            .when(n_fields > OD_WIDTH, F.lit("rac")))


def route_by_width(lines: DataFrame) -> DataFrame:
    """Tag each line as a flow (``od``) or residence (``rac``) line by its
    field count, dropping lines too short for either."""
    return (lines.withColumn("side", side_of(field_count("value")))
            .where(F.col("side").isNotNull()))


def _positions(side: Column, dim: BandDimension) -> list[Column]:
    return [F.when(side == "od", field("fields", p_od)).otherwise(field("fields", p_rac))
            for p_od, p_rac in zip(dim.od_positions, dim.rac_positions)]


def bands_by_position(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Home block, work block and one dimension's three counts picked by field
    position from non-header lines of 13 or more fields.

    Flow lines: work is field 0, home field 1.  Residence lines: home is field
    0 and there is no work block.  Empty blocks and invalid counts are null.
    """
    parsed = split_lines(drop_headers(lines)).withColumn("side", side_of(F.col("n_fields")))
    side = F.col("side")
    home = F.when(side == "od", field("fields", 1)).otherwise(field("fields", 0))
    work = F.when(side == "od", field("fields", 0))
    bands = _positions(side, dim)
    return (parsed.where(side.isNotNull())
            .select("line_id", "side",
                    F.nullif(home, F.lit("")).alias("home"),
                    F.nullif(work, F.lit("")).alias("work"),
                    *[to_count(b).alias(f"b{i}") for i, b in enumerate(bands, 1)]))


def field_access(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Per line: its field count, its home block by position and one
    dimension's three counts as a list (null for lines under 13 fields)."""
    parsed = split_lines(lines).withColumn("side", side_of(F.col("n_fields")))
    side = F.col("side")
    home = F.when(side == "od", field("fields", 1)).when(side == "rac", field("fields", 0))
    counts = F.when(side.isNotNull(), F.array(*[to_count(b) for b in _positions(side, dim)]))
    return parsed.select("line_id", "n_fields", home.alias("home"), counts.alias("ages" if dim is AGE else "bands"))


def line_bands(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Per line, in one projection and without dropping any: whether it is a
    header, a flow line (13 fields) or a residence line (more), its leading
    field ``f0``, its ``home`` and ``work`` blocks (empty is null) and one
    dimension's three counts ``b1..b3`` (strictly converted, else null).

    Flow lines: work is field 0, home field 1, bands at the flow positions.
    Residence lines: home is field 0, bands at the residence positions.
    """
    parsed = split_lines(lines)
    n = F.col("n_fields")
    is_od = n == OD_WIDTH
    f0 = F.nullif(field("fields", 0), F.lit(""))
    f1 = F.nullif(field("fields", 1), F.lit(""))
    return parsed.select(
        is_header("value").alias("is_header"),
        is_od.alias("is_od"), (n > OD_WIDTH).alias("is_rac"),
        f0.alias("f0"),
        F.when(is_od, f1).otherwise(f0).alias("home"),
        F.when(is_od, f0).alias("work"),
        *[to_count(F.when(is_od, field("fields", po)).otherwise(field("fields", pr))).alias(f"b{i}")
          for i, (po, pr) in enumerate(zip(dim.od_positions, dim.rac_positions), 1)])


def to_count_fields(lines: DataFrame) -> DataFrame:
    """Age and earnings counts (fields 3-8) of every 13-field line as integers."""
    parsed = split_lines(lines).where(F.col("n_fields") == OD_WIDTH)
    return parsed.select("line_id", *[to_count(field("fields", i)).alias(OD_COLUMNS[i])
                                      for i in range(3, 9)])


def scan_csv(lines: DataFrame) -> DataFrame:
    """Flow records of comma-separated text with a header, kept as text.

    Empty lines and header lines (anywhere) are skipped; a carriage return
    ending a line is removed; the 13 columns are taken by position, missing
    and empty fields are null and extra fields are ignored.
    """
    clean = lines.withColumn("value", strip_carriage_return("value"))
    records = split_lines(clean.where((F.col("value") != "") & ~is_header("value")))
    return records.select(
        "line_id",
        *[F.nullif(field("fields", i), F.lit("")).alias(c) for i, c in enumerate(OD_COLUMNS)])


TYPED_TABLE_COLUMNS = {
    "flows": ("line_id",) + OD_COLUMNS,
    "residences": ("line_id",) + RAC_COLUMNS,
    "quarantine": ("line_id", "status", "value"),
}


_TEXT_COLUMNS = ("w_geocode", "h_geocode", "createdate", "status", "value", "table")
TYPED_SCHEMA = ", ".join(
    f"{c} {'string' if c in _TEXT_COLUMNS else 'bigint'}"
    for c in dict.fromkeys(("line_id",) + OD_COLUMNS + RAC_COLUMNS + ("status", "value", "table")))


def typed_records(lines: DataFrame) -> DataFrame:
    """Every non-header line parsed once into one wide record, tagged with
    the ``table`` it belongs to: ``flows`` (13 fields), ``residences`` (more)
    or ``quarantine`` (non-empty, fewer).  Columns of the other tables are
    null; :data:`TYPED_TABLE_COLUMNS` names each table's columns.

    Headers are skipped and a line-ending carriage return removed.  Columns
    are taken by position, counts use the strict conversion, geocodes stay
    text (empty is null), and every row keeps its ``line_id``."""
    stripped = lines.withColumn("value", strip_carriage_return("value")).where(F.col("value") != "")
    parsed = split_lines(drop_headers(stripped))
    n = F.col("n_fields")
    is_od = n == OD_WIDTH
    is_rac = n > OD_WIDTH
    table = (F.when(is_od, F.lit("flows")).when(is_rac, F.lit("residences"))
             .otherwise("quarantine"))
    # Converted column by column, sixty counts make a generated method that Java doesn't compile for its length.
    counts = F.transform("fields", to_count)
    parsed = parsed.withColumns({"od_counts": F.when(is_od, counts), "rac_counts": F.when(is_rac, counts)})
    od_counts = [field("od_counts", i).alias(c) for i, c in enumerate(OD_COLUMNS) if 2 <= i <= 11]
    rac_counts = [field("rac_counts", i).alias(c) for i, c in enumerate(RAC_COLUMNS) if 1 <= i <= 51]
    quarantined = table == "quarantine"
    return parsed.select(
        "line_id",
        F.when(is_od, F.nullif(field("fields", 0), F.lit(""))).alias("w_geocode"),
        F.nullif(F.when(is_od, field("fields", 1)).when(is_rac, field("fields", 0)), F.lit("")).alias("h_geocode"),
        *od_counts, *rac_counts,
        F.when(is_od, field("fields", 12)).when(is_rac, field("fields", 52)).alias("createdate"),
        F.when(quarantined, F.lit("bad_width")).alias("status"),
        F.when(quarantined, F.col("value")).alias("value"),
        table.alias("table"),
    )


def write_typed_tables(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Parse and write the typed flow, residence and quarantine tables in
    one pass over the lines: one dataset under ``path`` partitioned by
    ``table``.  An existing ``path`` is an error unless ``replace`` asks for
    Spark's overwrite; read a table back with :func:`read_typed_table`."""
    mode = "overwrite" if replace else "errorifexists"
    typed_records(lines).write.mode(mode).partitionBy("table").parquet(path)


def read_typed_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table written by :func:`write_typed_tables` (partition pruning
    reads only its folder).  The schema is stated, not inferred, so a table
    without rows reads as empty."""
    return (spark.read.schema(TYPED_SCHEMA).parquet(path).where(F.col("table") == name)
            .select(*TYPED_TABLE_COLUMNS[name]))


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give every line the first defect it has on its own, and its home block.

    Adds ``side`` (``od``/``rac`` by width), ``home`` (field 1 of a flow line,
    field 0 of a residence line) and ``line_status``: one of
    :data:`LINE_STATUSES`, or null for a line that is fine on its own and
    whose final status depends on the other lines of its home block.

    Each audited count is parsed once; the blank test runs only on the rare
    lines whose counts did not all parse.
    """
    parsed = split_lines(lines)
    n = F.col("n_fields")
    is_od = n == OD_WIDTH

    def audited(positions):
        return [field("fields", p) for p in positions]

    od_counts = audited(OD_AUDITED_POSITIONS)
    rac_counts = audited(RAC_AUDITED_POSITIONS)
    f0 = field("fields", 0)
    f1 = field("fields", 1)
    short = F.when(is_od, (F.length(f0) < BLOCK_LENGTH) | (F.length(f1) < BLOCK_LENGTH)) \
        .otherwise(F.length(f0) < BLOCK_LENGTH)
    all_valid = F.when(is_od, _all([to_count(c).isNotNull() for c in od_counts])) \
        .otherwise(_all([to_count(c).isNotNull() for c in rac_counts]))
    blank = F.when(is_od, _any([is_blank(c) for c in od_counts])) \
        .otherwise(_any([is_blank(c) for c in rac_counts]))
    status = (F.when(first_field("value").contains("geocode"), F.lit("header"))
              .when(n < OD_WIDTH, F.lit("bad_width"))
              .when(short, F.lit("short_geocode"))
              .when((n > OD_WIDTH) & (n < GENDER_WIDTH), F.lit("truncated_rac"))
              .when(~all_valid, F.when(blank, F.lit("blank_count")).otherwise(F.lit("non_numeric_count"))))
    return (parsed
            .withColumn("side", side_of(n))
            .withColumn("home", F.when(is_od, f1).otherwise(f0))
            .withColumn("line_status", status))
