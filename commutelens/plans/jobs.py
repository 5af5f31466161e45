"""Batch jobs over raw delivered lines.

Flow and residence files may arrive mixed in one folder; lines are told apart
by width.  Each job reduces the lines to a few labelled rows and can publish
them as keyed text (``JSON label <TAB> JSON array``) into an output folder that
replaces any earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commutelens.bands import (
    AGE,
    DEFAULT_COUNTY,
    FEMALE_POSITION,
    GENDER_LABEL,
    GENDER_WIDTH,
    MALE_POSITION,
    BandDimension,
)
from commutelens.functions.geo import is_full_block, leaves_tract
from commutelens.functions.text import field, is_header, to_count
from commutelens.plans.commuting import band_rows, commuter_share_global, share_vector
from commutelens.sources.keyed_text import read_keyed_text, write_keyed_text
from commutelens.sources.lines import line_bands, scan_lines, split_lines
from commutelens.sources.tables import read_census_csv


def gender_lines(lines: DataFrame, county: str | None = None) -> DataFrame:
    """Residence lines the gender rules count, as ``(county, male, female)``:
    at least 42 fields, a complete block code (optionally in one county) and
    valid male and female counts."""
    if county is not None:
        lines = lines.where(F.col("value").startswith(county))
    parsed = split_lines(lines)
    male = to_count(field("fields", MALE_POSITION))
    female = to_count(field("fields", FEMALE_POSITION))
    geocode = field("fields", 0)
    return (parsed.where(F.col("n_fields") >= GENDER_WIDTH)
            .select(geocode.alias("geocode"), male.alias("male"), female.alias("female"))
            .where(is_full_block("geocode") & F.col("male").isNotNull() & F.col("female").isNotNull()))


def gender_ratio_job(lines: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Male and female residents of one county from raw lines:
    ``label, male, female``; no row when no line counts."""
    rows = gender_lines(lines, county)
    return (rows.groupBy(F.lit(GENDER_LABEL).alias("label"))
            .agg(F.sum("male").cast("bigint").alias("male"), F.sum("female").cast("bigint").alias("female")))


def valid_line_bands(rows: DataFrame):
    """A line of :func:`line_bands` the matched rules use: a flow or residence
    line whose field 0 has at least 15 characters and whose bands are counts."""
    bands_valid = F.col("b1").isNotNull() & F.col("b2").isNotNull() & F.col("b3").isNotNull()
    return (F.col("is_od") | F.col("is_rac")) & is_full_block("f0") & bands_valid


def line_block_versions(lines: DataFrame, dim: BandDimension = AGE, valid_only: bool = False) -> DataFrame:
    """First step of the per-block counts of raw lines: one row per (home
    block, residence bands ``t1..t3``), flows under null bands, holding
    ``n_od``/``n_rac`` valid flow and residence lines and ``c1..c3`` band
    sums of valid flows leaving the tract.

    A line is valid when its field 0 has at least 15 characters and its
    three bands are counts.  This is a hash aggregation: a block's flows
    collapse to one row per task and its residence lines to one row per
    distinct version.  No filter or union splits the scan, unless
    ``valid_only`` asks for no rows of blocks that only have invalid lines.
    """
    rows = line_bands(lines, dim)
    valid = valid_line_bands(rows)
    if valid_only:
        rows = rows.where(valid)
    flow = valid & F.col("is_od")
    residence = valid & F.col("is_rac")
    leaves = flow & leaves_tract("home", "work")
    return rows.groupBy(
        "home", *[F.when(residence, F.col(f"b{i}")).alias(f"t{i}") for i in (1, 2, 3)]
    ).agg(
        F.sum(F.when(flow, 1).otherwise(0)).cast("bigint").alias("n_od"),
        F.sum(F.when(residence, 1).otherwise(0)).cast("bigint").alias("n_rac"),
        *[F.sum(F.when(leaves, F.col(f"b{i}")).otherwise(0)).cast("bigint").alias(f"c{i}")
          for i in (1, 2, 3)])


def pick_block_counts(versions: DataFrame) -> DataFrame:
    """Second step: one row per home block from its versions — summed line
    counts and commuters, and ``t1..t3`` of its greatest residence version
    (compared band 1, then 2, then 3).  Only the reduced version rows are
    sorted for the pick."""
    picked = F.max(F.when(F.col("n_rac") > 0, F.struct(*[F.col(f"t{i}") for i in (1, 2, 3)])))
    return (versions.groupBy(F.col("home").alias("h_geocode"))
            .agg(F.sum("n_od").cast("bigint").alias("n_od"), F.sum("n_rac").cast("bigint").alias("n_rac"),
                 *[F.sum(f"c{i}").cast("bigint").alias(f"c{i}") for i in (1, 2, 3)],
                 picked.alias("pick"))
            .select("h_geocode", "n_od", "n_rac", "c1", "c2", "c3", "pick.t1", "pick.t2", "pick.t3"))


def line_block_counts(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Per home block, from one scan of raw lines: ``n_od`` and ``n_rac``
    valid flow and residence lines, ``c1..c3`` band sums of its valid flows
    leaving the tract, and ``t1..t3`` of its greatest valid residence line."""
    return pick_block_counts(line_block_versions(lines, dim))


def matched_band_rows(blocks: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Matched shares from per-block counts: ``label, commuters, total,
    share`` over blocks with a residence line and two or more lines; no rows
    when no block is kept."""
    p = dim.name
    kept = blocks.where((F.col("n_rac") >= 1) & (F.col("n_rac") + F.col("n_od") >= 2))
    sums = kept.agg(F.count(F.lit(1)).alias("n_blocks"),
                    *[F.sum(f"c{i}").alias(f"{p}_c{i}") for i in (1, 2, 3)],
                    *[F.sum(f"t{i}").alias(f"{p}_t{i}") for i in (1, 2, 3)])
    return band_rows(sums.where(F.col("n_blocks") > 0), [dim], "c", "t").withColumnRenamed("band", "label")


def commuter_job(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Matched commuter shares from raw lines: ``label, commuters, total, share``.

    Only lines with a complete leading geocode and three valid band counts are
    used; blocks are kept with a residence line and two or more lines in all.
    """
    return matched_band_rows(line_block_counts(lines, dim), dim)


def raw_line_band_sums(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """One row of global sums from raw lines in one scan: ``{dim}_c1..3``
    over flow lines whose home and work are non-empty and leave the tract,
    ``{dim}_t1..3`` over residence lines; headers dropped, invalid counts
    skipped one by one."""
    rows = line_bands(lines.where(~is_header("value")), dim)
    leaves = F.col("is_od") & leaves_tract("home", "work")
    p = dim.name
    return rows.agg(
        *[F.sum(F.when(leaves, F.col(f"b{i}"))).alias(f"{p}_c{i}") for i in (1, 2, 3)],
        *[F.sum(F.when(F.col("is_rac"), F.col(f"b{i}"))).alias(f"{p}_t{i}") for i in (1, 2, 3)])


def raw_line_shares(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Global shares from raw lines as one record ``share_1..share_3``.

    Headers are dropped wherever they occur; flows count when home and work
    are non-empty and leave the tract; every residence line adds to the
    totals; invalid counts are skipped one by one.
    """
    return share_vector(raw_line_band_rows(lines, dim), dim)


def raw_line_band_rows(lines: DataFrame, dim: BandDimension = AGE) -> DataFrame:
    """Global shares from raw lines as band rows ``band, commuters, total,
    share`` (always three)."""
    return band_rows(raw_line_band_sums(lines, dim), [dim], "c", "t")


def csv_file_shares(spark: SparkSession, od_path: str, rac_path: str,
                    dim: BandDimension = AGE) -> DataFrame:
    """Global shares as one record ``share_1..share_3`` from flow and
    residence files with a header row; columns are read as text by name and
    counts converted strictly, never inferred."""
    od = read_census_csv(spark, od_path, "od_main")
    rac = read_census_csv(spark, rac_path, "rac")
    return share_vector(commuter_share_global(od, rac, dim), dim)


def text_file_shares(spark: SparkSession, paths: str | list[str], dim: BandDimension = AGE) -> DataFrame:
    """Global shares as one record from flow and residence files read as raw
    text lines (any mix, headers anywhere)."""
    return raw_line_shares(scan_lines(spark, paths), dim)


def publish_keyed_text(result: DataFrame, key: str, values: list[str], out_dir: str) -> DataFrame:
    """Write a small job result as keyed text part files straight into
    ``out_dir``, replacing what the folder held, and return the written rows."""
    result = result.select(key, *values)
    write_keyed_text(result, key, values, out_dir)
    return read_keyed_text(result.sparkSession, out_dir, result.schema)


def _check_apart(input_path: str, output_path: str) -> None:
    """The output folder is replaced, so the input must not lie in it."""
    if f"{input_path.rstrip('/')}/".startswith(f"{output_path.rstrip('/')}/"):
        raise ValueError(f"the output folder {output_path} would replace the input {input_path}")


def run_gender_ratio_job(spark: SparkSession, input_path: str, output_path: str,
                         county: str = DEFAULT_COUNTY) -> DataFrame:
    """Read delivered text from ``input_path`` and publish the county's
    ``[male, female]`` under the gender label into ``output_path``."""
    _check_apart(input_path, output_path)
    result = gender_ratio_job(scan_lines(spark, input_path), county)
    return publish_keyed_text(result, "label", ["male", "female"], output_path)


def run_commuter_job(spark: SparkSession, input_path: str, output_path: str,
                     dim: BandDimension = AGE) -> DataFrame:
    """Read mixed flow and residence text from ``input_path`` and publish
    ``[commuters, total, share]`` per band into ``output_path``."""
    _check_apart(input_path, output_path)
    result = commuter_job(scan_lines(spark, input_path), dim)
    return publish_keyed_text(result, "label", ["commuters", "total", "share"], output_path)
