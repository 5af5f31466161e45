"""Delivered files as a whole: contradictory counts, files read by their
headers, re-sent deliveries merged, and tables split into files per state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commutelens.bands import FEMALE_POSITION, MALE_POSITION, OD_COLUMNS, OD_WIDTH, RAC_COLUMNS
from commutelens.functions.geo import is_full_block, state_of
from commutelens.functions.text import field, split_fields, strip_carriage_return, to_count
from commutelens.plans.quality import clean_lines
from commutelens.sources.lines import side_of, split_lines, write_typed_tables

#: Counts that add up to a line's total, by rule: for flow and residence lines
#: the total's position and the positions of its parts.
OD_SUMS = {"age": (2, (3, 4, 5)), "earnings": (2, (6, 7, 8))}
RAC_SUMS = {"age": (1, (2, 3, 4)), "earnings": (1, (5, 6, 7)), "gender": (1, (MALE_POSITION, FEMALE_POSITION))}

#: Files whose column places are sent to every task; each takes a few hundred bytes.
SENT_FILES = 100_000

#: Shares into which the rows of a state are dealt before they are written.
SHARES = 32


def inconsistent_counts(lines: DataFrame) -> DataFrame:
    """Lines whose counts are well formed but don't add up: one row per line and
    broken rule, with the ``stated`` total and the sum that was ``found``.

    A rule is checked only if the total and all its parts are counts.  ``found`` is
    null if the sum takes more than 64 bits."""
    parsed = split_lines(lines).withColumn("side", side_of(F.col("n_fields")))

    def check(rule: str) -> Column:
        sides = []
        for side, sums in (("od", OD_SUMS), ("rac", RAC_SUMS)):
            if rule in sums:
                total, parts = sums[rule]
                # Two counts near the limit of 64 bits have a sum beyond it.
                counts = [to_count(field("fields", p)).cast("decimal(20,0)") for p in parts]
                stated, found = to_count(field("fields", total)), sum(counts[1:], counts[0])
                sides.append((side, F.struct(F.lit(rule).alias("rule"), stated.alias("stated"), found.alias("found"))))
        chosen = F.when(F.col("side") == sides[0][0], sides[0][1])
        for side, value in sides[1:]:
            chosen = chosen.when(F.col("side") == side, value)
        return chosen

    checks = parsed.select("line_id", "file_name", "line_no", F.explode(F.array(*[check(rule) for rule in RAC_SUMS])).alias("x"))
    return checks.where("x.stated <> x.found").select(
        "line_id", "file_name", "line_no", "x.rule", "x.stated", F.col("x.found").try_cast("bigint").alias("found"))


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("value", strip_carriage_return("value")).withColumn("fields", split_fields("value"))


def file_headers(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per delivered file its header's ``names`` and, if the file can't be read
    by them, the ``reason``: ``no_header``, ``headers_differ`` or
    ``columns_missing_or_repeated``."""
    header = F.when(F.array_contains("fields", "h_geocode"), F.col("value"))
    files = _fields(lines).groupBy("file_name").agg(F.min(header).alias("first"), F.max(header).alias("last"))
    names = split_fields("first")
    wanted = F.array(*[F.lit(c) for c in columns])
    known = F.filter(names, lambda name: F.array_contains(wanted, name))
    whole = (F.size(known) == len(columns)) & (F.size(F.array_distinct(known)) == len(columns))
    return files.select("file_name", names.alias("names"), F.when(F.col("first").isNull(), "no_header")
                        .when(F.col("first") != F.col("last"), "headers_differ")
                        .when(~whole, "columns_missing_or_repeated").alias("reason"))


def read_by_header(lines: DataFrame, columns: tuple[str, ...], headers: DataFrame) -> DataFrame:
    """Typed rows of delivered lines, each column found by its name in the
    file's header; rejected files give no rows.

    ``headers`` is what :func:`file_headers` returned for these lines, as a written
    table.  Up to :data:`SENT_FILES` files go to every task, so that the lines stay
    where they are; beyond that, lines and headers meet by file name."""
    files = headers.where("reason is null").select("file_name", "names")
    rows = _fields(lines).where((F.col("value") != "") & ~F.array_contains("fields", "h_geocode"))
    # The places are looked up once per file.
    places = files.select("file_name", F.array(*[F.array_position("names", c) - 1 for c in columns]).alias("places"))
    placed = rows.join(F.broadcast(places) if places.count() <= SENT_FILES else places, "file_name")

    def column(at: int, name: str) -> Column:
        text = F.get("fields", F.get("places", at).cast("int"))
        return (F.nullif(text, F.lit("")) if name.endswith("geocode") or name == "createdate" else to_count(text)).alias(name)

    return placed.select("line_id", *[column(at, name) for at, name in enumerate(columns)])


def load_by_header(lines: DataFrame, folder: str) -> None:
    """Write ``residences``, ``flows``, ``headers`` and ``rejected`` (files with
    the reason) below ``folder``, replacing earlier tables of these names.  Files whose name
    starts with ``rac_`` hold residences, those with ``od_`` flows."""
    rejected = []
    for name, prefix, columns in (("residences", "rac_", RAC_COLUMNS), ("flows", "od_", OD_COLUMNS)):
        own = lines.where(F.col("file_name").startswith(prefix))
        file_headers(own, columns).write.mode("overwrite").parquet(f"{folder}/headers/{name}")
        headers = lines.sparkSession.read.parquet(f"{folder}/headers/{name}")
        read_by_header(own, columns, headers).write.mode("overwrite").parquet(f"{folder}/{name}")
        rejected.append(headers.where("reason is not null").select("file_name", "reason"))
    rejected[0].union(rejected[1]).write.mode("overwrite").parquet(f"{folder}/rejected")


def current_lines(lines: DataFrame) -> DataFrame:
    """Clean delivered lines without those that later ones replace.

    Of lines sent again under the same file name and line number the last landed
    stays, then of residence lines of one home block the one with the latest
    createdate; ties go to the line landed last, then to the greatest
    ``line_id``.  Flows between the same blocks all stay."""
    order = ["landed_at", "line_id", "value"]
    clean = clean_lines(lines).withColumn("value", strip_carriage_return("value"))
    last = clean.groupBy("file_name", "line_no").agg(F.max(F.struct(*order)).alias("x")).select("x.*")
    parsed = split_lines(last)
    is_rac = F.col("n_fields") > OD_WIDTH
    issued = F.when(is_rac, F.coalesce(field("fields", len(RAC_COLUMNS) - 1), F.lit(""))).alias("issued")
    keys = F.when(is_rac, field("fields", 0)).alias("home"), F.when(~is_rac, F.col("line_id")).alias("flow")
    return parsed.groupBy(*keys).agg(F.max(F.struct(issued, *order)).alias("x")).select("x.line_id", "x.value")


def merge_deliveries(lines: DataFrame, folder: str) -> None:
    """Write the current flow and residence tables (see :func:`current_lines`)
    to ``folder``, replacing earlier ones; read them back with
    :func:`~commutelens.sources.lines.read_typed_table`."""
    write_typed_tables(current_lines(lines), folder, replace=True)


def _in_even_parts(table: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys together, in parts of bounded size.

    A task sorts its rows by folder before it writes them. Without this it would
    sort all that it reads, however much that is. Shares let Spark divide a state that
    one input file holds alone."""
    share = F.pmod(F.xxhash64(*table.columns), F.lit(SHARES))
    return table.withColumn("share", share).hint("rebalance", *keys, "share").drop("share")


def export_state_files(od: DataFrame, rac: DataFrame, folder: str) -> DataFrame:
    """Write both tables as comma-separated files with headers, apart by kind
    and state, below ``folder``, replacing earlier output there.

    ``residences/kind=rac`` has residences by home state; in ``flows``,
    ``kind=od_main`` has flows within a state and ``kind=od_aux`` those into a
    state from others.  Rows with a code too short for a census block go to
    ``state=unknown``.  Returns rows and workers per state and kind."""
    home, work = state_of("h_geocode"), state_of("w_geocode")
    sure = is_full_block("h_geocode") & is_full_block("w_geocode")
    flows = od.withColumns({
        "kind": F.when(sure & (home != work), "od_aux").otherwise("od_main"),
        "state": F.when(sure, work).otherwise("unknown"),
    })
    residences = rac.withColumns({"kind": F.lit("rac"), "state": F.when(is_full_block("h_geocode"), home).otherwise("unknown")})
    counts = []
    for name, table, workers in (("flows", flows, "S000"), ("residences", residences, "C000")):
        _in_even_parts(table, "kind", "state").write.mode("overwrite").partitionBy("kind", "state").option("header", True).csv(f"{folder}/{name}")
        counts.append(table.groupBy("state", "kind").agg(
            F.count("*").alias("n_rows"), F.coalesce(F.sum(workers), F.lit(0)).cast("bigint").alias("workers")))
    return counts[0].union(counts[1])
