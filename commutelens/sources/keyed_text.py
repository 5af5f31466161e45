"""Keyed text output: one line per result row, ``JSON key <TAB> JSON value``.

This is the output format of the batch jobs: the key is the row's label as a
JSON string and the value a JSON array such as ``[commuters, total, share]``.
Integers are written without a decimal point, and a share as the shortest
decimal that reads back as the same double, never with an exponent.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _shortest_scientific(x: Column) -> Column:
    """``x`` in scientific notation with the fewest significant digits
    (1 to 17) that parse back to exactly the same double."""
    candidates = []
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits - 1}e", x)
        candidates.append(F.when(text.cast("double") == x, text))
    return F.coalesce(*candidates)


def _positional(sci: Column) -> Column:
    """Render ``d.ddde±XX`` positionally: at least one digit after the point."""
    pattern = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    digits = F.concat(F.regexp_extract(sci, pattern, 2), F.regexp_extract(sci, pattern, 3))
    exponent = F.regexp_extract(sci, pattern, 4).cast("int")
    n = F.length(digits)
    whole_digits = exponent + 1
    positive = F.concat(
        F.rpad(digits, F.greatest(whole_digits, n), F.lit("0")).substr(F.lit(1), whole_digits),
        F.lit("."),
        F.when(n > whole_digits, digits.substr(whole_digits + 1, n)).otherwise(F.lit("0")))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.concat(sign, F.when(exponent >= 0, positive).otherwise(negative))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def json_double(x: Column) -> Column:
    """A double as a JSON number: the shortest decimal that reads back as
    the same value, at least one digit after the point, never an exponent;
    ``null`` for missing or non-finite values.  Evaluated in the JVM."""
    return F.when(_finite(x), _positional(_shortest_scientific(x))).otherwise(F.lit("null"))


def json_string(col: Column) -> Column:
    """A string column as a JSON string literal, escaped by the JVM."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def keyed_text_lines(result: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Render ``result`` as keyed text lines in a single ``line`` column.

    Doubles are formatted in two projections: the shortest scientific form
    is found once per value, then laid out positionally, which keeps the
    generated code small.
    """
    types = dict(result.dtypes)
    doubles = [v for v in values if types[v] in ("double", "float")]
    staged = result.select(
        F.col(key).alias("_key"),
        *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)],
        *[F.when(_finite(F.col(v)), _shortest_scientific(F.col(v))).alias(f"_sci{values.index(v)}")
          for v in doubles])
    rendered = []
    for i, v in enumerate(values):
        if v in doubles:
            sci = F.col(f"_sci{i}")
            rendered.append(F.when(sci.isNotNull(), _positional(sci)).otherwise(F.lit("null")))
        else:
            rendered.append(F.coalesce(F.col(f"_v{i}").cast("string"), F.lit("null")))
    parts = [rendered[0]]
    for r in rendered[1:]:
        parts += [F.lit(", "), r]
    line = F.concat(json_string(F.col("_key")), F.lit("\t["), *parts, F.lit("]"))
    return staged.select(line.alias("line"))


def write_keyed_text(result: DataFrame, key: str, values: list[str], path: str) -> None:
    """Write ``result`` as keyed text part files into the folder ``path``.

    The folder is the job's output and is replaced: Spark's overwrite mode
    removes an earlier output of the same name, and its commit protocol
    publishes the part files only when the job succeeds, so a rerun after a
    stop leaves exactly one complete set of lines.  Give it a folder that
    holds nothing but this output.
    """
    keyed_text_lines(result, key, values).write.mode("overwrite").text(path)


def read_keyed_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a folder written by :func:`write_keyed_text`; ``schema``
    names the key and then the values, with their types."""
    parts = F.split("value", "\t", 2)
    key = F.get(F.from_json(F.concat(F.lit("["), parts[0], F.lit("]")), "array<string>"), 0)
    values = F.from_json(parts[1], "array<string>")
    columns = [key, *[F.get(values, i) for i in range(len(schema) - 1)]]
    return spark.read.text(path).select(
        *[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema)])


def parse_keyed_text_line(line: str) -> tuple:
    """Decode one keyed text line into ``(key, value)``."""
    key, value = line.split("\t", 1)
    return json.loads(key), json.loads(value)
