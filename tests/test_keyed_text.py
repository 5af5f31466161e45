"""Keyed text output: format, round trip, and replacement of earlier output."""

from __future__ import annotations

import glob

import pytest

from commutelens import SALARY
from commutelens.plans.commuting import commuter_share_matched
from commutelens.plans.jobs import publish_keyed_text, run_commuter_job
from commutelens.sources.keyed_text import (
    json_double,
    keyed_text_lines,
    parse_keyed_text_line,
    write_keyed_text,
)

from fixtures import GOLDEN_OD, GOLDEN_RAC, od_frame, rac_frame


def test_format(spark):
    df = spark.createDataFrame(
        [("a", 1, 2, 0.5), ("b", 3, 0, None), ("c", 1, 1, 1.0), ("d", 1, 100000, 1e-05),
         ('q"uote', 2, 3, 2 / 3)],
        "band string, commuters bigint, total bigint, share double")
    got = {r["line"] for r in keyed_text_lines(df, "band", ["commuters", "total", "share"]).collect()}
    assert got == {'"a"\t[1, 2, 0.5]', '"b"\t[3, 0, null]', '"c"\t[1, 1, 1.0]',
                   '"d"\t[1, 100000, 0.00001]', '"q\\"uote"\t[2, 3, 0.6666666666666666]'}


def test_round_trip_and_overwrite(spark, scratch):
    od, rac = od_frame(spark, GOLDEN_OD), rac_frame(spark, GOLDEN_RAC)
    result = commuter_share_matched(od, rac, SALARY)
    out = f"{scratch}/salary"
    for _ in range(2):
        write_keyed_text(result, "band", ["commuters", "total", "share"], out)
    text = [line for part in sorted(glob.glob(f"{out}/part-*")) for line in open(part).read().splitlines()]
    decoded = dict(parse_keyed_text_line(line) for line in text)
    assert len(text) == 3
    assert decoded["Salary Range 1"][:2] == [6, 9]
    assert decoded["Salary Range 3"][2] == 9 / 14


def test_publish_returns_written_rows(spark, scratch):
    od, rac = od_frame(spark, GOLDEN_OD), rac_frame(spark, GOLDEN_RAC)
    result = commuter_share_matched(od, rac, SALARY).withColumnRenamed("band", "label")
    saved = publish_keyed_text(result, "label", ["commuters", "total", "share"], f"{scratch}/out")
    assert sorted(saved.collect()) == sorted(result.collect())
    assert spark.read.text(f"{scratch}/out").count() == 3


def test_output_never_replaces_the_input(spark, scratch):
    for target in (scratch, f"{scratch}/in"):
        with pytest.raises(ValueError):
            run_commuter_job(spark, f"{scratch}/in", target)


def test_json_double_matches_shortest_round_trip(spark):
    import random
    import struct

    import numpy as np
    from pyspark.sql import functions as F

    rng = random.Random(11)
    values = [0.5, 1.0, 0.0, -0.0, 1e-05, 2 / 3, 1e22, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    values += [rng.random() for _ in range(300)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(300)]
    values = [v for v in values if np.isfinite(v)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(json_double(F.col("x"))).collect()]
    expected = [np.format_float_positional(v, unique=True, trim="0") for v in values] + ["null", "null"]
    assert got == expected
