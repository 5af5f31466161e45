"""Small hand-checkable inputs built by the tests.

The golden tables hold only the columns the analyses read; other count
columns are filled with zeros when the rows are rendered as raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commutelens.bands import OD_COLUMNS, RAC_COLUMNS

# Residence rows: (h_geocode, CA01, CA02, CA03, CE01, CE02, CE03, male, female)
GOLDEN_RAC = [
    ("420293001011000", 4, 10, 6, 5, 7, 8, 12, 8),   # three flows
    ("420293002002000", 2, 6, 2, 3, 3, 4, 4, 6),     # one flow
    ("421010001001000", 2, 2, 1, 1, 2, 2, 3, 2),     # only a same-tract flow
    ("090010101011000", 2, 2, 1, 1, 3, 1, 2, 3),     # no flows; leading zero
]

# Flow rows: (w_geocode, h_geocode, SA01, SA02, SA03, SE01, SE02, SE03)
GOLDEN_OD = [
    ("420293001011001", "420293001011000", 1, 2, 1, 1, 1, 2),  # same tract, other block
    ("420293002002000", "420293001011000", 2, 5, 3, 3, 3, 4),  # other tract, same county
    ("421010001001000", "420293001011000", 1, 3, 1, 1, 2, 2),  # other county
    ("420293001011000", "420293002002000", 1, 4, 2, 2, 2, 3),  # other tract
    ("421010001001000", "421010001001000", 2, 2, 1, 1, 2, 2),  # same block
    ("420293001011000", "420454001001000", 1, 1, 0, 0, 1, 1),  # home block missing from rac
]

# Expected (commuters, total) per band.
GOLDEN_EXPECTED = {
    "age_global": [(5, 10), (13, 20), (6, 10)],
    "salary_global": [(6, 10), (8, 15), (10, 15)],
    "age_matched": [(4, 8), (12, 18), (6, 9)],
    "salary_matched": [(6, 9), (7, 12), (9, 14)],
}

_OD_SCHEMA = ", ".join(f"{c} {'string' if c in ('w_geocode', 'h_geocode', 'createdate') else 'bigint'}"
                       for c in OD_COLUMNS)
_RAC_SCHEMA = ", ".join(f"{c} {'string' if c in ('h_geocode', 'createdate') else 'bigint'}"
                        for c in RAC_COLUMNS)


def od_frame(spark: SparkSession, rows) -> DataFrame:
    """Full-width flow rows from (w, h, SA01-03, SE01-03) tuples."""
    full = []
    for w, h, a1, a2, a3, e1, e2, e3 in rows:
        s000 = None if None in (a1, a2, a3) else a1 + a2 + a3
        full.append((w, h, s000, a1, a2, a3, e1, e2, e3, 0, 0, 0, "20170919"))
    return spark.createDataFrame(full, _OD_SCHEMA)


def rac_frame(spark: SparkSession, rows) -> DataFrame:
    """Full-width residence rows from (h, CA01-03, CE01-03, male, female)."""
    full = []
    for h, a1, a2, a3, e1, e2, e3, m, f in rows:
        values = {c: 0 for c in RAC_COLUMNS[1:52]}
        values.update(CA01=a1, CA02=a2, CA03=a3, CE01=e1, CE02=e2, CE03=e3, male=m, female=f)
        values["C000"] = None if None in (a1, a2, a3) else a1 + a2 + a3
        full.append((h, *[values[c] for c in RAC_COLUMNS[1:52]], "20170919"))
    return spark.createDataFrame(full, _RAC_SCHEMA)


def _text(v) -> str:
    return "" if v is None else str(v)


def od_line(w, h, a1, a2, a3, e1, e2, e3) -> str:
    """A flow row rendered as a raw 13-field line."""
    return ",".join([w, h, "0", *map(_text, (a1, a2, a3, e1, e2, e3)), "0", "0", "0", "0"])


def rac_line(h, a1, a2, a3, e1, e2, e3, m, f) -> str:
    """A residence row rendered as a raw 42-field line."""
    return ",".join([h, "0", *map(_text, (a1, a2, a3, e1, e2, e3))] + ["0"] * 32 + [_text(m), _text(f)])


# One case of each line defect, appended to the golden lines.
DIRTY_LINES = [
    "w_geocode,h_geocode,x,SA01,SA02,SA03,SE01,SE02,SE03,x,x,x,x",   # header
    "",                                                              # empty line
    "42029,420293001011000" + ",1" * 11,                             # short work geocode
    "420293001011000,42029" + ",1" * 11,                             # short home geocode
    "420299999990001" + ",1" * 11,                                   # 12 fields
    "420299999990002" + ",1" * 40,                                   # 41 fields
    "420299999990003" + ",1" * 40 + ",",                             # blank female count
    "420299999990004,1,x" + ",1" * 39,                               # non-numeric CA01
    "420299999990005" + ",1" * 41,                                   # duplicate residence block
    "420299999990005" + ",2" * 41,
    "420293001011000,420299999990006" + ",1" * 11,                   # two flows, no residence
    "420293002002000,420299999990006" + ",1" * 11,
]


def golden_lines() -> list[str]:
    return ([od_line(*r) for r in GOLDEN_OD] + [rac_line(*r) for r in GOLDEN_RAC] + DIRTY_LINES)


def lines_frame(spark: SparkSession, values: list[str], file_name: str = "mixed.csv") -> DataFrame:
    rows = [(i, file_name, i, v) for i, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
