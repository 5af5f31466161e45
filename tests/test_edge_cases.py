"""Edge cases of the share rules: empty inputs, zero totals, repeated and
re-issued residence rows, nulls and short geocodes."""

from __future__ import annotations

from commutelens import AGE
from commutelens.plans.commuting import commuter_share_global, commuter_share_matched, share_vector

from fixtures import od_frame, rac_frame

HOME = "420293001011000"
OTHER_TRACT = "420293002002000"


def _rows(df):
    return {r["band"]: (r["commuters"], r["total"], r["share"]) for r in df.collect()}


def test_nothing_survives(spark):
    od = od_frame(spark, [])
    rac = rac_frame(spark, [])
    assert commuter_share_matched(od, rac, AGE).count() == 0
    g = _rows(commuter_share_global(od, rac, AGE))
    assert g == {label: (0, 0, None) for label in AGE.labels}
    vector = share_vector(commuter_share_matched(od, rac, AGE), AGE).collect()
    assert len(vector) == 1 and vector[0]["share_1"] is None


def test_zero_total_gives_null_share(spark):
    od = od_frame(spark, [(OTHER_TRACT, HOME, 1, 0, 0, 0, 0, 0)])
    rac = rac_frame(spark, [(HOME, 0, 5, 5, 0, 0, 0, 1, 1)])
    m = _rows(commuter_share_matched(od, rac, AGE))
    assert m["ages_lower"] == (1, 0, None)
    assert m["ages_middle"] == (0, 5, 0.0)


def test_duplicate_residence_rows(spark):
    # A re-issued block: matched picks the greatest row, global sums both.
    od = od_frame(spark, [(OTHER_TRACT, HOME, 1, 1, 1, 1, 1, 1)])
    rac = rac_frame(spark, [(HOME, 3, 1, 9, 0, 0, 0, 1, 1), (HOME, 3, 2, 0, 0, 0, 0, 1, 1)])
    m = _rows(commuter_share_matched(od, rac, AGE))
    assert [m[label][1] for label in AGE.labels] == [3, 2, 0]
    g = _rows(commuter_share_global(od, rac, AGE))
    assert [g[label][1] for label in AGE.labels] == [6, 3, 9]


def test_nulls_and_short_codes(spark):
    od = od_frame(spark, [
        (OTHER_TRACT, HOME, None, 2, 2, 1, 1, 1),          # invalid for matched age, skipped value globally
        ("42029300200200", HOME, 5, 5, 5, 1, 1, 1),        # short work block: matched ignores it
        (OTHER_TRACT, HOME, 1, 1, 1, 1, 1, 1),
    ])
    rac = rac_frame(spark, [(HOME, 4, 4, 4, 0, 0, 0, 1, 1), ("42029300101100", 9, 9, 9, 0, 0, 0, 1, 1)])
    m = _rows(commuter_share_matched(od, rac, AGE))
    assert [m[label][:2] for label in AGE.labels] == [(1, 4), (1, 4), (1, 4)]
    g = _rows(commuter_share_global(od, rac, AGE))
    assert [g[label][:2] for label in AGE.labels] == [(6, 13), (8, 13), (8, 13)]


def test_single_record_blocks_are_dropped(spark):
    od = od_frame(spark, [(OTHER_TRACT, "420450001001000", 1, 1, 1, 1, 1, 1)])
    rac = rac_frame(spark, [(HOME, 1, 1, 1, 0, 0, 0, 1, 1)])
    assert commuter_share_matched(od, rac, AGE).count() == 0


def test_only_same_tract_flows_stay_in_denominator(spark):
    od = od_frame(spark, [("420293001011999", HOME, 3, 3, 3, 1, 1, 1)])
    rac = rac_frame(spark, [(HOME, 3, 3, 3, 0, 0, 0, 1, 1)])
    m = _rows(commuter_share_matched(od, rac, AGE))
    assert m["ages_lower"] == (0, 3, 0.0)


def test_reissued_blocks_show_first_and_last_version(spark):
    from pyspark.sql import functions as F

    from commutelens.plans.quality import reissued_rac_changes
    rac = rac_frame(spark, [(HOME, 1, 1, 1, 0, 0, 0, 5, 5), (HOME, 1, 1, 1, 0, 0, 0, None, 5),
                            (OTHER_TRACT, 2, 2, 2, 0, 0, 0, 1, 1)])
    later = rac_frame(spark, [(HOME, 2, 1, 1, 0, 0, 0, 6, 4)]).withColumn("createdate", F.lit("20180402"))
    rows = reissued_rac_changes(rac.unionByName(later)).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["h_geocode"], row["first_date"], row["last_date"], row["n_dates"]) == (HOME, "20170919", "20180402", 2)
    # Two rows share the first date: the one with a male count stands for it.
    assert (row["male_first"], row["male_last"], row["CA01_first"], row["CA01_last"]) == (5, 6, 1, 2)
