"""Hand-computed results on the golden fixture, which separates the global
from the matched semantics."""

from __future__ import annotations

import pytest

from commutelens import AGE, SALARY
from commutelens.operators.blocks import join_home_block
from commutelens.plans.commuting import (
    all_band_shares,
    commuter_share_global,
    commuter_share_matched,
    share_vector,
)
from commutelens.plans.demographics import county_gender, gender_all_counties

from fixtures import GOLDEN_EXPECTED, GOLDEN_OD, GOLDEN_RAC, od_frame, rac_frame


@pytest.fixture(scope="module")
def golden(spark):
    return od_frame(spark, GOLDEN_OD), rac_frame(spark, GOLDEN_RAC)


def _pairs(df):
    rows = sorted(df.collect(), key=lambda r: r["band"])
    return [(r["commuters"], r["total"]) for r in rows]


@pytest.mark.parametrize("key,fn,dim", [
    ("age_global", commuter_share_global, AGE),
    ("salary_global", commuter_share_global, SALARY),
    ("age_matched", commuter_share_matched, AGE),
    ("salary_matched", commuter_share_matched, SALARY),
])
def test_shares(golden, key, fn, dim):
    od, rac = golden
    result = fn(od, rac, dim)
    assert _pairs(result) == GOLDEN_EXPECTED[key]
    for r in result.collect():
        assert r["share"] == pytest.approx(r["commuters"] / r["total"])


def test_global_and_matched_differ(golden):
    od, rac = golden
    g = _pairs(commuter_share_global(od, rac, AGE))
    m = _pairs(commuter_share_matched(od, rac, AGE))
    assert g[1] == (13, 20) and m[1] == (12, 18)


def test_all_band_shares_agrees_with_single_queries(golden):
    od, rac = golden
    rows = {(r["population"], r["band"]): (r["commuters"], r["total"])
            for r in all_band_shares(od, rac).collect()}
    assert len(rows) == 12
    for key, dim in [("age", AGE), ("salary", SALARY)]:
        for population in ("global", "matched"):
            expected = GOLDEN_EXPECTED[f"{key}_{population}"]
            got = [rows[(population, label)] for label in dim.labels]
            assert got == expected


def test_share_vector_order(golden):
    od, rac = golden
    row = share_vector(commuter_share_matched(od, rac, AGE), AGE).collect()
    assert len(row) == 1
    assert [row[0][f"share_{i}"] for i in (1, 2, 3)] == pytest.approx([4 / 8, 12 / 18, 6 / 9])


def test_county_gender(golden):
    _, rac = golden
    rows = county_gender(rac, "42029").collect()
    assert [(r["county"], r["male"], r["female"]) for r in rows] == [("42029", 16, 14)]
    assert rows[0]["ratio"] == pytest.approx(16 / 14)
    assert county_gender(rac, "99999").count() == 0


def test_gender_all_counties_matches_single_county(golden):
    _, rac = golden
    every = {r["county"]: (r["male"], r["female"]) for r in gender_all_counties(rac).collect()}
    assert every["09001"] == (2, 3)
    for county, pair in every.items():
        one = county_gender(rac, county).collect()[0]
        assert (one["male"], one["female"]) == pair


def test_join_keeps_single_record_blocks(golden):
    od, rac = golden
    rows = {r["h_geocode"]: r for r in join_home_block(od, rac, AGE).collect()}
    assert set(rows) == {g[0] for g in GOLDEN_RAC}
    assert rows["090010101011000"]["n_od"] == 0
    # Only a same-block flow: kept with no commuters.
    assert (rows["421010001001000"]["c1"], rows["421010001001000"]["n_od"]) == (0, 1)
