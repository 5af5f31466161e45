"""Relationships between analyses: per-county, per-tract, per-state and
per-file results add up to the table-wide ones, on the small and odd tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from commutelens import catalog


def _by(rows, key, *values):
    out = defaultdict(lambda: [0] * len(values))
    for r in rows:
        for i, v in enumerate(values):
            out[r[key]][i] += r[v] or 0
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_counties_add_up_to_global_shares(spark, data):
    per_county = _by(catalog.county_commuter_share(spark, data).collect(), "band", "commuters", "total")
    whole = {r["band"]: (r["commuters"], r["total"])
             for name in ("age_share_global", "salary_share_global")
             for r in getattr(catalog, name)(spark, data).collect()}
    assert per_county == whole


def test_tracts_add_up_to_matched_shares(spark, data):
    for per, whole in (("tract_share_matched", "age_share_matched"),
                       ("salary_tract_share_matched", "salary_share_matched")):
        summed = _by(getattr(catalog, per)(spark, data).collect(), "band", "commuters", "total")
        assert summed == {r["band"]: (r["commuters"], r["total"])
                          for r in getattr(catalog, whole)(spark, data).collect()}


def test_counties_add_up_to_matched_shares(spark, data):
    summed = _by(catalog.county_share_matched(spark, data).collect(), "band", "commuters", "total")
    whole = {r["band"]: (r["commuters"], r["total"])
             for name in ("age_share_matched", "salary_share_matched")
             for r in getattr(catalog, name)(spark, data).collect()}
    assert summed == whole


def test_states_add_up_counties(spark, data):
    counties = catalog.gender_all_counties(spark, data).collect()
    by_state = defaultdict(lambda: [0, 0])
    for r in counties:
        by_state[r["county"][:2]][0] += r["male"]
        by_state[r["county"][:2]][1] += r["female"]
    assert {r["state"]: (r["male"], r["female"]) for r in catalog.state_gender(spark, data).collect()} == \
        {k: tuple(v) for k, v in by_state.items()}


def test_reach_adds_up_to_all_workers(spark, data):
    from pyspark.sql import functions as F
    from commutelens.plans.commuting import commuter_share_global
    from commutelens.sources.tables import read_od_main, read_rac
    reach = {r["reach"]: r for r in catalog.flow_distance_bands(spark, data).collect()}
    totals = read_od_main(spark, data).agg(*[F.sum(c).alias(c) for c in ("S000", "SA01", "SE03")]).collect()[0]
    for c in ("S000", "SA01", "SE03"):
        assert sum(r[c] for r in reach.values()) == (totals[c] or 0)
    # Workers leaving the tract are the commuters of the global shares, over
    # the flows whose codes are whole; the others have a row of their own.
    leaving = sum(r["SA01"] for k, r in reach.items() if k not in ("same_tract", "unknown"))
    whole = read_od_main(spark, data).where("length(h_geocode) >= 15 and length(w_geocode) >= 15")
    shares = commuter_share_global(whole, read_rac(spark, data)).collect()
    lower = [r for r in shares if r["band"] == "ages_lower"][0]
    assert leaving == lower["commuters"]
