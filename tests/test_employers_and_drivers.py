"""Employers, commuting drivers and shares by level against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from commutelens import catalog
from commutelens.plans.commuting_drivers import TRAITS, fit_commuting
from commutelens.plans.employers import employer_catchments
from commutelens.sources.tables import read_od_main, read_rac


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def largest_employers(rows, most=10):
    sent, counties = defaultdict(Counter), defaultdict(list)
    for r in rows:
        if min(len(r.w_geocode), len(r.h_geocode)) >= 15 and r.S000:
            sent[r.w_geocode][r.h_geocode[:11]] += r.S000
    for code, tracts in sent.items():
        counties[code[:5]].append((-tracts.total(), code))
    for county, own in counties.items():
        for place, (workers, code) in enumerate(sorted(own)[:most], 1):
            catchment, held = [], 0
            for tract, n in sorted(sent[code].items(), key=lambda x: (-x[1], x[0])):
                if 2 * held < -workers:
                    catchment.append(tract)
                    held += n
            yield county, place, code, -workers, len(sent[code]), catchment


def test_employers(spark, folder):
    got = [tuple(r) for r in catalog.employer_catchments(spark, folder).collect()]
    assert got and sorted(got) == sorted(largest_employers(read_od_main(spark, folder).collect()))


def test_employers_with_ties(spark):
    home = [f"4202900{n}0001000" for n in range(4)]
    a, b, c = "420290009001000", "420290009001001", "420290009001002"
    rows = [(a, home[1], 2), (a, home[0], 2), (a, home[2], 1), (a, home[2], 1), (b, home[3], 6), (c, home[0], None), (c, home[0][:14], 9)]
    od = spark.createDataFrame(rows, "w_geocode string, h_geocode string, S000 bigint")
    got = [tuple(r) for r in employer_catchments(od).orderBy("place").collect()]
    # Half of the six workers takes two of three equal tracts.
    assert got == [("42029", 1, a, 6, 3, [home[0][:11], home[1][:11]]), ("42029", 2, b, 6, 1, [home[3][:11]])]
    assert [r.w_geocode for r in employer_catchments(od, 1).collect()] == [a]
    assert employer_catchments(od.limit(0)).count() == 0


def test_employers_with_negative_numbers(spark):
    a, b, c = "420290009001000", "420290009001001", "420290009001002"
    home, other = "420290010001000", "420290020001000"
    # Made up for the test: real numbers of workers are never negative.
    rows = [(a, home, 5), (a, other, -3), (b, home, 4), (c, home, -1), (None, home, 9), (b, None, 9)]
    od = spark.createDataFrame(rows, "w_geocode string, h_geocode string, S000 bigint")
    assert [tuple(r) for r in employer_catchments(od, 1).collect()] == [("42029", 1, a, 5, 1, [home[:11]])]
    assert [r.w_geocode for r in employer_catchments(od).orderBy("place").collect()] == [a, b]


def test_only_flows_of_large_employers_are_shuffled(spark, small_dir):
    plan = employer_catchments(read_od_main(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # From the result down to the scan: flows are picked before they are sent by employer and tract.
    by_tract, picked = plan.index("hashpartitioning(w_geocode#", plan.index("Window")), plan.index("LeftSemi")
    assert "BroadcastHashJoin" in plan and by_tract < picked


def kept_observations(od, rac):
    """Residents, commuters and traits of every block that the fit uses."""
    lines, commuters, best, traits = Counter(), Counter(), {}, defaultdict(lambda: np.zeros(7))
    for r in rac:
        bands = (r.CA01, r.CA02, r.CA03)
        if len(r.h_geocode) >= 15 and None not in bands:
            lines[r.h_geocode] += 1
            best[r.h_geocode] = max(best.get(r.h_geocode, bands), bands)
        counts = [r.C000, *(r[column] for column in TRAITS.values())]
        if None not in counts:
            traits[r.h_geocode] += counts
    for r in od:
        bands = (r.SA01, r.SA02, r.SA03)
        if len(r.w_geocode) >= 15 and None not in bands:
            lines[r.h_geocode] += 1
            commuters[r.h_geocode] += sum(bands) * (r.h_geocode[:11] != r.w_geocode[:11])
    for home, bands in best.items():
        if lines[home] >= 2 and sum(bands) > 0 and home in traits and traits[home][0] > 0:
            yield sum(bands), commuters[home], *(traits[home][1:] / traits[home][0])


def test_drivers(spark, folder):
    seen = np.array(list(kept_observations(read_od_main(spark, folder).collect(), read_rac(spark, folder).collect())))
    weights, commuters = np.sqrt(seen[:, 0]), seen[:, 1]
    columns = np.column_stack([np.ones(len(seen)), seen[:, 2:]])
    expected, _, rank, _ = np.linalg.lstsq(columns * weights[:, None], commuters / weights, rcond=None)
    got = {r.term: r.coefficient for r in catalog.commuting_drivers(spark, folder).collect()}
    assert rank == 7 and list(got) == ["intercept", *TRAITS]
    assert np.allclose(list(got.values()), expected, rtol=1e-8, atol=1e-10)


def test_drivers_without_one_best_fit(spark):
    draw = np.random.default_rng(5)
    shares = draw.integers(0, 30, (40, 6)) / 30
    schema = ", ".join(["residents bigint", "commuters bigint", *(f"{trait} double" for trait in TRAITS)])

    def fit(shares):
        rows = [(int(n), int(n) // 2, *map(float, row)) for n, row in zip(draw.integers(2, 90, len(shares)), shares, strict=True)]
        return [r.coefficient for r in fit_commuting(spark.createDataFrame(rows, schema)).collect()]

    assert None not in fit(shares)
    # One trait is what another leaves, one is the same everywhere, or blocks are too few.
    assert fit(np.column_stack([shares[:, :5], 1 - shares[:, 0]])) == [None] * 7
    assert fit(np.column_stack([shares[:, :5], np.full(40, 1 / 3)])) == [None] * 7
    assert fit(shares[:6]) == fit(shares[:0]) == [None] * 7


def test_levels_equal_single_reports(spark, folder):
    levels = defaultdict(dict)
    for r in catalog.share_levels(spark, folder).collect():
        levels[r.level, r.population][r.area, r.band] = (r.commuters, r.total, r.share)
    for r in catalog.all_band_shares(spark, folder).collect():
        assert levels["nation", r.population].pop(("", r.band)) == (r.commuters, r.total, r.share)
    assert not levels["nation", "global"] and not levels["nation", "matched"]
    single = {("county", "global"): [catalog.county_commuter_share], ("county", "matched"): [catalog.county_share_matched],
              ("tract", "matched"): [catalog.tract_share_matched, catalog.salary_tract_share_matched]}
    for key, reports in single.items():
        assert levels[key] == {(r[0], r.band): (r.commuters, r.total, r.share) for report in reports for r in report(spark, folder).collect()}
    for population in ("global", "matched"):
        states = defaultdict(lambda: np.zeros(2, int))
        for (county, band), (commuters, total, _) in levels["county", population].items():
            states[county[:2], band] += commuters, total
        assert {key: value[:2] for key, value in levels["state", population].items()} == {key: tuple(value) for key, value in states.items()}
