"""Core tracts, block sizes and repaired codes against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from commutelens import catalog
from commutelens.plans.block_sizes import add_summaries, block_size_spread, summarise_block_sizes
from commutelens.plans.geocode_repair import repair_geocodes, write_repaired_tables
from commutelens.sources.tables import read_od_main, read_rac


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_core_of_every_tract(spark, folder):
    between, tracts = Counter(), set()
    for r in read_od_main(spark, folder).collect():
        if min(len(r.h_geocode), len(r.w_geocode)) >= 15:
            pair = frozenset((r.h_geocode[:11], r.w_geocode[:11]))
            tracts |= pair
            between[pair] += r.S000 or 0
    near = {tract: set() for tract in tracts}
    for pair, workers in between.items():
        if len(pair) == 2 and workers >= 10:
            a, b = pair
            near[a].add(b)
            near[b].add(a)
    links, core, k = {tract: len(own) for tract, own in near.items()}, {}, 0
    while near:
        tract = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[tract]))
        core[tract] = k
        for other in near.pop(tract):
            near[other].discard(tract)
    got = {r.tract: (r.links, r.core) for r in catalog.commuting_core(spark, folder).collect()}
    assert max(core.values()) > 1 and got == {tract: (links[tract], core[tract]) for tract in core}


def check_points(rows, sizes):
    assert {r.county: r.n_rows for r in rows} == {county: len(own) for county, own in sizes.items()}
    for r in rows:
        own = sizes[r.county]
        for point, estimate in ((0.5, r.median_workers), (0.9, r.p90_workers)):
            assert sum(x <= estimate for x in own) >= (point - 0.01) * len(own)
            assert sum(x >= estimate for x in own) >= (1 - point - 0.01) * len(own)


def test_block_sizes(spark, folder, data_root):
    sizes = defaultdict(list)
    for r in read_rac(spark, folder).collect():
        if len(r.h_geocode) >= 15 and r.C000 is not None:
            sizes[r.h_geocode[:5]].append(r.C000)
    check_points(catalog.block_size_spread(spark, folder).collect(), sizes)
    # A second delivery is added to the summaries alone.
    other = read_rac(spark, f"{data_root}/sf0.01")
    for r in other.collect():
        if len(r.h_geocode) >= 15 and r.C000 is not None:
            sizes[r.h_geocode[:5]].append(r.C000)
    both = add_summaries(summarise_block_sizes(read_rac(spark, folder)), summarise_block_sizes(other))
    check_points(block_size_spread(both).collect(), sizes)


def expected_repairs(od, rac):
    cells = Counter(code for r in od for code in (r.w_geocode, r.h_geocode)) + Counter(r.h_geocode for r in rac)
    known, found = [code for code in cells if len(code) == 15], {}
    for code in cells:
        if len(code) < 15:
            fits = [block for block in known if block == f"0{code}" or block.startswith(code)]
            one = fits[0] if len(fits) == 1 else None
            decision = ("leading_zero" if one == f"0{code}" else "completed") if one else "ambiguous" if fits else "unknown"
            found[code] = (cells[code], len(fits), one, decision)
    return found


def test_repaired_codes(spark, folder, scratch):
    od, rac = read_od_main(spark, folder), read_rac(spark, folder)
    want = expected_repairs(od.collect(), rac.collect())
    repairs = write_repaired_tables(od, rac, f"{scratch}/repaired")
    assert want and {r.geocode: tuple(r)[1:] for r in repairs.collect()} == want
    for name, table, columns in (("flows", od, ("w_geocode", "h_geocode")), ("residences", rac, ("h_geocode",))):
        rows = Counter(tuple(want.get(v, (0, 0, None))[2] or v if c in columns else v for c, v in r.asDict().items()) for r in table.collect())
        assert Counter(map(tuple, spark.read.parquet(f"{scratch}/repaired/{name}").collect())) == rows


def test_codes_that_stay_unsure(spark):
    # Made-up codes: one of zeros only, one that two blocks start with, one too short for any.
    blocks = ["0" * 15, "420010001001001", "420010001001002", "090010101011000"]
    od = spark.createDataFrame([(code, "90010101011000") for code in [*blocks, "0" * 14, "42001000100100", "77", ""]], "w_geocode string, h_geocode string")
    got = {r.geocode: tuple(r)[1:] for r in repair_geocodes(od, od.limit(0)).collect()}
    assert got == expected_repairs(od.collect(), [])
    assert {r[3] for r in got.values()} == {"leading_zero", "ambiguous", "unknown"}
