"""Merged, header-read and exported deliveries, contradictory counts and the
comparisons built on them, against plain Python over the small and odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from commutelens import catalog
from commutelens.bands import AGE, OD_COLUMNS, RAC_COLUMNS, SALARY
from commutelens.plans.deliveries import export_state_files, file_headers, inconsistent_counts, load_by_header, merge_deliveries, read_by_header
from commutelens.sources.lines import read_typed_table
from commutelens.sources.tables import read_landed_lines, read_od_main, read_rac

from fixtures import lines_frame


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def count(text):
    number = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text or "", re.ASCII)
    return int(number[1]) if number and -(2**63) <= int(number[1]) < 2**63 else None


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


def test_inconsistent_counts(spark, folder):
    want = Counter()
    for r in read_landed_lines(spark, folder).collect():
        f = r.value.split(",")
        rules = {}
        if len(f) == 13:
            rules = {"age": (2, (3, 4, 5)), "earnings": (2, (6, 7, 8))}
        elif len(f) > 13:
            rules = {"age": (1, (2, 3, 4)), "earnings": (1, (5, 6, 7)), "gender": (1, (40, 41))}
        for rule, (total, parts) in rules.items():
            values = [count(f[i]) if i < len(f) else None for i in (total, *parts)]
            if None not in values and values[0] != sum(values[1:]):
                want[r.line_id, r.file_name, r.line_no, rule, values[0], sum(values[1:])] += 1
    assert want and rows_of(catalog.inconsistent_counts(spark, folder)) == want


def test_sums_beyond_64_bits(spark):
    most = 2**63 - 1
    lines = lines_frame(spark, [f"w,h,{most},{most},1,0,{most},0,0,0,0,0,d", f"w,h,5,{most},{most},{most},1,2,2,0,0,0,d"], "od_large")
    got = {(r.line_no, r.rule, r.stated, r.found) for r in inconsistent_counts(lines).collect()}
    assert {(stated, found) for _, _, stated, found in got} == {(most, None), (5, None)} and len(got) == 2


def test_lines_stay_in_place_when_read_by_header(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    file_headers(lines, OD_COLUMNS).write.parquet(scratch + "/headers")
    read = read_by_header(lines, OD_COLUMNS, spark.read.parquet(scratch + "/headers"))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_merge_deliveries(spark, folder, scratch):
    lines = read_landed_lines(spark, folder)
    clean = {r.line_id for r in lines.collect()} - {r.line_id for r in catalog.quarantine_bad_lines(spark, folder).collect()}
    last = {}
    for r in sorted(lines.collect(), key=lambda r: (r.landed_at, r.line_id)):
        if r.line_id in clean and "geocode" not in r.value.split(",")[0]:
            last[r.file_name, r.line_no] = r
    want, homes = Counter(), {}
    for r in sorted(last.values(), key=lambda r: (r.landed_at, r.line_id)):
        f = r.value.removesuffix("\r").split(",")
        if len(f) == 13:
            want[r.line_id, "od", f[1], f[12] or None] += 1
        elif (issued := f[52] if len(f) > 52 else "") >= homes.get(f[0], ("",))[0]:
            homes[f[0]] = issued, r.line_id
    want += Counter((line, "rac", home, issued or None) for home, (issued, line) in homes.items())
    assert rows_of(catalog.merge_deliveries(spark, folder)) == want
    for _ in range(2):
        merge_deliveries(lines, f"{scratch}/current")
        assert read_typed_table(spark, f"{scratch}/current", "residences").count() == len(homes)


def test_read_by_header(spark, folder):
    files = defaultdict(list)
    for r in read_landed_lines(spark, folder).collect():
        if r.file_name.startswith("rac_"):
            files[r.file_name].append((r.line_id, r.value.removesuffix("\r").split(",")))
    want = Counter()
    for rows in files.values():
        header = next(f for _, f in rows if "h_geocode" in f)
        for line, f in rows:
            if "h_geocode" in f or f == [""]:
                continue
            own = dict(zip(header, f))
            want[(line, *((own.get(c) or None) if c in ("h_geocode", "createdate") else count(own.get(c)) for c in RAC_COLUMNS))] += 1
    assert want and rows_of(catalog.load_residences_by_header(spark, folder)) == want


def test_reordered_and_rejected_files(spark, scratch):
    from pyspark.sql import functions as F

    header, values = list(OD_COLUMNS), [str(i) for i in range(13)]
    given = {
        "od_plain": [",".join(header), ",".join(values)],
        "od_turned": [",".join(["more", *header[::-1]]), ",".join(["x", *values[::-1]])],
        "od_none": [",".join(values)],
        "od_short": [",".join(header[:-1]), ",".join(values)],
        "od_twice": [",".join([*header, "S000"]), ",".join(values)],
        "od_differ": [",".join(header), ",".join(header[::-1]), ",".join(values)],
    }
    frames = [lines_frame(spark, lines, name) for name, lines in given.items()]
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.union(frame)
    reasons = {r.file_name: r.reason for r in file_headers(lines, OD_COLUMNS).collect()}
    assert reasons == {"od_plain": None, "od_turned": None, "od_none": "no_header", "od_short": "columns_missing_or_repeated",
                       "od_twice": "columns_missing_or_repeated", "od_differ": "headers_differ"}
    load_by_header(lines, scratch)
    flows = spark.read.parquet(f"{scratch}/flows").drop("line_id")
    assert rows_of(flows) == Counter({("0", "1", *range(2, 12), "12"): 2})
    assert spark.read.parquet(f"{scratch}/rejected").where(F.col("reason").isNotNull()).count() == 4


def test_export_reads_back_whole(spark, folder, scratch):
    od, rac = read_od_main(spark, folder), read_rac(spark, folder)
    for _ in range(2):
        counts = export_state_files(od, rac, scratch)
    for name, table in (("flows", od), ("residences", rac)):
        back = spark.read.schema(table.schema).option("header", True).csv(f"{scratch}/{name}")
        assert rows_of(back.select(*table.columns)) == rows_of(table)
    want = defaultdict(lambda: [0, 0])
    for r in rac.collect():
        own = want[r.h_geocode[:2] if len(r.h_geocode) >= 15 else "unknown", "rac"]
        own[0], own[1] = own[0] + 1, own[1] + (r.C000 or 0)
    for r in od.collect():
        sure = min(len(r.h_geocode), len(r.w_geocode)) >= 15
        kind = "od_aux" if sure and r.h_geocode[:2] != r.w_geocode[:2] else "od_main"
        own = want[r.w_geocode[:2] if sure else "unknown", kind]
        own[0], own[1] = own[0] + 1, own[1] + (r.S000 or 0)
    assert {(r.state, r.kind): [r.n_rows, r.workers] for r in counts.collect()} == want


def test_export_divides_a_large_state(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    block = "lpad(id, 15, '0')"
    od = spark.range(0, 400_000, 1, 1).selectExpr(f"{block} AS h_geocode", f"{block} AS w_geocode", "id AS S000")
    rac = spark.range(10).selectExpr(f"{block} AS h_geocode", "id AS C000")
    spark.conf.set(size, "1m")
    try:
        export_state_files(od, rac, scratch)
    finally:
        spark.conf.unset(size)
    state = f"{scratch}/flows/kind=od_main/state=00"
    # No task had to sort all rows of the one file and state.
    parts = spark.read.option("header", True).csv(state).selectExpr("input_file_name() AS part").groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 400_000 and max(r["count"] for r in parts) < 200_000


def test_shares_by_createdate(spark, folder):
    got = catalog.commuter_share_by_createdate(spark, folder).collect()
    whole = {r.band: (r.commuters, r.total) for x in (catalog.age_share_global, catalog.salary_share_global) for r in x(spark, folder).collect()}
    for band, sums in whole.items():
        own = [r for r in got if r.band == band and r.population == "global"]
        assert (sum(r.commuters for r in own), sum(r.total for r in own)) == sums
    date = max(r.createdate for r in got)
    od, rac = (x(spark, folder).where(f"createdate = '{date}'") for x in (read_od_main, read_rac))
    from commutelens.plans.commuting import all_band_shares
    assert {tuple(r)[1:] for r in got if r.createdate == date} == set(map(tuple, all_band_shares(od, rac).collect()))


def test_yearly_share_change(spark, folder):
    landed = {}
    for r in sorted(read_landed_lines(spark, folder).collect(), key=lambda r: (r.landed_at, r.line_id)):
        landed[r.file_name, r.line_no] = r.value.split(",")
    want = {}
    for dim, (od_at, rac_at) in {AGE: (3, 2), SALARY: (6, 5)}.items():
        years = []
        od = [(r.w_geocode, r.h_geocode, [r[c] for c in dim.od_columns]) for r in read_od_main(spark, folder).collect()]
        rac = [(r.h_geocode, [r[c] for c in dim.rac_columns]) for r in read_rac(spark, folder).collect()]
        late_od = [(f[0], f[1], [count(x) for x in f[od_at : od_at + 3]]) for f in landed.values() if len(f) == 13]
        late_rac = [(f[0], [count(x) for x in f[rac_at : rac_at + 3]]) for f in landed.values() if len(f) > 13]
        for flows, homes in ((od, rac), (late_od, late_rac)):
            blocks = defaultdict(lambda: [0, [0, 0, 0], None])
            for work, home, bands in flows:
                if len(work) >= 15 and None not in bands:
                    own = blocks[home]
                    own[0] += 1
                    if work[:11] != home[:11]:
                        own[1] = [a + b for a, b in zip(own[1], bands)]
            for home, bands in homes:
                if len(home) >= 15 and None not in bands:
                    own = blocks[home]
                    own[0], own[2] = own[0] + 1, max(own[2] or bands, bands)
            years.append({home: own for home, own in blocks.items() if own[0] >= 2 and own[2]})
        for home in years[0].keys() & years[1].keys():
            for i, band in enumerate(dim.labels):
                own = want.setdefault((home[:5], band), [0, 0, 0, 0])
                for at, year in enumerate(years):
                    own[2 * at] += year[home][1][i]
                    own[2 * at + 1] += year[home][2][i]
    got = {(r.county, r.band): [r.commuters_before, r.total_before, r.commuters_after, r.total_after]
           for r in catalog.yearly_share_change(spark, folder).collect()}
    assert want and got == want
