"""As-of joins, balanced county flows, re-sent deliveries and the stream of new
lines, against plain Python over the small and odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from commutelens import catalog
from commutelens.bands import OD_COLUMNS
from commutelens.operators.in_force import join_in_force
from commutelens.plans.county_flows import balanced_flow_matrix, flow_residence_version
from commutelens.plans.redeliveries import redelivery_difference
from commutelens.sources.tables import LANDED_LINES_SCHEMA, read_deliveries, read_landed_lines, read_od_main, read_rac
from commutelens.streaming import batches, landed_line_stream, late_lines, new_lines, run_to_completion, start_input_audit, start_new_lines
from commutelens.streaming.running import audit_result


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


def test_residence_version_of_each_flow(spark, folder):
    versions = defaultdict(list)
    for r in read_rac(spark, folder).collect():
        versions[r.h_geocode].append((r.createdate, -1 if r.C000 is None else r.C000))
    want = Counter()
    for r in read_od_main(spark, folder).collect():
        date, residents = max((v for v in versions[r.h_geocode] if v[0] <= r.createdate), default=(None, None))
        want[r.w_geocode, r.h_geocode, r.createdate, r.S000, date, None if residents == -1 else residents] += 1
    assert want and rows_of(catalog.flow_residence_version(spark, folder)) == want


def test_later_and_repeated_versions_change_nothing(spark, small_dir):
    od, rac = read_od_main(spark, small_dir), read_rac(spark, small_dir)
    later = rac.withColumn("createdate", F.lit("99991231"))
    assert rows_of(flow_residence_version(od, rac.union(rac).union(later))) == rows_of(flow_residence_version(od, rac))


def test_rows_of_one_key_are_spread(spark):
    rows = spark.range(4000).select(F.lit("hot").alias("k"), F.col("id").alias("at")).union(spark.createDataFrame([(None, 5), ("x", None)], "k string, at bigint"))
    versions = spark.createDataFrame([("hot", 1000, "a"), ("hot", 3000, "b"), ("x", None, "c"), ("y", 1, "d")], "k string, since bigint, name string")
    joined = join_in_force(rows, versions.hint("merge"), "k", "at", "since")
    assert Counter(r.name for r in joined.collect()) == {None: 1002, "a": 2000, "b": 1000}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 2500


def flows(spark, pairs):
    """Flow rows between two counties each, ``(home, work, workers)``."""
    rows = [(f"{work:0<15}", f"{home:0<15}", n, *[0] * (len(OD_COLUMNS) - 4), "20170919") for home, work, n in pairs]
    kinds = ["string" if c in ("w_geocode", "h_geocode", "createdate") else "bigint" for c in OD_COLUMNS]
    return spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, kind in zip(OD_COLUMNS, kinds)))


def test_balanced_flows_meet_their_targets(spark, folder):
    residents, flow = Counter(), Counter()
    for r in read_rac(spark, folder).collect():
        if len(r.h_geocode) >= 15:
            residents[r.h_geocode[:5]] += r.C000 or 0
    for r in read_od_main(spark, folder).collect():
        if min(len(r.h_geocode), len(r.w_geocode)) >= 15:
            flow[r.h_geocode[:5], r.w_geocode[:5]] += r.S000 or 0
    used = {pair: n for pair, n in flow.items() if n > 0 and residents[pair[0]] > 0}
    got = catalog.balanced_flow_matrix(spark, folder).collect()
    assert used and {(r.home_county, r.work_county): r.flow for r in got} == used
    homes, works, jobs = Counter(), Counter(), Counter()
    for r in got:
        homes[r.home_county] += r.balanced
        works[r.work_county] += r.balanced
        jobs[r.work_county] += r.flow
    whole = sum(residents[home] for home in homes)
    assert all(total == pytest.approx(residents[home], rel=1.01e-6) for home, total in homes.items())
    assert all(total == pytest.approx(jobs[work] / sum(jobs.values()) * whole, rel=1.01e-6) for work, total in works.items())
    # One factor for each home and work county: ratios of flows keep their ratios.
    ratio = {(r.home_county, r.work_county): r.balanced / r.flow for r in got}
    for (a, x), (b, y) in zip(list(ratio)[:30], list(ratio)[30:60]):
        if {(a, y), (b, x)} <= ratio.keys():
            assert ratio[a, x] * ratio[b, y] == pytest.approx(ratio[a, y] * ratio[b, x], rel=1e-9)


def test_flows_that_cannot_be_balanced(spark, scratch):
    # Two thirds of the residents have all their work in one county, whose share is half.
    od = flows(spark, [("00001", "00001", 4), ("00002", "00001", 1), ("00002", "00002", 5)])
    rac = spark.createDataFrame([("00001" + "0" * 10, 20), ("00002" + "0" * 10, 10), ("00003" + "0" * 10, None)], "h_geocode string, C000 bigint")
    assert balanced_flow_matrix(od, rac, f"{scratch}/a", rounds=8).count() == 0
    assert balanced_flow_matrix(od.limit(0), rac, f"{scratch}/b").count() == 0


def test_redelivered_lines(spark, folder, scratch):
    log = sorted(read_deliveries(spark, folder).collect(), key=lambda r: (r.sent_at, r.delivery_id))
    lines = defaultdict(Counter)
    for r in read_landed_lines(spark, folder).collect():
        sent = [d.delivery_id for d in log if d.file_name == r.file_name and d.sent_at <= r.landed_at]
        if sent:
            lines[sent[-1]][r.value] += 1
    want, last = Counter(), {}
    for d in log:
        if d.delivery_id in lines:
            if d.file_name in last:
                before, now = lines[last[d.file_name]], lines[d.delivery_id]
                want[d.file_name, d.delivery_id, last[d.file_name], (now & before).total(), (now - before).total(), (before - now).total()] += 1
            last[d.file_name] = d.delivery_id
    assert want and rows_of(catalog.redelivery_difference(spark, folder)) == want


def test_audit_of_each_delivery(spark, folder):
    log = {r.delivery_id: r for r in read_deliveries(spark, folder).collect()}
    brought, unlogged = Counter(), Counter()
    for r in read_landed_lines(spark, folder).collect():
        sent = [(d.sent_at, d.delivery_id) for d in log.values() if d.file_name == r.file_name and d.sent_at <= r.landed_at]
        if sent:
            brought[max(sent)[1]] += 1
        else:
            unlogged[r.file_name] += 1
    got, statuses, per_delivery, per_file = catalog.delivery_audit(spark, folder).collect(), Counter(), Counter(), Counter()
    assert len({(r.delivery_id, r.file_name, r.status) for r in got}) == len(got)
    for r in got:
        if r.delivery_id is None:
            per_file[r.file_name] += r.n_lines
            assert r.state is None and r.year is None
        else:
            own = log[r.delivery_id]
            assert (r.file_name, r.state, r.year) == (own.file_name, own.state, own.year)
            assert (r.status == "missing") == (brought[r.delivery_id] == 0)
            per_delivery[r.delivery_id] += r.n_lines
        statuses[r.status] += r.n_lines
    assert +per_delivery == brought and per_file == unlogged and per_delivery.keys() == log.keys()
    assert +statuses == {r.status: r.n_lines for r in catalog.input_audit(spark, folder).collect()}


def test_changed_lines_are_listed(spark, scratch):
    sent = [datetime(2017, 3, day) for day in (1, 5, 9, 9)]
    log = spark.createDataFrame([(at, "a", sent[at - 1]) for at in (1, 2, 3, 4)] + [(9, "b", sent[0])], "delivery_id bigint, file_name string, sent_at timestamp")
    values = {1: ["x", "x", "y", "", *map(str, range(300))], 2: ["x", "", "", "z", *map(str, range(300))], 4: ["x", "", "", "z", *map(str, range(300))]}
    rows = [(at, "a", at, value, sent[day - 1] + timedelta(hours=1)) for day, own in values.items() for at, value in enumerate(own)]
    rows += [(0, "a", 0, "early", datetime(2017, 1, 1)), (0, "c", 0, "unlogged", datetime(2018, 1, 1)), (0, "b", 0, "once", datetime(2018, 1, 1))]
    lines = spark.createDataFrame(rows, LANDED_LINES_SCHEMA)
    got = redelivery_difference(lines, log, f"{scratch}/d", buckets=50)
    assert rows_of(got) == Counter({("a", 2, 1, 302, 2, 2): 1, ("a", 4, 2, 304, 0, 0): 1})
    changed = rows_of(spark.read.parquet(f"{scratch}/d/changed_lines"))
    assert changed == Counter({(2, "x", 0, 1): 1, (2, "y", 0, 1): 1, (2, "", 1, 0): 1, (2, "z", 1, 0): 1})
    # Lines of buckets with equal digests were not compared one by one.
    assert spark.read.parquet(f"{scratch}/d/counted").count() < 60


def expected_new(rows, days):
    firsts, new, late = {}, {}, Counter()
    for r in sorted(rows, key=lambda r: r.landed_at):
        first = firsts.setdefault(r.file_name, r.landed_at)
        if r.landed_at - first > timedelta(days=days):
            late[r.file_name, r.line_no, r.value, r.landed_at] += 1
        else:
            new.setdefault((r.file_name, r.line_no, r.value), r.landed_at)
    return Counter((*line, at) for line, at in new.items()), late


@pytest.mark.parametrize("group", [50, 2])
def test_new_lines_pass_once(spark, small_dir, scratch, monkeypatch, group):
    monkeypatch.setattr(batches, "GROUP", group)
    lines = read_landed_lines(spark, small_dir)
    times = sorted(r.landed_at for r in lines.collect())
    edges = [*times[:: len(times) // 6], datetime(2100, 1, 1)]
    for start, end in zip(edges, edges[1:]):
        lines.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        # Stopped and started again after each part.
        run_to_completion(start_new_lines(landed_line_stream(spark, f"{scratch}/landing"), f"{scratch}/out", days=12))
    new, late = expected_new(lines.collect(), 12)
    assert len(edges) > 4 and late and rows_of(new_lines(spark, f"{scratch}/out")) == new
    assert rows_of(late_lines(spark, f"{scratch}/out")) == late
    lines.write.mode("append").parquet(f"{scratch}/landing")
    run_to_completion(start_new_lines(landed_line_stream(spark, f"{scratch}/landing"), f"{scratch}/out", days=12))
    assert rows_of(new_lines(spark, f"{scratch}/out")) == new


def test_a_stopped_batch_is_replaced(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(batches, "GROUP", 2)
    lines, out = read_landed_lines(spark, small_dir), f"{scratch}/out"
    for at in range(5):
        lines.where(F.col("line_no") % 5 == at).write.mode("append").parquet(f"{scratch}/landing")
        if at in (2, 4):
            # Made up for the test: a batch that stopped after it had merged and written half.
            half = batches.read_changes(spark, out, at - 1).drop("batch").limit(3)
            half.write.parquet(f"{out}/merged/{at // 2}")
            half.write.parquet(f"{out}/changes/group={at // 2}/batch={at}")
        run_to_completion(start_input_audit(landed_line_stream(spark, f"{scratch}/landing"), out))
    assert batches.newest_batch(spark, out) == 4
    got = audit_result(spark, out)
    assert rows_of(got) == rows_of(catalog.input_audit(spark, small_dir))
