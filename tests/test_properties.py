"""Properties: results ignore row order and partitioning, and the two
semantics agree when every block is clean, unique and covered by both
tables.  Small random tables come from hypothesis."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commutelens import AGE, SALARY
from commutelens.plans.commuting import commuter_share_global, commuter_share_matched
from commutelens.plans.coverage import approx_distinct_home_blocks
from commutelens.plans.quality import input_audit
from commutelens.sources.tables import read_landed_lines, read_od_main

from fixtures import od_frame, rac_frame

TRACTS = ["42029300101", "42029300200", "42101000100", "09001010101"]
block = st.tuples(st.sampled_from(TRACTS), st.integers(1000, 1003)).map(lambda t: f"{t[0]}{t[1]}")
count = st.integers(0, 20)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioning_does_not_change_results(spark, small_dir):
    from commutelens.sources.tables import read_rac
    od, rac = read_od_main(spark, small_dir), read_rac(spark, small_dir)
    base = _rows(commuter_share_matched(od, rac, SALARY))
    shuffled = _rows(commuter_share_matched(od.repartition(7), rac.repartition(3), SALARY))
    assert base == shuffled
    lines = read_landed_lines(spark, small_dir)
    assert _rows(input_audit(lines)) == _rows(input_audit(lines.repartition(5)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_global_equals_matched_on_clean_data(spark, data):
    homes = data.draw(st.lists(block, min_size=1, max_size=6, unique=True))
    rac_rows = [(h, *[data.draw(count) for _ in range(6)], 1, 1) for h in homes]
    od_rows = []
    for h in homes:
        for _ in range(data.draw(st.integers(1, 3))):
            od_rows.append((data.draw(block), h, *[data.draw(count) for _ in range(6)]))
    od, rac = od_frame(spark, od_rows), rac_frame(spark, rac_rows)
    for dim in (AGE, SALARY):
        assert _rows(commuter_share_global(od, rac, dim)) == _rows(commuter_share_matched(od, rac, dim))


def test_approx_distinct_within_bound(spark, small_dir):
    od = read_od_main(spark, small_dir)
    from pyspark.sql import functions as F
    exact = {r["c"]: r["n"] for r in od.groupBy(F.substring("h_geocode", 1, 5).alias("c"))
             .agg(F.countDistinct("h_geocode").alias("n")).collect()}
    approx = {r["county"]: r["blocks"] for r in approx_distinct_home_blocks(od).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n
