"""Physical plan checks: work stays in the JVM, filters and column pruning
reach the Parquet scan, and the share queries plan no join."""

from __future__ import annotations

from commutelens import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
JOIN_NODES = ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "CartesianProduct",
              "BroadcastNestedLoopJoin")


def test_no_python_in_analyses(spark, small_dir):
    for name in ("age_share_matched", "all_band_shares", "input_audit", "rdd_age_commuter",
                 "county_gender", "county_commuter_share"):
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert not any(n in plan for n in PYTHON_NODES), name


def test_share_queries_plan_no_join(spark, small_dir):
    for name in ("age_share_global", "age_share_matched", "all_band_shares", "input_audit",
                 "county_commuter_share", "unmatched_blocks", "pair_totals"):
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert not any(n in plan for n in JOIN_NODES), (name, plan)


def test_county_filter_reaches_scan(spark, small_dir):
    plan = _plan(catalog.county_gender(spark, small_dir))
    assert "PushedFilters: [IsNotNull(h_geocode), StringStartsWith(h_geocode,42029)" in plan


def test_column_pruning(spark, small_dir):
    plan = _plan(catalog.age_share_global(spark, small_dir))
    assert "ReadSchema: struct<w_geocode:string,h_geocode:string,SA01:bigint,SA02:bigint,SA03:bigint>" in plan
    assert "ReadSchema: struct<CA01:bigint,CA02:bigint,CA03:bigint>" in plan


def test_matched_flows_are_partially_aggregated(spark, small_dir):
    plan = _plan(catalog.age_share_matched(spark, small_dir))
    assert "partial_sum" in plan and "HashAggregate" in plan


def test_raw_line_jobs_scan_once(spark, small_dir):
    from commutelens import AGE
    from commutelens.plans import jobs, quality
    from commutelens.sources.tables import read_landed_lines
    lines = read_landed_lines(spark, small_dir)
    for df in (jobs.commuter_job(lines, AGE), jobs.raw_line_shares(lines, AGE),
               quality.input_audit(lines), jobs.gender_ratio_job(lines)):
        assert _plan(df).count("FileScan") == 1


# Analyses that write their output when called; their plans are checked elsewhere.
_WRITING = {"write_keyed_text", "gender_ratio_job", "age_commuter_job", "salary_commuter_job",
            "quarantine_bad_lines", "load_typed_tables", "commuting_zones", "redelivery_difference"}


def test_no_table_is_scanned_twice(spark, small_dir):
    from commutelens.oracle import ORACLE_SQL
    names = [n for n in sorted(ORACLE_SQL) if n not in _WRITING and not n.startswith("stream_")]
    assert len(names) > 40
    for name in names:
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        tables = {t for t in ("od_main", "rac", "landed_lines") for line in scans if f"/{t}.parquet" in line}
        assert len(scans) == len(tables), (name, len(scans), tables)
