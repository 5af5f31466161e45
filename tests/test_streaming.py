"""Streams over a landing folder: multi-batch, stopped and restarted, end
with the batch result; the typed load writes every line exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from commutelens import AGE
from commutelens.plans.jobs import commuter_job, raw_line_band_rows
from commutelens.plans.quality import input_audit
from commutelens.sources.lines import read_typed_table, write_typed_tables
from commutelens.sources.tables import read_landed_lines
from commutelens.streaming import (
    audit_result,
    landed_line_stream,
    matched_result,
    read_result,
    run_to_completion,
    start_county_gender,
    start_global_shares,
    start_input_audit,
    start_matched_shares,
    start_typed_load,
)


def _land(lines, folder, days):
    """Write landed lines into one Parquet file per landing day."""
    for day in days:
        (lines.where(F.to_date("landed_at") == F.lit(day)).coalesce(1)
         .write.mode("append").parquet(folder))


def _run_in_two_parts(spark, lines, start, landing, work, **kwargs):
    days = sorted({r["d"] for r in lines.select(F.to_date("landed_at").alias("d")).distinct().collect()})
    first, rest = days[: len(days) // 2], days[len(days) // 2:]
    _land(lines, landing, first)
    run_to_completion(start(landed_line_stream(spark, landing, max_files_per_trigger=1), work, **kwargs))
    # Stop, more lines land (including a late re-sent copy), restart.
    _land(lines, landing, rest)
    run_to_completion(start(landed_line_stream(spark, landing, max_files_per_trigger=2), work, **kwargs))


def _rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_stream_audit_and_shares_equal_batch(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    landing = f"{scratch}/landing"
    _run_in_two_parts(spark, lines, start_input_audit, landing, f"{scratch}/audit")
    got = audit_result(spark, f"{scratch}/audit")
    assert _rows(got, "status") == _rows(input_audit(lines), "status")



def test_stream_audit_by_file_survives_restart(spark, small_dir, scratch):
    from commutelens.plans.quality import audit_by_file
    lines = read_landed_lines(spark, small_dir)
    _run_in_two_parts(spark, lines, start_input_audit, f"{scratch}/landing", f"{scratch}/a", by_file=True)
    got = audit_result(spark, f"{scratch}/a", by_file=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, audit_by_file(lines).collect()))


def test_stream_matched_shares_survive_restart(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    _run_in_two_parts(spark, lines, start_matched_shares, f"{scratch}/landing", f"{scratch}/m", dim=AGE)
    got = matched_result(spark, f"{scratch}/m", AGE)
    assert _rows(got, "label") == _rows(commuter_job(lines, AGE), "label")


def test_stream_gender_and_global(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    landing = f"{scratch}/landing"
    _run_in_two_parts(spark, lines, start_county_gender, landing, f"{scratch}/g")
    gender = _rows(read_result(spark, f"{scratch}/g"), "county")
    counted = [r for r in (v.split(",") for v, in lines.select("value").collect())
               if len(r) >= 42 and len(r[0]) >= 15 and r[40].strip().isdigit() and r[41].strip().isdigit()]
    assert sum(r[1] for r in gender.values()) == sum(int(r[40]) for r in counted)
    assert sum(r[2] for r in gender.values()) == sum(int(r[41]) for r in counted)
    _run_in_two_parts(spark, lines, start_global_shares, f"{scratch}/again", f"{scratch}/s", dim=AGE)
    assert _rows(read_result(spark, f"{scratch}/s"), "band") == _rows(raw_line_band_rows(lines, AGE), "band")


def test_an_unfinished_result_is_never_read(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    lines.write.parquet(f"{scratch}/landing")
    run_to_completion(start_county_gender(landed_line_stream(spark, f"{scratch}/landing"), f"{scratch}/g"))
    before = _rows(read_result(spark, f"{scratch}/g"), "county")
    # Made up for the test: the next batch stopped while it wrote its result.
    spark.range(3).write.parquet(f"{scratch}/g/results/99")
    assert before and _rows(read_result(spark, f"{scratch}/g"), "county") == before


def test_a_batch_writes_only_the_blocks_it_changed(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    lines.write.parquet(f"{scratch}/landing")
    for _ in range(2):
        run_to_completion(start_input_audit(landed_line_stream(spark, f"{scratch}/landing"), f"{scratch}/a"))
        again = lines.where("line_no = 5").limit(1)
        again.write.mode("append").parquet(f"{scratch}/landing")
    changes = spark.read.parquet(f"{scratch}/a/changes").groupBy("batch").count().collect()
    counts = {r["batch"]: r["count"] for r in changes}
    assert counts[0] > 100 and counts[1] == 1
    whole = lines.union(again)
    assert _rows(audit_result(spark, f"{scratch}/a"), "status") == _rows(input_audit(whole), "status")


def test_typed_load_exactly_once(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir)
    landing = f"{scratch}/landing"
    _run_in_two_parts(spark, lines, start_typed_load, landing, f"{scratch}/t")
    flows = read_typed_table(spark, f"{scratch}/t/tables", "flows")
    write_typed_tables(lines, f"{scratch}/expected")
    expected = read_typed_table(spark, f"{scratch}/expected", "flows")
    assert flows.count() == expected.count()
    assert flows.select("line_id").distinct().count() == flows.count()
    assert flows.exceptAll(expected).count() == 0


def test_streams_over_no_lines_give_the_batch_result_over_no_lines(spark, scratch):
    from commutelens import catalog
    from commutelens.sources.tables import LANDED_LINES_SCHEMA
    spark.createDataFrame([], LANDED_LINES_SCHEMA).write.parquet(f"{scratch}/landed_lines.parquet")
    assert catalog.stream_input_audit(spark, scratch).count() == 0
    assert catalog.stream_age_share_matched(spark, scratch).count() == 0
    shares = catalog.stream_age_share_global(spark, scratch).collect()
    assert sorted((r["band"], r["commuters"], r["total"], r["share"]) for r in shares) == \
        [(label, 0, 0, None) for label in sorted(AGE.labels)]
    assert catalog.stream_load_typed(spark, scratch).count() == 0


def test_catalog_streams_read_folder_tables(spark, small_dir, scratch):
    from commutelens import catalog
    lines = read_landed_lines(spark, small_dir)
    lines.repartition(3).write.parquet(f"{scratch}/landed_lines.parquet")
    got = catalog.stream_input_audit(spark, scratch)
    assert _rows(got, "status") == _rows(input_audit(lines), "status")
    assert _rows(catalog.stream_age_share_matched(spark, scratch), "label") == \
        _rows(commuter_job(lines, AGE), "label")
