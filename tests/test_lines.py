"""Raw-line reading, routing, the audit and the raw-line jobs on the golden
lines plus one case of every defect."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from commutelens import AGE
from commutelens.plans.jobs import commuter_job, gender_ratio_job, raw_line_shares
from commutelens.plans.quality import (
    audit_by_file,
    clean_lines,
    input_audit,
    quarantine_lines,
    read_quarantine,
    write_quarantine,
)
from commutelens.sources.lines import read_typed_table, route_by_width, scan_csv, typed_records, write_typed_tables

from fixtures import golden_lines, lines_frame


@pytest.fixture(scope="module")
def lines(spark):
    return lines_frame(spark, golden_lines())


def test_audit_statuses(lines):
    got = {r["status"]: r["n_lines"] for r in input_audit(lines).collect()}
    assert got == {
        "header": 1, "bad_width": 2, "short_geocode": 2, "truncated_rac": 1,
        "blank_count": 1, "non_numeric_count": 1, "duplicate_rac": 2,
        "od_without_rac": 3, "rac_without_od": 1, "ok": 8,
    }
    assert sum(got.values()) == len(golden_lines())


def test_audit_by_file_adds_up(spark):
    values = golden_lines()
    half = len(values) // 2
    a = lines_frame(spark, values[:half], "a.csv")
    b = lines_frame(spark, values[half:], "b.csv").withColumn("line_id", F.col("line_id") + 1000)
    both = a.unionByName(b)
    per_file = audit_by_file(both).groupBy("status").agg(F.sum("n_lines").alias("n")).collect()
    whole = {r["status"]: r["n_lines"] for r in input_audit(both).collect()}
    assert {r["status"]: r["n"] for r in per_file} == whole


def test_quarantine_partition(lines):
    q = quarantine_lines(lines)
    c = clean_lines(lines)
    assert q.count() + c.count() + 1 == len(golden_lines())  # one header is dropped
    assert {r["status"] for r in q.collect()} == {
        "bad_width", "short_geocode", "truncated_rac", "blank_count", "non_numeric_count"}


def test_quarantine_write_places_every_line_once(spark, lines, scratch):
    write_quarantine(lines, f"{scratch}/split")
    q, c = (read_quarantine(spark, f"{scratch}/split", x) for x in ("quarantine", "clean"))
    assert q.count() == quarantine_lines(lines).count()
    assert c.count() == clean_lines(lines).count()
    ids = [r["line_id"] for r in q.select("line_id").union(c.select("line_id")).collect()]
    assert len(ids) == len(set(ids)) == len(golden_lines()) - 1


def test_raw_line_jobs(lines):
    gender = gender_ratio_job(lines).collect()
    assert [(r["label"], r["male"], r["female"]) for r in gender] == [("Male to Female Ratio:", 20, 18)]
    matched = {r["label"]: (r["commuters"], r["total"]) for r in commuter_job(lines, AGE).collect()}
    assert [matched[label] for label in AGE.labels] == [(4, 10), (12, 20), (6, 11)]
    shares = raw_line_shares(lines, AGE).collect()[0]
    assert [shares[f"share_{i}"] for i in (1, 2, 3)] == pytest.approx([9 / 15, 17 / 26, 10 / 16])


def test_route_by_width(lines):
    sides = [r["side"] for r in route_by_width(lines).collect()]
    assert sides.count("od") == 6 + 4 + 1   # golden flows, dirty flows, flow header
    assert sides.count("rac") == 4 + 5


def test_typed_tables(spark, scratch):
    values = ["w_geocode,h_geocode,S000,SA01,SA02,SA03,SE01,SE02,SE03,SI01,SI02,SI03,createdate",
              "420293001011000,420293002002000,3,1, 2 ,NA,1,1,1,0,0,0,20170919\r",
              "420293001011000,,3,1,1,1,1,1,1,0,0,0,20170919",
              "short,line", ""]
    write_typed_tables(lines_frame(spark, values), f"{scratch}/typed")
    flows, residences, quarantine = (
        sorted(read_typed_table(spark, f"{scratch}/typed", x).collect()) for x in ("flows", "residences", "quarantine"))
    assert len(flows) == 2
    assert (flows[0]["SA02"], flows[0]["SA03"], flows[0]["createdate"]) == (2, None, "20170919")
    assert flows[1]["h_geocode"] is None
    assert [r["value"] for r in quarantine] == ["short,line"]
    assert not residences


def test_typed_records_of_odd_lines(spark):
    # Made up for the test: no text, no fields, too long a residence line and counts beyond 64 bits.
    values = [None, "", "\r", ",", "\r\r", "h" + ",7" * 60, "w,h" + f",{2**63}" * 11]
    rows = {r.line_id: r for r in typed_records(lines_frame(spark, values)).collect()}
    assert {line: r.table for line, r in rows.items()} == {4: "quarantine", 5: "quarantine", 6: "residences", 7: "flows"}
    assert (rows[6].h_geocode, rows[6].C000, rows[6].male, rows[6].S000, rows[6].createdate) == ("h", 7, 7, None, "7")
    assert (rows[7].w_geocode, rows[7].S000, rows[7].C000, rows[7].createdate) == ("w", None, None, str(2**63))


def test_typed_records_are_compiled(spark, small_dir, capsys):
    typed_records(spark.read.parquet(f"{small_dir}/landed_lines.parquet")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java leaves methods of more than 8000 bytes to its interpreter.
    assert sizes and max(sizes) <= 8000


@pytest.mark.parametrize("values", [
    [], ["w_geocode,h_geocode,S000,SA01,SA02,SA03,SE01,SE02,SE03,SI01,SI02,SI03,createdate"],
    ["420293001011000,420293002002000,3,1,1,1,1,1,1,0,0,0,20170919"]])
def test_clean_header_only_and_empty_input(spark, scratch, values):
    lines = lines_frame(spark, values)
    write_quarantine(lines, f"{scratch}/split")
    assert read_quarantine(spark, f"{scratch}/split").collect() == []
    assert read_quarantine(spark, f"{scratch}/split", "clean").count() == len(values) - sum("geocode" in v for v in values)
    write_typed_tables(lines, f"{scratch}/typed")
    assert read_typed_table(spark, f"{scratch}/typed", "residences").count() == 0


def test_scan_csv_drops_headers_anywhere(spark):
    values = ["w_geocode,h_geocode,S000", "a,b,1\r", "", "w_geocode,h_geocode,S000", "c,d"]
    rows = scan_csv(lines_frame(spark, values)).orderBy("line_id").collect()
    assert [(r["w_geocode"], r["S000"], r["SA01"]) for r in rows] == [("a", "1", None), ("c", None, None)]


def test_writers_keep_existing_output_unless_asked(spark, lines, scratch):
    from pyspark.errors import AnalysisException

    target = f"{scratch}/typed"
    write_typed_tables(lines.limit(3), target)
    with pytest.raises(AnalysisException):
        write_typed_tables(lines, target)
    with pytest.raises(AnalysisException):
        write_quarantine(lines, target)
    write_typed_tables(lines, target, replace=True)
    assert read_typed_table(spark, target, "flows").count() == 6 + 4
