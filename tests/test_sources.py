"""File round trips: header CSV, raw text folders and the keyed-text job."""

from __future__ import annotations

import os

from commutelens import AGE
from commutelens.bands import OD_COLUMNS
from commutelens.plans.jobs import commuter_job, run_commuter_job, run_gender_ratio_job
from commutelens.sources.lines import scan_lines
from commutelens.sources.tables import read_census_csv

from fixtures import GOLDEN_OD, golden_lines, lines_frame, od_frame


def test_census_csv_round_trip(spark, scratch):
    od = od_frame(spark, GOLDEN_OD + [("090010101011000", "090010101011001", None, 1, 1, 1, 1, 1)])
    path = f"{scratch}/od_csv"
    od.coalesce(1).write.option("header", True).csv(path)
    back = read_census_csv(spark, path, "od_main")
    assert back.columns == list(OD_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, od.collect()), key=str)


def test_text_folder_jobs(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    values = golden_lines()
    with open(f"{folder}/od_part.csv", "w") as fh:
        fh.write("\n".join(values[:12]) + "\n")
    with open(f"{folder}/rac_part.csv", "w") as fh:
        fh.write("\n".join(values[12:]) + "\n")
    lines = scan_lines(spark, folder)
    assert lines.count() == len(values)
    assert {r["file_name"] for r in lines.collect()} == {"od_part.csv", "rac_part.csv"}
    saved = run_commuter_job(spark, folder, f"{scratch}/out_age", AGE)
    expected = commuter_job(lines_frame(spark, values), AGE)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, expected.collect()))
    gender = run_gender_ratio_job(spark, folder, f"{scratch}/out_gender").collect()
    assert (gender[0]["male"], gender[0]["female"]) == (20, 18)
    text = spark.read.text(f"{scratch}/out_gender").collect()
    assert [r["value"] for r in text] == ['"Male to Female Ratio:"\t[20, 18]']


def test_rerun_replaces_leftovers_of_a_stopped_run(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    with open(f"{folder}/lines.csv", "w") as fh:
        fh.write("\n".join(golden_lines()) + "\n")
    out = f"{scratch}/out"
    # Leftovers of a run stopped half way: a stray part file and an
    # uncommitted temporary folder.
    os.makedirs(f"{out}/_temporary/0")
    with open(f"{out}/part-00000-stale.txt", "w") as fh:
        fh.write('"ages_lower"\t[0, 0, null]\n')
    run_commuter_job(spark, folder, out, AGE)
    lines = spark.read.text(f"{out}").collect()
    assert len(lines) == 3
    assert '"ages_lower"\t[4, 10, 0.4]' in {r["value"] for r in lines}


def test_residence_csv_reader(spark, scratch):
    from fixtures import GOLDEN_RAC, rac_frame
    from commutelens.bands import RAC_COLUMNS
    rac = rac_frame(spark, GOLDEN_RAC + [("420293001011000", None, 1, 1, 1, 1, 1, None, 4)])
    path = f"{scratch}/rac_csv"
    rac.coalesce(1).write.option("header", True).csv(path)
    back = read_census_csv(spark, path, "rac")
    assert back.columns == list(RAC_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rac.collect()), key=str)


def test_header_and_positional_reads_agree(spark, scratch):
    from commutelens import SALARY
    from commutelens.plans.commuting import commuter_share_global, share_vector
    from commutelens.plans.jobs import raw_line_shares

    from fixtures import GOLDEN_RAC, od_line, rac_frame, rac_line
    od, rac = od_frame(spark, GOLDEN_OD), rac_frame(spark, GOLDEN_RAC)
    od.coalesce(1).write.option("header", True).csv(f"{scratch}/od")
    rac.coalesce(1).write.option("header", True).csv(f"{scratch}/rac")
    from_csv = commuter_share_global(read_census_csv(spark, f"{scratch}/od", "od_main"),
                                     read_census_csv(spark, f"{scratch}/rac", "rac"), SALARY)
    values = [od_line(*r) for r in GOLDEN_OD] + [rac_line(*r) for r in GOLDEN_RAC]
    from_lines = raw_line_shares(lines_frame(spark, values), SALARY).collect()[0]
    assert tuple(share_vector(from_csv, SALARY).collect()[0]) == tuple(from_lines)


def test_file_share_jobs(spark, scratch):
    from commutelens import SALARY
    from commutelens.plans.jobs import csv_file_shares, text_file_shares

    from fixtures import GOLDEN_RAC, od_line, rac_frame, rac_line
    od_frame(spark, GOLDEN_OD).coalesce(1).write.option("header", True).csv(f"{scratch}/od")
    rac_frame(spark, GOLDEN_RAC).coalesce(1).write.option("header", True).csv(f"{scratch}/rac")
    from_csv = csv_file_shares(spark, f"{scratch}/od", f"{scratch}/rac", SALARY).collect()[0]
    assert tuple(from_csv) == (6 / 10, 8 / 15, 10 / 15)
    os.makedirs(f"{scratch}/text")
    with open(f"{scratch}/text/flows.csv", "w") as fh:
        fh.write("w_geocode,h_geocode,x\n" + "\n".join(od_line(*r) for r in GOLDEN_OD) + "\n")
    with open(f"{scratch}/text/residences.csv", "w") as fh:
        fh.write("h_geocode,C000\n" + "\n".join(rac_line(*r) for r in GOLDEN_RAC) + "\n")
    from_text = text_file_shares(spark, f"{scratch}/text", SALARY).collect()[0]
    assert tuple(from_text) == tuple(from_csv)
