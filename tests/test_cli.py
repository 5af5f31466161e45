"""The command line lists the analyses and runs the raw-text jobs."""

from __future__ import annotations

import os

from commutelens.__main__ import _queries, main
from commutelens.oracle import ORACLE_SQL

from fixtures import golden_lines


def test_every_analysis_is_listed(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert set(ORACLE_SQL) <= listed == set(_queries())


def test_job_command(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/mixed.csv", "w") as fh:
        fh.write("\n".join(golden_lines()) + "\n")
    assert main(["job", "gender", "--input", folder, "--output", f"{scratch}/g"]) == 0
    text = [r["value"] for r in spark.read.text(f"{scratch}/g").collect()]
    assert text == ['"Male to Female Ratio:"\t[20, 18]']
