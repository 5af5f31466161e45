"""Every query with expected-result SQL returns what the SQL states, on the small
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from commutelens import catalog
from comparison import compare
from commutelens.oracle import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


def test_every_sql_has_a_query():
    assert NAMES
    for name in NAMES:
        assert callable(getattr(catalog, name)), name


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    ok, msg = compare(getattr(catalog, name)(spark, small_dir), ORACLE_SQL[name], small_dir)
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    ok, msg = compare(getattr(catalog, name)(spark, odd_dir), ORACLE_SQL[name], odd_dir)
    assert ok, msg
