"""Tract balances and commuting zones on small flows worked out by hand."""

from __future__ import annotations

from commutelens.plans.tracts import commuting_zones, tract_inflow_outflow

A, B, C, D = (f"4202900{at}000" for at in (1, 2, 3, 4))


def flows(spark, rows):
    """Flow rows ``(home tract, work tract, workers)``, in blocks of their own."""
    return spark.createDataFrame([(f"{work}0001", f"{home}0002", n) for home, work, n in rows], "w_geocode string, h_geocode string, S000 bigint")


def test_balances(spark):
    od = flows(spark, [(A, A, 5), (A, B, 3), (A, B, 4), (B, A, 1), (C, A, None), (C, C, 2)])
    short = spark.createDataFrame([("4202", f"{A}0002", 50)], od.schema)
    got = {r.tract: (r.stay, r.outflow, r.inflow, r.net) for r in tract_inflow_outflow(od.union(short)).collect()}
    assert got == {A: (5, 7, 1, -6), B: (0, 1, 7, 6), C: (2, 0, 0, 0)}


def test_zones(spark, scratch):
    # C's only flow elsewhere has no known workers; D sends as many to A as to B.
    od = flows(spark, [(A, B, 3), (B, B, 9), (B, A, 1), (C, A, None), (C, C, 2), (D, A, 4), (D, B, 4)])
    got = {r.tract: (r.main_destination, r.jobs, r.zone) for r in commuting_zones(od, f"{scratch}/zones").collect()}
    assert got == {A: (B, 5, B), B: (A, 16, B), C: (None, 2, C), D: (A, 0, B)}
