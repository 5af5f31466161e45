"""How traits of a block's residents go with the share of them who commute."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.bands import AGE
from commutelens.operators.blocks import block_ledger, kept_blocks

#: Each trait is the share that one count has of all residents, ``C000``.
TRAITS = {"young": "CA01", "old": "CA03", "low_pay": "CE01", "high_pay": "CE03", "female": "female", "degree": "CD03"}

#: A trait of which no more than this part of its sum of squares is left, once the
#: other traits have explained theirs, brings nothing of its own.
NOTHING_LEFT = Fraction(1, 10**12)


def trait_observations(od: DataFrame, rac: DataFrame) -> DataFrame:
    """One row for each home block that the matched age shares keep: ``h_geocode``,
    ``residents``, ``commuters`` and the share of every trait.

    Traits come from the block's residence rows in which all their counts are known,
    added up.  Blocks without such a row, or without residents, are left out."""
    p = AGE.name
    residents, commuters = (F.col(f"{p}_{side}1") + F.col(f"{p}_{side}2") + F.col(f"{p}_{side}3") for side in ("t", "c"))
    blocks = kept_blocks(block_ledger(od, rac, [AGE]), AGE).select(
        "h_geocode", residents.alias("residents"), commuters.alias("commuters")).where("residents > 0")
    sums = (rac.dropna(subset=["C000", *TRAITS.values()]).groupBy("h_geocode")
            .agg(F.sum("C000").alias("everyone"), *[F.sum(column).alias(trait) for trait, column in TRAITS.items()]))
    shares = sums.where("everyone > 0").select("h_geocode", *[(F.col(trait) / F.col("everyone")).alias(trait) for trait in TRAITS])
    return blocks.join(shares, "h_geocode")


def fit_commuting(observations: DataFrame) -> DataFrame:
    """The linear fit of the commuting share by traits with the smallest squared
    errors, each block weighted by its residents: ``term`` (``intercept`` or a trait)
    and ``coefficient``.  All coefficients are null if several fits are equally good.

    Spark adds up the products of all pairs of columns in one pass, as decimals, so
    the order of rows can't change a digit.  Only these few sums are solved here."""
    terms = ["intercept", *TRAITS]
    rows = observations.withColumn("intercept", F.lit(1.0))
    weighted = {(a, b): F.col("residents") * F.col(a) * F.col(b) for i, a in enumerate(terms) for b in terms[: i + 1]}
    weighted |= {("y", a): F.col("commuters") * F.col(a) for a in terms}
    sums = rows.agg(*[F.sum(product.cast("decimal(38,18)")).alias("_".join(pair)) for pair, product in weighted.items()]).first()
    found = dict(zip(weighted, (Fraction(value or 0) for value in sums), strict=True))
    equations = [[found.get((a, b), found.get((b, a))) for b in terms] + [found["y", a]] for a in terms]
    solution = _solve(equations) or [None] * len(terms)
    return observations.sparkSession.createDataFrame(list(zip(terms, solution, strict=True)), "term string, coefficient double")


def _solve(equations: list[list[Fraction]]) -> list[float] | None:
    """The solution of the normal equations, or None if it isn't unique."""
    size = len(equations)
    squares = [equations[i][i] for i in range(size)]
    for i in range(size):
        if equations[i][i] <= NOTHING_LEFT * squares[i]:
            return None
        equations[i] = [value / equations[i][i] for value in equations[i]]
        for j in range(size):
            if j != i:
                equations[j] = [a - equations[j][i] * b for a, b in zip(equations[j], equations[i], strict=True)]
    return [float(row[-1]) for row in equations]
