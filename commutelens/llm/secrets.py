"""Find secrets in texts: passwords, access keys, tokens and other random strings.

Patterns find secrets of a known form. Other long strings are candidates: a window
slides over their characters, and the Shannon entropy inside it tells random
strings from words and names. Each character class (hexadecimal digits, the
letters of base64) has a window and a threshold of its own. Strings on the allow
list, such as UUIDs and placeholders, are left out; what a known pattern finds
always stays. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Secrets of a known form. A match that fails its test is passed over whole.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
KNOWN = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
#: Characters that an assigned value has at least.
LEAST_VALUE = 6

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
LETTERS = string.ascii_letters + string.digits + "+/_=-"


class CharacterClass(NamedTuple):
    """Candidates that match ``pattern`` are secrets if any ``window`` of their
    characters has ``least`` bits of entropy a character."""

    kind: str
    pattern: str
    window: int
    least: float


#: The first class that fits counts. Digits or letters alone are no secret.
CLASSES = (
    CharacterClass("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 20, 3.0),
    CharacterClass("base64", r"^(?=.*[0-9])(?=.*[A-Za-z])", 20, 3.8),
)

#: Strings that look random and are none: UUIDs, digests of published files,
#: placeholders and runs of the alphabet.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^sha(1|256|384|512)[-_=]|example|placeholder|changeme|xxxx"
    r"|0123456789|1234567890|abcdefgh"
)

#: Entropies are summed in whole millionths of a bit, so that sums are exact.
UNIT = 1_000_000


def least_sum(candidate: Column, window: int) -> Column:
    """The least sum of ``n * log2(n)`` over the counts ``n`` of the characters in
    any window of a candidate; the highest entropy is ``log2(window)`` less this
    sum for each character of the window.

    Counts follow the window: each step adds one character and takes one away."""
    characters = F.encode(candidate, "UTF-8")
    terms = F.array(*(F.lit(round(n * math.log2(n) * UNIT) if n else 0).cast("bigint") for n in range(window + 2)))

    def letter(at: Column) -> Column:
        return F.instr(F.lit(LETTERS), F.substring(characters, at, 1).cast("string")) - 1

    def term(counts: Column, at: Column, more: int) -> Column:
        return F.get(terms, F.get(counts, at) + more)

    def step(state: Column, at: Column) -> Column:
        # In steps of their own, so that each is worked out once.
        moved = F.transform(
            F.array(F.struct(letter(at).alias("new"), F.when(at > window, letter(at - window)).otherwise(-1).alias("old"))),
            lambda move: F.struct(
                F.transform(
                    state["counts"],
                    lambda count, place: count + (place == move["new"]).cast("int") - (place == move["old"]).cast("int"),
                ).alias("counts"),
                F.when(move["new"] == move["old"], state["sum"])
                .otherwise(
                    state["sum"] + term(state["counts"], move["new"], 1) - term(state["counts"], move["new"], 0)
                    + F.when(move["old"] < 0, 0).otherwise(term(state["counts"], move["old"], -1) - term(state["counts"], move["old"], 0))
                ).alias("sum"),
            ),
        )
        return F.transform(
            moved,
            lambda new: F.struct(
                new["counts"].alias("counts"), new["sum"].alias("sum"),
                F.when(at < window, state["least"]).otherwise(F.least(state["least"], new["sum"])).alias("least"),
            ),
        )[0]

    start = F.struct(
        F.array_repeat(F.lit(0), len(LETTERS)).alias("counts"), F.lit(0).cast("bigint").alias("sum"),
        F.lit(2**62).cast("bigint").alias("least"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.length(candidate)), start, step, lambda state: state["least"])


def random_kind(candidate: Column) -> Column:
    """The kind of a candidate string that is random enough to be a secret, else
    null."""
    kind = F.lit(None).cast("string")
    for group in reversed(CLASSES):
        most = round((math.log2(group.window) - group.least) * group.window * UNIT)
        kind = F.when(
            candidate.rlike(group.pattern), F.when(least_sum(candidate, group.window) <= most, F.lit(group.kind))
        ).otherwise(kind)
    return kind


def _matches(text: Column, order: int, found: Column, pattern: str) -> Column:
    """Matches in order, each with the length of the text since the last one."""
    between = F.split(text, pattern, -1)
    lengths = F.transform(between, F.length)
    matches = F.transform(
        F.arrays_zip(found.alias("match"), lengths.alias("gap")),
        lambda pair: F.struct(F.lit(order).alias("order"), pair["gap"].alias("gap"), pair["match"].alias("match")),
    )
    # The last length is that of the text after all matches.
    return F.when(F.size(found) > 0, F.slice(matches, 1, F.size(found)))


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """The secrets of every document.

    Returns ``doc_id`` and ``secrets``, an array by start and kind of ``start``
    and ``end`` (in characters from 0, the end exclusive), ``kind``, ``known``
    (whether a known pattern found it) and ``secret``, its text. Random strings
    that overlap a known secret or match ``allowed`` are left out. Null and empty
    texts have an empty array; rows that share an id stay apart.
    """
    patterns = {**KNOWN, "random": CANDIDATE}
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row"))
    found = texts.select("doc_id", "row", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(kind) for kind, p in patterns.items()))
    matches = [F.coalesce(_matches(F.col("text"), at, F.col(kind), p), F.array()) for at, (kind, p) in enumerate(patterns.items())]
    spans = found.select("doc_id", "row", F.posexplode_outer(F.concat(*matches)).alias("nth", "span")).select("doc_id", "row", "nth", "span.*")

    # Rows of a document meet once; all further steps keep that partitioning.
    spans = spans.repartition("row")
    size = F.length("match")
    ends = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "order").orderBy("nth"))
    spans = spans.withColumn("end", ends).withColumn("start", F.col("end") - size)
    value = F.regexp_extract("match", ASSIGNMENT, 1)
    names = F.array(*map(F.lit, patterns))
    random = F.col("order") == len(KNOWN)
    kind = (
        F.when(random, F.when(~F.col("match").rlike(allowed), random_kind(F.col("match"))))
        .when((F.col("order") > 0) | (F.length(value) >= LEAST_VALUE), F.get(names, F.col("order")))
    )
    spans = spans.withColumn("kind", kind).withColumn("known", F.col("kind").isNotNull() & ~random)

    # Known secrets that start before a random string ends, and end after its start.
    before = F.max(F.when(F.col("known"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    after = F.min(F.when(F.col("known"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    spans = spans.withColumn("before", before).withColumn("after", after)
    free = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))
    secret = F.struct("start", "order", "end", "kind", "known", F.col("match").alias("secret"))
    kept = F.when(F.col("kind").isNotNull() & (F.col("known") | free), secret)
    return spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(kept)).alias("secrets")).select(
        "doc_id",
        F.transform(
            "secrets", lambda one: F.struct(*(one[name].alias(name) for name in ("start", "end", "kind", "known", "secret")))
        ).alias("secrets"),
    )
