"""Documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

#: Extra columns share names with those that the operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, part string, digest string, set_id string"

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A", "one two", "One  TWO", "\ttab\x0bfeed \r\n", "É é ß ΑΣ ",
    "x" * 5000, "the end. " * 3000, "日本語 テキスト", "a\x00b", "👩‍👩‍👧 family", "<|endoftext|> is text here",
]


def words(seed: int, count: int) -> str:
    """Made-up prose, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(count))


def table(spark, texts, first: int = 0):
    rows = [(first + at, text, "en", "made", "s", "p", "d", "i") for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, prose, and exact and near copies of it."""
    prose = [words(seed, 20 + 23 * (seed % 9)) for seed in range(40)]
    copies = [prose[3], prose[3].upper(), prose[3], *ODD_TEXTS[4:7]]
    near = []
    for seed in range(30):
        changed = prose[7].split()
        changed[seed % len(changed)] = f"changed{seed}"
        near.append(" ".join(changed))
    return [*ODD_TEXTS, *prose, *copies, *near]


@pytest.fixture()
def docs(spark, texts):
    return table(spark, texts)


@pytest.fixture()
def no_docs(spark):
    return table(spark, [])
