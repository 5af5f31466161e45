"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the well-formed ones. A conditional random field then looks at
what else resembles them: numbers written another way and user names of known
addresses. Its nodes are the candidates of a document. Neighbours in the text
share a potential, and so do distant ones with the same characters (skip
chains), so that a number recognised once is recognised wherever it is repeated.
Messages passed along both kinds of edges give each candidate's probabilities.
Spans found by a pattern always stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.llm.labelled_text import fit_logistic, sample_texts

KINDS = ("email", "ip", "card", "phone")

USER = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Groups of digits that may be a number written in an unusual way.
NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,2}[0-9]){6,}")

#: Where a user name may start, and what can't follow its end.
USER_START = re.compile(r"(?<![\w.@])[A-Za-z0-9._%+-]")
USER_GOES_ON = re.compile(r"[\w@]")
#: Characters that a user name has at least.
LEAST_USER = 5

#: Documents that training reads at most.
SAMPLE_ROWS = 3_000
ROUNDS = 10
#: Agreeing repeats that are taken for granted before any are seen.
EXPECTED = 50
#: A candidate counts as personal data from this probability on.
LEAST = 0.7


class Span(NamedTuple):
    start: int
    end: int
    kind: int


class Field(NamedTuple):
    """Weights of each kind's features, and how much nodes gain by having the
    kind of a node with the same characters, and of the next node."""

    weights: np.ndarray
    same: float
    next: float


def _luhn(digits: str) -> bool:
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _emails(text: str) -> Iterator[Span]:
    """Each @ with the user name before it, so that long words are read once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and USER.match(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield Span(start, done, 0)
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def find_patterns(text: str) -> list[Span]:
    """Well-formed personal data by start, then kind. Matches of one kind don't
    overlap; a match that fails its test is passed over whole."""
    found = list(_emails(text))
    found += [Span(*m.span(), 1) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append(Span(*match.span(), 2))
    found += [Span(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span.start, span.kind))


def _find_users(text: str, users: set[str]) -> Iterator[tuple[int, int]]:
    """Places of user names, in one pass however many there are."""
    lengths: dict[str, set[int]] = {}
    for user in users:
        lengths.setdefault(user[:LEAST_USER], set()).add(len(user))
    for match in USER_START.finditer(text) if users else ():
        start = match.start()
        for length in lengths.get(text[start : start + LEAST_USER], ()):
            end = start + length
            if text[start:end] in users and not USER_GOES_ON.match(text, end):
                yield start, end


def find_candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Numbers of seven digits or more, and user names of known addresses that
    hold a digit or dot, outside known spans."""
    spans = {match.span() for match in NUMBER.finditer(text)}
    users = {text[span.start : span.end].split("@")[0] for span in known if span.kind == 0}
    spans.update(_find_users(text, {user for user in users if len(user) >= LEAST_USER and re.search(r"[0-9.]", user)}))
    taken = sorted((span.start, span.end) for span in known)
    free, at = [], 0
    furthest = 0
    for start, end in sorted(spans):
        while at < len(taken) and taken[at][0] < end:
            furthest = max(furthest, taken[at][1])
            at += 1
        if start >= furthest:
            free.append((start, end))
            furthest = end
    return free


def _features(text: str, start: int, end: int) -> list[float]:
    span, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - 1) : start]
    return [
        float("@" in span or not span[0].isdigit()), float(span.count(".") == 3), float(12 <= len(digits) <= 19 and _luhn(digits)),
        float(12 <= len(digits) <= 19), float(9 <= len(digits) <= 15), float(before == "+" or span[0] == "+"),
        float("(" in span or ")" in span), float("-" in span), float(" " in span), float(before.isalnum() or text[end : end + 1].isalnum()),
    ]


def _core(text: str, start: int, end: int) -> str:
    """What repeated mentions have in common: the last nine digits of a number,
    or the user name of an address."""
    span = text[start:end]
    if "@" in span or not re.search("[0-9]{2}", span) or re.search("[A-Za-z]", span):
        return span.split("@")[0].lower()
    return _digits(span)[-9:]


def _graph(texts: list[tuple[str, list[Span], list[tuple[int, int]]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features and known kinds (-1: open) of all nodes, edges to the next node
    of a text, and edges to the next node of a text with the same characters."""
    features, kinds, following, same = [], [], [], []
    for text, known, open_spans in texts:
        last: dict[str, int] = {}
        nodes = sorted([*known, *(Span(start, end, -1) for start, end in open_spans)])
        for at, (start, end, kind) in enumerate(nodes):
            node, core = len(kinds), _core(text, start, end)
            features.append(_features(text, start, end))
            kinds.append(kind)
            if at:
                following.append((node - 1, node))
            if core in last:
                same.append((last[core], node))
            last[core] = node
    edges = [np.array(x, np.int64).reshape(-1, 2) for x in (following, same)]
    return np.array(features), np.array(kinds, np.int64), *edges


def pass_messages(alone: np.ndarray, edges: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Probabilities of each node's labels by loopy message passing.

    ``alone`` has the log potential of each label for each node; two nodes of an
    edge gain ``gains`` if they have the same label."""
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    back = np.roll(np.arange(len(source)), len(edges))
    factor = np.expm1(np.concatenate([gains, gains]))[:, None]
    messages = np.zeros((len(source), alone.shape[1]))

    def beliefs() -> np.ndarray:
        total = alone.copy()
        np.add.at(total, target, messages)
        return total - total.max(axis=1, keepdims=True)

    for _ in range(ROUNDS if len(edges) else 0):
        given = beliefs()[source] - messages[back]
        given = np.exp(given - given.max(axis=1, keepdims=True))
        new = np.log(given.sum(axis=1, keepdims=True) + factor * given)
        messages = (messages + new - new.mean(axis=1, keepdims=True)) / 2
    chance = np.exp(beliefs())
    return chance / chance.sum(axis=1, keepdims=True)


def train_field(texts: list[str]) -> Field:
    """Learn from texts what their well-formed personal data look like among all
    candidates, and how often nodes joined by an edge agree."""
    parts = []
    for text in texts:
        known = find_patterns(text)
        parts.append((text, known, find_candidates(text, known)))
    features, kinds, following, same = _graph(parts)
    if not len(kinds):
        return Field(np.zeros((len(KINDS), len(_features("0", 0, 1)) + 1)) - 1, 1.0, 0.0)
    weights = np.array([fit_logistic(features, (kinds == kind).astype(float), ridge=1e-3) for kind in range(len(KINDS))])

    def gain(edges: np.ndarray, expected: int) -> float:
        """Log odds that two well-formed nodes of an edge agree."""
        edges = edges[(kinds[edges] >= 0).all(axis=1)]
        agree = int((kinds[edges[:, 0]] == kinds[edges[:, 1]]).sum())
        return float(np.clip(np.log((agree + expected) / (len(edges) - agree + 1)), 0, 6))

    return Field(weights, gain(same, EXPECTED), min(1.0, gain(following, 1)))


def find_personal_data(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each whole text, the spans found by patterns and all spans."""
    known = [find_patterns(text) for text in texts]
    open_spans = [find_candidates(text, spans) for text, spans in zip(texts, known)]
    asked = [at for at, spans in enumerate(open_spans) if spans]
    added: dict[int, list[Span]] = {}
    if asked:
        features, kinds, following, same = _graph([(texts[at], known[at], open_spans[at]) for at in asked])
        scores = np.column_stack([features, np.ones(len(features))]) @ field.weights.T
        alone = np.column_stack([np.zeros(len(scores)), np.clip(scores, -12, 12)])
        fixed = kinds >= 0
        alone[fixed] = -30.0
        alone[fixed, kinds[fixed] + 1] = 0.0
        gains = np.append(np.full(len(following), field.next), np.full(len(same), field.same))
        chances = iter(pass_messages(alone, np.concatenate([following, same]), gains)[~fixed, 1:])
        for at in asked:
            for (start, end), chance in zip(open_spans[at], chances):
                if chance.max() >= LEAST:
                    added.setdefault(at, []).append(Span(start, end, int(chance.argmax())))
    return [(spans, sorted([*spans, *added.get(at, [])], key=lambda x: (x.start, x.kind))) for at, spans in enumerate(known)]


def describe(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[span.kind]}:{span.start}:{span.end}" for span in spans)


def _find(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = find_personal_data([text or "" for text in batch.column("text").to_pylist()], field)
        counts = [pa.array([sum(span.kind == kind for span in known) for known, _ in found], pa.int64()) for kind in range(len(KINDS))]
        digests = pa.array([hashlib.sha256(describe(known).encode()).hexdigest() for known, _ in found], pa.string())
        spans = pa.array([describe(every) for _, every in found], pa.string())
        names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, spans], names)


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document; null counts as empty.

    The field is trained on up to :data:`SAMPLE_ROWS` of the documents. Returns
    ``doc_id``, the number of well-formed spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (digest of these spans as
    text) and ``spans``, all spans as text (see :func:`describe`; places count
    code points, ends are exclusive).
    """
    sample = sample_texts(docs, docs.select("doc_id", F.lit(0).alias("label")), SAMPLE_ROWS)
    field = train_field([text for text, _ in sample])
    whole = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return whole.mapInArrow(partial(_find, field=field), f"doc_id bigint, {counts}, base_sha256 string, spans string")
