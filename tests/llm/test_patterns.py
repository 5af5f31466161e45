"""Secrets, repeated passages and phrases against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from commutelens.llm.phrases import _add_up, _count, _pack, _unpack, collocations
from commutelens.llm.queries import run_report
from commutelens.llm.repeated_runs import collapse_runs, find_runs
from commutelens.llm.secrets import CLASSES, UNIT, find_secrets, least_sum
from pyspark.sql import functions as F

from llm.conftest import table, words

#: Made up for the tests; none of these opens anything.
HEX = "59b79a44c83160ff605db5295c3f1b8f59a30bf7"
ACCESS = "AKIA" + "Q7RT2YXN4ZPL8WKV"
BASE64 = "q8Zr+TnW0xLk/3VbYd5sHfJ2"
SECRETS = [
    f"password: hunter22, Token=\"{HEX}\"", f"é😀 {ACCESS}{ACCESS} AKIA12 {HEX.upper()}", f"token=token:abcdefgh api-key=1 apikey = '{BASE64}'",
    f"{BASE64} and {BASE64}", "secret=" * 5, "deadbeef" * 3, f"x{HEX}z TOKEN \t= no", f"id 123e4567-e89b-12d3-a456-426614174000 {'0123456789' * 3}a",
    "antidisestablishmentarianism_is_a_long_word", "passwd=short secret : 'abc.def/ghi'",
]


def known_secrets(text):
    """Places of secrets of a known form by start, then kind."""
    found = []
    assigned = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for at, (kind, pattern) in enumerate({"assign": assigned, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}.items()):
        for match in re.finditer(pattern, text or ""):
            if len(match[1] if kind == "assign" else match[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((match.start(), at, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_secrets(spark, texts, no_docs):
    all_texts = [*SECRETS, *texts]
    got = {row.doc_id: row.secrets for row in find_secrets(table(spark, all_texts)).collect()}
    assert len(got) == len(all_texts)
    for at, text in enumerate(all_texts):
        assert [(one.start, one.end, one.kind) for one in got[at] if one.known] == known_secrets(text)
        assert all(one.secret == text[one.start : one.end] for one in got[at])
    assert find_secrets(no_docs).count() == 0


def test_random_strings(spark):
    rows = find_secrets(table(spark, SECRETS)).orderBy("doc_id").collect()
    added = [[(one.kind, one.secret) for one in row.secrets if not one.known] for row in rows]
    assert added[1] == [("hex", HEX.upper())]
    assert added[3] == [("base64", BASE64)] * 2
    # Parts of known secrets, words, UUIDs and digits in order are none.
    assert not any(added[at] for at in (0, 2, 4, 5, 6, 7, 8, 9))
    allowed = find_secrets(table(spark, [BASE64]), allowed="^q8").first()
    assert allowed.secrets == []


def test_entropy_of_windows(spark):
    rng = random.Random(5)
    strings = ["".join(rng.choices("abAB01+/", k=rng.randint(20, 90))) for _ in range(40)] + ["a" * 25, HEX, BASE64]
    got = table(spark, strings).select("text", least_sum(F.col("text"), 20).alias("least")).collect()
    for row in got:
        windows = [Counter(row.text[at : at + 20]).values() for at in range(len(row.text) - 19)]
        entropy = max(-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows)
        assert math.log2(20) - row.least / UNIT / 20 == pytest.approx(entropy, abs=1e-5)
    assert all(group.window == 20 for group in CLASSES)


def brute_runs(text):
    """Every run of a list of words, by comparing at each lag."""
    found = {}
    for lag in range(1, len(text) // 4 + 1):
        at = 0
        while at < len(text) - lag:
            end = at
            while end < len(text) - lag and text[end] == text[end + lag]:
                end += 1
            if end + lag - at >= max(6, 4 * lag):
                found.setdefault((at, end + lag), lag)
            at = max(end, at + 1)
    return sorted(((start, end - start, lag) for (start, end), lag in found.items()), key=lambda run: (run[0], run[2]))


def repeating(seed):
    """Made-up words of a small vocabulary with repeats inside repeats."""
    rng = random.Random(seed)
    text = []
    while len(text) < rng.randint(0, 900):
        part = [rng.randint(0, 1 + seed % 40) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 90]))]
        text += (part * rng.randint(1, 9))[: rng.randint(1, 700)]
    return text


def test_runs():
    texts = [repeating(seed) for seed in range(250)]
    got = find_runs([np.array(text, np.int64) for text in texts])
    assert got == [brute_runs(text) for text in texts]
    assert sum(map(len, got)) > 300
    assert find_runs([]) == []


def test_collapsed_texts(spark, texts, no_docs):
    all_texts = [*texts, *(" ".join(map(str, repeating(seed))) for seed in range(60)), "a\x85b " * 8, "x y " * 40_000]
    got = {row.doc_id: row for row in collapse_runs(table(spark, all_texts)).collect()}
    report = {row.doc_id: row for row in run_report(table(spark, all_texts)).collect()}
    assert len(got) == len(report) == len(all_texts)
    for at, text in enumerate(all_texts[:-1]):
        split = (text or "").encode().split()
        runs = brute_runs(split)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        kept = b" ".join(word for place, word in enumerate(split) if place not in dropped)
        assert (got[at].n_words, [tuple(run) for run in got[at].runs], got[at].collapsed.encode()) == (len(split), runs, kept)
        most = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(report[at])[1:] == (
            len(runs), *most, 1000 * most[1] // most[2] if runs else None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()
        )
    assert got[len(all_texts) - 1].collapsed == "x y"
    assert collapse_runs(no_docs).count() == 0


def brute_phrases(rows, least, most):
    """The ranked phrases of ``(text, lang)`` rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            piece = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(piece[at : at + size]) for at in range(len(piece) - size + 1))
    found = []
    for lang, own in counts.items():
        known = {phrase: a for phrase, a in own.items() if a >= least}
        covered = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and known[p[i:j]] <= a}
        scored = []
        for phrase, a in known.items():
            if len(phrase) > 1 and phrase not in covered:
                cuts = [(1000 * a * totals[lang] // (known[phrase[:at]] * known[phrase[at:]]), at) for at in range(1, len(phrase))]
                score, cut = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), known[phrase[:cut]], known[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("bits", [1 << 20, 64])
def test_phrases(spark, texts, scratch, bits):
    rng = random.Random(3)
    made = [" ".join(rng.choice(["of the", "new york", "the new york times,", "É a", "a", "b\x00c", "x\ty.", "Of"]) for _ in range(80)) for _ in range(40)]
    rows = [(text, [None, "en", "de"][at % 3]) for at, text in enumerate([*made, *texts])]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("p")).withColumn("words", F.lit(1))
    got = collocations(docs, f"{scratch}/phrases", least=15, most=40, filter_bits=bits)
    # A filter of 64 bits lets almost everything pass, and the result is the same.
    assert sorted(map(tuple, got.collect())) == brute_phrases(rows, 15, 40)


def test_a_task_sends_each_phrase_once():
    text = " ".join(f"w{at}" for at in range(300))
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": [text, text]})
    everything = SimpleNamespace(value=np.full(4, ~np.uint64(0)))
    sent = {}
    for times in (1, 40):
        sent[times] = pa.Table.from_batches(_count(iter([texts] * times), 1, everything))
        assert sum(map(sum, sent[times].column("counts").to_pylist())) == 600 * times
        assert sum(map(len, sent[times].column("counts").to_pylist())) == 600
    assert sent[1].num_rows == sent[40].num_rows <= 256


def test_no_phrases(no_docs, scratch):
    assert collocations(no_docs, f"{scratch}/phrases").count() == 0


def test_made_up_prose_repeats_nothing(spark):
    assert collapse_runs(table(spark, [words(1, 500)])).first().runs == []


def test_packed_counts_add_up():
    rng = np.random.default_rng(5)
    parts = [np.unique(rng.integers(0, 1 << 23, 500), return_counts=True) for _ in range(4)] + [(np.array([0, 7]), np.array([100, 1]))]
    want = Counter()
    for numbers, counts in parts:
        want.update(dict(zip(numbers.tolist(), counts.tolist())))
    numbers, counts = _add_up(*map(np.concatenate, zip(*(_unpack(_pack(*part)) for part in parts))))
    assert list(zip(numbers.tolist(), counts.tolist())) == sorted(want.items())
    assert [len(part) for part in _add_up(np.empty(0, np.int64), np.empty(0, np.int64))] == [0, 0]
