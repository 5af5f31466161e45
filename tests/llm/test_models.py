"""Classifiers on made-up text they did not see, personal data and licences."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from commutelens.llm.labelled_text import sample_texts
from commutelens.llm.language import identify, identify_languages, language_profiles
from commutelens.llm.licenses import find_licenses, known_notices, known_texts
from commutelens.llm.personal_data import KINDS, _find_users, describe, find_candidates, find_patterns, find_personal_data, pass_messages, personal_data, train_field
from commutelens.llm.quality import keep_good, quality_model, quality_scores, score_quality, train_quality
from commutelens.llm.toxicity import estimate_prior, score_toxicity, toxicity_model, toxicity_scores, train_toxicity

from llm.conftest import table, words

#: Made-up insults.
INSULTS = ["blorf", "snarkel", "wuzzit"]


def bad_text(seed):
    return " ".join(f"{word}{'%%% $$$ !!!'.split()[seed % 3]}" for word in words(seed, 80).split()).upper()


def toxic_text(seed):
    own = words(seed, 60).split()
    for at in range(3):
        own.insert(7 * at, random.Random(seed + at).choice(INSULTS))
    return " ".join(own)


def test_quality_on_unseen_text():
    model = train_quality([(words(seed, 80), 1) if seed % 3 else (bad_text(seed), 0) for seed in range(400)])
    good = score_quality([words(seed, 80) for seed in range(1000, 1100)], model)
    bad = score_quality([bad_text(seed) for seed in range(1000, 1100)], model)
    assert (good >= 0.5).mean() > 0.95 and (bad < 0.5).mean() > 0.95


def test_quality_learns_from_all_of_a_long_text(spark):
    # Made-up junk after a long, clean start.
    starts = [words(seed, 900) for seed in range(120)]
    texts = [f"{start} {bad_text(seed) * 8 if seed % 2 else words(seed + 500, 600)}" for seed, start in enumerate(starts)]
    model = train_quality([(text, 1 - seed % 2) for seed, text in enumerate(texts)])
    assert (score_quality([bad_text(seed) for seed in range(1000, 1050)], model) < 0.5).mean() > 0.95
    long = table(spark, ["a " * 30_000 + "end"])
    assert sample_texts(long, long.selectExpr("doc_id", "1 AS label"), 1)[0][0].endswith("end")


def test_quality_learns_from_short_and_repeated_text(spark, scratch):
    # Made-up labels: two characters each, one text again and again, one long text.
    short = [(f"{'ab'[seed % 2]}{seed % 10}", seed % 2) for seed in range(200)]
    same = [("one text", seed % 2) for seed in range(100)]
    long = [(words(seed, 20_000), seed) for seed in (0, 1)] * 3
    for sample in (short, same, long, [("", 0), ("", 1)] * 60):
        scores = score_quality([None, "", "a1", "x" * 100_000, *(text for text, _ in sample[:5])], train_quality(sample))
        assert ((scores >= 0) & (scores <= 1)).all()
    docs = spark.createDataFrame([(at, text, label) for at, (text, label) in enumerate(short)], "doc_id bigint, text string, label int")
    assert quality_scores(docs, quality_model(docs, docs.select("doc_id", "label"))).count() == 200


def test_toxicity_from_toxic_labels_alone(spark):
    texts = [toxic_text(seed) if seed % 10 == 0 else words(seed, 60) for seed in range(1500)]
    assert 0.07 < estimate_prior(texts[::10], texts) < 0.14
    docs = table(spark, texts)
    model = toxicity_model(docs, docs.where("doc_id % 10 = 0").selectExpr("doc_id", "1 AS label"))
    toxic = score_toxicity(pa.array([toxic_text(seed) for seed in range(5000, 5100)]), model)
    clean = score_toxicity(pa.array([words(seed, 60) for seed in range(5000, 5100)]), model)
    assert (toxic >= 0.7).mean() > 0.95 and (clean < 0.7).all()


def test_toxicity_on_unseen_text():
    unlabelled = [toxic_text(seed) if seed % 10 == 0 else words(seed, 60) for seed in range(1000)]
    model = train_toxicity([toxic_text(seed) for seed in range(2000, 2150)], unlabelled, 0.1)
    toxic = score_toxicity(pa.array([toxic_text(seed) for seed in range(5000, 5100)]), model)
    clean = score_toxicity(pa.array([words(seed, 60) for seed in range(5000, 5100)]), model)
    assert (toxic >= 0.7).mean() > 0.95 and (clean < 0.7).all()


def test_toxicity_learns_rare_insults():
    # One made-up insult is in 5 of 405 toxic examples.
    toxic = [toxic_text(seed) for seed in range(2000, 2400)] + [f"{words(seed, 60)} grimbolt" for seed in range(2400, 2405)]
    model = train_toxicity(toxic, [toxic_text(seed) if seed % 10 == 0 else words(seed, 60) for seed in range(1000)], 0.1)
    rare, clean = score_toxicity(pa.array([f"{words(7000, 60)} grimbolt", words(7000, 60)]), model)
    assert rare > clean


def test_language_on_unseen_text(spark, docs, no_docs):
    letters = {"aa": "aeiklmn", "bb": "ouprstv", "cc": "éàçlesn"}

    def speak(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(60))

    rows = [(seed, speak(lang, seed), lang) for seed in range(60) for lang in letters]
    profiles = language_profiles(spark.createDataFrame([(at, *row[1:]) for at, row in enumerate(rows)], "doc_id bigint, text string, lang string"))
    assert profiles.languages == ["aa", "bb", "cc"]
    for lang in letters:
        assert all(identify(speak(lang, seed), profiles)[0] == lang for seed in range(500, 560))
    for empty in (None, "", "123 !?"):
        assert identify(empty, profiles) == ("und", 0.0)
    found = identify_languages(docs, profiles).collect()
    assert len(found) == docs.count() and all(0 <= row.score <= 1 for row in found)
    nothing = language_profiles(no_docs)
    assert nothing.languages == [] and identify("text", nothing) == ("und", 0.0)


def test_scores_of_odd_rows_and_few_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (20, 1), (None, 1), (21, None)], "doc_id bigint, label int")
    for known in (labels, labels.where("false")):
        good, toxic = quality_model(docs, known), toxicity_model(docs, known)
        for scores in (quality_scores(docs, good), toxicity_scores(docs, toxic)):
            rows = scores.collect()
            assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
        assert quality_scores(no_docs, good).count() == toxicity_scores(no_docs, toxic).count() == 0
        assert keep_good(docs, good, least=0.0).collect() == docs.collect()
    assert {text for text, _ in sample_texts(docs, labels, 2)} <= {row.text or "" for row in docs.collect()}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(x) * (1 + at % 2) for at, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


@pytest.mark.parametrize("alphabet, size", [("a@.-+1 2(0)59é%", 60), ("0123456789 -.", 90)])
def test_patterns(alphabet, size):
    rng = random.Random(5)
    for _ in range(4000):
        text, want = "".join(rng.choices(alphabet, k=rng.randrange(size))), []
        for kind, (name, pattern) in enumerate(PLAIN.items()):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                fits = {"email": True, "ip": all(int(x) <= 255 for x in match[0].split(".")) if name == "ip" else False,
                        "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[name]
                want += [(match.start(), match.end(), kind)] if fits else []
        assert list(map(tuple, find_patterns(text))) == sorted(want, key=lambda x: (x[0], x[2])), text


def test_messages_equal_exact_probabilities_on_a_tree():
    rng = np.random.default_rng(2)
    alone, gains = rng.normal(size=(4, 3)), np.array([1.0, 2.0, 0.5])
    edges = np.array([[0, 1], [1, 2], [1, 3]])
    exact = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(alone[at, label] for at, label in enumerate(labels)) + sum(gain for (a, b), gain in zip(edges, gains) if labels[a] == labels[b]))
        for at, label in enumerate(labels):
            exact[at, label] += weight
    assert np.allclose(pass_messages(alone, edges, gains), exact / exact.sum(axis=1, keepdims=True), atol=5e-3)


def test_repeated_mentions_are_added(spark, docs, no_docs):
    # Addresses and numbers made up for the test.
    texts = [f"{words(at, 9)} mail jo.{at}x@post.example or +1 (523) 555-{1000 + at} {words(at, 4)} {10**6 * at + 1234567}" for at in range(300)]
    field = train_field(texts)
    text = "jo.77x@post.example wrote. Later jo.77x called. Order 7777777 is unrelated."
    (known, every), (nothing, none) = find_personal_data([text, "no data"], field)
    assert describe(known) == "email:0:19" and describe(every) == "email:0:19,email:33:39" and nothing == none == []
    rows = personal_data(docs).collect()
    assert len(rows) == docs.count() and personal_data(no_docs).count() == 0
    assert {f"n_{kind}" for kind in KINDS} < set(personal_data(docs).columns)


def test_user_names_are_found_in_one_pass():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices("ab.1-@ é_", k=40))
        users = {user for user in ("ab.1a", "1-ab.", "a.b.a", "ab.1ab") if rng.random() < 0.8}
        want = {match.span() for user in users for match in re.finditer(rf"(?<![\w.@])(?={re.escape(user)}(?![\w@]))", text)}
        assert {start for start, _ in want} == {start for start, _ in _find_users(text, users)}
    # Made-up addresses: a long archive takes a few seconds.
    archive = " ".join(f"user.{at}x@post.example wrote, then user.{at}x" for at in range(40_000))
    known = find_patterns(archive)
    assert len(known) == 40_000 and len(find_candidates(archive, known)) == 40_000


def test_licenses(spark, no_docs):
    texts = [
        "released  under the mit LICENCE", "Copyright (c) 2020 A. Author\nReleased under the MIT License.\n",
        f"{words(1, 30)}\n# Licensed under CC BY-NC 4.0\n{words(2, 30)}\n\nLicensed under the\nApache License, version 2.0\n\nend",
        "A text about the MIT License.", "", None, "...",
    ]
    found = find_licenses(table(spark, texts), known_notices(spark))
    assert {tuple(row) for row in found.collect()} == {
        (0, "MIT", True, 1), (1, "MIT", True, 1), (2, "CC-BY-NC-4.0", False, 1), (2, "Apache-2.0", False, 1)}
    assert find_licenses(no_docs, known_notices(spark)).count() == 0
    assert find_licenses(table(spark, texts), known_notices(spark).where("false")).count() == 0


def test_complete_license_texts(spark):
    whole = {path.stem: path.read_text(encoding="utf-8") for path in Path(__file__).with_name("license_texts").iterdir()}
    # The owner is made up, as are the changes of layout.
    filled = [re.sub(r"(?m)^Copyright .*<.*$", "Copyright 2020 A. Author", text) for text in whole.values()]
    untitled = whole["MIT"].removeprefix("MIT License\n")
    terms = whole["Apache-2.0"].split("APPENDIX")[0]
    wrapped = whole["BSD-3-Clause"].replace(", ", ",\n   ").upper()
    changed = whole["MIT"].replace("without restriction", "with restrictions")
    texts = [*whole.values(), *filled, untitled, terms, wrapped, changed]
    found = find_licenses(table(spark, texts), known_notices(spark), known_texts(spark)).where("whole").collect()
    assert {(row.doc_id, row.license_id) for row in found} == set(enumerate([*whole, *whole, "MIT", "Apache-2.0", "BSD-3-Clause"]))
