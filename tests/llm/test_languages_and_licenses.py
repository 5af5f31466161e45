"""Languages and licences against versions in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from commutelens.llm.language import PROFILE, identify_languages, language_profiles
from commutelens.llm.licenses import EQUIVALENT, IGNORED, NOTICES, find_licenses, known_notices

#: Letters of three made-up languages, which share some.
LETTERS = {"aa": "abcdeé", "bb": "cdefgñ", "cc": "efghiд"}


def ranked(texts):
    """Groups of one to three letters of texts, first the most frequent."""
    counts = Counter()
    for text in texts:
        letters = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in f" {text or ''} ".lower()))
        groups = (letters[at : at + size] for size in (1, 2, 3) for at in range(len(letters) - size + 1))
        counts.update(group for group in groups if group != " " and group[1:-1] != " ")
    return sorted(counts, key=lambda group: (-counts[group], len(group), group))[:PROFILE]


def nearest(text, profiles):
    own = ranked([text])
    if not own:
        return "und", 0.0
    distances = sorted((sum(abs(profile.get(group, PROFILE) - at) for at, group in enumerate(own)), lang) for lang, profile in profiles.items())
    return distances[0][1], distances[1][0] / max(1, distances[0][0] + distances[1][0])


def test_languages(spark, texts):
    draw = random.Random(3)
    rows = []
    for at in range(90):
        lang = draw.choice(list(LETTERS))
        rows.append((at, "".join(draw.choices(f"{LETTERS[lang]}  .A1", k=draw.randrange(400))), lang))
    rows += [(100 + at, text, None) for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = {lang: {group: at for at, group in enumerate(ranked(text for _, text, own in rows if own == lang))} for lang in LETTERS}
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, language_profiles(docs)).collect()}
    expected = {at: nearest(text, profiles) for at, text, _ in rows}
    assert {at: lang for at, (lang, _) in got.items()} == {at: lang for at, (lang, _) in expected.items()}
    assert {at: score for at, (_, score) in got.items()} == pytest.approx({at: score for at, (_, score) in expected.items()})


def forms(text):
    """Canonical forms of a text's lines."""
    for line in (text or "").lower().split("\n"):
        if re.match(r"[ \t*#/;-]{0,20}(copyright[ \t]+(\(c\)|©|\d{4}|by\b)|(\(c\)|©)[ \t]*\d{4})", line):
            line = ""
        line = "".join(c for c in line if c not in IGNORED)
        for spelling, chosen in EQUIVALENT.items():
            line = line.replace(spelling, chosen)
        yield line


def licenses_of(text, known):
    """Licence, whether the text is one as a whole, and the number of passages."""
    lines, paragraphs = list(forms(text)), [[]]
    for line in lines:
        if line:
            paragraphs[-1].append(line)
        elif paragraphs[-1]:
            paragraphs.append([])
    passages = Counter(known.get(part) for part in [*lines, *("".join(part) for part in paragraphs if len(part) > 1)])
    whole = known.get("".join(lines))
    return {(name, name == whole, passages[name]) for name in {whole, *passages} - {None}}


def test_licenses(spark, texts):
    draw = random.Random(4)
    made = []
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            notice = draw.choice(NOTICES)[1].replace("License", draw.choice(["License", "Licence"]))
            words = draw.choice([notice, notice.upper(), f"# {notice} #", notice[:-4], "Copyright (c) 2020 A. Author", "", " ", "Some text."]).split(" ")
            words[len(words) // 2 :] = [draw.choice([" ", "\n"]).join(words[len(words) // 2 :])]
            parts.append(" ".join(words))
        made.append(draw.choice(["\n", "\n\n", "\n \n", " "]).join(parts))
    known = {"".join(forms(text)): name for name, text in NOTICES}
    rows = list(enumerate([*texts, *made]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = {(at, *found) for at, text in rows for found in licenses_of(text, known)}
    got = [tuple(r) for r in find_licenses(docs, known_notices(spark)).select("doc_id", "license_id", "whole", "passages").collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(whole for _, _, whole, _ in got) and any(passages > 1 for *_, passages in got)
