"""Find licence texts by the digest of their canonical form.

A text's canonical form has no case, punctuation, white space or copyright
lines, and one spelling where licences differ only in that. Equal forms have
equal digests, so a hash join with the digests of known licences finds every
text that is a licence as a whole. Licence texts and notices often stand inside
longer documents; each line and each paragraph is therefore looked up as a text
of its own, too. Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commutelens.llm.license_digests import TEXTS

#: Spellings that licence lists treat as equal, and the one used here; without
#: spaces, as they stand in canonical forms.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "behaviour": "behavior",
    "copyrightholder": "copyrightowner",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "organisation": "organization",
}

#: Everything in ASCII but letters, digits and line feeds, and the punctuation
#: that typesetting adds.
IGNORED = string.punctuation + "\t\v\f\r \xa0\u200b\ufeff" + "\u2018\u2019\u201c\u201d\xab\xbb\u2013\u2014\u2026\u2022\xb7\xa9\xae\u2122\xa7"

#: Short notices that name a licence, with its SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

#: Lines such as "Copyright (c) 2020 A. Author".
COPYRIGHT_LINE = (
    r"(?im)^[\x20\t*#/;-]{0,20}(?:copyright[\x20\t]+(?:\(c\)|\x{A9}|[0-9]{4}|by\b)|(?:\(c\)|\x{A9})[\x20\t]*[0-9]{4}).*$"
)


def _with_lines(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``lines``: the canonical forms of a text's lines, still apart
    by line feeds."""
    # Lower-cased in a step of its own, as it is used several times.
    texts, small = texts.select(key, F.lower(F.col("text").cast("string")).alias("small")), F.col("small")
    marked = small.contains("copyright") | small.contains("(c)") | small.contains("\xa9")
    plain = F.translate(F.when(marked, F.regexp_replace(small, COPYRIGHT_LINE, "")).otherwise(small), IGNORED, "")
    for spelling, chosen in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(chosen))
    return texts.select(key, plain.alias("lines"))


def joined(lines: Column) -> Column:
    """The canonical form of lines as one text."""
    return F.replace(lines, F.lit("\n"), F.lit(""))


def license_forms(licenses: DataFrame) -> DataFrame:
    """Distinct ``license_id``, ``digest`` and ``size`` of the canonical forms of
    known texts (``license_id``, ``text``); empty forms are left out."""
    lines = _with_lines(licenses.where("license_id is not null"), "license_id")
    forms = lines.select("license_id", joined(F.col("lines")).alias("form"))
    return forms.where("form <> ''").select("license_id", F.sha2("form", 256).alias("digest"), F.length("form").alias("size")).distinct()


def known_notices(spark: SparkSession) -> DataFrame:
    """:data:`NOTICES` as known licence texts."""
    return spark.createDataFrame(NOTICES, "license_id string, text string")


def known_texts(spark: SparkSession) -> DataFrame:
    """The complete licence texts of :data:`TEXTS`, in the form that
    :func:`license_forms` returns."""
    return spark.createDataFrame(TEXTS, "license_id string, size int, digest string").select("license_id", "digest", "size")


def find_licenses(docs: DataFrame, licenses: DataFrame, forms: DataFrame | None = None) -> DataFrame:
    """Licences of every document that has any.

    ``licenses`` has ``license_id`` and ``text``; ``forms`` adds texts of which
    only the digests are at hand, as :func:`license_forms` returns them. Returns one row per document
    and licence: ``doc_id``, ``license_id``, ``whole`` (whether the whole
    document is the licence's text) and ``passages`` (number of its lines and
    paragraphs that are). A passage that is both line and paragraph counts once.
    Null and empty texts match nothing, and rows that share an id are taken as
    one document.
    """
    known = license_forms(licenses)
    if forms is not None:
        known = known.union(forms.select("license_id", "digest", "size")).distinct()
    sizes = [row.size for row in known.select("size").distinct().collect()]
    lines = _with_lines(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id")
    paragraphs = F.transform(F.split("lines", "\n\n+"), lambda part: F.btrim(part, F.lit("\n")))
    several = F.transform(F.filter(paragraphs, lambda part: part.contains("\n")), joined)

    def digests(parts: Column, whole: bool) -> Column:
        # No other length can be a known form; few passages are left to be hashed.
        fitting = F.filter(parts, lambda part: F.length(part).isin(sizes))
        return F.transform(fitting, lambda part: F.struct(F.lit(whole).alias("whole"), F.sha2(part, 256).alias("digest")))

    passages = F.concat(F.split("lines", "\n"), several)
    found = F.concat(digests(F.array(joined(F.col("lines"))), True), digests(passages, False))
    return (
        lines.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")
        .join(known, "digest")
        .groupBy("doc_id", "license_id")
        .agg(F.max("whole").alias("whole"), F.count_if(~F.col("whole")).alias("passages"))
    )
