"""The corpus pipeline keeps clean documents and drops what each stage is for."""

from __future__ import annotations

import corpus_pipeline
from commutelens.llm.exact_copies import remove_copies
from corpus_pipeline import STAGES

from llm.conftest import table, words
from llm.test_models import bad_text


def test_stages(spark, scratch):
    prose = [words(seed, 90) for seed in range(300)]
    junk = [bad_text(seed) for seed in range(90)]
    near = prose[5].rsplit(" ", 1)[0] + " end"
    leaked = f"{words(900, 60)} {words(999, 12)} {words(901, 40)}"
    texts = [*prose, *junk, prose[4], near, leaked]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(at, int(at < 300)) for at in range(390)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, words(999, 12))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert len(left[0] & set(range(300))) > 290 and len(left[0] & set(range(300, 390))) < 5
    assert left[0] - left[1] == {4} and left[1] - left[2] == {391} and left[2] - left[3] == {392}
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.collect()} == left[3]


def test_near_copies_with_shared_and_missing_ids(spark):
    prose = [words(seed, 90) for seed in range(4)]
    near = [f"{text.rsplit(' ', 1)[0]} end" for text in prose]
    rows = [(1, prose[0]), (2, near[0]), (2, prose[1]), (None, near[1]), (None, prose[2]), (None, near[2]), (None, prose[3]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(row) for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    third = {(None, prose[2]), (None, near[2])} & set(left)
    assert len(left) == 5 and len(third) == 1
    assert set(left) == {(1, prose[0]), (2, prose[1]), (None, prose[3]), (None, None)} | third


def test_columns_of_any_name_stay(spark, scratch):
    names = ["row", "doc", "id", "digest", "__id", "__row", "component_id", "keep_id"]
    docs = spark.createDataFrame([(at, words(at % 3, 40), *range(8)) for at in range(4)], ", ".join(["doc_id bigint, text string", *(f"{name} int" for name in names)]))
    for kept in (remove_copies(docs, f"{scratch}/copies"), corpus_pipeline.drop_near_copies(spark, docs, "")):
        assert kept.columns == docs.columns and {tuple(row)[2:] for row in kept.collect()} == {tuple(range(8))}
        assert kept.count() == 3
