"""The training order of the mixed documents, over a table of several files."""

import corpus_pipeline
from shopflow.llm.tables import keep


def test_positions_follow_the_mix_over_several_files(spark):
    texts = [(i, f"s{i % 3}", "word " * (1 + i * i % 97)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, source string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.mix_sources(spark, docs, "")
        order = [row.doc_id for row in mixed.collect()]
        stored = keep(mixed, "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(stored.inputFiles()) > 1
    assert [row.doc_id for row in stored.collect()] != order  # Spark reads large files first
    found = keep(corpus_pipeline.encode(spark, stored, ""), "tokens").orderBy("position").collect()
    assert [row.position for row in found] == list(range(len(order)))
    assert [row.doc_id for row in found] == order
    assert all(row.text == texts[row.doc_id][2] for row in found)


def test_odd_ids_neither_lose_nor_multiply_documents(spark):
    texts = [" ".join(f"{x}{i}" for i in range(40)) for x in "abc"]
    near = texts[0].replace("a39", "other")
    rows = [(None, texts[0]), (5, texts[0]), (7, near), (None, texts[1]), (8, texts[2]), (8, texts[2]), (8, texts[2])]
    docs = keep(spark.createDataFrame([(i, "s", text) for i, text in rows], "doc_id bigint, source string, text string"), "odd")
    left = keep(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "left")
    expected = [(None, texts[0]), (None, texts[1]), (5, texts[0]), (8, texts[2])]
    assert sorted(((row.doc_id, row.text) for row in left.collect()), key=str) == sorted(expected, key=str)
    mixed = corpus_pipeline.mix_sources(spark, left, "").collect()
    assert {(row.doc_id, row.text) for row in mixed} == set(expected)
    assert len(mixed) <= 2 * len(expected)
