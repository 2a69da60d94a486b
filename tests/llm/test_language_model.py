"""Documents that differ in wording only, scored by labels that most of them lack."""

import random

import pytest

from shopflow.llm import jobs, language_model


def test_word_order_tells_documents_apart_that_are_spelled_alike(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_PARTS", 4)
    rng = random.Random(2)
    words = [f"a{x}{y}a" for x in "bcdef" for y in "ghijk"]  # all begin and end alike
    rng.shuffle(words)
    texts, forward = [], []
    for i in range(60):  # made up for the test: the same circle of words, read in either direction
        at, step = rng.randrange(25), 1 if i % 2 else -1
        texts.append((i, " ".join(words[(at + step * k) % 25] for k in range(50))))
        forward.append(step == 1)
    texts += [(60, None), (61, " \n")]
    labels = [(i, int(forward[i])) for i in range(20)]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {row.doc_id: row for row in jobs.score_quality(spark, str(tmp_path)).collect()}
    assert len(found) == 62
    assert found[60][1:] == found[61][1:] == (0, None, None, None)
    unlabelled = range(20, 60)
    assert min(found[i].score for i in unlabelled if forward[i]) > max(found[i].score for i in unlabelled if not forward[i])
    assert found[21].n_tokens == 50
    assert found[21].score == pytest.approx(found[21].background_loss - found[21].target_loss)
