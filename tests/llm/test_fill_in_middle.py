"""Rearranged texts against a plain version that cuts them character by character."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import jobs
from shopflow.llm.fill_in_middle import WideCharacters, fill_in_middle, restore

# Texts made up for the test.
ODD = [None, "", " ", "\t\n ", "one", " one ", "é", "🎉🎉 é x\n", "a<P>b c d", "<S>", "a<M> b", "x " * 500, "é🎉" * 900 + " end ", "a\x0bb\x0cc", "no break wide"]


def plain(doc_id, text, percent=50, characters=False):
    text = text or ""
    tokens = list(text) if characters else re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    letters = ["a", "b", "é", "世", "🎉", " ", "\n", "  ", "<", "P>"]
    return list(enumerate(ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]))


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_equals_the_plain_version_and_can_be_undone(spark, rows, unit):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("form", F.lit("clash")).repartition(3)
    made = fill_in_middle(docs, percent=90, unit=unit).withColumn("back", restore(F.col("text"), F.col("form")))
    found = {row.doc_id: row for row in made.collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        assert found[doc_id][1:-1] == plain(doc_id, text, 90, unit == "characters")
        assert found[doc_id].back == (text or "")
    assert {row.form for row in found.values()} == {"plain", "psm", "spm"}


def test_cuts_convert_both_ways():
    text = "aé世🎉b" * 50
    wide = WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    cuts = np.array([len(text[:i].encode()) for i in characters])
    assert (wide.to_characters(cuts) == characters).all() and (wide.to_bytes(characters) == cuts).all()


def test_job_returns_digests_and_no_rows_for_none(spark, rows, scratch):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/none/documents.parquet")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for row in jobs.arrange_texts(spark, scratch).collect():
        *head, text = plain(row.doc_id, rows[row.doc_id][1])
        assert row[1:] == (*head, digest(text), digest(rows[row.doc_id][1] or ""))
    assert jobs.arrange_texts(spark, f"{scratch}/none").count() == 0
