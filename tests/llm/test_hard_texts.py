"""Texts that once broke an operator: words that a weak hash confuses, and very many matches in one text."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import repeated_passages, words
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.personal_data import personal_data, redact
from shopflow.llm.repeated_passages import remove_repeats


@pytest.fixture(scope="module")
def alike():
    """Two words of 1,024 letters that sums of powers modulo 2**64 can't tell apart."""
    turns = ["ab"[bin(i).count("1") % 2] for i in range(1024)]
    return "".join(turns), "".join("ba"[x == "b"] for x in turns)


def test_long_words_stay_apart(spark, alike):
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{alike[0]} {rest}"), (2, f"{alike[1]} {rest}"), (3, f"{alike[0]} {rest}")], "doc_id bigint, text string")
    assert {row.doc_id: row.n_removed for row in remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}
    short = spark.createDataFrame([(1, alike[0]), (2, alike[1]), (3, alike[0])], "doc_id bigint, text string")
    assert {row.doc_id: row.component_id for row in near_duplicates(short, size=2).collect()} == {1: 1, 2: 2, 3: 1}


def test_equal_hashes_are_told_apart_by_their_words(monkeypatch):
    weak = lambda hashes, first, size: (lambda x: (x[0] & np.uint64(7), x[1]))(words.shingle_hashes(hashes, first, size))
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(3, 15))) for _ in range(60)]
    spans = np.zeros(len(texts), repeated_passages._SPAN)
    spans["doc_id"], spans["length"] = np.arange(len(texts)), list(map(len, texts))
    seen, want = set(), set()
    for doc_id, text in enumerate(texts):
        own = text.split()
        for i in range(len(own) - 2):
            want |= {(doc_id, j) for j in range(i, i + 3)} if tuple(own[i : i + 3]) in seen else set()
            seen.add(tuple(own[i : i + 3]))
    for hashed in (words.shingle_hashes, weak):
        monkeypatch.setattr(repeated_passages, "shingle_hashes", hashed)
        found = repeated_passages._later_windows("".join(texts).encode(), spans, 3)
        assert {(doc_id, j) for doc_id, start, stop in found.tolist() for j in range(start, stop)} == want


def test_many_matches_in_one_text_take_time_in_proportion(spark):
    # addresses made up for the test
    mails = [f"é{i % 7} a{i}@mail.example" for i in range(40_000)]
    text, at, want = " ".join(mails), 0, []
    for mail in mails:
        start = at + mail.index("a")
        want.append((start, at + len(mail)))
        at += len(mail) + 1
    docs = spark.createDataFrame([(text,), (" ".join(mails[:10]),), ("none",), (None,), ("",)], "text string").select("text", personal_data(F.col("text")).alias("found"))
    began = time.monotonic()
    rows = docs.select("text", redact(F.col("text"), F.col("found")).alias("clean"), F.transform("found", lambda x: F.struct(x["start"], x["end"])).alias("found")).collect()
    assert time.monotonic() - began < 90
    assert [tuple(x) for x in rows[0].found] == want
    assert rows[0].clean == " ".join(f"é{i % 7} [EMAIL]" for i in range(40_000))
    assert [row.clean for row in rows[1:]] == [" ".join(f"é{i % 7} [EMAIL]" for i in range(10)), "none", None, ""]
