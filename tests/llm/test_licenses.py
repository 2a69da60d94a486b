"""Licence notices: places word for word against a plain search, and finds with errors."""

import random
import re

import pytest

from shopflow.llm import jobs
from shopflow.llm.licenses import license_notices

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Texts made up for the test.
ODD = [
    None, "", " .,; ", "Released under the MIT License.", "under the\nMIT -- license; under, the mit license", "under the mit licenses",
    "sunder the mit license", "Apache License, Version 2.0", "Apache License, Version 20", "CC BY-NC 4.0", "cc by ncé", "écc by nc", "cc", "by-nc",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places] or [None]
    return len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places}))


def test_places_word_for_word(spark, scratch):
    rng = random.Random(5)
    parts = [*PHRASES, "under the", "license", "version 2", "mit", "Ünder", "cc by", "nc", "apache license"]
    texts = ODD + [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)] + [" under the MIT license" * 3000]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' AS found").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = {row.doc_id: row for row in jobs.scan_licenses(spark, scratch).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        row = found[doc_id]
        assert row[1:6] == plain(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert row.score == 1 if row.n_base else 0 <= row.score <= 1
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert jobs.scan_licenses(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize(
    "text, labels",
    [
        ("released under the MIT licence", ["mit"]),
        ("under teh mit license", []),  # two errors in a notice that may have one
        ("under the BIT license", []),
        ("Apache Licence, Version 2.0", ["apache-2"]),
        ("Apache License, Version 1.1", []),
        ("the GNU General Public Licence, version 3", ["gpl-3"]),
        ("GNU Lesser General Public License", ["lgpl"]),
        ("Permission is herby granted, free of charge, to any person obtainin a copy of this software", ["mit"]),
        ("nothing of the kind under the table", []),
    ],
)
def test_errors_are_bounded_and_names_exact(spark, text, labels):
    docs = spark.createDataFrame([(1, f"Some words first. {text} And more.")], "doc_id bigint, text string")
    (row,) = license_notices(docs).collect()
    assert [x.label for x in row.found] == labels
    for x in row.found:
        words = re.findall(r"[a-z0-9]+", f"Some words first. {text} And more.".lower())
        assert len(words[x.start : x.stop]) == len(x.notice.split()) and x.errors <= len(x.notice) // 16
