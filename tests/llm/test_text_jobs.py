"""Each text operator against a plain version of it, over small tables with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopflow.llm import jobs
from shopflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from shopflow.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(WORD, text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, shared passages, nulls, blanks and long runs."""
    rng = random.Random(7)
    common = ["the", "of", "and", *(f"w{i}" for i in range(300))]
    prose = [" ".join(rng.choices(common, k=rng.randrange(1, 200))) for _ in range(60)]
    passage = " ".join(rng.choices(common, k=45))
    near = [x.replace(" w1 ", " other ", 1) for x in prose[:20]]
    odd = [None, "", " \t\n", "one", "One", "a" * 3000, "x " * 700, "é🎉 " * 30, "two words", "TWO words"]
    personal = [
        "write to Ann.Lee+x@mail.example.org, or 10.0.0.255 and 10.0.0.256",  # made up for the test
        "card 4111 1111 1111 1111. phone +1 (017) 555-7713, no card 4111 1111 1111 1112",  # made up for the test
    ]
    texts = prose + prose[:10] + near + [f"{x}\n{passage} {y}" for x, y in zip(prose, prose[5:15])] + odd + personal
    return [(3 * i, text, None if i % 7 == 0 else f"s{i % 4}") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("score", F.lit("clash"))
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    docs.where("false").write.parquet(f"{path}/empty/documents.parquet")
    return path


def by_id(df):
    found = {row.doc_id: row for row in df.collect()}
    assert len(found) == df.count()
    return found


def test_mix_meets_the_targets(spark, folder, rows):
    found = by_id(jobs.mix_sources(spark, folder))
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    taken = collections.Counter()
    for doc_id, text, source in rows:
        row = found[doc_id]
        assert (row.size, row.source_size) == (len(words(text)), sizes[source])
        assert 0 <= row.taken <= 2 * row.size
        taken[source] += row.taken
        assert abs(taken[source]) <= row.target + 1
    targets = {source: next(found[i].target for i, _, s in rows if s == source) for source in sizes}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_fingerprints_follow_the_texts(spark, folder, rows):
    found = by_id(jobs.fingerprint_documents(spark, folder))
    for (doc_id, a, _), (_, b, _) in zip(rows, rows[1:] + rows[:1]):
        a, b = a or "", b or ""
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert found[doc_id].n_chars == len(a)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(x)) else set() for x in (a, edited)]
        union = len(sets[0] | sets[1])
        assert found[doc_id].near_edited == pytest.approx(len(sets[0] & sets[1]) / union if union else 1, abs=0.2)
    marks = {text or "": found[doc_id].fingerprint for doc_id, text, _ in rows}
    assert all(found[doc_id].fingerprint == marks[text or ""] for doc_id, text, _ in rows)


def test_repeated_windows_go(spark, folder, rows):
    found, seen = by_id(jobs.drop_repeated_passages(spark, folder)), set()
    for doc_id, text, _ in rows:
        own, gone = words(text), set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        left = " ".join(word for i, word in enumerate(own) if i not in gone)
        want = (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())
        assert found[doc_id][1:] == want


def test_near_duplicates_are_linked(spark, folder, rows):
    found = by_id(jobs.link_near_duplicates(spark, folder))
    sets = {}
    for doc_id, text, _ in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[i : i + 2]) for i in range(max(1, len(own) - 1))} if own else set()
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    component[b], changed = component[a], True
                elif component[b] < component[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    component[a], changed = component[b], True
    for doc_id, own in sets.items():
        assert found[doc_id][1:] == (len(own), component[doc_id], component[doc_id] == doc_id)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame([*chain, *star, (7, 7)], "a bigint, b bigint")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(100, 150), 100)}


def test_personal_data_matches_plain_expressions(spark, folder, rows):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(x) for x in re.sub("[^0-9]", "", value)]
        doubled = [x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits[::-1])]
        return {
            "email": True,
            "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")),
            "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    found, total = by_id(jobs.find_personal_data(spark, folder)), 0
    for doc_id, text, _ in rows:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if valid(kind, m[0])
        ]
        total += len(spans)
        listed = ",".join(x for *_, x in sorted(spans))
        assert found[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert total == 4


def test_ids_equal_those_of_a_public_encoder(spark, folder, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {piece: rank for rank, piece in enumerate(ByteBpe(path).pieces)}
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(jobs.encode_texts(spark, folder))
    for doc_id, text, _ in rows:
        ids = known.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_highest_products_are_exact(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=40).round(2)]) for i in range(400)]
    vectors += [(400, vectors[0][1]), (401, None), (402, [None] * 40), (403, [float("nan")] * 40), (404, [float("inf")] * 40)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in jobs.nearest_embeddings(spark, str(tmp_path)).collect()}
    ids = np.array([i for i, _ in vectors[:401]])
    cells = np.floor(256 * np.array([v for _, v in vectors[:401]], np.float32).astype(float)).astype(int)
    want = set()
    for query in range(0, 401, 50):
        scores = cells @ cells[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert found == want


def test_archives_return_what_they_were_given(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "<b>x</b>" * 200
    pages = [(1, "http://a/ b", long), (2, None, other), (5, "u", long), (9, "u\r\nX: y", long), (10, "u", "short"), (11, "u", "short"), (12, "u", None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row.page_id: row for row in jobs.archive_pages(spark, str(tmp_path)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        refers_to = 9 if page_id in (1, 5) else None
        kind = "revisit" if refers_to else "response"
        assert found[page_id][1:] == (len(payload), hashlib.sha1(payload).hexdigest(), kind, refers_to)


@pytest.mark.parametrize(
    "job",
    [jobs.mix_sources, jobs.fingerprint_documents, jobs.drop_repeated_passages, jobs.link_near_duplicates, jobs.find_personal_data, jobs.encode_texts],
)
def test_an_empty_table_gives_no_rows(spark, folder, job):
    assert job(spark, f"{folder}/empty").count() == 0


def test_labels_are_learned(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = {row.doc_id: row for row in spark.read.parquet(f"{data}/labels.parquet").collect()}
    toxic = [(row.predicted, labels[row.doc_id].toxic) for row in jobs.score_toxicity(spark, data).collect() if row.held_out and row.doc_id in labels]
    assert sum(a == b for a, b in toxic) >= 0.93 * len(toxic)
    quality = [(row.score, labels[row.doc_id].quality) for row in jobs.score_quality(spark, data).collect() if row.doc_id in labels and row.n_tokens]
    good, bad = (np.array([score for score, label in quality if label == x]) for x in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
