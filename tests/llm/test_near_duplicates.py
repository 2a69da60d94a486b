"""A family of edits around the threshold, where most of the work is to rule links out."""

import random

import pytest

from shopflow.llm import rare_shingles
from shopflow.llm.near_duplicates import near_duplicates


def components(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    """Compare all pairs, then spread the smallest id over the links."""
    sets = {}
    for key, text in texts.items():
        words = text.lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
    linked = {a: [b for b in sets if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    found = {}
    for start in sorted(sets):
        waiting = [] if start in found else [start]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = start
                waiting += linked[at]
    return found


@pytest.mark.parametrize("small", [2, 8])
def test_a_family_of_edits_is_linked_as_by_comparing_all_pairs(spark, monkeypatch, small):
    monkeypatch.setattr(rare_shingles, "SMALL_GROUP", small)
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = {}
    for i in range(240):  # made up for the test: 0 to 23 words replaced
        words = list(base)
        for at in rng.sample(range(150), i % 24):
            words[at] = f"v{rng.randrange(40)}" if i % 5 else ""  # some are cut, which makes smaller sets
        texts[i * 7 - 300] = " ".join(words)
    expected = components(texts, 2, 80)
    assert 10 < len(set(expected.values())) < 200
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates(docs, size=2, percent=80).collect()}
    assert found == expected
