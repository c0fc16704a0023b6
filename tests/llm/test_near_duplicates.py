"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from docket.llm import near_duplicates
from tests.llm.conftest import ODD_TEXTS, sentence
from tests.llm.test_decontamination import lower


def shingles(text):
    found = lower(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def plain_join(docs):
    """Class id, links and copies by document."""
    sets = {i: shingles(t) for i, t in docs.items()}
    by_set = {}
    for i in sorted(sets):
        by_set.setdefault(frozenset(sets[i]) or i, []).append(i)
    classes = [x for x in by_set if isinstance(x, frozenset)]
    near = {a: {b for b in classes if b != a and len(a & b) >= 0.8 * len(a | b)} for a in classes}
    found = {}
    for start, ids in by_set.items():
        group, todo = {start}, [start]
        while todo:
            for other in near.get(todo.pop(), set()) - group:
                group.add(other)
                todo.append(other)
        lowest = min(by_set[x][0] for x in group)
        for i in ids:
            found[i] = (lowest, len(near.get(start, ())), len(ids))
    return found


def changed(text, seed, n):
    rng, own = random.Random(seed), text.split()
    for _ in range(n):
        own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
    return " ".join(own)


@pytest.mark.parametrize("block", [1000, 7])
def test_join_equals_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)
    texts = [sentence(i, 80) for i in range(30)]
    texts += [changed(sentence(0, 200), i, i % 5) for i in range(60)]  # a large group of near copies
    texts += [sentence(0, 200).upper() + "!", sentence(1, 80), sentence(1, 80), sentence(50, 12), sentence(50, 12) + " more"]
    texts += [sentence(60, 40) + " " + sentence(70 + i, 100) for i in range(30)]  # a shared passage
    texts += ODD_TEXTS + ODD_TEXTS
    rows = near_duplicates.join_near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in rows} == plain_join(dict(enumerate(texts)))


def test_one_of_each_group_stays(spark, documents):
    docs = documents([sentence(1, 80), sentence(1, 80), changed(sentence(1, 80), 1, 1), sentence(2, 80), None, "", "same", "same"])
    docs = docs.union(docs.filter("doc_id = 3")).union(spark.createDataFrame([(None, "no id", "en", "h", 5)] * 2, docs.schema))
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 3, 4, 5, 6, None, None]
    assert near_duplicates.keep_one(documents([])).count() == 0


def test_groups_of_a_long_chain(spark):
    ids = list(range(1, 65))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids[:-1], ids[1:]), (100, 101), (101, 101)], "a long, b long")
    assert {r.node: r.lowest for r in near_duplicates.groups(edges).collect()} == {**{i: 1 for i in ids if i > 1}, 101: 100}


def test_pruning_keeps_likely_pairs():
    few = [near_duplicates.fewest_matches(n) for n in (4, 24, 96)]
    assert few[0] == 0 and 8 <= few[1] <= 12 and 50 <= few[2] <= 62
