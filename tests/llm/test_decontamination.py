"""Benchmark passages against a plain search."""

import re

from pyspark.sql import functions as F

from docket.llm import decontamination
from tests.llm.conftest import ODD_TEXTS, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items):
    found, hit, names = lower(text), set(), set()
    for name, item in items:
        own = lower(item)
        n = min(10, len(own))
        for window in {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else ():
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) == window:
                    hit |= set(range(i, i + n))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_passages(spark, documents, monkeypatch):
    tests = [(1, sentence(1, 25)), (2, "Only, FOUR words Éa"), (10, sentence(1, 12)), (3, None), (4, "..."), (5, "solo")]
    texts = [*ODD_TEXTS[:8], sentence(9, 30) + " " + sentence(1, 25).upper() + " " + sentence(8, 5), sentence(1, 9), "x only four-words éa", "x only four-words Éa! solo",
             " ".join(sentence(1, 25).split()[5:17]), sentence(1, 12) + "\n" + sentence(1, 12)]
    docs = documents(texts)
    expected = {i: plain_search(t, tests) for i, t in enumerate(texts)}
    for most in (1 << 20, 60):  # one block, several blocks
        monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", most)
        rows = decontamination.find_passages(docs, items(spark, tests)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        clean = {i for i, (_, hit, _) in expected.items() if not hit}
        assert {r.doc_id for r in decontamination.drop_contaminated(docs, items(spark, tests)).collect()} == clean
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(docs, items(spark, tests)).collect()}
    assert all(cut[i] == texts[i] for i in clean)
    assert cut[8] == sentence(9, 30) + " \n " + sentence(8, 5)


def test_overlapping_items_are_cut_alike_in_any_number_of_blocks(spark, documents, monkeypatch):
    own = sentence(4, 16).split()
    tests = [(1, " ".join(own[:10])), (2, " ".join(own[6:])), (3, sentence(5, 30))]
    texts = ["start " + " ".join(own) + " end", None, "", "clean text", sentence(5, 30) + " and " + " ".join(own)]
    cuts = []
    for most in (1 << 20, 60, 1):
        monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", most)
        cuts.append({r.doc_id: r.text for r in decontamination.remove_passages(documents(texts), items(spark, tests)).collect()})
    assert cuts[0] == cuts[1] == cuts[2] == {0: "start \n end", 1: None, 2: "", 3: "clean text", 4: "\n and \n"}


def test_repeated_and_missing_ids(spark, documents, monkeypatch):
    """Every row has a result of its own, in one block and in several."""
    tests = [(i, sentence(i, 12)) for i in range(1, 6)]
    texts = [sentence(1, 12), sentence(1, 12), sentence(2, 12) + " more", "no hit", sentence(3, 12)]
    docs = documents(texts).withColumn("doc_id", F.expr("case when doc_id < 3 then 7 end"))
    expected = sorted((str(7 if i < 3 else None), *plain_search(t, tests)) for i, t in enumerate(texts))
    for most in (1 << 20, 60):
        monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", most)
        rows = decontamination.find_passages(docs, items(spark, tests)).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in rows) == expected


def test_every_document_of_a_corpus(spark, corpus, small_tables):
    from docket.sources.tables import read_table

    tests = read_table(spark, small_tables, "benchmark")
    rows = {r.doc_id: r for r in decontamination.find_passages(corpus, tests).collect()}
    known = [(r.item_id, r.text) for r in tests.collect()]
    for r in corpus.limit(60).collect():
        assert (rows[r.doc_id].n_words, rows[r.doc_id].n_hit, rows[r.doc_id]["items"]) == plain_search(r.text, known)


def test_empty_tables_and_items_without_id(spark, documents):
    assert decontamination.find_passages(documents([]), items(spark, [(1, "a")])).count() == 0
    assert decontamination.find_passages(documents(["a b"]), items(spark, [])).first().n_hit == 0
    row = decontamination.find_passages(documents(["a b"]), items(spark, [(None, "b")])).first()
    assert (row.n_hit, row.n_items, row.contaminated) == (1, 0, True)
