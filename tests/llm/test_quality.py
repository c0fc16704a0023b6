"""Quality counts against a plain count, and host verdicts."""

import re
from collections import Counter

from docket.llm import quality
from tests.llm.conftest import ODD_TEXTS, sentence


def plain_counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark, documents, corpus, odd_corpus):
    for docs in (documents(ODD_TEXTS), corpus, odd_corpus):
        texts = {r.doc_id: r.text for r in docs.collect()}
        rows = quality.judge(docs).collect()
        assert len(rows) == len(texts)
        for r in rows:
            n, *rest = plain_counts(texts[r.doc_id])
            assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == [n, *rest], texts[r.doc_id][:80]
            assert r.base_failed == (n < 50 or 100 * rest[-1] > 50 * n)


def test_bad_host_takes_its_documents_along(documents):
    good = documents([sentence(i, 60) for i in range(40)], "good")
    mixed = documents([sentence(i, 60) for i in range(100, 104)] + ["too short"] * 30, "bad", first=100)
    few = documents([sentence(7, 60), "short"], "small", first=200)
    nowhere = documents([sentence(8, 60)], None, first=300)
    docs = good.union(mixed).union(few).union(nowhere)
    kept = {r.doc_id for r in quality.judge(docs).filter("kept").collect()}
    assert kept == {*range(40), 200, 300}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept
    assert quality.keep_good(docs).columns == docs.columns


def test_equal_hosts_keep_the_corpus_rate(documents):
    docs = documents([sentence(i, 60) for i in range(9)] + ["short"], "a").union(documents([sentence(i, 60) for i in range(9)] + ["short"], "b", 50))
    assert {round(r.host_failure_rate, 6) for r in quality.host_rates(quality.measure(docs)).collect()} == {0.1}


def test_empty_table_and_repeated_rows(documents):
    assert quality.judge(documents([])).count() == 0
    assert quality.keep_good(documents([])).count() == 0
    once = documents([sentence(1, 60)])
    assert quality.keep_good(once.union(once)).count() == 2
