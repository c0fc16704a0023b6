"""Held-out accuracy of language identification, and odd inputs."""

import os
import zlib

from docket.llm import jobs, language
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = jobs.identify_languages(spark, tables).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [r for r in rows if r.held_out and len(truth[r.doc_id].text or "") > 20]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in tested) >= 0.97 * len(tested)


def test_odd_texts(documents, odd_corpus):
    model = language.train(odd_corpus)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(documents(ODD_TEXTS), model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (found[i][0] == "und") == (not any(c.isalpha() for c in text or ""))
    assert language.identify(documents([]), model).count() == 0


def test_little_to_learn(documents):
    texts = documents(["only one language here", "1"])
    assert [tuple(r)[1:] for r in language.identify(texts, language.train(texts)).collect()] == [("en", 1.0), ("und", 0.0)]
    nothing = language.train(documents([]))
    assert language.identify(texts, nothing).first().lang_pred == "und"


def test_other_families(documents):
    docs = documents(["abab baba abba"] * 9, lang="xx").union(documents(["cdcd dcdc cddc"] * 9, lang="yy", first=10))
    model = language.train(docs)
    assert {r.lang_pred for r in language.identify(docs.filter("doc_id > 9"), model).collect()} == {"yy"}
