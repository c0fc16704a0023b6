import hashlib
import time
from collections import Counter

from docket.llm import repeated_passages
from tests.llm.conftest import ODD_TEXTS, sentence

DEPTH = repeated_passages.DEPTH


def brute_force(texts):
    """Per text: its removed spans, found window by window."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i : i + DEPTH]) for t in texts for i in range(len(t) - DEPTH + 1))
    for text in texts:
        spans = []
        for i in range(len(text) - DEPTH + 1):
            if seen[hash(text[i : i + DEPTH])] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + DEPTH
                else:
                    spans.append([i, i + DEPTH])
        yield text, [tuple(x) for x in spans]


def check(docs, texts):
    found = {r["doc_id"]: r for r in repeated_passages.find_repeats(docs).collect()}
    for i, (text, spans) in enumerate(brute_force(texts)):
        row = found[i]
        kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
        assert [tuple(x) for x in row["spans"]] == spans
        assert (row["n_bytes"], row["n_removed"]) == (len(text), sum(b - a for a, b in spans))
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_passages_shared_at_any_place(documents):
    shared = [sentence(i, 150) for i in range(4)]
    texts = [f"{sentence(100 + i, 3 * i)} {shared[i % 4][: 380 + 7 * i]} {sentence(200 + i, 40)} {shared[(i + 1) % 4][i:]}" for i in range(24)]
    check(documents(texts), texts)


def test_near_copies_of_one_text(documents):
    words = sentence(1, 400).split()
    texts = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 400, 13)]
    check(documents(texts), texts)


def test_exactly_as_long_as_the_limit(documents):
    passage, less = sentence(2, 200)[:DEPTH], sentence(3, 200)[: DEPTH - 1]
    texts = [f"<{passage}>", f"({passage})", f"<{less}>", f"({less})", passage]
    check(documents(texts), texts)


def test_repeats_within_a_text_and_odd_texts(documents):
    texts = [*ODD_TEXTS, "abc " * 500, "é" * 1000, "x" * 399, sentence(5, 300) * 2, *ODD_TEXTS]
    check(documents(texts), texts)


def test_a_text_longer_than_a_segment(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEGMENT", 1 << 12)
    texts = [sentence(6, 4000), f"{sentence(7, 50)} {sentence(6, 4000)[3000:9000]}"]
    check(documents(texts), texts)


def test_no_rows_extra_columns_and_missing_ids(spark, documents):
    assert repeated_passages.find_repeats(documents([])).count() == 0
    text = sentence(8, 200)
    rows = spark.createDataFrame([(None, text, "a", "b", 1), (None, text, "c", "d", 2)], "doc_id long, text string, key string, digest string, runs int")
    assert [(r["doc_id"], r["n_removed"]) for r in repeated_passages.find_repeats(rows).collect()] == [(None, len(text))] * 2


def test_shuffle_files_go_with_their_step(spark, documents):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def files():
        return {x for x in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in x}

    before, set_before = files(), spark.conf.get(setting)
    repeated_passages.find_repeats(documents([sentence(9, 200), sentence(9, 300)]))
    end = time.monotonic() + 5
    while files() - before and time.monotonic() < end:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(setting) == set_before
