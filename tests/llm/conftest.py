import os
import random

import pytest

from docket.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts."""
    def make(texts, source="host", first=0, **more):
        rows = [(i + first, t, more.get("lang", "en"), source, len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "documents")


@pytest.fixture(scope="session")
def odd_corpus(spark, odd_tables):
    return read_table(spark, odd_tables, "documents")


#: Texts at the edges, made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "a", ".", "é", "a b c d e", "x" * 300_000, "word " * 40_000, "日本語 テキスト", "tab\tline\r\nnext\x0bfar", "a b c\n" * 30]


def sentence(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 8))) for _ in range(n))
