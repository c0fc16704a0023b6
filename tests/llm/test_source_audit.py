import random
import re
from collections import Counter, defaultdict

import numpy as np

from docket.llm import source_audit
from tests.llm.conftest import ODD_TEXTS, sentence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(term):
    return "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in term)


def brute_force(rows, least=30, top=50):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [lower(x) for x in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, in_docs in [(x, docs[x]) for x in {x for x, _ in counts}]:
        kept = [t for t, n in in_docs.items() if n >= least]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(n) for (x, s), n in counts.items() if x == lang}
        whole = shares(sum((n for (x, _), n in counts.items() if x == lang), Counter()))
        for source in own:
            pairs = [(-sum(abs(own[source][t] - own[s][t]) for t in kept), s.encode()) for s in own if s != source]
            terms = [(whole[t] - own[source][t], t.encode()) for t in kept if counts[lang, source][t] and own[source][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


def check(spark, rows, **limits):
    docs = spark.createDataFrame([(*x, "extra") for x in rows], "lang string, source string, text string, term string")
    found = source_audit.audit(docs, **({"least_documents": limits["least"]} if limits else {}))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, **limits))


def test_equals_a_plain_count(spark):
    rng = random.Random(1)
    terms = [*sentence(1, 60).split(), "Straße", "ÜBER", "naïve", "日本語", "Donaudampfschiffahrtsgesellschaft", "exactly8", "abcdefgh", "abcdefghi",
             "abcdefghijklmnop", "abcdefghijklmnopq", "ABCDEFGH"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ä", "Z", None]), "3".join(rng.choices(terms, k=rng.randrange(40)))) for _ in range(600)]
    check(spark, rows)


def test_odd_texts_and_sources_without_terms(spark):
    rows = [("en", f"s{i % 3}", text) for i, text in enumerate(ODD_TEXTS * 3)] + [("en", "none", None), ("fr", "alone", "1 2 3"), ("fr", "other", "")]
    check(spark, rows, least=2)


def test_no_rows(spark):
    assert source_audit.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", 7)
    monkeypatch.setattr(source_audit, "BLOCK_SHARES", 5)
    rows = [("en", f"s{i % 5}", sentence(i % 11, 30)) for i in range(200)]
    check(spark, rows, least=3)


def test_radix_order_is_stable():
    rng = np.random.default_rng(2)
    keys = [rng.integers(0, 3, 500, dtype=np.uint64) << np.uint64(40), rng.integers(0, 2**64 - 1, 500, dtype=np.uint64) >> np.uint64(60)]
    assert source_audit.radix_order(keys).tolist() == sorted(range(500), key=lambda i: (keys[0][i], keys[1][i]))
