"""Token ids, packing and token files against plain tokenization."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docket.llm import packing, token_files, tokens
from tests.llm.conftest import ODD_TEXTS


def plain(path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(path):
    rng = random.Random(3)
    signs = [" ", " ", "a", "b'", "'s", "É", "\n", "\t", " ", " ", "　", "1", ",", ".", "!", "́", "\x1c", "ß", "à", "×", "÷", "é", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choice(signs) for _ in range(rng.randrange(12))) for _ in range(4000)]
    encode, encoder = plain(path), tokens.Encoder(tokens.load(None, path), 100)
    for part in (texts[:50], texts[50:], [None], []):
        ids, at = encoder.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [encode(x) for x in part]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def check_packing(docs):
    """Every id lies in one piece and every sequence has no gaps. Returns the
    tokens packed and the number of sequences."""
    encode = plain("word_bpe_49k.json")
    rows = packing.pack(docs).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc in docs.collect():
        ids, at = encode(doc.text) + [2], 0
        for r in sorted(pieces.pop(doc.doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert sum(r.length for r in parts) <= 4096
    return sum(r.length for r in rows), len(sequences)


def test_packing(documents, odd_corpus):
    for docs, most_padding in ((documents(ODD_TEXTS), 1), (odd_corpus, 0.02)):
        tokens_packed, sequences = check_packing(docs)
        assert 1 - tokens_packed / 4096 / sequences <= most_padding
    assert packing.pack(documents([])).count() == 0


@pytest.mark.parametrize("least, most, texts", [(315, 315, 600), (2999, 2999, 200), (1500, 4000, 200)])
def test_texts_that_do_not_fit_together_are_cut(documents, least, most, texts):
    """Sequences but for the last one are full to 98 %."""
    rng = random.Random(4)
    some = ["the", "house", "and", "water", "one", "time"]
    docs = documents([" ".join(rng.choice(some) for _ in range(rng.randint(least, most))) for _ in range(texts)])
    tokens_packed, sequences = check_packing(docs)
    assert tokens_packed >= 0.98 * 4096 * (sequences - 1)


@pytest.mark.parametrize("text", [None, "ten words of which none is long or rare at all"])
def test_short_texts_of_one_length_leave_little_padding(spark, documents, text):
    """Sequences but for the last one are full to 98 %."""
    docs = documents([text]).select("text").crossJoin(spark.range(20_000 if text is None else 4000).withColumnRenamed("id", "doc_id"))
    total, sequences = packing.pack(docs).selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert total >= 0.98 * 4096 * (sequences - 1)


def test_sizes_are_close_to_lengths():
    sizes = np.array([packing.size_of(n) for n in range(1, 4097)])
    lengths = np.arange(1, 4097)
    assert (sizes[:256] == lengths[:256]).all() and sizes.max() == 4096
    assert (sizes >= lengths).all() and (sizes - lengths < lengths / 128).all()


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    for counts in (np.zeros(33), rng.integers(0, 50, 33), rng.integers(0, 2, 33)):
        counts[0] = 0
        used = np.zeros(33, int)
        for recipe, times in packing.plan(counts):
            assert sum(size * n for size, n in recipe.items()) <= 32
            for size, n in recipe.items():
                used[size] += n * times
        assert (used == counts).all()


def test_plan_with_cuts_uses_every_token_once():
    """Rests of cut pieces are packed too, each in a place of its own."""
    counts = np.zeros(4097)
    counts[[316, 1504, 2000, 3008, 4000]] = [100, 7, 90, 1, 40]
    made = packing.plan(counts)
    places = packing._places(made, counts)
    left, room = counts.copy(), []
    for recipe, times in made:
        used = 0
        for part, n in recipe.items():
            size, head = part if isinstance(part, tuple) else (part, 0)
            left[size] -= n * times
            left[size - head] += times if head else 0
            used += n * (head or size)
        room += [4096 - used] * times
    assert not left.any() and min(room) >= 0 and (places[:, 4] > 0).any()
    assert 4096 * len(room) - sum(room) == (counts * np.arange(4097)).sum()


def test_searchable_file():
    ids = np.random.default_rng(2).integers(0, 300, 5000) ** 2 % 50_000
    token_files.BLOCK_BITS, before = 1024, token_files.BLOCK_BITS
    try:
        out = io.BytesIO()
        token_files.write_shard(out, ids, [7], [5000])
        out.seek(0)
        file = token_files.TokenFile(out)
        assert file.all().tolist() == ids.tolist()
        assert [file.token(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
        for token in (*ids[:20].tolist(), 49_999, 1 << 20):
            where = np.flatnonzero(ids == token).tolist()
            assert file.count(token) == len(where)
            assert file.count(token, 2500) == sum(i < 2500 for i in where)
            assert [file.find(token, k) for k in range(len(where) + 1)] == [*where, -1]
        with pytest.raises(IndexError):
            file.token(5000)
        with pytest.raises(ValueError):
            token_files.TokenFile(io.BytesIO(b"something else entirely"))
    finally:
        token_files.BLOCK_BITS = before


def test_token_files(documents, odd_corpus):
    encode = plain("byte_bpe_50k.json")
    for docs in (documents(ODD_TEXTS), odd_corpus):
        at, expected = 0, []
        for r in sorted(docs.collect(), key=lambda r: r.doc_id):
            ids = encode(r.text) + [2]
            expected.append((r.doc_id, at, len(ids), crc(ids)))
            at += len(ids)
        assert sorted(map(tuple, token_files.token_files_round_trip(docs.repartition(5)).collect())) == expected
    assert token_files.token_files_round_trip(documents([])).count() == 0
