"""Token ids of whole texts, by tokenizers that never let a token span the end
of a word and the white space after it, or a letter and the comma or full stop
after it.

Texts are cut at such places. Most pieces of a corpus are repeats, so a piece
is tokenized once by a worker, and texts are put together from ids by numpy.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from docket.llm.words import buffer

#: Pieces whose ids a worker keeps, the latest used at least. About 150 bytes each.
CACHED_PIECES = 600_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_ACCENTED = ~np.isin(np.arange(256), [0x97, 0xB7])  # all but the signs for times and divided by
_MARK = np.isin(np.arange(256), list(b",."))
_GAP = np.isin(np.arange(256), list(b" \n"))
# Bytes that end no white space. U+00A0, U+2003 and others end in some of the rest.
_WORD_END = (np.arange(256) > 32) & (np.arange(256) != 127) & ~np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def load(path: str | None, default: str) -> str:
    """A tokenizer's definition, to be sent to the tasks. ``path`` defaults to
    the file ``default`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as f:
        return f.read()


def _pieces(text: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut into pieces, and by text the index of its first piece."""
    data, at = buffer(text)
    low, high = int(at[0]), int(at[-1])
    part = data[low:high]
    last, here = part[:-1], part[1:]
    cut = np.zeros(len(part) + 1, bool)
    accented = np.zeros(len(last), bool)  # after U+00C0 to U+00FF
    accented[1:] = last[:-1] == 0xC3
    cut[1:-1] = (_GAP[here] & (_WORD_END[last] | accented)) | (_MARK[here] & (_LETTER[last] | accented & _ACCENTED[last]))
    cut[at - low] = True
    places = np.flatnonzero(cut) + low
    places = places.astype(np.int32 if high < 2**31 else np.int64)
    kind = pa.string() if high < 2**31 else pa.large_string()
    pieces = pa.Array.from_buffers(kind, len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return pieces, np.searchsorted(places, at)


@lru_cache(maxsize=1)
def encoder(definition: str, pieces: int = CACHED_PIECES) -> Encoder:
    """The worker's encoder, which its later tasks use again."""
    return Encoder(definition, pieces)


class Encoder:
    def __init__(self, definition: str, pieces: int = CACHED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(definition), pieces
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, pieces: np.ndarray) -> list[bytes]:
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = []
        for x in pieces:
            if x not in known:
                if x in older:
                    known[x] = older.pop(x)
                else:
                    new.append(x)
        for x, found in zip(new, self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)):
            known[x] = array("I", found.ids).tobytes()
        return [known[x] for x in pieces]

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with
        their number at the end. A null text has none."""
        if not len(text) or not (pieces := _pieces(text))[0]:
            return np.zeros(0, np.uint32), np.zeros(len(text) + 1, np.int64)
        coded, first = pieces[0].dictionary_encode(), pieces[1]
        ids = self._ids(coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        which = coded.indices.to_numpy()
        size = sizes[which]
        ends = np.cumsum(size)
        move = (np.cumsum(sizes) - sizes)[which] - (ends - size)
        out = flat[np.repeat(move, size) + np.arange(ends[-1])]
        return out, np.concatenate([[0], ends])[first]
