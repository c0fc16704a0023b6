"""Token ids of a corpus in compressed, searchable files.

A file holds a shard of the ids as a wavelet matrix: one plane of bits for
each binary digit, the ids in each plane sorted stably by the digits before
it. Planes are compressed in blocks beside the count of ones before each, so
that a reader can fetch a token, count one, or find its n-th occurrence while
it unpacks a few blocks only. Layout: magic, length of the directory, the
directory (compressed JSON), then the blocks.

Documents are stored in ascending order of ``doc_id``. A null text has only
its end id; repeated ids stay beside each other.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored
from docket.llm.tokens import encoder, load
from docket.session import run_dir
from docket.sources.files import new_file, open_file

MAGIC = b"WAVELET1"
#: Bits of a block, and ids of a shard, at most (but for a longer document).
BLOCK_BITS = 1 << 18
SHARD_TOKENS = 1 << 23
END_ID = 2
#: Text to encode at a time, and pieces whose ids are kept: the more, the fewer are tokenized.
SLICE_BYTES = 1 << 22
CACHED_PIECES = 1_600_000


def write_shard(out, ids: np.ndarray, docs: list, sizes: list[int]) -> None:
    """Write ``ids``, the tokens of ``docs`` one after another."""
    digits = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
    pack, blocks, planes = zstandard.ZstdCompressor(level=1), [], []
    for digit in reversed(range(digits)):
        ones = (ids >> digit & 1).astype(bool)
        bits = np.packbits(ones)
        packed = [pack.compress(bits[i : i + BLOCK_BITS // 8].tobytes()) for i in range(0, len(bits), BLOCK_BITS // 8)]
        before = [0, *np.cumsum([np.count_nonzero(ones[i : i + BLOCK_BITS]) for i in range(0, len(ones), BLOCK_BITS)]).tolist()]
        planes.append({"digit": digit, "ones": before, "bytes": [len(x) for x in packed]})
        blocks += packed
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    directory = pack.compress(json.dumps({"tokens": len(ids), "docs": docs, "sizes": sizes, "planes": planes}).encode())
    out.write(MAGIC + len(directory).to_bytes(8, "little") + directory)
    for block in blocks:
        out.write(block)


class TokenFile:
    """Reads a shard. ``docs`` and ``sizes`` tell whose tokens it holds."""

    def __init__(self, source):
        self.source, self.unpack = source, zstandard.ZstdDecompressor()
        head = source.read(16)
        if head[:8] != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(head[8:], "little")
        about = json.loads(self.unpack.decompress(source.read(size)))
        self.tokens, self.docs, self.sizes, self.planes = (about[k] for k in ("tokens", "docs", "sizes", "planes"))
        at = 16 + size
        for plane in self.planes:
            plane["at"] = [at, *(at + np.cumsum(plane["bytes"])).tolist()]
            at = plane["at"][-1]
        self._block = lru_cache(maxsize=64)(self._read_block)

    def _read_block(self, level: int, i: int) -> np.ndarray:
        plane = self.planes[level]
        self.source.seek(plane["at"][i])
        bits = np.frombuffer(self.unpack.decompress(self.source.read(plane["bytes"][i])), np.uint8)
        return np.unpackbits(bits, count=min(BLOCK_BITS, self.tokens - i * BLOCK_BITS))

    def _rank(self, level: int, i: int) -> int:
        """Ones before position ``i``."""
        block, rest = divmod(i, BLOCK_BITS)
        return self.planes[level]["ones"][block] + (int(np.count_nonzero(self._block(level, block)[:rest])) if rest else 0)

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th bit of this kind, from 0."""
        ones = np.array(self.planes[level]["ones"])
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK_BITS, self.tokens) - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._block(level, block) == bit)[k - before[block]])

    def _zeros(self, level: int) -> int:
        return self.tokens - self.planes[level]["ones"][-1]

    def token(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.tokens:
            raise IndexError(i)
        value = 0
        for level in range(len(self.planes)):
            bit = int(self._block(level, i // BLOCK_BITS)[i % BLOCK_BITS])
            value = value << 1 | bit
            ones = self._rank(level, i)
            i = self._zeros(level) + ones if bit else i - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's successor holds the token's occurrences before ``end``."""
        low, high = 0, end
        if token >> len(self.planes):
            return 0, 0
        for level, plane in enumerate(self.planes):
            a, b = self._rank(level, low), self._rank(level, high)
            low, high = (self._zeros(level) + a, self._zeros(level) + b) if token >> plane["digit"] & 1 else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        low, high = self._range(token, self.tokens if end is None else end)
        return high - low

    def find(self, token: int, k: int = 0) -> int:
        """Position of the token's ``k``-th occurrence, from 0; -1 if there is none."""
        low, high = self._range(token, self.tokens)
        if not 0 <= k < high - low:
            return -1
        i = low + k
        for level in reversed(range(len(self.planes))):
            bit = token >> self.planes[level]["digit"] & 1
            i = self._select(level, bit, i - self._zeros(level) if bit else i)
        return i

    def all(self) -> np.ndarray:
        """Every token, in order."""
        ids = np.zeros(self.tokens, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            plane = self.planes[level]
            self.source.seek(plane["at"][0])
            packed = self.source.read(plane["at"][-1] - plane["at"][0])
            ends = np.cumsum(plane["bytes"])
            bits = b"".join(self.unpack.decompress(packed[b - n : b]) for b, n in zip(ends, plane["bytes"]))
            ones = np.unpackbits(np.frombuffer(bits, np.uint8), count=self.tokens).astype(bool)
            zeros, order = self._zeros(level), np.empty_like(ids)
            order[np.flatnonzero(~ones)] = ids[:zeros]
            order[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << plane["digit"])
            ids = order
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus to ``folder``; returns ``path``, ``first_doc``,
    ``part`` and ``tokens`` of each file. The files of a task that is run
    again have new names, and only those of its last run are listed."""
    definition = load(tokenizer_path, "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, ids, owners, sizes = encoder(definition, CACHED_PIECES), 0, [], [], []

        def shard() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            flat = np.concatenate(ids)
            with new_file(path) as out:
                write_shard(out, flat, owners, sizes)
            return pa.RecordBatch.from_pylist([{"path": path, "first_doc": owners[0], "part": part, "tokens": len(flat)}])

        for batch in words.slices(batches, SLICE_BYTES):
            found, at = known.encode(batch["text"])
            ids.append(np.insert(found, at[1:], END_ID).astype(np.uint32))
            owners += batch["doc_id"].to_pylist()
            sizes += (np.diff(at) + 1).tolist()
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield shard()
                part, ids, owners, sizes = part + 1, [], [], []
        if owners:
            yield shard()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(map_arrow(ordered, run, f"path string, first_doc {id_type}, part long, tokens long"), "token_shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Each document's place among all ids and the checksum of its own, from
    the files that ``write_token_files`` lists."""
    before = F.sum("tokens").over(Window.orderBy("first_doc", "part")) - F.col("tokens")  # one row for each file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as source:
                    file = TokenFile(source)
                    ids = file.all().astype("<u4")
                ends = np.cumsum(file.sizes)
                starts = ends - file.sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.docs, batch["first_doc"].type), pa.array(starts + row["before"]), pa.array(file.sizes, pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = shards.schema["first_doc"].dataType.simpleString()
    spread = shards.select("path", "first_doc", before.alias("before")).repartition(max(1, shards.count()))
    return map_arrow(spread, run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files_round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus to the session's shared folder and report on it from
    the files."""
    return read_token_files(write_token_files(docs, run_dir(docs.sparkSession, "token_files"), tokenizer_path))
