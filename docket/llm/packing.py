"""Packing documents into training sequences with little padding.

Documents are tokenized and cut where they exceed a sequence. The pieces'
lengths make a histogram of fixed size: those up to ``2 * STEPS`` tokens are
counted exactly, longer ones are rounded up by less than one part in ``STEPS``.
A recipe fills a sequence with up to three of these sizes; non-negative least
squares finds how often to use each so that the histogram is used up. The
counts are rounded down, and what remains is packed greedily, longest size
first. Where that leaves more than a hundredth of a sequence empty, a longer piece
is cut to fill it, and its rest is packed like any other piece. Tasks then look up
the place of each piece by its rank in its size, so nothing but the histogram and
the recipes ever passes through the driver.

A null text is empty: only its end id is packed. Repeated rows are packed
repeatedly.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored
from docket.llm.tokens import encoder, load

SEQUENCE_TOKENS = 4096
#: Sizes between one power of two and the next, for pieces of more tokens than that.
STEPS = 128
#: Sizes that each size is combined with in recipes.
PARTNERS = 32
#: Pieces are cut to fill a gap after a multiple of so many tokens.
GRID = 32
END_ID = 2


def size_of(length: int) -> int:
    """``length`` rounded up to a size of the histogram."""
    step = max(1, (1 << (length - 1).bit_length() - 1) // STEPS) if length > 1 else 1
    return -(-length // step) * step


def _cut(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's pieces, with each one's size in the histogram, its rank
    among the task's pieces of that size, and the checksums of its beginnings at
    all places where it may be cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task = encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
        for batch in words.slices(batches, 1 << 21):
            ids, at = known.encode(batch["text"])
            rows = []
            for doc, low, high in zip(batch["doc_id"].to_pylist(), at[:-1], at[1:]):
                whole = ids[low:high].astype("<u4").tobytes() + END_ID.to_bytes(4, "little")
                n = len(whole) // 4
                for start in range(0, n, SEQUENCE_TOKENS):
                    length = min(SEQUENCE_TOKENS, n - start)
                    size, sums = size_of(length), array("I", [0])
                    for cut in range(start, start + length, GRID):
                        sums.append(zlib.crc32(whole[4 * cut : 4 * min(cut + GRID, start + length)], sums[-1]))
                    rows.append((doc, start, length, sums[-1], n, size, seen[size], sums.tobytes()))
                    seen[size] += 1
            columns = [pa.array(x) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), task))], _COLUMNS)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {id_type}, start long, length long, ids_crc32 long, "
                     "doc_tokens long, size long, rank long, sums binary, task long")


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "rank", "sums", "task"]


def recipes(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill ``most`` tokens to 99 % with up to three sizes: one piece of
    the first, as many of the second as fit beside it, and the largest that fits
    in the rest. Returns positions in ``sizes`` and numbers of pieces, a row for
    each recipe."""
    partners = np.unique(np.linspace(0, len(sizes) - 1, PARTNERS).astype(int))
    one, many = (x.ravel() for x in np.meshgrid(partners, np.arange(len(sizes))))
    n = (most - sizes[one]) // sizes[many]
    rest = most - sizes[one] - n * sizes[many]
    last = np.searchsorted(sizes, rest, "right") - 1
    parts = np.stack([one, many, np.maximum(last, 0)], axis=1)
    times = np.stack([np.ones_like(n), n, last >= 0], axis=1)
    full = (sizes[parts] * times).sum(axis=1) >= 0.99 * most
    return parts[full], times[full]


def repeats(counts: np.ndarray, parts: np.ndarray, times: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each recipe, by non-negative least squares against the
    histogram (accelerated projected gradient). Recipes are scaled to unit
    length, as some hold thousands of pieces."""
    length = np.sqrt((times.astype(float) ** 2).sum(axis=1))
    scaled, n = times / length[:, None], len(counts)
    gram = sum(np.bincount(parts[:, i] * n + parts[:, j], scaled[:, i] * scaled[:, j], n * n) for i in range(3) for j in range(3))
    step = 1 / np.linalg.norm(gram.reshape(n, n), 2)
    x = ahead = np.zeros(len(parts))
    for t in range(steps):
        over = np.bincount(parts.ravel(), (scaled * ahead[:, None]).ravel(), n) - counts
        new = np.maximum(0, ahead - step * (scaled * over[parts]).sum(axis=1))
        x, ahead = new, new + t / (t + 3) * (new - x)
    return x / length


def plan(counts: np.ndarray) -> list[tuple[dict, int]]:
    """Recipes (numbers of pieces by size) and how many sequences to make by
    each, using every piece of the histogram (``counts`` by size) exactly once.

    A key ``(size, head)`` stands for pieces of which the first ``head`` tokens
    go into the sequence. Their rests are then pieces of ``size - head``."""
    most, left, made = len(counts) - 1, counts.astype(np.int64), []
    rounding = most // 2 // STEPS  # a piece is shorter than its size by less than that

    def make(recipe: dict, times: int) -> None:
        needed = Counter()
        for part, n in recipe.items():
            needed[part[0] if isinstance(part, tuple) else part] += n
        times = min(times, *(int(left[size]) // n for size, n in needed.items()))
        if times > 0:
            made.append((recipe, times))
            for size, n in needed.items():
                left[size] -= n * times
            for part in recipe:
                if isinstance(part, tuple):
                    left[part[0] - part[1]] += times

    sizes = np.flatnonzero(counts)
    if sizes.size:
        parts, times = recipes(sizes, most)
        wanted = repeats(counts[sizes], parts, times) if len(parts) else np.zeros(0)
        for i in np.argsort(-wanted, kind="stable"):
            if wanted[i] < 1:
                break
            recipe = Counter()
            for part, n in zip(parts[i], times[i]):
                recipe[int(sizes[part])] += int(n)
            make(dict(+recipe), int(wanted[i]))
    while left.any():
        room, recipe, longest = most, {}, 0
        for size in np.flatnonzero(left)[::-1].tolist():
            if size <= room:
                recipe[size] = min(int(left[size]), room // size)
                room -= size * recipe[size]
            if left[size] > recipe.get(size, 0):
                longest = max(longest, size)
        head = min(room, longest - rounding) // GRID * GRID
        if head > 0 and room > most // 100:
            recipe[longest, head] = 1
        make(recipe, int(left.max()))
    return made


def _places(made: list[tuple[dict, int]], counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each size go, in order of size and rank: a row holds a
    size, the first rank that it is about, the sequence of that piece, how many
    such pieces a sequence takes, and for cut pieces the tokens that go there and
    the rank that the first one's rest has among the pieces of its own size."""
    places, used, known, sequence = [], Counter(), counts.astype(np.int64), 0
    for recipe, times in made:
        for part, n in recipe.items():
            size, head = part if isinstance(part, tuple) else (part, 0)
            places.append((size, used[size], sequence, n, head, known[size - head]))
            used[size] += n * times
            if head:
                known[size - head] += times
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 6)


def _checksum(sums: np.ndarray, low: int, high: int, length: int) -> int:
    """The CRC-32 of a piece's tokens from ``low`` to ``high``, from those of its
    beginnings: what the tokens before ``low`` add to the sum is the same as
    they would add before as many zeros."""
    before, upto = int(sums[low // GRID]), int(sums[-1] if high == length else sums[high // GRID])
    zeros = bytes(4 * (high - low))
    return upto ^ zlib.crc32(zeros, before) ^ zlib.crc32(zeros)


def _placed(pieces: DataFrame, places: np.ndarray) -> DataFrame:
    """The pieces, cut further where the plan says so, with their sequences."""
    starts = (places[:, 0] << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank, length = (batch[c].to_numpy() for c in ("size", "rank", "length"))
            row, at, parts = np.arange(len(size)), np.zeros(len(size), np.int64), []
            while len(row):
                _, first, sequence, each, head, rest = places[np.searchsorted(starts, (size << 48) + rank, "right") - 1].T
                end = np.where(head > 0, at + head, length[row])
                parts.append((row, at, end, sequence + (rank - first) // each, size, rank))
                cut = head > 0
                row, at, size, rank = row[cut], end[cut], (size - head)[cut], (rest + rank - first)[cut]
            row, at, end, sequence, size, rank = (np.concatenate(x) for x in zip(*parts)) if parts else np.zeros((6, 0), np.int64)
            sums = batch["ids_crc32"].to_numpy()[row]
            for i in np.flatnonzero(end - at < length[row]):
                known = np.frombuffer(batch["sums"][int(row[i])].as_py(), np.uint32)
                sums[i] = _checksum(known, int(at[i]), int(end[i]), int(length[row[i]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (batch["start"].to_numpy()[row] + at, end - at, sums,
                 batch["doc_tokens"].to_numpy()[row], sequence, size, rank))], _PLACED)

    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return map_arrow(pieces, run, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in _PLACED[1:]))


_PLACED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "size", "rank"]


def pack(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row for each piece: which ids of its document it holds, and its
    sequence and offset there. ``ids_crc32`` lets a loader that tokenizes
    again check what it got."""
    pieces = stored(_cut(docs, load(tokenizer_path, "word_bpe_49k.json")), "pieces")
    by_task = stored(pieces.groupBy("size", "task").count(), "pieces_by_task")
    counts = np.zeros(SEQUENCE_TOKENS + 1)
    for size, n in by_task.groupBy("size").agg(F.sum("count")).collect():  # a row for each size
        counts[size] = n
    before = F.sum("count").over(Window.partitionBy("size").orderBy("task")) - F.col("count")
    ranked = (pieces.join(by_task.select("size", "task", before.alias("before")), ["size", "task"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (_placed(ranked, _places(plan(counts), counts))
            .withColumn("offset", F.sum("length").over(in_order) - F.col("length"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
