"""Near-duplicate join: links documents whose sets of five-word runs have a
Jaccard similarity of 0.8 or more.

1. Each text gets ``HASHES`` minhash values. Texts with the same set of runs
   are one class from here on, so plain copies cost nothing further.
2. Classes that agree on a band of four values are candidates. Their values
   are compared a band at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold is below ``TOLERANCE``.
3. Only classes with a surviving pair have their texts read again, and each
   such pair is compared exactly.
4. Linked classes are joined into groups.

A band's classes are dealt into blocks that meet pairwise, so no task gets an
unbounded group, and a task reports a row for each class, never for each pair.
A pair at the threshold fails to share any band with probability 3e-6.

Words are as in ``decontamination``; a text of fewer than five words is one
run. Texts without words, null ones included, are linked to nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BAND = 4
BANDS = 24
HASHES = BAND * BANDS
TOLERANCE = 1e-6
#: Classes and word runs of a block, on average at most.
BLOCK_CLASSES, BLOCK_RUNS = 1000, 1_000_000
#: Rows that a task works on at a time, unless a pair of blocks has more.
_ROWS = 4000

_KEYS = np.random.default_rng(11).integers(1, 2**63, (2, HASHES, 1), dtype=np.uint64) | np.uint64(1)


def _runs(text: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of five-word runs, as sorted hashes."""
    found = words.spans(text, words.ALPHANUMERIC, fold_case=True)
    at, hashed = words.windows(found, SHINGLE_WORDS)
    first, size = np.searchsorted(at, found.first), np.diff(found.first)
    for i, n in enumerate(size):
        if 0 < n < SHINGLE_WORDS:
            own = found.hash[found.first[i] : found.first[i + 1]]
            yield words.mix(np.array([sum(int(x) * 31**k for k, x in enumerate(own)) % 2**64], np.uint64))
        else:
            own = np.sort(hashed[first[i] : first[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _minhash(runs: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, 2**32 - 1, np.uint64)
    for i in range(0, len(runs), 4096):
        low = np.minimum(low, (((runs[i : i + 4096] ^ _KEYS[0]) * _KEYS[1]) >> np.uint64(32)).min(axis=1))
    return low.astype(np.uint32)


def sign(docs: DataFrame) -> DataFrame:
    """Per document: a digest of its set of runs, their number, and the
    minhash values. A document without words has a null digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            runs = list(_runs(batch["text"]))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in runs], pa.binary()),
                pa.array([len(x) for x in runs], pa.int64()), pa.array([_minhash(x).tobytes() if len(x) else None for x in runs], pa.binary()),
            ], ["doc_id", "digest", "runs", "values"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, digest binary, runs long, values binary")


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values, of so many compared, that leave a pair in the
    race. With all similarities equally likely beforehand, the probability of
    reaching the threshold after m matches is that of at most m successes in
    one more trial than compared."""
    probability = 0.0
    for m in range(compared + 1):
        probability += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if probability >= tolerance:
            return m
    return compared


_FEWEST = [fewest_matches(BAND * (i + 1)) for i in range(BANDS)]


def _survivors(cell: np.ndarray, band: np.ndarray, side: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same cell that may reach the threshold. Cells lie
    in a row. A pair counts only in the first band it shares, and where two
    blocks meet only across them."""
    left, step = np.arange(len(cell)), 1
    while len(left := left[left + step < len(cell)]) and len(left := left[cell[left] == cell[left + step]]):
        a = left[(side[left] < 0) | (side[left] != side[left + step])]
        matches = np.zeros(len(a), np.int64)
        for i in range(BANDS):
            equal = (values[a, BAND * i : BAND * (i + 1)] == values[a + step, BAND * i : BAND * (i + 1)]).sum(axis=1)
            matches += equal
            keep = (matches >= _FEWEST[i]) & ((equal < BAND) | (i >= band[a]))
            a, matches = a[keep], matches[keep]
            if not len(a):
                break
        if len(a):
            yield a, a + step
        step += 1


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that never part a cell."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= _ROWS:
            table = pa.Table.from_batches(waiting)
            cell = table["cell"].to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))
            if last:
                yield table.slice(0, last).combine_chunks()
            waiting = table.slice(last).combine_chunks().to_batches()
    if waiting and sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting).combine_chunks()


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint32).reshape(len(table), HASHES)
    return table["cell"].to_numpy(), table["band"].to_numpy(), table["side"].to_numpy(), values


def _cells(classes: DataFrame) -> DataFrame:
    """A row for each class and band that it shares with another class. Large
    bands are dealt into blocks, with a cell for every two of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch["values"].to_pylist()), np.uint32).reshape(len(batch), BANDS, BAND).astype(np.uint64)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(batch), BANDS))
            for i in range(BAND):
                key = words.mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch["class"].to_numpy(), BANDS)), pa.array(np.repeat(batch["runs"].to_numpy(), BANDS)),
                pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(batch))), pa.array(key.ravel().view(np.int64))], ["class", "runs", "band", "key"])

    banded = map_arrow(classes.select("class", "runs", "values"), run, "class long, runs long, band int, key long")
    shared = (banded.groupBy(F.col("key").alias("shared")).agg(F.count("*").alias("n"), F.sum("runs").alias("all_runs")).filter("n > 1"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("all_runs") / BLOCK_RUNS)).cast("int")
    mine = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    return (banded.join(shared, F.col("key") == F.col("shared")).withColumn("blocks", blocks).withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("class", "band",
                    F.when(F.col("blocks") == 1, F.col("key")).otherwise(
                        F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other"))).alias("cell"),
                    F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).alias("side")))


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """For each class and cell with a link: the links counted there, and the
    lowest class that it is linked to there, directly or not."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            some = np.zeros(len(table), bool)
            for a, b in _survivors(*_arrays(table)):
                some[a] = some[b] = True
            yield from table.select(["class", "cell", "band", "side"]).filter(pa.array(some)).combine_chunks().to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            sets = [np.frombuffer(x, np.uint64) for x in table["set"].to_pylist()]
            linked, name = np.zeros(len(table), np.int64), table["class"].to_numpy()
            root = np.arange(len(table))

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for left, right in _survivors(*_arrays(table)):
                for a, b in zip(left.tolist(), right.tolist()):
                    x, y = sorted((sets[a], sets[b]), key=len)
                    if len(x) < THRESHOLD * len(y):
                        continue
                    at = np.searchsorted(y, x)
                    both = np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x)
                    if both >= THRESHOLD * (len(x) + len(y) - both) - 1e-9:
                        linked[a] += 1
                        linked[b] += 1
                        a, b = top(a), top(b)
                        low, high = (a, b) if name[a] < name[b] else (b, a)
                        root[high] = low
            used = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays([pa.array(name[used]), pa.array(linked[used]), pa.array(name[[top(i) for i in used]] if len(used) else name[:0])],
                                             ["class", "links", "lowest"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array([x.tobytes() for x in _runs(batch["text"])], pa.binary())], ["class", "set"])

    values = classes.select("class", "values")
    near = stored(map_arrow(_by_cell(_cells(classes).join(values, "class")), prune, "class long, cell long, band int, side int"), "near_classes")
    wanted = near.select("class").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("class"), "text").join(wanted, "class", "left_semi")
    sets = map_arrow(texts, read, "class long, set binary").dropDuplicates(["class"])
    return map_arrow(_by_cell(near.join(values, "class").join(sets, "class")), compare, "class long, links long, lowest long")


def groups(edges: DataFrame) -> DataFrame:
    """Connected components: for every node with an edge (``a``, ``b``), the
    lowest node it is connected to. Each pass ties a node's neighbours to the
    lowest of them, alternating between higher and lower neighbours, until
    every component is a star."""
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).withColumn("low", F.least("node", "low"))
        higher = both.join(lowest, F.col("a") == F.col("node")).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = higher.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        lower = higher.join(lowest, F.col("a") == F.col("node")).filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(lower.union(lowest).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("lowest"))
        state = now


def join_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: ``class_id``, the lowest id in its group of
    linked documents (its own if it has no link), ``n_links``, the number of
    other texts that are similar to its own, and ``n_copies``, the documents
    with the same set of runs, itself included."""
    signed = stored(sign(docs), "minhashes")
    classes = stored(signed.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("class"), F.count("*").alias("n_copies"), F.first("runs").alias("runs"), F.first("values").alias("values")), "classes")
    found = stored(links(docs, classes), "links")
    lowest = groups(found.select(F.col("class").alias("a"), F.col("lowest").alias("b")))
    linked = found.groupBy(F.col("class").alias("linked")).agg(F.sum("links").alias("n_links"))
    known = (classes.select("digest", "class", "n_copies").join(linked, F.col("class") == F.col("linked"), "left")
             .join(lowest, F.col("class") == F.col("node"), "left")
             .select(F.col("digest").alias("known"), F.coalesce("lowest", "class").alias("class_id"), "n_links", "n_copies"))
    return (signed.join(known, F.col("digest") == F.col("known"), "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the lowest id, with all its
    columns. Of rows with the same id one stays; rows without an id all do."""
    named = docs.filter("doc_id is not null")
    dropped = stored(join_near_duplicates(named).filter("class_id <> doc_id").select(F.col("doc_id").alias("dropped")).distinct(), "dropped_copies")
    kept = named.join(dropped, named["doc_id"] == dropped["dropped"], "left_anti")
    repeated = stored(named.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("repeated")), "repeated_ids")
    once = kept.join(repeated, kept["doc_id"] == repeated["repeated"], "left_anti")
    again = kept.join(repeated, kept["doc_id"] == repeated["repeated"], "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again).unionByName(docs.filter("doc_id is null"))
