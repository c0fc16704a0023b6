"""Removes passages that a corpus holds more than once: every byte of a string
of ``DEPTH`` bytes that also starts anywhere else.

The suffixes of all texts are sorted through their first ``DEPTH`` bytes only,
by passes from the most significant digit on. Suffixes that are equal then are
the repeated windows.

* Digits are long runs of bytes, told apart by their digests, as only equality
  matters. The first digit of a window is the run that follows its anchor: the
  place near its start with the lowest hash of eight bytes. Equal windows have
  equal anchors, and neighbouring windows mostly share theirs, so a pass sorts
  one row for about ``WIDTHS[0] / 2`` suffixes.
* A row that is alone with its digit leaves. Where all bytes of a row's windows
  occur again, they are all repeated. Other rows are taken apart and go on to
  the next pass with the next bytes; of equal rows only one does.
* After the last pass a row is a single window.

A frequent passage thus costs a row for each place where it occurs, counted
before the shuffle, and no group is ever gathered in one task. Only texts with
repeated passages are read again.

A null text is empty. Texts shorter than ``DEPTH`` keep everything. Each row of
the table counts, so repeated rows lose all text of that length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, shuffles_freed, stored

DEPTH = 400
#: Neighbouring suffixes that a row stands for at most, by pass.
WIDTHS = (256, 16, 1)
SEGMENT = 1 << 20

RUN = "first long, last long, anchor long"
ROWS = f"key binary, {RUN}, digit long, context binary"


def _anchored(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First and last start, and anchor, of each run of neighbouring windows
    with the same anchor. Texts begin ``at`` these places of ``data``."""
    for low in range(int(at[0]), int(at[-1]) - DEPTH + 1, SEGMENT):
        part = data[low : min(low + SEGMENT + DEPTH - 1, int(at[-1]))]
        n = len(part) - DEPTH + 1
        grams = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,)).copy()
        # The place in the low bits makes the first of equal hashes the lowest.
        lowest = (words.mix(grams) & ~np.uint64(2 * SEGMENT - 1)) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < WIDTHS[0]:
            step = min(reach, WIDTHS[0] - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        anchor = (lowest[:n] & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
        borders = at[np.searchsorted(at, low, "right") : np.searchsorted(at, low + len(part))] - low
        across = np.zeros(n + 1, np.int64)
        np.add.at(across, np.clip(borders - DEPTH + 1, 0, n), 1)
        np.add.at(across, np.clip(borders, 0, n), -1)
        whole = np.cumsum(across[:n]) == 0
        change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1] | ~whole[1:], [True]])
        first, last = np.flatnonzero(change[:-1] & whole), np.flatnonzero(change[1:] & whole)
        yield first + low, last + low, anchor[first] + low


def _rows(data: np.ndarray, begin: np.ndarray, keys: pa.Array, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, width: int) -> pa.RecordBatch:
    """The rows of a pass. ``begin`` is where each row's text starts."""
    view = memoryview(data)
    # These bytes lie in all windows whose distance to the anchor falls in the same stretch of ``width``.
    digit = anchor - (anchor - last) // width * width
    found = [hashlib.blake2b(view[i : i + DEPTH + 1 - width], digest_size=8).digest() for i in digit.tolist()]
    context = [hashlib.blake2b(view[i : j + DEPTH], digest_size=16).digest() for i, j in zip(first.tolist(), last.tolist())]
    return pa.RecordBatch.from_arrays(
        [keys, *(pa.array(x - begin) for x in (first, last, anchor)), pa.array(np.frombuffer(b"".join(found), np.int64)), pa.array(context, pa.binary())],
        ["key", "first", "last", "anchor", "digit", "context"])


def _first_pass(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            data, at = words.buffer(batch["text"])
            for first, last, anchor in _anchored(data, at):
                text = np.searchsorted(at, first, "right") - 1
                yield _rows(data, at[text], batch["key"].take(pa.array(text)), first, last, anchor, WIDTHS[0])

    return map_arrow(texts, run, ROWS)


def _next_pass(texts: DataFrame, width: int) -> DataFrame:
    """Take the runs of each text apart into stretches of ``width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            data, at = words.buffer(batch["text"])
            runs = batch["runs"]
            text = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
            first, last, anchor = (x.to_numpy() + at[text] for x in runs.flatten().flatten())
            low, high = (anchor - last) // width, (anchor - first) // width
            each = high - low + 1
            row = np.repeat(np.arange(len(first)), each)
            stretch = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + low[row]
            yield _rows(data, at[text[row]], batch["key"].take(pa.array(text[row])),
                        np.maximum(first[row], anchor[row] - stretch * width - width + 1),
                        np.minimum(last[row], anchor[row] - stretch * width), anchor[row], width)

    return map_arrow(texts, run, ROWS)


def _settle(rows: DataFrame) -> DataFrame:
    """Rows that are not alone with their digit: whether all their windows are
    ``repeated``, and whether they must go on to the next pass."""
    mark = F.xxhash64("key", "first")
    # Without nulls and with the same columns, both uses of the contexts share one shuffle.
    contexts = (rows.filter("digit is not null and context is not null").groupBy("digit", "context")
                .agg(F.count("*").alias("equal"), F.min(mark).alias("chosen")))
    # Each context has a chosen row of its own.
    digits = (contexts.groupBy("digit").agg(F.sum("equal").alias("n"), (F.min("chosen") < F.max("chosen")).alias("differ"))
              .filter("n > 1"))
    known = contexts.join(digits, "digit").select("context", "equal", "chosen", "differ")
    return (rows.select("key", "first", "last", "anchor", "context").join(known, "context")
            .select("key", "first", "last", "anchor", (F.col("equal") > 1).alias("repeated"),
                    (F.col("differ") & ((F.col("equal") == 1) | (mark == F.col("chosen")))).alias("open")))


def _cut(texts: DataFrame) -> DataFrame:
    """Remove the windows that start in ``runs`` from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            data, at = words.buffer(batch["text"])
            removed, spans, kept = [], [], []
            for i, runs in enumerate(batch["runs"]):
                first, last = (x.to_numpy() for x in runs.values.flatten())
                order = np.argsort(first)
                first, end = first[order], np.maximum.accumulate(last[order] + DEPTH)
                opens = np.concatenate([[True], first[1:] > end[:-1]])
                start, end = first[opens], end[np.concatenate([opens[1:], [True]])]
                own, rest = memoryview(data[at[i] : at[i + 1]]), hashlib.sha256()
                for a, b in zip([0, *end.tolist()], [*start.tolist(), len(own)]):
                    rest.update(own[a:b])
                removed.append(int((end - start).sum()))
                spans.append(list(zip(start.tolist(), end.tolist())))
                kept.append(rest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(removed, pa.int64()), pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], SPANS), pa.array(kept, pa.string())],
                ["key", "n_removed", "spans", "kept_sha256"])

    return map_arrow(texts, run, "key binary, n_removed long, spans array<struct<start:long,end:long>>, kept_sha256 string")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, ``n_removed``,
    the removed ``spans`` in bytes, and the SHA-256 of the bytes left."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    key = F.unhex(F.substring(digest, 1, 32))
    texts = docs.filter(F.octet_length("text") >= DEPTH).select(key.alias("key"), "text")
    with shuffles_freed(docs.sparkSession):
        rows = stored(_first_pass(texts), "suffixes")
        found, read = [], None
        for width in (*WIDTHS[1:], None):
            settled = stored(_settle(rows), "suffix_groups")
            found.append(settled.filter("repeated").select("key", "first", "last"))
            if read is None:
                read = stored(texts.join(settled.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]), "repeating_texts")
            if width:
                again = settled.filter("open").select("key", F.struct("first", "last", "anchor").alias("run")).distinct()
                rows = stored(_next_pass(read.join(again.groupBy("key").agg(F.collect_list("run").alias("runs")), "key"), width), "suffixes")
        windows = found[0]
        for more in found[1:]:
            windows = windows.union(more)
        windows = windows.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
        cut = stored(_cut(read.join(windows, "key")), "cut_texts")
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"), key.alias("key"))
            .join(cut, "key", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
                    F.coalesce("kept_sha256", "digest").alias("kept_sha256")))
