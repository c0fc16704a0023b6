"""Source divergence audit: how far the sources of a language differ in the
words they use, and which words each of them overuses.

1. A task finds the terms of its texts and sorts them by length: a term of up to
   eight bytes is one 64-bit word, one of up to sixteen is two. These are radix
   sorted and counted by runs. Longer terms have a bucket for each length, which
   is sorted bytewise.
2. Spark adds the counts up. A language keeps the terms that occur in
   ``LEAST_DOCUMENTS`` of its documents.
3. Every source gives each kept term a smoothed share of ``SCALE``. The distance
   of two sources is the sum of their shares' differences, and a term is overused
   by as much as its share exceeds that in the whole language. All of it is whole
   numbers, so results are exact and do not depend on partitions.

A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower
case. Null texts, languages and sources count as ''. Each row counts, repeated
ones too. A source without terms gives every kept term the same share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored

LEAST_DOCUMENTS = 30
SCALE = 1_000_000_000
SMOOTHING = 5
TOP_TERMS = 50
#: Bytes of text that a task counts at a time.
SLICE_BYTES = 1 << 22
#: Counts in a block of terms, about, and shares that a task compares at a time.
BLOCK_COUNTS, BLOCK_SHARES = 500_000, 1 << 21

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: By length, the bits of a word that so many bytes fill.
_KEPT = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)


def _terms(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of the texts that begin ``at`` these places start and end."""
    inside = np.concatenate([[False], _LETTER[data[at[0] : at[-1]]], [False]])
    change = np.flatnonzero(inside[1:] != inside[:-1]) + at[0]
    borders = np.unique(at[1:-1])
    borders = borders[(borders > at[0]) & (borders < at[-1])]
    glued = borders[_LETTER[data[borders - 1]] & _LETTER[data[borders]]]
    return np.sort(np.concatenate([change[::2], glued])), np.sort(np.concatenate([change[1::2], glued]))


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by ``keys``, the most significant first. Equal rows
    keep their order. Sorts 16 bits at a time, the lowest first."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 64, 16):
            digit = ((key >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _run_counts(keys: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct row of ``keys``: the index of its first occurrence, how
    often it occurs, and in how many texts. ``text`` ascends."""
    order = radix_order(keys)
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    text = text[order]
    other = new.copy()
    other[1:] |= text[1:] != text[:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(other.astype(np.int64), first)


def _words(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each place as one number that sorts like them."""
    found = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[start].astype(np.uint64)
    return found & _KEPT[np.minimum(size, 8)]


def _counted(data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Group, start, end, occurrences and texts of each distinct term of a group."""
    size = end - start
    for low, high in ((1, 8), (9, 16)):
        at = np.flatnonzero((size >= low) & (size <= high))
        if len(at):
            keys = [group[at], _words(data, start[at], size[at])]
            if low > 8:
                keys.append(_words(data, start[at] + 8, size[at] - 8))
            first, n, texts = _run_counts(keys, text[at])
            yield group[at[first]], start[at[first]], end[at[first]], n, texts
    for length in np.unique(size[size > 16]).tolist():
        at = np.flatnonzero(size == length)
        alike = np.array([data[i : i + length].tobytes() for i in start[at].tolist()], f"S{length}")
        _, code = np.unique(alike, return_inverse=True)
        first, n, texts = _run_counts([group[at], code.astype(np.uint64)], text[at])
        yield group[at[first]], start[at[first]], end[at[first]], n, texts


def count_terms(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: its occurrences and documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, SLICE_BYTES):
            data, at = words.buffer(batch["text"])
            start, end = _terms(data, at)
            if not len(start):
                continue
            low = int(at[0])
            data = np.concatenate([_LOWER[data[low : at[-1]]], np.zeros(16, np.uint8)])  # room to read eight bytes anywhere
            text = np.searchsorted(at, start, "right") - 1
            known: dict[tuple[str, str], int] = {}
            group = np.array([known.setdefault(x, len(known)) for x in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], np.uint64)
            langs, sources = (pa.array(x, pa.string()) for x in zip(*known))
            for of, first, last, n, texts in _counted(data, start - low, end - low, group[text], text):
                view, of = memoryview(data), pa.array(of.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [langs.take(of), sources.take(of), pa.array([str(view[i:j], "utf-8") for i, j in zip(first.tolist(), last.tolist())], pa.string()),
                     pa.array(n), pa.array(texts)], ["lang", "source", "term", "n", "docs"])

    counted = map_arrow(docs.select("lang", "source", "text"), run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, of
    ``SCALE``, where the language keeps so many ``terms``. Never below 1."""
    return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(20,0)) * cast({SCALE} as decimal(10,0))) "
                  f"div cast({total} + {SMOOTHING} * {terms} as decimal(20,0))")


def _differences(blocks: DataFrame) -> DataFrame:
    """Summed differences of shares between all sources of a language, over the
    terms of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cells, unused = batch["cells"][row].values, batch["unused"][row].values.to_numpy()
                source, term, given = (cells.field(i) for i in range(3))
                source, given = source.to_numpy(), given.to_numpy()
                term = term.dictionary_encode().indices.to_numpy()
                order = np.argsort(term, kind="stable")
                source, term, given = source[order], term[order], given[order]
                total, step = np.zeros((len(unused), len(unused)), np.int64), max(1, BLOCK_SHARES // len(unused))
                for low in range(0, int(term[-1]) + 1, step):
                    a, b = np.searchsorted(term, [low, low + step])
                    shares = np.repeat(unused[:, None], min(step, int(term[-1]) + 1 - low), axis=1)
                    shares[source[a:b], term[a:b] - low] = given[a:b]
                    for i in range(len(unused)):
                        total[i] += np.abs(shares - shares[i]).sum(axis=1)
                one, other = np.nonzero(~np.eye(len(unused), dtype=bool))
                yield pa.RecordBatch.from_arrays([pa.repeat(batch["lang"][row], len(one)), pa.array(one), pa.array(other), pa.array(total[one, other])],
                                                 ["lang", "one", "other", "value"])

    return map_arrow(blocks, run, "lang string, one long, other long, value long")


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per ``lang`` and ``source``, part ``pair``: every other source by its
    distance; part ``term``: the most overused terms. ``rank`` goes by ``value``,
    the largest first, and ``item``."""
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = stored(count_terms(docs), "term_counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
                  .filter(F.col("docs") >= least_documents).select("lang", "term", "in_lang"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    used = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept_counts")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = Window.partitionBy("lang").orderBy("source")
    sources = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                     .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total",
                             (F.row_number().over(place) - 1).cast("long").alias("place")), "sources")
    shares = (used.join(sources, ["lang", "source"])
              .select("lang", "source", "term", "place", share("n", "total", "terms").alias("share"),
                      share("in_lang", "lang_total", "terms").alias("in_lang")))

    blocks = max(1, used.count() // BLOCK_COUNTS)
    unused = (sources.filter("terms > 0").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("place", share("0", "total", "terms").alias("share")))).alias("of"))
              .select("lang", F.col("of.share").alias("unused")))
    cells = (shares.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("place", "term", "share")).alias("cells")))
    apart = _differences(cells.join(unused, "lang").select("lang", "cells", "unused")).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    one = sources.select("lang", "source", F.col("place").alias("one"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    # A language without kept terms has no blocks; its sources do not differ.
    pairs = (one.join(other, "lang").filter("one <> other").join(apart, ["lang", "one", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = (shares.filter("share > in_lang")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("in_lang")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).filter(F.col("rank") <= top_terms))
