"""Benchmark decontamination: documents that hold passages of test items.

Test items are cut into windows of ten words (a shorter item is one window).
A small hash set of all windows goes to every task, which slides over each
text; what the hashes find is compared word by word before it counts. A
benchmark beyond ``MAX_BLOCK_BYTES`` is looked up in several blocks, one pass
over the documents for each, so that what a task holds stays bounded.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII; A-Z equals a-z. Null texts and items have no words. An item without an
id still marks the words it covers, but cannot be listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored

WINDOW_WORDS = 10
#: Text of test items held by a task at a time.
MAX_BLOCK_BYTES = 4 << 20
_FILTER_BITS = 20


def _phrase(data: np.ndarray, found: words.Spans, at: int, length: int) -> bytes:
    return b" ".join(data[s:e].tobytes().lower() for s, e in zip(found.start[at : at + length], found.end[at : at + length]))


class Passages:
    """The windows of a block of test items, by length, hash and words."""

    def __init__(self, items: pa.Table):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(list)
        for batch in items.to_batches():
            found, data = words.spans(batch["text"], words.ALPHANUMERIC, fold_case=True), words.buffer(batch["text"])[0]
            size = np.diff(found.first)
            for length in range(1, WINDOW_WORDS + 1):
                at, hashed = words.windows(found, length)
                text = found.text[at]
                mine = size[text] == length if length < WINDOW_WORDS else size[text] >= length
                hashes[length].append(hashed[mine])
                for i, t in zip(at[mine], text[mine]):
                    self.items[_phrase(data, found, i, length)].add(batch["item_id"][t].as_py())
        self.hashes = {k: x for k, v in hashes.items() if len(x := np.unique(np.concatenate(v)))}
        self.maybe = {k: np.bincount(v >> np.uint64(64 - _FILTER_BITS), minlength=1 << _FILTER_BITS) > 0 for k, v in self.hashes.items()}

    def search(self, text: pa.Array) -> tuple[words.Spans, np.ndarray, dict[int, set[str]]]:
        """The words of the texts, which of them are hit, and items by text."""
        found, data = words.spans(text, words.ALPHANUMERIC, fold_case=True), words.buffer(text)[0]
        hit, items, of_text = np.zeros(len(found.hash), bool), defaultdict(set), found.text
        for length, known in self.hashes.items():
            at, hashed = words.windows(found, length)
            some = self.maybe[length][hashed >> np.uint64(64 - _FILTER_BITS)]
            at, hashed = at[some], hashed[some]
            for i in at[np.isin(hashed, known)]:
                if whose := self.items.get(_phrase(data, found, i, length)):
                    hit[i : i + length] = True
                    items[int(of_text[i])] |= whose
        return found, hit, items


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The test items with a text, in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // MAX_BLOCK_BYTES) or 1
    return [items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == i) for i in range(n)]


def _search(docs: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """What all blocks find in each ``row``: its ``n_words``, the places of the
    words hit, and the items."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, n_words long, hits array<int>, items array<string>"
    results = []
    for block in blocks:
        shared = docs.sparkSession.sparkContext.broadcast(Passages(block.toArrow()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches):
                found, hit, items = shared.value.search(batch["text"])
                at = np.flatnonzero(hit)
                per_text = np.searchsorted(at, found.first).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["row"], batch["doc_id"], pa.array(np.diff(found.first), pa.int64()),
                    pa.ListArray.from_arrays(per_text, pa.array((at - found.first[found.text[at]]).astype(np.int32))),
                    pa.array([sorted(items[i] - {None}) if i in items else [] for i in range(len(batch))], pa.list_(pa.string())),
                ], ["row", "doc_id", "n_words", "hits", "items"])

        results.append(map_arrow(docs, run, schema))
    found = results[0]
    if len(results) > 1:  # texts are only ever scanned, what was found in each block is added up
        for more in results[1:]:
            found = found.unionByName(more)
        found = (stored(found, "passages_by_block").groupBy("row")
                 .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
                      F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words hit and the items found in it."""
    blocks = _blocks(benchmark)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if len(blocks) > 1:  # written, so that a row has the same number for every block
        docs = stored(docs, "documents_by_block")
    return _search(docs, blocks).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.array_sort("items").alias("items"), (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark, with all their
    columns."""
    for i, block in enumerate(_blocks(benchmark)):
        docs = stored(docs, "documents_by_block") if i else docs  # else a task would hold all blocks
        shared = docs.sparkSession.sparkContext.broadcast(Passages(block.toArrow()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches):
                found, hit, _ = shared.value.search(batch["text"])
                yield batch.filter(pa.array(words.per_text(hit, found.first) == 0))

        docs = map_arrow(docs, run, docs.schema)
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with each run of hit words cut out of its text. The cut
    leaves a line break, so that the words around it do not join. Nothing is cut
    before all blocks of the benchmark have been looked for."""
    row = "__row"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    found = _search(numbered.select(F.col(row).alias("row"), "doc_id", "text"), _blocks(benchmark)).filter(F.size("hits") > 0)
    hits = stored(found.select(F.col("row").alias(row), F.col("hits").alias("__hits")), "hit_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found, (data, at) = words.spans(batch["text"], words.ALPHANUMERIC, fold_case=True), words.buffer(batch["text"])
            texts = batch["text"].to_pylist()
            for i, places in enumerate(batch["__hits"].to_pylist()):
                if places:
                    hit = np.zeros(found.first[i + 1] - found.first[i] + 2, bool)
                    hit[np.array(places) + 1] = True
                    edges = np.flatnonzero(hit[1:] != hit[:-1]) + found.first[i]
                    borders = [at[i], *np.stack([found.start[edges[::2]], found.end[edges[1::2] - 1]], 1).ravel(), at[i + 1]]
                    texts[i] = "\n".join(data[a:b].tobytes().decode() for a, b in zip(borders[::2], borders[1::2]))
            where = batch.schema.get_field_index("text")
            yield batch.set_column(where, batch.schema.field(where), pa.array(texts, batch["text"].type)).select(names)

    names = docs.columns
    return map_arrow(numbered.join(hits, row, "left"), run, docs.schema)
