"""Hard negatives: for each anchor vector and each of its positives, the best
scoring vectors of other labels that score clearly below the positive.

1. Vectors are written as Parquet in blocks, ordered by label and by their place
   on a Hilbert curve, each block with the least and greatest value of every
   dimension (its zone map).
2. Interval arithmetic on a zone map bounds the scores that an anchor can reach
   in the block. A block is read only for anchors with a window of scores that
   these bounds overlap.
3. First the positives are found: their window starts at the last place within
   the anchor's own block. They give the windows of the negatives.

Anchors are packed too, so a block meets thousands at once in one matrix product.
A task keeps only the best of each window over all blocks that it sees. The
bounds are tight where vectors cluster. Vectors spread evenly over many dimensions
leave few blocks out, and every anchor then meets nearly every vector.

Components are rounded down to whole 1/256ths, so scores are exact whole numbers,
of up to 2**50. Rows with a null label, a null vector, or a null or infinite
component take no part. Of rows with the same id, that with the lowest label and
vector does. A shorter vector counts as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.llm.tables import map_arrow, stored

POSITIVES, NEGATIVES = 5, 3
#: A negative's score, in hundredths of the positive's.
LEAST, MOST = 50, 95
BLOCK, ANCHORS = 2048, 4096
#: Tasks that share an anchor's blocks, at most.
LANES = 64

#: Scores are smaller than this.
_BEYOND = 2**50
_VECTOR = "id long, label long, vector array<int>, low array<long>, high array<long>, is_anchor boolean"
_PACK = ("pack long, ids binary, labels binary, vectors binary, is_anchor binary, low binary, high binary, "
         "least binary, greatest binary, label_least long, label_greatest long")


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on the Hilbert curve through a grid with
    ``2**bits`` cells a side. ``cells`` has a row for each dimension."""
    x = cells.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of ever smaller cubes
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def _matrix(vectors: pa.Array) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), int(sizes.max())), np.int32)
    found[np.arange(found.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Neighbouring vectors of a task in one row for up to ``size`` of them, with
    their zone map."""

    def pack(table: pa.Table) -> pa.RecordBatch:
        rows = table.combine_chunks().to_batches()[0]
        vectors = _matrix(rows["vector"])
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        flat = [rows[x].flatten().to_numpy() for x in ("low", "high")]
        data = [ids, labels, vectors, rows["is_anchor"].to_numpy(zero_copy_only=False), *flat, vectors.min(axis=0), vectors.max(axis=0)]
        return pa.RecordBatch.from_arrays(
            [pa.array([int(ids[0])]), *(pa.array([x.tobytes()], pa.binary()) for x in data),
             pa.array([int(labels.min())]), pa.array([int(labels.max())])],
            ["pack", "ids", "labels", "vectors", "is_anchor", "low", "high", "least", "greatest", "label_least", "label_greatest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            more = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, more]) if waiting else more
            while len(waiting) >= size:
                yield pack(waiting.slice(0, size))
                waiting = waiting.slice(size)
        if waiting:
            yield pack(waiting)

    return map_arrow(vectors, run, _PACK)


class _Pack:
    """A row of packed vectors as arrays."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.labels, self.is_anchor = read("ids", np.int64), read("labels", np.int64), read("is_anchor", bool)
        self.vectors = read("vectors", np.int32).reshape(len(self.ids), -1).astype(float)
        self.low, self.high = (read(x, np.int64).reshape(len(self.ids), -1) for x in ("low", "high"))


def _bounds(vectors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score that each vector can reach with vectors
    between ``least`` and ``greatest``."""
    width = min(vectors.shape[-1], least.shape[-1])
    up, down = np.maximum(vectors[:, :width], 0), np.minimum(vectors[:, :width], 0)
    least, greatest = least[..., :width].T, greatest[..., :width].T
    return up @ least + down @ greatest, up @ greatest + down @ least


def _within_reach(anchors: _Pack, row: dict, same_label: bool) -> np.ndarray:
    """Which anchors have a window that vectors of the block ``row`` may fall in."""
    lowest, highest = _bounds(anchors.vectors, *(np.frombuffer(row[x], np.int32).astype(float) for x in ("least", "greatest")))
    least, greatest = row["label_least"], row["label_greatest"]
    fits = (anchors.labels >= least) & (anchors.labels <= greatest) if same_label else (anchors.labels != least) | (anchors.labels != greatest)
    return fits & ((anchors.low <= highest[:, None]) & (anchors.high >= lowest[:, None]) & (anchors.low <= anchors.high)).any(axis=1)


def _best(anchors: _Pack, rows: np.ndarray, block: _Pack, most: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``most`` best vectors of the block in each window of
    the anchors ``rows``."""
    n, width = len(block.ids), min(anchors.vectors.shape[1], block.vectors.shape[1])
    by_id = np.argsort(-block.ids)
    ids, labels, vectors = block.ids[by_id], block.labels[by_id], block.vectors[by_id, :width].T
    scores = np.full((len(rows), anchors.low.shape[1], most), -_BEYOND)
    found = np.zeros_like(scores)
    for at in range(0, len(rows), 512):
        own = rows[at : at + 512]
        fits = ((anchors.labels[own, None] == labels) == same_label) & (anchors.ids[own, None] != ids)
        # Score and place in one number: of equal scores the lower id is greater.
        coded = np.where(fits, (anchors.vectors[own, :width] @ vectors).astype(np.int64) * n + np.arange(n), -_BEYOND * n)
        coded.sort(axis=1)
        for i, line in enumerate(coded):
            end = np.searchsorted(line, (anchors.high[own[i]] + 1) * n)
            place = end[:, None] - 1 - np.arange(most)
            best = line[np.maximum(place, 0)]
            good = (place >= 0) & (best >= anchors.low[own[i], :, None] * n) & (best > -_BEYOND * n)
            scores[at + i] = np.where(good, best // n, -_BEYOND)
            found[at + i] = ids[best % n]
    return scores, found


def _search(anchors: DataFrame, blocks: DataFrame, most: int, same_label: bool) -> DataFrame:
    """For each window of the packed ``anchors``, the ``most`` best vectors with
    the same, or another, label: ``id``, ``window``, ``found``, ``score``, ``rank``."""
    pages = -(-blocks.count() // 1024)
    zones = (blocks.groupBy(F.pmod(F.xxhash64("pack"), F.lit(pages)).alias("page"))
             .agg(F.collect_list(F.struct("pack", "least", "greatest", "label_least", "label_greatest")).alias("zones")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _Pack(row)
                read = [x["pack"] for x in row["zones"] if _within_reach(own, x, same_label).any()]
                yield pa.RecordBatch.from_arrays([pa.array([row["pack"]] * len(read), pa.int64()), pa.array(read, pa.int64())], ["of", "block"])

    every_page = anchors.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page")
    reads = stored(map_arrow(every_page, choose, "of long, block long").withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(LANES))), "block_reads")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scores = found = None

        def result() -> pa.RecordBatch:
            row, window, place = np.nonzero(scores > -_BEYOND)
            return pa.RecordBatch.from_arrays([pa.array(own.ids[row]), pa.array(window), pa.array(found[row, window, place]), pa.array(scores[row, window, place])],
                                              ["id", "window", "found", "score"])

        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["is_block"]:
                    some = np.flatnonzero(_within_reach(own, row, same_label))
                    more, ids = _best(own, some, _Pack(row), most, same_label)
                    more, ids = np.concatenate([scores[some], more], axis=2), np.concatenate([found[some], ids], axis=2)
                    order = np.lexsort((ids, -more))[:, :, :most]
                    scores[some], found[some] = np.take_along_axis(more, order, 2), np.take_along_axis(ids, order, 2)
                    continue
                if own:
                    yield result()
                own = _Pack(row)
                scores = np.full((*own.low.shape, most), -_BEYOND)
                found = np.zeros_like(scores)
        if own:
            yield result()

    # Each lane gets the anchors first and then its blocks, one at a time.
    lanes = reads.select("of", "lane").distinct().join(anchors, F.col("of") == F.col("pack")).select("of", "lane", F.lit(False).alias("is_block"), *anchors.columns)
    read = reads.join(blocks, F.col("block") == F.col("pack")).select("of", "lane", F.lit(True).alias("is_block"), *blocks.columns)
    dealt = lanes.union(read).repartition("of", "lane").sortWithinPartitions("of", "lane", "is_block")
    best = map_arrow(dealt, compare, "id long, window long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "window").orderBy(F.desc("score"), "found"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= most)


def _anchors(blocks: DataFrame, positives: int) -> DataFrame:
    """The anchors in their blocks' order, each with a window for its positives:
    from the last place within its own block on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = _Pack(batch.slice(i, 1).to_pylist()[0])
                rows = np.flatnonzero(own.is_anchor)
                low = _best(own, rows, own, positives, True)[0][:, 0, -1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.ids[rows]), pa.array(own.labels[rows]), pa.array(list(own.vectors[rows].astype(np.int32)), pa.list_(pa.int32())),
                     pa.array([[x] for x in low.tolist()], pa.list_(pa.int64())), pa.array([[_BEYOND]] * len(rows), pa.list_(pa.int64())), pa.array([True] * len(rows), pa.bool_())],
                    ["id", "label", "vector", "low", "high", "is_anchor"])

    return map_arrow(blocks, run, _VECTOR)


def _by_place(vectors: DataFrame) -> DataFrame:
    """The vectors in the order of their label and their place on the curve."""
    least, greatest, width = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    axes = min(width or 1, 62)
    bits = min(62 // axes, 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = ((_matrix(batch["vector"])[:, :axes].astype(np.int64) - least) << bits) // (greatest - least + 1)
                yield batch.append_column("place", pa.array(hilbert_place(cells.T, bits)))

    order = ["label", "place", "id"]
    parts = -(-vectors.count() // (8 * BLOCK)) or 1
    return map_arrow(vectors, run, f"{_VECTOR}, place long").repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("place")


def _anchor_packs(anchors: DataFrame) -> DataFrame:
    parts = -(-anchors.count() // ANCHORS) or 1
    return stored(_packed(_by_place(anchors).coalesce(parts), ANCHORS), "anchor_packs")


def mine(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells
    which are anchors. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. An anchor's
    positives are the best scoring other vectors of its label. Of equal scores the
    lower id comes first."""
    value = F.col("embedding")
    good = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < 2**22))  # false for NaN
    rounded = F.transform(value, lambda x: F.floor(F.lit(256) * x.cast("double")).cast("int"))
    vectors = (rows.withColumn("is_anchor", is_anchor).filter(F.col("label").isNotNull() & value.isNotNull() & good & (F.size(value) > 0))
               .groupBy(F.col("vec_id").cast("long").alias("id"))
               .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), rounded.alias("vector"))).alias("x"), F.max("is_anchor").alias("is_anchor")))
    whole = [F.array(F.lit(x)).alias(name) for name, x in (("low", -_BEYOND), ("high", _BEYOND))]
    vectors = stored(vectors.select("id", "x.label", "x.vector", *whole, F.coalesce("is_anchor", F.lit(False)).alias("is_anchor")), "vectors")
    blocks = stored(_packed(_by_place(vectors), BLOCK), "vector_blocks")
    anchors = stored(_anchors(blocks, positives), "anchors")
    near = stored(_search(_anchor_packs(anchors), blocks, positives, True), "positives")

    # Scores in whole numbers that lie between the two shares of the positive's. None do below zero.
    window = F.when(F.col("score") < 0, F.struct(F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))).otherwise(
        F.struct(F.expr(f"({LEAST} * score + 99) div 100").alias("low"), F.expr(f"{MOST} * score div 100").alias("high")))
    none = F.array_repeat(F.struct(F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high")), positives)
    windows = (near.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("window")))).alias("near"))
               .select("id", F.slice(F.concat("near.window", none), 1, positives).alias("windows")))
    wanted = anchors.drop("low", "high").join(windows, "id").select("id", "label", "vector", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"), "is_anchor")
    hard = _search(_anchor_packs(stored(wanted, "anchors")), blocks, negatives, False)
    pairs = near.select(F.col("id").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("place"))
    return (hard.join(pairs, (F.col("id") == F.col("anchor_id")) & (F.col("window") == F.col("place")))
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
