"""Cross-entropy difference: how much better a model of good text predicts a
document than a model of any text does.

Both are bigram models over all words of the corpus, smoothed alike. The second
is the background: documents drawn by their ids from the whole corpus, about as
much text as the good documents have. Models of unlike size would differ by what
they have not seen, not by what they prefer. The corpus is dealt into two halves by document id, and each half is scored by the counts
of the other, so that no document vouches for itself.

Every word and every bigram is counted by its 64-bit hash, so the models grow
with the corpus, and no task or process ever holds one:

1. Documents are written in chunks of one half each.
2. Each chunk counts its words and bigrams and asks, range of hashes by range
   of hashes, for their counts in the other half. What one range is asked for
   also adds up to its counts, and a chunk names each hash once, however
   common it is.
3. The answers return to their chunks, which score their documents by them.

A null text or one without words has no losses. Repeated rows count, and are
scored, each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored

#: Weight of a word's overall frequency against its counts after one other word.
SMOOTHING = 4.0
#: Documents get a number below this, which decides about their part in the background.
DRAWS = 1 << 20
#: Text of a chunk, and text whose words and bigrams fall into one range of hashes.
CHUNK_BYTES, RANGE_BYTES = 4 << 20, 16 << 20


def _keys(text: pa.Array) -> tuple[words.Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Words, each one's key, and of each pair the first word and key. Keys of
    words are odd, those of pairs even."""
    found = words.spans(text, words.NOT_SPACE)
    at, pairs = words.windows(found, 2)
    return found, found.hash | np.uint64(1), at, pairs & ~np.uint64(1)


def _packed(*columns: np.ndarray) -> bytes:
    """Numbers of equally long columns, compressed byte by byte of their width."""
    return pa.compress(np.stack([x.astype("<u8") for x in columns]).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * columns * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").reshape(columns, size)


def _documents(chunk: bytes) -> list[pa.RecordBatch]:
    with pa.ipc.open_stream(chunk) as stream:
        return list(stream)


def chunks(docs: DataFrame) -> DataFrame:
    """Compressed documents of one half each, with the size of their text and of
    that of the target. ``docs`` has ``doc_id``, ``text``, ``half``, ``target`` and
    ``draw``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes, good, made = ([], []), [0, 0], [0, 0], TaskContext.get().partitionId() << 32

        def chunk(half: int) -> pa.RecordBatch:
            nonlocal made
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, waiting[half][0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in waiting[half]:
                    stream.write_batch(part)
            row = {"chunk": made, "half": half, "bytes": sizes[half], "target_bytes": good[half], "documents": sink.getvalue().to_pybytes()}
            made, sizes[half], good[half] = made + 1, 0, 0
            waiting[half].clear()
            return pa.RecordBatch.from_pylist([row], pa.schema(
                {"chunk": pa.int64(), "half": pa.int32(), "bytes": pa.int64(), "target_bytes": pa.int64(), "documents": pa.binary()}))

        for batch in words.slices(batches):
            for half in range(2):
                if len(part := batch.filter(pa.array(batch["half"].to_numpy() == half)).select(["doc_id", "text", "target", "draw"])):
                    waiting[half].append(part)
                    size = np.diff(words.buffer(part["text"])[1])
                    sizes[half] += int(size.sum())
                    good[half] += int(size @ part["target"].to_numpy())
                    if sizes[half] >= CHUNK_BYTES:
                        yield chunk(half)
        yield from (chunk(half) for half in range(2) if waiting[half])

    return map_arrow(docs, run, "chunk long, half int, bytes long, target_bytes long, documents binary")


def counts(chunked: DataFrame, range_bits: int, drawn: int) -> DataFrame:
    """For each chunk and range of hashes, in the order of the chunk's keys
    there: their counts in the background and in the target of the other half.
    Also, once for each range, its numbers of words: different ones, and those of
    the background and the target by half. Documents whose ``draw`` is below
    ``drawn`` are the background."""
    shift = np.uint64(64 - range_bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, half, documents in zip(*(batch[x] for x in ("chunk", "half", "documents"))):
                keys, weights = [], []
                for part in _documents(documents.as_py()):
                    found, single, at, pairs = _keys(part["text"])
                    of_text, member = found.text, np.stack([part["draw"].to_numpy() < drawn, part["target"].to_numpy()])
                    keys += [single, pairs]
                    weights += [member[:, of_text], member[:, of_text[at]]]
                known, place = np.unique(np.concatenate(keys), return_inverse=True)
                n, n_target = (np.bincount(place, x, len(known)) for x in np.concatenate(weights, axis=1))
                where = (known >> shift).astype(np.int64)
                first = np.flatnonzero(np.diff(where, prepend=-1))
                cuts = [*first.tolist(), len(known)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(where[first].astype(np.int32)), pa.array([chunk.as_py()] * len(first), pa.int64()), pa.array([half.as_py()] * len(first), pa.int32()),
                    pa.array(np.diff(cuts).astype(np.int32)), pa.array([_packed(np.diff(known[a:b], prepend=np.uint64(0)), n[a:b], n_target[a:b])
                                                                      for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["range", "chunk", "half", "size", "data"])

    def answer(asked: pa.Table) -> pa.Table:
        size, half = asked["size"].to_numpy(), asked["half"].to_numpy()
        deltas, *n = np.concatenate([_unpacked(x.as_py(), 3, s) for x, s in zip(asked["data"], size)], axis=1)
        cuts = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        total = np.cumsum(deltas)  # modulo 2**64, as are the differences
        keys = total - np.repeat(np.concatenate([np.zeros(1, np.uint64), total[cuts[1:-1] - 1]]), size)
        known, place = np.unique(keys, return_inverse=True)
        side = np.repeat(half, size)
        sums = np.stack([np.bincount(place, np.where(side == h, x, 0), len(known)) for h in range(2) for x in n]).reshape(2, 2, -1)
        word = (known & np.uint64(1)).astype(bool)
        summary = [int(word.sum()), *sums[:, :, word].sum(axis=2).astype(np.int64).ravel().tolist()]
        data = [_packed(*sums[1 - h][:, place[a:b]]) for h, a, b in zip(half, cuts[:-1], cuts[1:])]
        return pa.table({"chunk": asked["chunk"], "range": asked["range"], "size": asked["size"], "data": pa.array(data, pa.binary()),
                         "n_words": pa.array([summary] + [None] * (len(size) - 1), pa.list_(pa.int64()))})

    return (map_arrow(chunked.select("chunk", "half", "documents"), ask, "range int, chunk long, half int, size int, data binary")
            .groupBy("range").applyInArrow(answer, "chunk long, range int, size int, data binary, n_words array<long>"))


def _loss(counts: np.ndarray, n_words: int, vocabulary: int, single: np.ndarray, at: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Negative log-probability of each word after the word before it."""
    p = (counts[single] + 1) / (n_words + vocabulary)
    p[at + 1] = (counts[pairs] + SMOOTHING * p[at + 1]) / (counts[single[at]] + SMOOTHING)
    return -np.log(p)


def draw(doc_id: str = "doc_id") -> Column:
    """A number below ``DRAWS`` for each document."""
    return F.pmod(F.xxhash64(doc_id, F.lit("background")), F.lit(DRAWS)).cast("int")


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per document: its words, mean loss by each model, and their difference,
    which is lowest for text most like the documents in ``target_ids``."""
    half = F.pmod(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.lit(2)).cast("int").alias("half")
    chosen = target_ids.select(F.col("doc_id").alias("chosen")).distinct()
    # Sorted on both sides at any size, as the ids can be too many to send to every task.
    marked = docs.select("doc_id", "text").join(chosen.hint("merge"), F.col("doc_id") == F.col("chosen"), "left")
    chunked = stored(chunks(marked.select("doc_id", "text", half, F.col("chosen").isNotNull().cast("int").alias("target"), draw().alias("draw"))), "document_chunks")
    size, target_size = (x or 0 for x in chunked.agg(F.sum("bytes"), F.sum("target_bytes")).first())
    drawn = DRAWS * target_size // max(size, 1)
    counted = stored(counts(chunked, max(1, (size // RANGE_BYTES).bit_length()), drawn), "word_counts")
    vocabulary, *n_words = (x or 0 for x in counted.agg(*(F.sum(F.col("n_words")[i]) for i in range(5))).first())

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        other = np.concatenate([np.zeros((2, 0), np.uint64), *(_unpacked(x.as_py(), 2, s.as_py()) for x, s in zip(answers["data"], answers["size"]))], axis=1).astype(float)
        side = 1 - chunk["half"][0].as_py()
        parts = _documents(chunk["documents"][0].as_py())
        read = [_keys(part["text"]) for part in parts]
        place = np.unique(np.concatenate([x for _, single, _, pairs in read for x in (single, pairs)]), return_inverse=True)[1]
        rows, done = [], 0
        for part, (found, single, at, pairs) in zip(parts, read):
            single, pairs = np.split(place[done : done + len(single) + len(pairs)], [len(single)])
            done += len(single) + len(pairs)
            n, means = np.diff(found.first), []
            for corpus in range(2):
                total = np.concatenate([[0], np.cumsum(_loss(other[corpus], n_words[2 * side + corpus], vocabulary, single, at, pairs))])
                means.append(np.where(n > 0, (total[found.first[1:]] - total[found.first[:-1]]) / np.maximum(n, 1), np.nan))
            general, target = means
            rows.append(pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n, pa.int64()), *(pa.array(x, from_pandas=True) for x in (target, general, target - general))],
                                                   ["doc_id", "n_words", "target_loss", "general_loss", "difference"]))
        return pa.Table.from_batches(rows)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (chunked.groupBy("chunk").cogroup(counted.select("chunk", "range", "size", "data").groupBy("chunk"))
            .applyInArrow(run, f"doc_id {id_type}, n_words long, target_loss double, general_loss double, difference double"))
