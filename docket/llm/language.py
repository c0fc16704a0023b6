"""Language identification in two steps: a classifier of language families,
then linear support vector machines between each two languages of a family,
whose votes decide.

Texts are counted as hashed runs of three bytes, ASCII letters in lower case.
The classifiers learn from about ``TRAINING_TEXTS`` whole texts of each
language; prediction reads every text whole. A text that is null or has no
letter is ``und`` with score 0, as is every text if nothing could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored

TRAINING_TEXTS = 1000
FEATURES = 1 << 13

#: Languages by family. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
UNKNOWN = "und"


def _family(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def _features(text: pa.Array) -> Iterator[np.ndarray]:
    """Each text's counts, scaled to length 1."""
    data, at = words.buffer(text)
    low = at[0]
    part = data[low : at[-1]].astype(np.uint32)
    part[(part >= 65) & (part <= 90)] += 32
    grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1)
    for a, b in zip(at[:-1] - low, at[1:] - low):
        counts = np.bincount(grams[a : max(a, b - 2)], minlength=FEATURES).astype(np.float32)
        yield counts / max(1, np.linalg.norm(counts))


def _examples(docs: DataFrame) -> DataFrame:
    """About ``TRAINING_TEXTS`` texts of each language, chosen by id."""
    known = docs.filter("lang is not null and text is not null")
    share = F.create_map(*(F.lit(x) for lang, n in known.groupBy("lang").count().collect()  # a row for each language
                           for x in (lang, min(1.0, TRAINING_TEXTS / n)))) if not known.isEmpty() else F.lit(None)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)) if not known.isEmpty() else known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            rows = [(np.flatnonzero(x), x) for x in _features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([i.tolist() for i, _ in rows], pa.list_(pa.int32())),
                                              pa.array([x[i].tolist() for i, x in rows], pa.list_(pa.float64()))], ["lang", "places", "counts"])

    vector = F.udf(lambda places, counts: SparseVector(FEATURES, places, counts), VectorUDT())
    counted = stored(map_arrow(chosen.select("lang", "text"), run, "lang string, places array<int>, counts array<double>"), "language_examples")
    return counted.select("lang", vector("places", "counts").alias("features"))


class Model:
    """``families`` and ``pairs`` are linear: weights with the bias at the end."""

    def __init__(self, langs: list[str]):
        self.langs = langs
        self.names = sorted({_family(x) for x in langs})
        self.families = np.zeros((len(self.names), FEATURES + 1), np.float32)
        self.pairs: dict[tuple[str, str], np.ndarray] = {}

    def predict(self, counts: np.ndarray) -> tuple[str, float]:
        if not self.langs:
            return UNKNOWN, 0.0
        margin = self.families[:, :-1] @ counts + self.families[:, -1]
        likely = np.exp(margin - margin.max())
        family = int(likely.argmax())
        langs = [x for x in self.langs if _family(x) == self.names[family]]
        sure = {x: [] for x in langs}
        for (a, b), weights in self.pairs.items():
            if a in sure:
                p = 1 / (1 + np.exp(-2 * np.clip(weights[:-1] @ counts + weights[-1], -20, 20)))
                sure[a].append(1 - p)
                sure[b].append(p)
        best = max(langs, key=lambda x: (sum(p > 0.5 for p in sure[x]), sum(sure[x])))
        return best, float(likely[family] / likely.sum() * (np.mean(sure[best]) if sure[best] else 1))


def train(docs: DataFrame) -> Model:
    """Learn from the documents' ``text`` and ``lang``."""
    examples = _examples(docs)
    model = Model(sorted(lang for lang, in examples.select("lang").distinct().collect()))
    number = F.create_map(*(F.lit(x) for lang in model.langs for x in (lang, float(model.names.index(_family(lang)))))) if model.langs else None
    if len(model.names) > 1:
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(
            examples.withColumn("label", number[F.col("lang")]))
        model.families = np.column_stack([fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()]).astype(np.float32)
    for a, b in combinations(model.langs, 2):
        if _family(a) == _family(b):
            fitted = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(
                examples.filter(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == b).cast("double")))
            model.pairs[a, b] = np.append(fitted.coefficients.toArray(), fitted.intercept).astype(np.float32)
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = [model.predict(x) if letters else (UNKNOWN, 0.0)
                     for x, letters in zip(_features(batch["text"]), batch["letters"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x for x, _ in found], pa.string()),
                                              pa.array([p for _, p in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_arrow(docs.select("doc_id", "text", letters.alias("letters")), run, f"doc_id {id_type}, lang_pred string, score double")
