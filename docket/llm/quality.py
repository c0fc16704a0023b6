"""Quality rules for documents and for the hosts they come from.

Every text is measured once. Each rule's failures are added up by host; a
host's failure rate is then drawn towards the corpus rate by a beta prior
fitted to all hosts, so that a few bad pages do not condemn a small host. A
document goes when it fails a base rule itself, or when its host fails any
rule too often.

A null text has no words and fails as too short. A document without a host is
judged alone. Repeated rows count, and are judged, each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm import words
from docket.llm.tables import map_arrow, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
#: A host goes when its shrunken failure rate of any rule exceeds this.
MAX_HOST_FAILURE_RATE = 0.5

_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _measures(text: pa.Array) -> dict[str, np.ndarray]:
    found = words.spans(text, words.NOT_SPACE)
    lines = words.spans(text, words.NOT_NEWLINE)
    filled = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    of_text = words.mix(np.arange(1, len(text) + 1, dtype=np.uint64))  # sets equal lines of two texts apart
    again = np.zeros(len(filled), bool)
    again[filled] = pd.Series((lines.hash ^ of_text[lines.text])[filled]).duplicated().to_numpy()
    at, triples = words.windows(found, 3)
    twice = at[pd.Series(triples ^ of_text[found.text[at]]).duplicated(keep=False).to_numpy(bool)]
    repeated = np.zeros(len(found.hash), bool)
    for i in range(3):
        repeated[twice + i] = True
    return {
        "n_words": np.diff(found.first),
        "word_chars": words.bytes_per_text(words.NOT_SPACE & _FIRST_BYTE, text),
        "n_symbols": words.bytes_per_text(_SYMBOL, text),
        "n_lines": words.per_text(filled, lines.first),
        "n_dup_lines": words.per_text(again, lines.first),
        "n_repeat_words": words.per_text(repeated, found.first),
    }


def _base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts the rules are stated in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            m = _measures(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], *(pa.array(m[k], pa.int64()) for k in _MEASURES), pa.array(_base_failed(m))],
                ["doc_id", "source", *_MEASURES, "base_failed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "source", "text"), run, f"doc_id {id_type}, source string, "
                     + ", ".join(f"{k} long" for k in _MEASURES) + ", base_failed boolean")


def host_rates(measured: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Per ``host``: its documents, the highest shrunken failure rate of any
    rule, and whether that is too high.

    The prior of a rule has the corpus rate as its mean. Its weight follows
    from how much more the hosts' rates differ than chance would have it; when
    they don't, every host gets the corpus rate.
    """
    rules = {
        "words": F.col("n_words") < MIN_WORDS,
        "repeats": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "symbols": F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"),
        "lines": F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"),
    }
    counted = (measured.filter("source is not null").groupBy(F.col("source").alias("host"))
               .agg(F.count("*").alias("n"), *(F.count_if(failed).alias(rule) for rule, failed in rules.items())))
    by_rule = counted.unpivot(["host", "n"], list(rules), "rule", "failed")
    n, k = F.col("n").cast("double"), F.col("failed")
    chance = F.expr("p * (1 - p)")
    prior = (by_rule.groupBy("rule")
             .agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares"),
                  (F.sum(k) / F.sum(n)).alias("p"), F.sum(k * k / n).alias("spread"))
             .withColumn("alike", F.try_divide(
                 F.expr("spread - p * p * docs") - chance * F.expr("hosts - 1"),
                 chance * F.expr("docs - squares / docs - (hosts - 1)")))
             # How alike two documents of a host are: 0 gives the prior all weight, 1 none.
             .select("rule", "p", (1 / F.least(F.lit(1.0), F.greatest(F.lit(1e-9), F.coalesce("alike", F.lit(0.0)))) - 1).alias("weight")))
    rate = (k + F.col("weight") * F.col("p")) / (n + F.col("weight"))
    return (by_rule.join(F.broadcast(prior), "rule")  # one row for each rule
            .groupBy("host").agg(F.max("n").alias("host_docs"), F.max(rate).alias("host_failure_rate"))
            .withColumn("host_rejected", F.col("host_failure_rate") > max_rate))


def judge(docs: DataFrame) -> DataFrame:
    """Every document's counts and verdict: ``kept`` is false when it fails a
    base rule or comes from a rejected host."""
    measured = stored(measure(docs), "document_measures")
    hosts = host_rates(measured)
    return (measured.join(hosts, measured["source"] == hosts["host"], "left").drop("host")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns. Texts are
    filtered where they are read; only names of rejected hosts are joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.filter(pc.invert(pa.array(_base_failed(_measures(batch["text"])))))

    rejected = stored(host_rates(measure(docs)).filter("host_rejected").select("host"), "rejected_hosts")
    good = map_arrow(docs, run, docs.schema)
    return good.join(rejected, good["source"] == rejected["host"], "left_anti")
