"""The corpus operators applied to whole tables of a folder. Each job takes
``(spark, tables_dir)``; tokenizers come from the folder in TOKENIZER_DIR."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.llm import (decontamination, language, licenses, near_duplicates, packing, pseudonyms, quality, repeated_passages,
                        scoring, source_audit, token_files, warc)
from docket.sources.tables import read_table

#: Session setting with the key of the pseudonyms. Without it each run has a key of its own.
#: Spark leaves settings with "secret" in their name out of its logs.
PSEUDONYM_KEY = "spark.docket.pseudonymSecret"


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and its number of links."""
    return near_duplicates.join_near_duplicates(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to searchable files and describe every document's
    from them."""
    return token_files.token_files_round_trip(read_table(spark, tables_dir, "documents"))


def recognise_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document states."""
    return licenses.recognise(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language. A quarter of the documents, chosen by id, is
    held out from training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out")
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out, "lang_pred", "score")


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records from them."""
    return warc.archives_round_trip(read_table(spark, tables_dir, "pages"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles those labelled good and not toxic."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1 and toxic = 0")
    return scoring.score(read_table(spark, tables_dir, "documents"), good)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words they overuse."""
    return source_audit.audit(read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur again."""
    found = repeated_passages.find_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
