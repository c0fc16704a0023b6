"""Jobs that follow answers up: what to redo, what to check, what has changed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docket.functions.text import label, stem
from docket.operators import followup, history, matching, parsing, results, specs
from docket.plans import extraction
from docket.session import run_dir
from docket.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def stale_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose photo was uploaded again after they were processed."""
    return followup.stale_documents(*_tables(spark, tables_dir, "upload_log", "name_map", "ocr_replies", "result_files"))


def reparse_failed_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the answers of repeated parser calls into the replies, write the
    merged replies and count the outcomes of each first error."""
    out = run_dir(spark, "reparse_failed_documents", out_dir)
    path = os.path.join(out, "replies")
    followup.merge_retries(*_tables(spark, tables_dir, "ocr_replies", "parser_retries")).write.parquet(path)
    merged = spark.read.parquet(path)
    merged.groupBy("first_code", "outcome").count().write.parquet(os.path.join(out, "outcomes"))
    return merged.select("doc_id", "first_code", "n_calls", "parse_error", "parsed_at", "n_fields", "outcome")


def field_value_outliers_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted weight checked against the history of its own site."""
    return followup.outliers_by_site(extraction.extract_fields(spark, tables_dir),
                                     *_tables(spark, tables_dir, "document_sites", "weight_history"))


def label_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each observed label by month of upload."""
    return followup.label_drift(*_tables(spark, tables_dir, "form_rows", "name_map", "upload_log"))


def delivered_weight_report(spark: SparkSession, tables_dir: str, field: str = "total weight") -> DataFrame:
    """Weight delivered by month of upload and site, over all documents whatever
    stage they have reached, and how much of it passed the checks.

    A document's weight comes from its written result, else from its form rows,
    else from its parser reply. Rows without a ``doc_id`` belong to no document.
    """
    result_files, form_rows, replies, field_specs, weights, name_map, upload_log, sites = _tables(
        spark, tables_dir, "result_files", "form_rows", "ocr_replies", "field_specs", "weight_history", "name_map",
        "upload_log", "document_sites")
    wanted = label("field") == field
    columns = ["doc_id", "field_pos", "success", "value", "extreme_value_check", "decimal_place_check"]
    written = results.field_rows(results.with_parsed_body(results.latest_versions(result_files)))
    band = history.extreme_value_band(history.weight_baseline(weights))
    extracted = matching.extract_fields(parsing.waiting_rows(form_rows, replies, result_files),
                                        specs.valid_fields(field_specs).filter(wanted), band)
    answers = written.filter(wanted).select(*columns).unionByName(extracted.select(*columns))
    documents = (result_files.select(stem("file_name").alias("doc_id")).union(form_rows.select("doc_id"))
                 .union(replies.select("doc_id")).filter("doc_id is not null").distinct())
    return followup.delivered_weights(documents, answers, followup.upload_months(upload_log, name_map), sites)
