"""The workload's tables: names, schemas and a reader.

A folder of tables holds one Parquet file (or folder) per table, named
``<table>.parquet``. Readers select columns by name so Parquet scans read only
what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FORM_FIELD_DDL = (
    "name string, name_confidence double, value string, value_confidence double"
)
PAGES_DDL = f"array<struct<form_fields: array<struct<{FORM_FIELD_DDL}>>>>"

SCHEMAS = {
    "upload_log": "upload_seq bigint, bucket string, object_name string, content_type string, "
                  "size_bytes bigint, uploader string, uploaded_at timestamp, "
                  "received_at timestamp, content binary",
    "name_map": "original_name string, unique_name string, mapped_at timestamp",
    "note_images": "unique_name string, bucket string, stored_at timestamp, content binary",
    "ocr_replies": f"doc_id string, pages {PAGES_DDL}, parse_error string, parsed_at timestamp",
    "parser_retries": f"call_id bigint, doc_id string, pages {PAGES_DDL}, parse_error string, parsed_at timestamp",
    "document_sites": "doc_id string, site string",
    "form_rows": "doc_id string, field_idx int, field_name string, name_confidence double, "
                 "field_value string, value_confidence double",
    "field_specs": "field_pos int, field string, extractor string",
    "weight_history": "record_id bigint, site string, weighed_at timestamp, weight double",
    "labelled_pairs": "pair_id bigint, doc_id string, field_name string, actual_field_name string",
    "result_files": "file_name string, written_at timestamp, body string",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream. Its path is a pattern
    (``<table>*.parquet``), so files or folders added under such names later
    become new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(os.path.join(tables_dir, f"{name}*.parquet"))
