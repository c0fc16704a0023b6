"""Parser-stage jobs: image inventory, parsing, flattening, form-field files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions.text import extension, mime_type, stem
from docket.operators import followup, intake, parsing
from docket.plans import matcher_sql
from docket.session import run_dir, writer_tasks
from docket.sources import form_csv
from docket.sources.tables import read_table


def image_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored images with document id, extension, MIME type and size."""
    return parsing.image_inventory(read_table(spark, tables_dir, "note_images"))


def parse_documents(spark: SparkSession, tables_dir: str, parser_factory=parsing.SignatureParser,
                    out_dir: str | None = None) -> DataFrame:
    """Run a form parser over the stored images; one reply per document,
    written as a replies table."""
    path = os.path.join(run_dir(spark, "parse_documents", out_dir), "replies")
    parsing.parse_images(read_table(spark, tables_dir, "note_images"), parser_factory).write.parquet(path)
    return spark.read.parquet(path)


def waiting_uploads(upload_log: DataFrame, name_map: DataFrame, replies: DataFrame, form_rows: DataFrame,
                    result_files: DataFrame) -> DataFrame:
    """``upload_seq`` of the latest photo of each name that was never parsed, or
    that was uploaded again since."""
    processed = (replies.select("doc_id").union(form_rows.select("doc_id")).union(result_files.select(stem("file_name")))).distinct()
    parsed_names = name_map.select("original_name", stem("unique_name").alias("doc_id")).join(processed, "doc_id", "left_semi")
    never = (intake.distinct_events(upload_log, "object_name").transform(intake.with_decision).filter("accepted")
             .join(parsed_names, F.col("object_name") == F.col("original_name"), "left_anti")
             .groupBy("object_name").agg(F.max("upload_seq").alias("upload_seq")))
    stale = followup.stale_documents(upload_log, name_map, replies, result_files)
    return never.select("upload_seq").union(stale.select("latest_seq")).distinct()


def parse_waiting_uploads(spark: SparkSession, tables_dir: str, parser_factory=parsing.SignatureParser,
                          calls: int = parsing.CALLS, time_limit: float = parsing.TIME_LIMIT, out_dir: str | None = None) -> DataFrame:
    """Parse every uploaded photo that still waits for the parser, many calls at
    once and each with a time limit.

    Writes the photos' ``answers`` and ``replies``, the table of replies with those
    of these documents replaced. Returns a row for each photo with the value of its
    first form field.
    """
    out = run_dir(spark, "parse_waiting_uploads", out_dir)
    upload_log, name_map, replies, form_rows, result_files = (
        read_table(spark, tables_dir, name) for name in ("upload_log", "name_map", "ocr_replies", "form_rows", "result_files"))
    events = intake.accepted_events(upload_log).dropDuplicates(["upload_seq"]).join(
        waiting_uploads(upload_log, name_map, replies, form_rows, result_files), "upload_seq", "left_semi")
    names = intake.assign_unique_names(events.select("object_name").distinct(), name_map)
    events.join(names, "object_name").select("upload_seq", "object_name", stem("unique_name").alias("doc_id"), "place").write.parquet(
        os.path.join(out, "waiting"))
    waiting = spark.read.parquet(os.path.join(out, "waiting"))
    photos = intake.with_content(upload_log, waiting).select(
        F.col("upload_seq").cast("string").alias("id"), mime_type(extension("object_name")).alias("mime_type"), "content")
    # Photos are dealt evenly, as calls take much longer than reading does.
    answers = parsing.parse_contents(photos.repartition(writer_tasks(spark)), parser_factory, calls, time_limit)
    answers.write.parquet(os.path.join(out, "answers"))
    answers = (spark.read.parquet(os.path.join(out, "answers")).withColumn("upload_seq", F.col("id").cast("long")).drop("id")
               .join(waiting.drop("place"), "upload_seq"))
    new = answers.select("doc_id", "pages", "parse_error", "parsed_at")
    replies.join(new.select("doc_id"), "doc_id", "left_anti").unionByName(new).write.parquet(os.path.join(out, "replies"))
    return answers.select("upload_seq", "object_name", "doc_id", "parse_error", F.expr("get(get(pages, 0).form_fields, 0).value").alias("field_value"))


def flatten_replies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten parser replies into clean form rows, write one form-field CSV
    per document, and list the replies that gave no rows."""
    out = run_dir(spark, "flatten_replies", out_dir)
    replies = read_table(spark, tables_dir, "ocr_replies")
    rows_path = os.path.join(out, "form_rows")
    parsing.flatten_replies(replies).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    form_csv.write_form_csv(rows, os.path.join(out, "form_fields"))
    parsing.unusable_replies(replies).write.parquet(os.path.join(out, "unusable_replies"))
    return rows


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed replies by error code, and replies without any field."""
    return parsing.parse_error_summary(read_table(spark, tables_dir, "ocr_replies"))


def form_field_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write deduplicated form rows as one CSV per document and read them back."""
    path = os.path.join(run_dir(spark, "form_field_csv_roundtrip", out_dir), "form_fields")
    form_csv.write_form_csv(read_table(spark, tables_dir, "form_rows").distinct(), path)
    return form_csv.read_form_csv(spark, path)



# Expected-answer SQL (DuckDB, tables registered as views under their names).
IMAGE_INVENTORY_SQL = """
SELECT unique_name,
       CASE WHEN strpos(unique_name, '.') > 0 THEN substr(unique_name, 1, strpos(unique_name, '.') - 1)
            ELSE unique_name END AS doc_id,
       CASE WHEN strpos(unique_name, '.') > 0 THEN substr(unique_name, strpos(unique_name, '.') + 1)
            ELSE unique_name END AS extension,
       CASE WHEN (CASE WHEN strpos(unique_name, '.') > 0 THEN substr(unique_name, strpos(unique_name, '.') + 1)
                       ELSE unique_name END) = 'png' THEN 'image/png' ELSE 'image/jpeg' END AS mime_type,
       CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM note_images
"""

PARSE_ERROR_SUMMARY_SQL = """
WITH r AS (SELECT parse_error,
                  coalesce(list_sum(list_transform(pages, lambda p: coalesce(len(p.form_fields), 0))), 0) AS n_fields
           FROM ocr_replies)
SELECT code, count(*) AS n_docs FROM (
  SELECT CASE WHEN parse_error IS NOT NULL THEN trim(split_part(parse_error, ':', 1))
              WHEN n_fields = 0 THEN 'no fields' END AS code FROM r)
WHERE code IS NOT NULL GROUP BY code
"""

FLATTENED_REPLIES_SQL = f"""
WITH {matcher_sql.FLATTENED_REPLIES.strip()}
SELECT * FROM flat_rows
"""

# Reading the per-document files back gives the deduplicated form rows.
FORM_FIELD_CSV_ROUNDTRIP_SQL = """
SELECT DISTINCT doc_id, field_idx, field_name, name_confidence, field_value, value_confidence FROM form_rows
"""
