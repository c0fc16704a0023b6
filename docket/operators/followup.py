"""Following answers up: outdated answers, repeated parser calls, checks by site
and the drift of label spellings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.config import EXTREME_VALUE_ALPHA
from docket.functions.text import extract_number, label, stem
from docket.operators.intake import distinct_events, with_decision
from docket.operators.matching import materialize
from docket.operators.parsing import field_count

#: Parser errors that may go away when the parser is called again.
RETRYABLE_CODES = ("DEADLINE_EXCEEDED", "RESOURCE_EXHAUSTED")


def uploads_by_document(events: DataFrame, name_map: DataFrame) -> DataFrame:
    """Upload events with the ``doc_id`` that their name is registered under."""
    registered = name_map.select(F.col("original_name").alias("object_name"), stem("unique_name").alias("doc_id"))
    return events.join(registered, "object_name")


def stale_documents(upload_log: DataFrame, name_map: DataFrame, replies: DataFrame, result_files: DataFrame) -> DataFrame:
    """Documents with accepted uploads that arrived after the document was last
    parsed or written: ``doc_id, processed_at, n_newer, latest_seq,
    latest_received_at``."""
    processed = (replies.select("doc_id", F.col("parsed_at").alias("at"))
                 .unionByName(result_files.select(stem("file_name").alias("doc_id"), F.col("written_at").alias("at")))
                 .groupBy("doc_id").agg(F.max("at").alias("processed_at")))
    accepted = with_decision(distinct_events(upload_log, "object_name", "received_at")).filter("accepted")
    return (uploads_by_document(accepted, name_map).join(processed, "doc_id")
            .filter(F.col("received_at") > F.col("processed_at"))
            .groupBy("doc_id", "processed_at")
            .agg(F.count("*").alias("n_newer"), F.max("upload_seq").alias("latest_seq"),
                 F.max_by("received_at", "upload_seq").alias("latest_received_at")))


def error_code(parse_error: str) -> Column:
    """The error's text before its first ':'."""
    return F.trim(F.substring_index(parse_error, ":", 1))


def merge_retries(replies: DataFrame, retries: DataFrame) -> DataFrame:
    """Replies after repeated parser calls: the columns of ``replies`` with
    ``first_code, n_calls, n_fields, outcome``.

    A document whose reply failed with a retryable error takes the answer of
    its first repeated call that did not, or of its last call. Calls are
    weighed without their pages, which are fetched for the answers taken only.
    """
    retryable = F.coalesce(error_code("parse_error").isin(*RETRYABLE_CODES), F.lit(False))
    failed = replies.filter(retryable).select("doc_id")
    calls = (retries.select("call_id", "doc_id", retryable.alias("retryable")).distinct()
             .join(failed, "doc_id", "left_semi"))
    taken = calls.groupBy("doc_id").agg(
        F.coalesce(F.min(F.when(~F.col("retryable"), F.col("call_id"))), F.max("call_id")).alias("taken"))
    used = (calls.join(taken, "doc_id").filter(F.col("call_id") <= F.col("taken"))
            .groupBy("doc_id", "taken").agg(F.count("*").cast("int").alias("n_calls")))
    answers = (retries.join(used.select(F.col("taken").alias("call_id")), "call_id", "left_semi")
               .dropDuplicates(["call_id"])
               .select(F.col("call_id").alias("taken"), F.struct("pages", "parse_error", "parsed_at").alias("answer")))
    first = F.struct("pages", "parse_error", "parsed_at")
    merged = (replies.join(used.join(answers, "taken"), "doc_id", "left")
              .select("doc_id", error_code("parse_error").alias("first_code"), retryable.alias("retryable"),
                      F.coalesce("n_calls", F.lit(0)).alias("n_calls"), F.coalesce("answer", first).alias("answer"))
              .select("doc_id", "first_code", "retryable", "n_calls", "answer.*"))
    outcome = (F.when(~F.col("retryable"), F.lit(None)).when(F.col("n_calls") == 0, "not retried")
               .when(F.col("parse_error").isNull(), "transient").otherwise("failed"))
    return (merged.withColumn("n_fields", field_count(F.col("pages"))).withColumn("outcome", outcome)
            .drop("retryable"))


def site_name(site: str) -> Column:
    return F.lower(F.trim(site))


def bands_by_site(history: DataFrame, alpha: str = EXTREME_VALUE_ALPHA) -> DataFrame:
    """The exact extreme-value band of each site: ``site, n, lower, upper``.

    Weights are counted by value, then by whole kilogram. Running totals over
    the kilograms find those that hold a band's edges, and only the values in
    these are ordered, so no task orders all weights of a large site.
    """
    share = Fraction(alpha)
    values = (history.filter(F.col("weight").isNotNull() & ~F.isnan("weight"))
              .select("record_id", site_name("site").alias("site"), "weight").dropDuplicates(["record_id"])
              .groupBy("site", "weight").agg(F.count("*").alias("c"))
              .withColumn("kg", F.floor("weight")))
    site = Window.partitionBy("site")
    edge = F.expr(f"(n * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
    holding = (values.groupBy("site", "kg").agg(F.sum("c").alias("c"))
               .select("site", "kg", F.sum("c").over(site).alias("n"),
                       (F.sum("c").over(site.orderBy("kg")) - F.col("c")).alias("before"), "c")
               .withColumn("low", edge).withColumn("high", F.col("n") - F.col("low") + 1)
               .filter("(before < low and low <= before + c) or (before < high and high <= before + c)").drop("c"))
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("site", "kg").orderBy("weight"))
    return (values.join(holding, ["site", "kg"]).withColumn("upto", upto)
            .groupBy("site", "n").agg(F.min(F.when(F.col("upto") >= F.col("low"), F.col("weight"))).alias("lower"),
                                      F.min(F.when(F.col("upto") >= F.col("high"), F.col("weight"))).alias("upper")))


def outliers_by_site(results: DataFrame, sites: DataFrame, history: DataFrame) -> DataFrame:
    """Every extracted value with the band of its document's site, and whether
    it lies outside. Without a site or its history nothing is an outlier."""
    number = F.col("value").try_cast("double")
    return (results.filter("success").select("doc_id", "field", "value", "extreme_value_check")
            .join(sites.select("doc_id", site_name("site").alias("site")), "doc_id", "left")
            .join(bands_by_site(history), "site", "left")
            .select("doc_id", "field", "value", "extreme_value_check", "site", F.coalesce("n", F.lit(0)).alias("n"), "lower", "upper",
                    F.coalesce((number < F.col("lower")) | (number > F.col("upper")), F.lit(False)).alias("outlier")))


def upload_months(upload_log: DataFrame, name_map: DataFrame) -> DataFrame:
    """``doc_id, month``: the first day of the month of each document's first upload."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.min("uploaded_at")) / F.lit(86_400_000_000)).cast("int"))
    return (uploads_by_document(upload_log.select("object_name", "uploaded_at"), name_map)
            .groupBy("doc_id").agg(F.trunc(day, "month").alias("month")))


def label_drift(form_rows: DataFrame, name_map: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Use of each label by the month of its documents' first upload: ``month,
    label, n_rows, n_docs, share, overall_share``.

    Rows are counted by document and label before they meet the uploads, so a
    document with very many rows brings one row for each of its labels.
    """
    months = upload_months(upload_log, name_map)
    used = (form_rows.select("doc_id", "field_idx", label("field_name").alias("label")).distinct()
            .groupBy("doc_id", "label").agg(F.count("*").alias("n")))
    counts = materialize(used.join(months, "doc_id", "left").groupBy("month", "label")
                         .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_docs")))
    by_month = counts.groupBy(F.col("month").alias("m")).agg(F.sum("n_rows").alias("in_month"))
    by_label = counts.groupBy("label").agg(F.sum("n_rows").alias("with_label"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return (counts.join(by_month, F.col("month").eqNullSafe(F.col("m"))).join(by_label, "label")
            .select("month", "label", "n_rows", "n_docs", (F.col("n_rows") / F.col("in_month")).alias("share"),
                    (F.col("with_label") / total).alias("overall_share")))


def delivered_weights(documents: DataFrame, answers: DataFrame, months: DataFrame, sites: DataFrame) -> DataFrame:
    """Weight by month of upload and site: ``month, site, n_docs, n_weighed,
    n_trusted, total_kg, trusted_kg``.

    ``documents`` holds each ``doc_id`` once. ``answers`` are field results, of
    which a document's first by ``field_pos`` counts. A weight is trusted when it
    passed both checks.
    """
    first = answers.groupBy("doc_id").agg(F.min_by(
        F.struct("success", "value", "extreme_value_check", "decimal_place_check"), "field_pos").alias("a"))
    kg = F.when(F.col("a.success"), extract_number("a.value").try_cast("double"))
    trusted = F.col("a.extreme_value_check") & F.col("a.decimal_place_check")
    site = sites.groupBy("doc_id").agg(F.min(site_name("site")).alias("site"))
    return (documents.join(first, "doc_id", "left").join(months, "doc_id", "left").join(site, "doc_id", "left")
            .select("month", "site", kg.alias("kg"), F.when(trusted, kg).alias("trusted"))
            .groupBy("month", "site")
            .agg(F.count("*").alias("n_docs"), F.count("kg").alias("n_weighed"), F.count("trusted").alias("n_trusted"),
                 F.coalesce(F.sum("kg"), F.lit(0.0)).alias("total_kg"), F.coalesce(F.sum("trusted"), F.lit(0.0)).alias("trusted_kg")))
