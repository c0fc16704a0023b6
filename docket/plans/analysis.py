"""Jobs that describe the label vocabulary and the matcher's outcomes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.config import DEFAULT_MODEL, NoiseModel
from docket.operators import labels, matching, specs
from docket.plans import extraction, matcher_sql
from docket.session import run_dir
from docket.sources.tables import read_table


LABEL_COLUMNS = ["doc_id", "field_idx", "field_name"]


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specs.valid_fields(read_table(spark, tables_dir, "field_specs"))


def _candidates(spark: SparkSession, tables_dir: str, model: NoiseModel) -> DataFrame:
    """Distinct rows paired with every valid field and scored; the label
    vocabulary is read from the name column alone."""
    form_rows = read_table(spark, tables_dir, "form_rows")
    return matching.candidates(matching.distinct_rows(form_rows, matching.NAME_COLUMNS), _fields(spark, tables_dir), model,
                               labels=matching.observed_labels(form_rows))


def top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent observed labels, exactly counted."""
    rows = matching.distinct_rows(read_table(spark, tables_dir, "form_rows"), LABEL_COLUMNS)
    return labels.top_labels(rows)


def approx_top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent observed labels over all rows, repeats included."""
    return labels.frequent_labels(read_table(spark, tables_dir, "form_rows"))


def approx_label_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct labels and documents, for sizing scoring and shuffles."""
    return labels.label_cardinality(read_table(spark, tables_dir, "form_rows"))


def near_miss_labels(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Labels one to three edits from a field that the likelihood gate refuses."""
    return labels.near_miss_labels(extraction.label_likelihoods(spark, tables_dir, model),
                                   model.likelihood_threshold)


def threshold_sweep(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Matcher outcome counts over a grid of the two gate thresholds."""
    best = matching.best_rows(_candidates(spark, tables_dir, model))
    return labels.threshold_sweep(best)


def extraction_outcome_summary(spark: SparkSession, tables_dir: str,
                               model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Per field: how many documents matched, were refused, or failed a check."""
    return labels.outcome_summary(extraction.extract_fields(spark, tables_dir, model),
                                  model.likelihood_threshold)


def ambiguous_documents(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Documents refused as ambiguous, with the competing rows listed."""
    cands = _candidates(spark, tables_dir, model)
    gated = matching.gate(matching.best_rows(cands), model)
    refused = gated.filter((F.col("likelihood") >= F.lit(model.likelihood_threshold))
                           & (F.col("posterior") < F.lit(model.posterior_threshold)))
    competing = (cands.filter(F.col("likelihood") >= F.lit(model.likelihood_threshold))
                 .groupBy("doc_id", "field_pos")
                 .agg(F.array_sort(F.collect_list("field_idx")).alias("candidate_idx")))
    return (refused.join(competing, ["doc_id", "field_pos"])
            .select("doc_id", "field", "likelihood", "posterior",
                    F.size("candidate_idx").cast("int").alias("n_candidates"), "candidate_idx"))


def dedupe_form_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the form rows with documents written twice counted once."""
    path = os.path.join(run_dir(spark, "dedupe_form_rows", out_dir), "form_rows")
    read_table(spark, tables_dir, "form_rows").distinct().write.parquet(path)
    return spark.read.parquet(path)


# Expected-answer SQL (DuckDB, tables registered as views under their names).
TOP_LABELS_SQL = """
WITH r AS (SELECT DISTINCT doc_id, field_idx, field_name FROM form_rows),
     l AS (SELECT lower(coalesce(field_name, '')) AS label, count(*) AS n_rows,
                  count(DISTINCT doc_id) AS n_docs FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, label) AS INTEGER) AS rank, label, n_rows, n_docs
FROM l ORDER BY rank LIMIT 20
"""

DEDUPED_FORM_ROWS_SQL = """
SELECT DISTINCT doc_id, field_idx, field_name, name_confidence, field_value, value_confidence FROM form_rows
"""


def confidence_by_outcome(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Parser confidence of each document's best row, by field and matcher outcome.

    The matcher scores names only; this shows whether the parser's own
    name and value confidences separate matches from refusals, per field and
    outcome (``success``, ``absent``, ``ambiguous``, ``no number``): documents,
    and the mean and median of both confidences (NaN confidences ignored).
    """
    form_rows = read_table(spark, tables_dir, "form_rows")
    best = matching.best_rows(_candidates(spark, tables_dir, model)).withColumn("field_idx", F.col("best.field_idx")).drop("best")
    best = (form_rows.select("doc_id", "field_idx", "field_value", "name_confidence", "value_confidence")
            .join(best.hint("shuffle_hash"), ["doc_id", "field_idx"]).dropDuplicates(["doc_id", "field_pos"])
            .withColumn("best", F.struct("field_idx", "field_value")))
    outcome = (F.when(F.col("success"), F.lit("success"))
               .when(F.col("error_type") == "field value", F.lit("no number"))
               .when(F.col("likelihood") < F.lit(model.likelihood_threshold), F.lit("absent"))
               .otherwise(F.lit("ambiguous")))
    # Outcomes do not depend on the extreme-value band.
    results = (matching.extract_values(matching.gate(best, model), (0, None, None), "name_confidence", "value_confidence")
               .withColumn("outcome", outcome))

    def clean(c: str) -> F.Column:
        return F.when(~F.isnan(c), F.col(c))

    return (results.groupBy("field", "outcome")
            .agg(F.count("*").alias("n_docs"),
                 F.avg(clean("name_confidence")).alias("mean_name_confidence"),
                 F.percentile_approx(clean("name_confidence"), 0.5).alias("median_name_confidence"),
                 F.avg(clean("value_confidence")).alias("mean_value_confidence"),
                 F.percentile_approx(clean("value_confidence"), 0.5).alias("median_value_confidence")))

THRESHOLD_SWEEP_SQL = f"""
WITH {matcher_sql.VALID_FIELDS.strip()},
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
{matcher_sql.CANDIDATES.strip()},
best AS (SELECT field, likelihood, likelihood / total AS posterior FROM ranked WHERE pick = 1),
grid AS (SELECT CAST(t1 AS DOUBLE) AS t1, CAST(t2 AS DOUBLE) AS t2
         FROM (VALUES (0.05), (0.075), (0.1), (0.125)) a(t1), (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) b(t2))
SELECT field, t1, t2, count(*) AS n_docs,
       count(*) FILTER (WHERE likelihood >= t1 AND posterior >= t2) AS n_matched,
       count(*) FILTER (WHERE likelihood < t1) AS n_absent,
       count(*) FILTER (WHERE likelihood >= t1 AND posterior < t2) AS n_ambiguous
FROM best CROSS JOIN grid GROUP BY field, t1, t2
"""

OUTCOME_SUMMARY_SQL = matcher_sql.extraction() + """
SELECT field, count(*) AS n_docs, count(*) FILTER (WHERE success) AS n_success,
       count(*) FILTER (WHERE error_type = 'field name' AND likelihood < 0.1) AS n_absent,
       count(*) FILTER (WHERE error_type = 'field name' AND likelihood >= 0.1) AS n_ambiguous,
       count(*) FILTER (WHERE error_type = 'field value') AS n_no_number,
       count(*) FILTER (WHERE extreme_value_check = false) AS n_extreme_fail,
       count(*) FILTER (WHERE decimal_place_check = false) AS n_decimal_fail
FROM results GROUP BY field
"""

AMBIGUOUS_DOCUMENTS_SQL = f"""
WITH {matcher_sql.VALID_FIELDS.strip()},
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
{matcher_sql.CANDIDATES.strip()},
best AS (SELECT doc_id, field, field_pos, likelihood, likelihood / total AS posterior FROM ranked WHERE pick = 1),
competing AS (SELECT doc_id, field_pos, list_sort(list(field_idx)) AS candidate_idx FROM ranked
              WHERE likelihood >= 0.1 GROUP BY doc_id, field_pos)
SELECT b.doc_id, b.field, b.likelihood, b.posterior, CAST(len(c.candidate_idx) AS INTEGER) AS n_candidates,
       c.candidate_idx
FROM best b JOIN competing c USING (doc_id, field_pos)
WHERE b.likelihood >= 0.1 AND b.posterior < 0.7
"""

NEAR_MISS_LABELS_SQL = f"""
WITH {matcher_sql.VALID_FIELDS.strip()},
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
{matcher_sql.LABEL_USAGE.strip()}
SELECT label, field, distance, likelihood, n_rows, n_docs FROM (
    SELECT s.label, s.field, CAST(p[1] + p[2] + p[3] AS INTEGER) AS distance, s.likelihood, u.n_rows, u.n_docs
    FROM scores s JOIN usage u USING (label))
WHERE distance BETWEEN 1 AND 3 AND likelihood < 0.1
"""
