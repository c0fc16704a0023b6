"""Jobs around the flagship extraction: specs, label scores, matching, checks."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.config import DEFAULT_MODEL, NoiseModel
from docket.functions.text import label
from docket.operators import history, matching, specs
from docket.plans import matcher_sql
from docket.session import run_dir
from docket.sources.tables import read_table


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specs.valid_fields(read_table(spark, tables_dir, "field_specs"))


def _band(spark: SparkSession, tables_dir: str) -> tuple:
    baseline = history.weight_baseline(read_table(spark, tables_dir, "weight_history"))
    return history.extreme_value_band(baseline)


def validate_field_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requested fields are usable, and why the others are refused."""
    return specs.validate_field_specs(read_table(spark, tables_dir, "field_specs"))


def extract_fields(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """One validated result per document of the form rows and valid field.

    The two small inputs the plan needs first, the extreme-value band and
    the label score table, are independent, so their jobs are submitted
    together.
    """
    rows = read_table(spark, tables_dir, "form_rows")
    fields = _fields(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=1) as pool:
        band = pool.submit(_band, spark, tables_dir)
        scored = matching.scored_label_table(matching.observed_labels(rows), fields, model)
        return matching.extract_fields(rows, fields, band.result(), model, scored=scored)


def label_likelihoods(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Every distinct observed label scored against every valid field, with
    how many rows and documents carry the label."""
    rows = matching.distinct_rows(read_table(spark, tables_dir, "form_rows"), matching.NAME_COLUMNS)
    usage = labels_of_rows(rows).groupBy("label").agg(F.count("*").alias("n_rows"),
                                                      F.countDistinct("doc_id").alias("n_docs"))
    scores = matching.score_labels(usage.select("label"), _fields(spark, tables_dir), model)
    return scores.join(usage, "label").select(
        "label", "field", "n_ins", "n_del", "n_rep", "likelihood", "n_rows", "n_docs")


def candidate_posteriors(spark: SparkSession, tables_dir: str,
                         model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Every distinct row's likelihood and posterior for every valid field.

    The document totals and best rows come from one map-side-combined
    aggregation and are joined back, instead of a window over whole
    documents, so a very large document does not land in one task. They are
    hashed for the join, which saves sorting all candidates.
    """
    form_rows = read_table(spark, tables_dir, "form_rows")
    cands = matching.candidates(matching.distinct_rows(form_rows, matching.NAME_COLUMNS), _fields(spark, tables_dir), model,
                                labels=matching.observed_labels(form_rows))
    best = matching.best_rows(cands).select(
        "doc_id", "field_pos", "total_likelihood", F.col("best.field_idx").alias("best_idx"))
    return (cands.join(best.hint("shuffle_hash"), ["doc_id", "field_pos"])
            .select("doc_id", "field_idx", "field", "likelihood",
                    F.try_divide(F.col("likelihood"), F.col("total_likelihood")).alias("posterior"),
                    (F.col("field_idx") == F.col("best_idx")).alias("is_best")))


def match_fields(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Best row, raw value and posterior for every document and field, no gates."""
    form_rows = read_table(spark, tables_dir, "form_rows")
    return matching.match_without_gates(form_rows, _fields(spark, tables_dir), model,
                                        labels=matching.observed_labels(form_rows))


def weight_baseline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the weight history into the baseline table and write it."""
    path = os.path.join(run_dir(spark, "weight_baseline", out_dir), "baseline")
    history.weight_baseline(read_table(spark, tables_dir, "weight_history")).write.parquet(path)
    return spark.read.parquet(path)


def extreme_value_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inclusive band of weights that pass the extreme-value check."""
    return history.band_frame(spark, _band(spark, tables_dir))


def labels_of_rows(rows: DataFrame) -> DataFrame:
    """``doc_id, label`` of form rows."""
    return rows.select("doc_id", label("field_name").alias("label"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.weight_baseline(read_table(spark, tables_dir, "weight_history"))


def value_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Density histogram of the cleaned weight history in equal-width bins."""
    return history.value_histogram(_baseline(spark, tables_dir), bins)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the cleaned weight history from a one-pass sketch."""
    return history.approx_quantiles(_baseline(spark, tables_dir), list(QUANTILES))


def approx_extreme_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extreme-value band from a quantile sketch instead of an exact ranking."""
    return history.approx_band(_baseline(spark, tables_dir))


def fit_value_mixture(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """A three-component normal mixture of the weights, as a value model."""
    return history.fit_mixture(_baseline(spark, tables_dir), k)


def value_mixture_density(spark: SparkSession, tables_dir: str, k: int = 3,
                          grid_points: int = 10_000, upper: float = 10_000.0) -> DataFrame:
    """The fitted mixture's density on an even grid of weights."""
    mixture = history.fit_mixture(_baseline(spark, tables_dir), k)
    grid = spark.range(grid_points).select((F.col("id") * F.lit(upper / (grid_points - 1))).alias("x"))
    return history.mixture_density(grid, mixture)


# Expected-answer SQL (DuckDB, tables registered as views under their names) for
# the queries above whose answer plain SQL can state.
VALID_FIELD_SPECS_SQL = """
SELECT field_pos, field, extractor, lower(field) AS normalized, reason IS NULL AS valid, reason
FROM (SELECT *, CASE
        WHEN field IS NULL OR field = '' THEN 'empty'
        WHEN extractor IS NULL OR extractor <> 'totalWeight' THEN 'unknown extractor'
        WHEN lower(field) IN ('extractedfields', 'image_url') THEN 'reserved'
        WHEN field_pos > min(field_pos) OVER (PARTITION BY lower(field)) THEN 'duplicate'
      END AS reason
      FROM field_specs)
"""

WEIGHT_BASELINE_SQL = """
SELECT DISTINCT record_id, weight FROM weight_history WHERE weight IS NOT NULL AND NOT isnan(weight)
"""

EXTREME_VALUE_BAND_SQL = """
WITH h AS (SELECT DISTINCT record_id, weight FROM weight_history
           WHERE weight IS NOT NULL AND NOT isnan(weight)),
     c AS (SELECT count(*) AS n, CAST(ceil(count(*) / 20.0) AS BIGINT) AS m FROM h),
     r AS (SELECT weight, row_number() OVER (ORDER BY weight) AS k FROM h)
SELECT c.n,
       (SELECT weight FROM r WHERE r.k = c.m) AS lower,
       (SELECT weight FROM r WHERE r.k = c.n - c.m + 1) AS upper
FROM c
"""

VALUE_HISTOGRAM_SQL = """
WITH h AS (SELECT DISTINCT record_id, weight FROM weight_history
           WHERE weight IS NOT NULL AND NOT isnan(weight)),
     s AS (SELECT count(*) AS n, min(weight) AS lo, max(weight) AS hi, (max(weight) - min(weight)) / 100 AS w
           FROM h HAVING count(*) > 0),
     b AS (SELECT CASE WHEN s.hi = s.lo THEN 0
                       ELSE least(CAST(floor((h.weight - s.lo) / s.w) AS INTEGER), 99) END AS bin
           FROM h, s),
     bins AS (SELECT CAST(i AS INTEGER) AS bin FROM s, range(0, CASE WHEN s.hi = s.lo THEN 1 ELSE 100 END) t(i))
SELECT bins.bin, s.lo + bins.bin * s.w AS bin_lower, s.lo + (bins.bin + 1) * s.w AS bin_upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
       CASE WHEN s.w > 0 THEN coalesce(c.cnt, 0) / (s.n * s.w) END AS density
FROM bins CROSS JOIN s LEFT JOIN (SELECT bin, count(*) AS cnt FROM b GROUP BY bin) c ON c.bin = bins.bin
"""

EXTRACTED_FIELDS_SQL = matcher_sql.extraction() + f"""
SELECT {matcher_sql.RESULT_COLUMNS} FROM results
"""

LABEL_LIKELIHOODS_SQL = f"""
WITH {matcher_sql.VALID_FIELDS.strip()},
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
{matcher_sql.LABEL_USAGE.strip()}
SELECT s.label, s.field, CAST(p[1] AS INTEGER) AS n_ins, CAST(p[2] AS INTEGER) AS n_del,
       CAST(p[3] AS INTEGER) AS n_rep, s.likelihood, u.n_rows, u.n_docs
FROM scores s JOIN usage u USING (label)
"""

CANDIDATE_POSTERIORS_SQL = f"""
WITH {matcher_sql.VALID_FIELDS.strip()},
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
{matcher_sql.CANDIDATES.strip()}
SELECT doc_id, field_idx, field, likelihood, likelihood / total AS posterior, pick = 1 AS is_best FROM ranked
"""

MATCHED_FIELDS_SQL = f"""
WITH {matcher_sql.VALID_FIELDS.strip()},
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
{matcher_sql.CANDIDATES.strip()}
SELECT doc_id, field, field_idx AS matched_idx, field_name AS matched_name, field_value AS matched_value,
       likelihood, likelihood / total AS posterior
FROM ranked WHERE pick = 1
"""
