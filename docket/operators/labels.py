"""Views of the observed label vocabulary and of the matcher's outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.functions.text import label

# Likelihood and posterior thresholds the sweep tries.
SWEEP_LIKELIHOOD = (0.05, 0.075, 0.1, 0.125)
SWEEP_POSTERIOR = (0.5, 0.6, 0.7, 0.8, 0.9)


def label_usage(rows: DataFrame) -> DataFrame:
    """``label, n_rows, n_docs`` over distinct form rows."""
    return (rows.select(label("field_name").alias("label"), "doc_id")
            .groupBy("label").agg(F.count("*").alias("n_rows"), F.countDistinct("doc_id").alias("n_docs")))


def top_labels(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent labels, by rows then label, with their ranks."""
    ranked = label_usage(rows).orderBy(F.col("n_rows").desc(), F.col("label").asc()).limit(k)
    order = Window.orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "label", "n_rows", "n_docs")


def label_cardinality(form_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct labels and documents, one pass."""
    return form_rows.agg(
        F.approx_count_distinct(label("field_name"), rsd).alias("n_labels"),
        F.approx_count_distinct("doc_id", rsd).alias("n_docs"))


def frequent_labels(form_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent labels over all rows, repeats included:
    ``label, n_rows``. One scan, counted before the shuffle."""
    return (form_rows.groupBy(label("field_name").alias("label")).agg(F.count("*").alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), F.col("label").asc()).limit(k))


def near_miss_labels(label_scores: DataFrame, threshold: float = 0.1, max_distance: int = 3) -> DataFrame:
    """Labels a few edits from a field that the likelihood gate refuses."""
    distance = F.col("n_ins") + F.col("n_del") + F.col("n_rep")
    return (label_scores.withColumn("distance", distance)
            .filter((F.col("distance") >= 1) & (F.col("distance") <= max_distance)
                    & (F.col("likelihood") < F.lit(threshold)))
            .select("label", "field", "distance", "likelihood", "n_rows", "n_docs"))


def threshold_sweep(matches: DataFrame, likelihood_grid=SWEEP_LIKELIHOOD,
                    posterior_grid=SWEEP_POSTERIOR) -> DataFrame:
    """Matcher outcome counts per field over a grid of the two thresholds.

    ``matches`` holds one row per document and field with the best
    ``likelihood`` and ``total_likelihood``; the grid is a fixed literal, so
    each row is counted once per grid point in one aggregation.
    """
    grid = F.array(*[F.struct(F.lit(t1).alias("t1"), F.lit(t2).alias("t2"))
                     for t1 in likelihood_grid for t2 in posterior_grid])
    posterior = F.try_divide(F.col("likelihood"), F.col("total_likelihood"))
    swept = matches.select("field", posterior.alias("posterior"), "likelihood", F.inline(grid))
    absent = F.col("likelihood") < F.col("t1")
    ambiguous = ~absent & (F.col("posterior") < F.col("t2"))
    return (swept.groupBy("field", "t1", "t2")
            .agg(F.count("*").alias("n_docs"),
                 F.count_if(~absent & ~ambiguous).alias("n_matched"),
                 F.count_if(absent).alias("n_absent"),
                 F.count_if(ambiguous).alias("n_ambiguous")))


def outcome_summary(results: DataFrame, likelihood_threshold: float = 0.1) -> DataFrame:
    """Per field: matched, absent, ambiguous, no number, failed checks."""
    name_error = F.col("error_type") == "field name"
    return results.groupBy("field").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("success")).alias("n_success"),
        F.count_if(name_error & (F.col("likelihood") < F.lit(likelihood_threshold))).alias("n_absent"),
        F.count_if(name_error & (F.col("likelihood") >= F.lit(likelihood_threshold))).alias("n_ambiguous"),
        F.count_if(F.col("error_type") == "field value").alias("n_no_number"),
        F.count_if(F.col("extreme_value_check") == F.lit(False)).alias("n_extreme_fail"),
        F.count_if(F.col("decimal_place_check") == F.lit(False)).alias("n_decimal_fail"))
