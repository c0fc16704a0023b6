"""Naming form rows by the vocabulary of true labels, and testing noise rates on
labels that they were not fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.config import DEFAULT_MODEL, RATE_SCALE_LENGTH, NoiseModel
from docket.functions.edits import noise_log_likelihood
from docket.functions.text import label
from docket.operators import calibration, matching

FOLDS = 5
#: Log-likelihoods closer than this are equal but for rounding.
_ROUNDING = 1e-9


def true_names(pairs: DataFrame) -> DataFrame:
    """The distinct lower-cased true labels, in the form of requested fields.
    People wrote them down, so there are few, however many rows they label."""
    return (calibration.truth_pairs(pairs).select(F.lower("actual_field_name").alias("field")).distinct()
            .select(F.lit(0).alias("field_pos"), "field", F.lit(None).cast("string").alias("extractor")))


def name_labels(form_rows: DataFrame, names: DataFrame, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Every distinct observed label with the ``name`` it stands for, null where
    none is likely enough: ``label, name, likelihood, posterior``."""
    best = (matching.score_labels(matching.observed_labels(form_rows), names, model).groupBy("label")
            .agg(F.max_by("field", "likelihood").alias("name"), F.max("likelihood").alias("likelihood"), F.sum("likelihood").alias("total"))
            .withColumn("posterior", F.try_divide("likelihood", "total")))
    sure = (F.col("likelihood") >= model.likelihood_threshold) & (F.col("posterior") >= model.posterior_threshold)
    return matching.materialize(best.select("label", F.when(sure, F.col("name")).alias("name"), "likelihood", "posterior"))


def standardise(form_rows: DataFrame, named: DataFrame) -> DataFrame:
    """One row for each document and name that any of its rows got, with the
    likeliest of these rows (the first on ties) and their number.

    Rows are counted without their values. The best row is chosen from all
    copies, so a task passes on one value for each document and name.
    """
    size = named.agg(F.coalesce(F.sum(matching.SCORE_ROW_OVERHEAD + 2 * F.octet_length("label")), F.lit(0))).first()[0]
    known = named.filter("name is not null")
    known = F.broadcast(known) if size <= matching.BROADCAST_SCORE_BYTES else known
    counted = (form_rows.select("doc_id", "field_idx", label("field_name").alias("label")).distinct().join(known, "label")
               .groupBy("doc_id", "name").agg(F.count("*").alias("n_rows")))
    best = (form_rows.select("doc_id", "field_idx", "field_value", label("field_name").alias("label")).join(known, "label")
            .groupBy("doc_id", "name").agg(F.min_by(F.struct("field_idx", "field_value", "likelihood", "posterior"),
                                                    F.struct(-F.col("likelihood"), "field_idx")).alias("best")))
    return counted.join(best, ["doc_id", "name"]).select("doc_id", "name", "n_rows", "best.*")


def unnamed_labels(form_rows: DataFrame, named: DataFrame) -> DataFrame:
    """Labels without a name and their number of rows, for further labelling."""
    return (form_rows.select("doc_id", "field_idx", label("field_name").alias("label")).distinct()
            .groupBy("label").agg(F.count("*").alias("n_rows"))
            .join(named.filter("name is null").select("label", "likelihood", "posterior"), "label"))


def rates_by_fold(pairs: DataFrame, model: NoiseModel = DEFAULT_MODEL, folds: int = FOLDS) -> DataFrame:
    """Two rows for each fold: the rates of ``model`` ('shipped') and those
    fitted to the pairs of all other folds ('fitted'; null without any)."""
    counted = (calibration.edit_profiles(pairs).groupBy(F.pmod("pair_id", F.lit(folds)).cast("int").alias("fold"))
               .agg(F.sum(F.length("field_name")).alias("chars"), *(F.sum(f"n_{k}").alias(k) for k in calibration.KINDS)))

    def others(column: str):
        return F.sum(column).over(Window.partitionBy()) - F.col(column)  # over one row for each fold

    fitted = [(F.try_divide(others(k), others("chars")) * RATE_SCALE_LENGTH).alias(f"{k}_rate") for k in calibration.KINDS]
    shipped = [F.lit(float(r)).alias(f"{k}_rate") for k, r in zip(calibration.KINDS, (model.ins_rate, model.del_rate, model.rep_rate))]
    return counted.select("fold", F.lit("fitted").alias("model"), *fitted).unionByName(counted.select("fold", F.lit("shipped").alias("model"), *shipped))


def cross_validate(pairs: DataFrame, model: NoiseModel = DEFAULT_MODEL, folds: int = FOLDS) -> DataFrame:
    """How many pairs of each fold have their own name as the likeliest of all,
    under either model's rates. Edit counts are worked out once for each
    distinct label and name; a tie counts as wrong."""
    used = (calibration.truth_pairs(pairs)
            .groupBy(F.pmod("pair_id", F.lit(folds)).cast("int").alias("fold"), label("field_name").alias("label"), F.lower("actual_field_name").alias("own"))
            .agg(F.count("*").alias("n")))
    profiles = matching.materialize(matching.score_labels(used, true_names(pairs), model).select("label", "field", "n_ins", "n_del", "n_rep"))
    rates = F.broadcast(matching.materialize(rates_by_fold(pairs, model, folds)))
    log_l = noise_log_likelihood(*(F.col(f"n_{k}") for k in calibration.KINDS), *(F.col(f"{k}_rate") for k in calibration.KINDS))
    judged = (used.join(profiles, "label").join(rates, "fold").withColumn("l", log_l)
              .groupBy("fold", "model", "label", "own", "n")
              .agg(F.max(F.when(F.col("field") == F.col("own"), F.col("l"))).alias("mine"),
                   F.max(F.when(F.col("field") != F.col("own"), F.col("l"))).alias("rival")))
    right = F.when(F.col("mine").isNull(), None).when(F.col("rival").isNull() | (F.col("mine") > F.col("rival") + _ROUNDING), F.col("n")).otherwise(0)
    return (judged.groupBy("fold", "model")
            .agg(F.sum("n").alias("n_pairs"), F.sum(right).alias("n_right"), F.sum(F.col("n") * F.col("mine")).alias("log_likelihood"))
            .select("fold", "model", "n_pairs", "n_right", (F.col("n_right") / F.col("n_pairs")).alias("accuracy"), "log_likelihood"))
