"""Fitting the label-noise model from labelled pairs.

A labelled pair is an observed form label with its true label. The model says
each edit count is Poisson with mean ``rate x length of the observed label``,
independently per edit kind. Its maximum-likelihood rates have a closed form,
``sum of counts / sum of lengths``, so fitting is one aggregation. Matcher
rates are per label and are the per-character rates scaled by the length of
"Total Weight".
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.config import DEFAULT_MODEL, RATE_SCALE_LENGTH, NoiseModel
from docket.functions.edits import noise_likelihood, poisson_log_pmf, with_edit_profile
from docket.operators.matching import materialize

KINDS = ("ins", "del", "rep")


def truth_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that carry a true label; unlabelled and junk rows are dropped."""
    return pairs.filter(F.col("actual_field_name").isNotNull())


def edit_profiles(pairs: DataFrame) -> DataFrame:
    """Edit counts of each labelled pair, on the strings exactly as stored:
    ``pair_id, field_name, actual_field_name, n_ins, n_del, n_rep, distance``."""
    profiled = with_edit_profile(
        truth_pairs(pairs).select("pair_id", "field_name", "actual_field_name"),
        "field_name", "actual_field_name")
    return profiled.withColumn("distance", F.col("n_ins") + F.col("n_del") + F.col("n_rep"))


def _rate_columns(scale: int | None = None) -> list:
    total = F.coalesce(F.sum(F.length("field_name")), F.lit(0)).cast("bigint")
    cols = [F.count("*").alias("n_pairs"), total.alias("total_length")]
    for kind in KINDS:
        rate = F.when(total > 0, F.sum(f"n_{kind}") / total)
        cols.append(rate.alias(f"{kind}_rate"))
    return cols


def fit_noise_rates(profiles: DataFrame, scale_length: int = RATE_SCALE_LENGTH) -> DataFrame:
    """One row: ``n_pairs, total_length``, per-character rates and the rates
    scaled to a label of ``scale_length`` characters."""
    fitted = profiles.agg(*_rate_columns())
    return fitted.select("*", *[(F.col(f"{k}_rate") * F.lit(scale_length)).alias(f"{k}_scaled")
                               for k in KINDS])


def noise_rates_by_label(profiles: DataFrame) -> DataFrame:
    """Per-character rates fitted separately for each true label."""
    return profiles.groupBy("actual_field_name").agg(*_rate_columns())


def fitted_model(profiles: DataFrame, base: NoiseModel = DEFAULT_MODEL) -> NoiseModel:
    """The matcher model with fitted, scaled rates (thresholds unchanged).

    Without any observed characters there is nothing to fit and ``base`` is
    returned as it is.
    """
    row = fit_noise_rates(profiles).first()
    if row is None or row["total_length"] in (None, 0):
        return base
    return base.with_rates(row["ins_scaled"], row["del_scaled"], row["rep_scaled"])


def noise_log_likelihood(profiles: DataFrame, rates: tuple[float, float, float] | None = None) -> DataFrame:
    """Total log-likelihood of the pairs under per-character ``rates``
    (defaults: the shipped matcher rates per character of "Total Weight")."""
    rates = rates or DEFAULT_MODEL.per_character()
    exposure = F.length("field_name").cast("double")
    terms = [poisson_log_pmf(F.col(f"n_{k}"), F.lit(r) * exposure) for k, r in zip(KINDS, rates)]
    return profiles.agg(F.count("*").alias("n_pairs"),
                        F.coalesce(F.sum(terms[0] + terms[1] + terms[2]), F.lit(0.0)).alias("log_likelihood"))


def own_label_profiles(pairs: DataFrame) -> DataFrame:
    """Edit counts of the distinct lower-cased (observed, target) pairs and
    how often each occurs, ``n``."""
    observed = (truth_pairs(pairs)
                .select(F.lower("field_name").alias("observed"), F.lower("actual_field_name").alias("target"))
                .groupBy("observed", "target").agg(F.count("*").alias("n")))
    return with_edit_profile(observed, "observed", "target")


def _likelihood(model: NoiseModel):
    return noise_likelihood(F.col("n_ins"), F.col("n_del"), F.col("n_rep"), model.ins_rate, model.del_rate, model.rep_rate)


def recalibrated_model(pairs: DataFrame, base: NoiseModel = DEFAULT_MODEL) -> NoiseModel:
    """Rates fitted to the pairs, and the highest likelihood gate under them
    that lets as many pairs pass as ``base`` does. ``base`` itself when it lets
    none pass.

    Pairs with the same edit counts are equally likely, so they are counted by
    these before they are ranked.
    """
    fitted = fitted_model(edit_profiles(pairs), base)
    ranked = (own_label_profiles(pairs).groupBy("n_ins", "n_del", "n_rep").agg(F.sum("n").alias("n"))
              .select("n", _likelihood(base).alias("old"), _likelihood(fitted).alias("new")))
    ranked = materialize(ranked)
    passing = ranked.filter(F.col("old") >= base.likelihood_threshold).agg(F.sum("n")).first()[0]
    if not passing:
        return base
    upto = F.sum("n").over(Window.orderBy(F.desc("new")))
    gate = ranked.select("new", upto.alias("upto")).filter(F.col("upto") >= passing).agg(F.max("new")).first()[0]
    return replace(fitted, likelihood_threshold=gate)


def gate_recall_by_label(pairs: DataFrame, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Share of truly labelled form labels that pass the likelihood gate for
    their own (lower-cased) true field, per true field."""
    scored = own_label_profiles(pairs).withColumn("likelihood", _likelihood(model))
    passed = F.when(F.col("likelihood") >= F.lit(model.likelihood_threshold), F.col("n")).otherwise(0)
    return (scored.groupBy("target")
            .agg(F.sum("n").cast("bigint").alias("n_pairs"), F.sum(passed).cast("bigint").alias("n_pass"))
            .withColumn("pass_rate", F.col("n_pass") / F.col("n_pairs")))


def top_label_variants(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent observed spellings of each true label.

    Ranked by count, then spelling; Spark keeps only the top ``k`` of each
    label on the map side before the shuffle (window group limit).
    """
    counts = (truth_pairs(pairs).groupBy("actual_field_name", "field_name")
              .agg(F.count("*").alias("n")))
    order = Window.partitionBy("actual_field_name").orderBy(F.col("n").desc(), F.col("field_name").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("actual_field_name", F.col("rank").cast("int").alias("rank"), "field_name", "n"))
