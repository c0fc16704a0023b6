"""Matching requested fields to form rows, and extracting their values.

For every document and requested field, each form row of the document is a
candidate. Its observed label (lower-cased name, a null name as '') is scored
against the field with the Poisson edit-noise likelihood L. The best row has
the highest L (smallest ``field_idx`` on ties); its posterior is its L over
the document's total. The matcher refuses the field as absent when the best
L is below the likelihood threshold and as ambiguous when the posterior is
below the posterior threshold.

Plan shape, chosen for very large inputs:

* Labels repeat across documents, so edit profiles are computed once per
  distinct (label, field), reading only the name column, and the score
  table is checkpointed to the shared folder.
* That score table is broadcast only when its estimated size (measured on
  the written table) is under a limit; otherwise rows and scores are joined
  by label with a shuffle, where adaptive execution splits a hot label's
  partition.
* Exact repeats of a row are removed by a hash ``distinct`` over the columns
  read, which spreads even a document holding a large share of all rows over
  every task. Extraction leaves the values out and reads them only for rows
  whose label passes the likelihood gate.
* The per-document result needs only max, sum and the best row, which Spark
  combines map-side before the shuffle on ``(doc_id, field)``; no window over a
  whole document is built. All three are numbers, so they are aggregated by
  hash, and the many candidates are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.config import DEFAULT_MODEL, RATE_SCALE_LENGTH, NoiseModel
from docket.functions.edits import noise_likelihood, with_edit_profile
from docket.functions.text import label
from docket.operators.extractors import apply_extractor
from docket.session import shared_dir

# Score tables up to this estimated size are sent whole to every task.
BROADCAST_SCORE_BYTES = 128 * 1024 * 1024
# Fixed per-row cost of a score row in the broadcast hash relation
# (field position, likelihood, row and hash-table overhead), in bytes.
SCORE_ROW_OVERHEAD = 64

# Error types and refusal texts that result records carry; consumers of the
# records match on them, so they are kept word for word.
FIELD_NAME_ERROR = "field name"
FIELD_VALUE_ERROR = "field value"
ABSENT_MESSAGE = "No extracted field name with sufficiently high likelihood. Threshold: {t}. Actual: "
AMBIGUOUS_MESSAGE = ("Maximum a posteriori field name does not meet likelihood threshold. "
                     "Threshold: {t}. Actual: ")
NO_NUMBER_MESSAGE = "Matched field value does not contain number"

RESULT_SCHEMA = ("doc_id string, field string, field_pos int, success boolean, error_type string, "
                 "error_description string, likelihood double, posterior double, matched_idx int, "
                 "value string, extreme_value_check boolean, decimal_place_check boolean")
RESULT_COLUMNS = ["doc_id", "field", "field_pos", "success", "error_type", "error_description",
                  "likelihood", "posterior", "matched_idx", "value", "extreme_value_check",
                  "decimal_place_check"]


MATCH_COLUMNS = ["doc_id", "field_idx", "field_name", "field_value"]
NAME_COLUMNS = ["doc_id", "field_idx", "field_name"]


def distinct_rows(form_rows: DataFrame, columns: list[str] = MATCH_COLUMNS) -> DataFrame:
    """The columns a job reads (the key included), with exact repeats counted once.

    Rows sharing ``(doc_id, field_idx)`` are copies, so a plain ``distinct``
    over the read columns removes them; it hashes on all of them (no
    per-group buffers), which spreads a very large document evenly.
    """
    return form_rows.select(*columns).distinct()


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Rows with their observed label."""
    return rows.select("doc_id", "field_idx", label("field_name").alias("label"),
                       "field_name", "field_value")


def with_fields(df: DataFrame, fields: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every requested field.

    The request list is configuration-sized; it is gathered into one array by
    a scalar subquery and each row is expanded by it, with no join.
    """
    request = fields.agg(F.array_sort(F.collect_list(F.struct("field_pos", "field", "extractor"))).alias("f"))
    return df.select("*", F.inline(request.select("f").scalar()))


def score_labels(labels: DataFrame, fields: DataFrame, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Edit profile and likelihood of each distinct label against each field:
    ``label, field_pos, field, extractor, n_ins, n_del, n_rep, likelihood``."""
    pairs = with_fields(labels.select("label").distinct(), fields)
    profiled = with_edit_profile(pairs, "label", "field")
    rates = [F.lit(r) for r in (model.ins_rate, model.del_rate, model.rep_rate)]
    if model.scale_by_length:
        scale = F.length("field").cast("double") / F.lit(float(RATE_SCALE_LENGTH))
        rates = [r * scale for r in rates]
    return profiled.withColumn("likelihood", noise_likelihood(
        F.col("n_ins"), F.col("n_del"), F.col("n_rep"), *rates))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a checkpoint in the shared folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def observed_labels(form_rows: DataFrame) -> DataFrame:
    """The label column of form rows (repeats and all); only the name is read."""
    return form_rows.select(label("field_name").alias("label"))


def scored_label_table(labels: DataFrame, fields: DataFrame, model: NoiseModel = DEFAULT_MODEL):
    """The score table for the distinct labels of ``labels``, materialized,
    and its estimated size in bytes (one job over the written table)."""
    scores = materialize(score_labels(labels, fields, model)
                         .select("label", "field_pos", "field", "extractor", "n_ins", "n_del", "n_rep",
                                 "likelihood"))
    text = F.coalesce(F.sum(F.octet_length("label") + F.octet_length("field")
                            + F.coalesce(F.octet_length("extractor"), F.lit(0))), F.lit(0))
    size = scores.agg((F.count("*") * F.lit(SCORE_ROW_OVERHEAD) + text).alias("bytes")).first()["bytes"]
    return scores, int(size)


def with_places(scores: DataFrame) -> DataFrame:
    """Scores with the ``place`` of their likelihood, the highest first. Labels
    with the same edit counts are equally likely, so few likelihoods are ranked."""
    place = F.row_number().over(Window.orderBy(F.desc("likelihood")))
    places = scores.select("likelihood").distinct().select(F.col("likelihood").alias("ranked"), place.alias("place"))
    return scores.join(places, F.col("likelihood").eqNullSafe(F.col("ranked"))).drop("ranked")


def candidates(rows: DataFrame, fields: DataFrame, model: NoiseModel = DEFAULT_MODEL,
               broadcast_bytes: int = BROADCAST_SCORE_BYTES, labels: DataFrame | None = None,
               scored: tuple | None = None) -> DataFrame:
    """Every distinct row paired with every field and its likelihood:
    ``label, doc_id, field_idx, field_pos, field, extractor, likelihood, place``. Values
    are not read; they play no part in matching.

    ``labels`` (any table with a ``label`` column) saves deriving the
    vocabulary from the deduplicated rows; ``scored`` passes a score table
    and its size that were already built. The table is broadcast when its
    estimated size is at most ``broadcast_bytes``; otherwise it is joined by
    label with a shuffle.
    """
    scores, size = scored or scored_label_table(
        labels if labels is not None else observed_labels(rows), fields, model)
    scores = materialize(with_places(scores.select("label", "field_pos", "field", "extractor", "likelihood")))
    side = F.broadcast(scores) if size <= broadcast_bytes else scores
    return rows.select("doc_id", "field_idx", label("field_name").alias("label")).join(side, "label")


def best_rows(cands: DataFrame) -> DataFrame:
    """Per document and field: the max likelihood, the total, and the best row's
    ``field_idx``.

    Place and index make up one number, the lowest for the highest likelihood
    and the smallest index on ties.
    """
    order = F.shiftleft(F.col("place").cast("bigint"), 32) + F.col("field_idx") + F.lit(1 << 31)
    index = F.col("first").bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)
    return (cands.groupBy("doc_id", "field_pos", "field", "extractor")
            .agg(F.max("likelihood").alias("likelihood"), F.sum("likelihood").alias("total_likelihood"), F.min(order).alias("first"))
            .withColumn("best", F.struct(index.cast("int").alias("field_idx"))).drop("first"))


def matched_rows(form_rows: DataFrame, fields: DataFrame, model: NoiseModel = DEFAULT_MODEL,
                 scored: tuple | None = None) -> DataFrame:
    """As ``best_rows``, with a best row only where its likelihood reaches the
    model's threshold.

    Likelihoods are totalled over names alone. Values are read only of rows
    whose label passes the gate, about one for each document, so the others
    are never shuffled or sorted.
    """
    scores, size = scored or scored_label_table(observed_labels(form_rows), fields, model)
    scores = scores.select("label", "field_pos", "field", "extractor", "likelihood")

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if size <= BROADCAST_SCORE_BYTES else df

    named = form_rows.select("doc_id", "field_idx", label("field_name").alias("label")).distinct()
    totals = (named.join(side(scores), "label").groupBy("doc_id", "field_pos", "field", "extractor")
              .agg(F.max("likelihood").alias("likelihood"), F.sum("likelihood").alias("total_likelihood")))
    passing = scores.filter(F.col("likelihood") >= F.lit(model.likelihood_threshold))
    best = (labelled_rows(form_rows).join(side(passing), "label").groupBy("doc_id", "field_pos")
            .agg(F.min_by(F.struct("field_idx", "field_name", "field_value"), F.struct(-F.col("likelihood"), "field_idx")).alias("best")))
    return totals.join(best, ["doc_id", "field_pos"], "left")


def _format_number(x) -> F.Column:
    return F.format_string("%.6e", x)


def gate(matches: DataFrame, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Apply the two refusals. Adds ``posterior``, ``error_type``,
    ``error_description`` and ``matched_idx`` (null unless both gates pass)."""
    t1, t2 = model.likelihood_threshold, model.posterior_threshold
    absent = F.col("likelihood") < F.lit(t1)
    posterior = F.when(~absent, F.try_divide(F.col("likelihood"), F.col("total_likelihood")))
    ambiguous = F.col("posterior") < F.lit(t2)
    return (matches.withColumn("posterior", posterior)
            .withColumn("name_refused", absent | ambiguous)
            .withColumn("name_error", F.when(absent, F.concat(
                F.lit(ABSENT_MESSAGE.format(t=t1)), _format_number(F.col("likelihood"))))
                .when(ambiguous, F.concat(F.lit(AMBIGUOUS_MESSAGE.format(t=t2)),
                                          _format_number(F.col("posterior")))))
            .withColumn("matched_idx", F.when(~F.col("name_refused"), F.col("best.field_idx"))))


def extract_values(gated: DataFrame, band: tuple, *more: str) -> DataFrame:
    """Run each field's extractor on its matched value. Refusals and values
    without a number become rows with an error type. ``more`` names columns to
    keep beside the result's."""
    extracted = F.when(~F.col("name_refused"), apply_extractor(F.col("extractor"), F.col("best.field_value"), band))
    value_missing = ~F.col("name_refused") & F.col("extracted.value").isNull()
    error_type = (F.when(F.col("name_refused"), F.lit(FIELD_NAME_ERROR))
                  .when(value_missing, F.lit(FIELD_VALUE_ERROR)))
    description = (F.when(F.col("name_refused"), F.col("name_error"))
                   .when(value_missing, F.lit(NO_NUMBER_MESSAGE)))
    success = F.col("error_type").isNull()
    return (gated.withColumn("extracted", extracted)
            .withColumn("error_type", error_type)
            .withColumn("error_description", description)
            .withColumn("success", success)
            .withColumn("value", F.when(F.col("success"), F.col("extracted.value")))
            .withColumn("extreme_value_check", F.when(F.col("success"), F.col("extracted.extreme_value_check")))
            .withColumn("decimal_place_check", F.when(F.col("success"), F.col("extracted.decimal_place_check")))
            .select(*RESULT_COLUMNS, *more))


def extract_fields(form_rows: DataFrame, fields: DataFrame, band: tuple,
                   model: NoiseModel = DEFAULT_MODEL, scored: tuple | None = None,
                   documents: DataFrame | None = None) -> DataFrame:
    """The flagship: one validated result per document and requested field.

    ``fields`` are the valid specs (see ``specs.valid_fields``); ``band`` is
    the extreme-value band of the weight history. With ``documents`` (a
    ``doc_id`` column), documents that have no form rows are reported too,
    each field refused as absent with likelihood 0.
    """
    best = matched_rows(form_rows, fields, model, scored)
    if documents is not None:
        empty = (with_fields(documents.select("doc_id").distinct()
                             .join(form_rows.select("doc_id").distinct(), "doc_id", "left_anti"), fields)
                 .select("doc_id", "field_pos", "field", "extractor",
                         F.lit(0.0).alias("likelihood"), F.lit(0.0).alias("total_likelihood"),
                         F.lit(None).cast(best.schema["best"].dataType).alias("best")))
        best = best.unionByName(empty)
    return extract_values(gate(best, model), band)


def merge_matches(parts: DataFrame) -> DataFrame:
    """Results of ``matched_rows`` over separate sets of rows, as one over all."""
    first = F.struct((-F.col("likelihood")).alias("l"), F.col("best.field_idx").alias("i"))
    return (parts.groupBy("doc_id", "field_pos", "field", "extractor")
            .agg(F.max("likelihood").alias("likelihood"), F.sum("total_likelihood").alias("total_likelihood"),
                 F.min_by("best", first).alias("best")))


def match_without_gates(rows: DataFrame, fields: DataFrame, model: NoiseModel = DEFAULT_MODEL,
                        labels: DataFrame | None = None) -> DataFrame:
    """Analysis-mode matching: the best row of every document and field,
    however poor: ``doc_id, field, matched_idx, matched_name, matched_value,
    likelihood, posterior``. Rows are matched by name, and names and values are
    then read of the best ones only."""
    best = best_rows(candidates(distinct_rows(rows, NAME_COLUMNS), fields, model, labels=labels)).select(
        "doc_id", "field_pos", "field", F.col("best.field_idx").alias("field_idx"), "likelihood",
        F.try_divide(F.col("likelihood"), F.col("total_likelihood")).alias("posterior"))
    return (rows.select(*MATCH_COLUMNS).join(best.hint("shuffle_hash"), ["doc_id", "field_idx"]).dropDuplicates(["doc_id", "field_pos"])
            .select("doc_id", "field", F.col("field_idx").alias("matched_idx"), F.col("field_name").alias("matched_name"),
                    F.col("field_value").alias("matched_value"), "likelihood", "posterior"))
