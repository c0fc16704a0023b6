"""Small made-up tables with the answers they must give."""

from datetime import date, datetime

import pytest

from docket.config import NoiseModel
from docket.operators import calibration, followup
from docket.plans import extraction
from docket.sources.tables import SCHEMAS, read_table


def _at(day, month=1):
    return datetime(2025, month, day)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def name_map(spark):
    return spark.createDataFrame([("a.jpg", "d1.jpg", _at(1)), ("b.png", "d2.png", _at(1)), ("c.pdf", "d3.pdf", _at(1))],
                                 SCHEMAS["name_map"])


def _uploads(spark, rows):
    return spark.createDataFrame([(seq, "in", name, None, 0, None, uploaded, received, bytearray())
                                  for seq, name, uploaded, received in rows], SCHEMAS["upload_log"])


def test_stale_documents(spark, name_map):
    uploads = _uploads(spark, [(1, "a.jpg", _at(1), _at(1)), (2, "a.jpg", _at(9), _at(5)), (3, "a.jpg", _at(1), _at(7)),
                               (3, "a.jpg", _at(1), _at(7)), (4, "a.jpg", _at(1), _at(6)), (5, "b.png", _at(9), _at(3)),
                               (6, "c.pdf", _at(9), _at(9)), (7, None, _at(9), _at(9)), (8, "A.jpg", _at(9), _at(9))])
    replies = spark.createDataFrame([("d1", None, "x", _at(2)), ("d2", None, None, _at(3)), ("d3", None, None, _at(1))],
                                    SCHEMAS["ocr_replies"])
    results = spark.createDataFrame([("d1.json", _at(5), "")], SCHEMAS["result_files"])
    # The upload received just when d1 was written is not newer; d3's format is refused.
    assert _rows(followup.stale_documents(uploads, name_map, replies, results)) == [("d1", _at(5), 2, 4, _at(6))]


def test_merge_retries(spark):
    slow, busy = "DEADLINE_EXCEEDED: slow", " RESOURCE_EXHAUSTED : busy"
    two = [{"form_fields": [{"name": "a"}, {"name": "b"}]}, {"form_fields": None}]
    replies = spark.createDataFrame(
        [("ok", two, None, _at(1)), ("bad", None, "INVALID: x", _at(1)), ("never", None, slow, _at(1)),
         ("good", None, slow, _at(1)), ("still", None, busy, _at(1)), ("worse", None, busy, _at(1))], SCHEMAS["ocr_replies"])
    retries = spark.createDataFrame(
        [(1, "ok", None, slow, _at(2)), (2, "bad", two, None, _at(2)), (3, "good", None, busy, _at(3)),
         (4, "good", two, None, _at(4)), (4, "good", two, None, _at(4)), (5, "good", None, slow, _at(5)),
         (6, "still", None, busy, _at(6)), (7, "still", None, slow, _at(7)), (8, "worse", None, "INVALID: y", _at(8)),
         (9, "worse", two, None, _at(9))], SCHEMAS["parser_retries"])
    got = followup.merge_retries(replies, retries).select("doc_id", "first_code", "n_calls", "parse_error", "parsed_at",
                                                         "n_fields", "outcome")
    assert _rows(got) == [
        ("bad", "INVALID", 0, "INVALID: x", _at(1), 0, None),
        ("good", "DEADLINE_EXCEEDED", 2, None, _at(4), 2, "transient"),
        ("never", "DEADLINE_EXCEEDED", 0, slow, _at(1), 0, "not retried"),
        ("ok", None, 0, None, _at(1), 2, None),
        ("still", "RESOURCE_EXHAUSTED", 2, slow, _at(7), 0, "failed"),
        ("worse", "RESOURCE_EXHAUSTED", 1, "INVALID: y", _at(8), 0, "failed")]


def test_bands_by_site(spark):
    # Site a has 41 weights, so its band leaves out two at each end; b has one.
    weights = [(i, " A " if i % 2 else "a", _at(1), i / 4) for i in range(41)]
    weights += [(0, "a", _at(1), 0.0), (90, "b", _at(1), 7.5), (91, "b", _at(1), None), (92, "b", _at(1), float("nan"))]
    history = spark.createDataFrame(weights, SCHEMAS["weight_history"])
    assert _rows(followup.bands_by_site(history)) == [("a", 41, 0.5, 9.5), ("b", 1, 7.5, 7.5)]
    results = spark.createDataFrame(
        [("d1", "w", "9.5", True, True), ("d2", "w", "9.501", True, True), ("d3", "w", "0", False, True),
         ("d4", "w", "0", False, True), ("d5", "w", None, None, False), ("d6", "w", "0", True, True)],
        "doc_id string, field string, value string, extreme_value_check boolean, success boolean")
    sites = spark.createDataFrame([("d1", "A"), ("d2", "a "), ("d3", None), ("d6", "New")], SCHEMAS["document_sites"])
    assert _rows(followup.outliers_by_site(results, sites, history)) == [
        ("d1", "w", "9.5", True, "a", 41, 0.5, 9.5, False), ("d2", "w", "9.501", True, "a", 41, 0.5, 9.5, True),
        ("d3", "w", "0", False, None, 0, None, None, False), ("d4", "w", "0", False, None, 0, None, None, False),
        ("d6", "w", "0", True, "new", 0, None, None, False)]


def test_bands_by_site_equal_the_band_of_all_weights(spark, small_tables):
    from pyspark.sql import functions as F

    from docket.operators import history
    table = read_table(spark, small_tables, "weight_history").withColumn("site", F.lit("x"))
    assert followup.bands_by_site(table).first()[1:] == history.extreme_value_band(history.weight_baseline(table))


def test_label_drift(spark, name_map):
    form_rows = spark.createDataFrame(
        [("d1", 0, "Net", 0.0, "1", 0.0), ("d1", 0, "Net", 0.0, "1", 0.0), ("d1", 1, "net", 0.0, "2", 0.0),
         ("d2", 0, None, 0.0, "1", 0.0), ("d2", 1, "NET", 0.0, "1", 0.0), ("d9", 0, "", 0.0, "1", 0.0)], SCHEMAS["form_rows"])
    uploads = _uploads(spark, [(1, "a.jpg", _at(28, 2), _at(1)), (2, "a.jpg", _at(31), _at(1)), (3, "b.png", _at(1, 2), _at(1))])
    assert _rows(followup.label_drift(form_rows, name_map, uploads)) == [
        (None, "", 1, 1, 1.0, 0.4), (date(2025, 1, 1), "net", 2, 1, 1.0, 0.6),
        (date(2025, 2, 1), "", 1, 1, 0.5, 0.4), (date(2025, 2, 1), "net", 1, 1, 0.5, 0.6)]


def test_recalibrated_gate_lets_as_many_pairs_pass(spark, small_tables):
    pairs, base = read_table(spark, small_tables, "labelled_pairs"), NoiseModel()

    def passing(model):
        return sum(r.n_pass for r in calibration.gate_recall_by_label(pairs, model).collect())

    new = calibration.recalibrated_model(pairs, base)
    assert passing(new) >= passing(base) > 0
    higher = new.likelihood_threshold * (1 + 1e-9)
    assert passing(NoiseModel(new.ins_rate, new.del_rate, new.rep_rate, higher)) < passing(base)
    assert calibration.recalibrated_model(pairs.limit(0), base) == base


def test_delivered_weights(spark):
    documents = spark.createDataFrame([(f"d{i}",) for i in range(1, 7)], "doc_id string")
    answers = spark.createDataFrame(
        [("d1", 3, True, "5.", True, True), ("d1", 4, True, "900", True, True), ("d2", 0, True, "2.5", True, False),
         ("d3", 0, False, None, None, None), ("d4", 0, True, "none", True, True), ("d5", 0, True, "7", None, True)],
        "doc_id string, field_pos int, success boolean, value string, extreme_value_check boolean, decimal_place_check boolean")
    january = date(2025, 1, 1)
    months = spark.createDataFrame([(f"d{i}", january) for i in (1, 2, 3, 6)], "doc_id string, month date")
    sites = spark.createDataFrame([("d1", " A"), ("d1", " A"), ("d2", "a"), ("d3", "a"), ("d6", None)], SCHEMAS["document_sites"])
    assert _rows(followup.delivered_weights(documents, answers, months, sites)) == [
        (None, None, 2, 1, 0, 7.0, 0.0), (january, "a", 3, 2, 1, 7.5, 5.0), (january, None, 1, 0, 0, 0.0, 0.0)]
