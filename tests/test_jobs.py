import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docket.operators import history
from docket.plans import analysis, extraction, parsing as parse_jobs
from docket.sources.tables import read_table


def _pdf(spark, tables, name):
    return read_table(spark, tables, name).toPandas()


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.fixture(scope="module")
def pairs(spark, odd_tables):
    return _pdf(spark, odd_tables, "labelled_pairs")


def test_threshold_sweep_agrees_with_extraction(spark, small_tables):
    sweep = analysis.threshold_sweep(spark, small_tables)
    assert sweep.count() == 20 * 5
    at_default = {r.field: r for r in sweep.filter((F.col("t1") == 0.1) & (F.col("t2") == 0.7)).collect()}
    summary = {r.field: r for r in analysis.extraction_outcome_summary(spark, small_tables).collect()}
    for field, r in at_default.items():
        s = summary[field]
        assert r.n_docs == s.n_docs and r.n_absent == s.n_absent and r.n_ambiguous == s.n_ambiguous
        assert r.n_matched == s.n_success + s.n_no_number
        assert r.n_docs == r.n_matched + r.n_absent + r.n_ambiguous


def test_sketches_within_their_bounds(spark, odd_tables):
    baseline = history.weight_baseline(read_table(spark, odd_tables, "weight_history")).toPandas()
    w = sorted(baseline["weight"])
    n = len(w)
    e = math.ceil(0.001 * n)

    def ranks(v):
        return [i + 1 for i, x in enumerate(w) if x == v]

    for r in extraction.approx_weight_quantiles(spark, odd_tables).collect():
        target = math.ceil(r.q * n)
        assert any(abs(k - target) <= e for k in ranks(r.value))
    band = extraction.approx_extreme_band(spark, odd_tables).first()
    exact = extraction.extreme_value_band(spark, odd_tables).first()
    m = math.ceil(n / 20)
    assert band.n == exact.n == n
    assert any(abs(k - m) <= e for k in ranks(band.lower))
    assert any(abs(k - (n - m + 1)) <= e for k in ranks(band.upper))
    rows = _pdf(spark, odd_tables, "form_rows")
    card = analysis.approx_label_cardinality(spark, odd_tables).first()
    exact_labels = {(x if isinstance(x, str) else "").lower() for x in rows["field_name"]}
    assert abs(card.n_labels - len(exact_labels)) <= 0.03 * len(exact_labels)
    assert abs(card.n_docs - rows["doc_id"].nunique()) <= 0.03 * rows["doc_id"].nunique()
    top = {r.label: r.n_rows for r in analysis.approx_top_labels(spark, odd_tables).collect()}
    counts = pd.Series([(x if isinstance(x, str) else "").lower() for x in rows["field_name"]]).value_counts()
    assert len(top) <= 20
    for lab, c in top.items():
        assert abs(c - counts[lab]) <= 0.001 * len(rows)


def test_mixture_density_integrates_to_its_mass(spark, small_tables):
    dens = extraction.value_mixture_density(spark, small_tables, grid_points=2001, upper=200000.0).toPandas()
    step = 200000.0 / 2000
    assert 0.9 < float(dens["density"].sum() * step) < 1.1


def _clean(text):
    if text is None:
        return None
    return text.strip().replace("\n", " ")


def test_flatten_replies(spark, odd_tables, scratch):
    replies = _pdf(spark, odd_tables, "ocr_replies")
    want = []
    for r in replies.itertuples():
        if r.parse_error is not None or r.pages is None:
            continue
        i = 0
        for page in r.pages:
            for f in (page["form_fields"] if page["form_fields"] is not None else []):
                want.append((r.doc_id, i, _clean(f["name"]), _none(f["name_confidence"]),
                             _clean(f["value"]), _none(f["value_confidence"])))
                i += 1
    got = parse_jobs.flatten_replies(spark, odd_tables, out_dir=os.path.join(scratch, "f")).collect()
    got = [(r.doc_id, r.field_idx, r.field_name, _none(r.name_confidence), r.field_value,
            _none(r.value_confidence)) for r in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert os.path.isdir(os.path.join(scratch, "f", "form_fields"))


class StubParser:
    """Reads pages stored as JSON in the image bytes."""

    def parse(self, content, mime):
        return json.loads(bytes(content).decode("utf-8"))


def test_confidence_by_outcome_counts_every_document(spark, small_tables):
    got = analysis.confidence_by_outcome(spark, small_tables).collect()
    summary = {r.field: r for r in analysis.extraction_outcome_summary(spark, small_tables).collect()}
    per_field = {}
    for r in got:
        per_field.setdefault(r.field, {})[r.outcome] = r.n_docs
        assert r.mean_name_confidence is None or 0 <= r.mean_name_confidence <= 1.5
    for field, s in summary.items():
        counts = per_field[field]
        assert counts.get("success", 0) == s.n_success
        assert counts.get("absent", 0) == s.n_absent
        assert counts.get("ambiguous", 0) == s.n_ambiguous
        assert counts.get("no number", 0) == s.n_no_number


def test_frequent_labels_of_many_equal_rows(spark):
    from docket.operators import labels as label_ops
    rows = spark.range(2_000_000).select(F.format_string("label %05d", F.col("id") % 50_000).alias("field_name"))
    got = [(r.label, r.n_rows) for r in label_ops.frequent_labels(rows).collect()]
    assert got == [(f"label {i:05d}", 40) for i in range(20)]


def test_mixture_recovers_known_components(spark):
    import random
    random.seed(11)
    # Made-up weights from three known modes: parcels, pallets and full loads.
    truth = [(0.5, 40.0, 8.0), (0.3, 900.0, 60.0), (0.2, 6000.0, 400.0)]
    weights = []
    for share, mean, std in truth:
        weights += [random.gauss(mean, std) for _ in range(int(3000 * share))]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "record_id long, weight double")
    fitted = sorted(history.fit_mixture(df, 3).collect(), key=lambda r: r.mean)
    for got, (share, mean, std) in zip(fitted, truth):
        assert got.weight == pytest.approx(share, abs=0.03)
        assert got.mean == pytest.approx(mean, rel=0.05)
        assert got.std == pytest.approx(std, rel=0.2)
