"""Names of form rows and tests of noise rates, on made-up rows."""

import math
import os
from collections import defaultdict

import pytest

from docket.config import DEFAULT_MODEL
from docket.operators import calibration, matching, naming
from docket.plans import naming as jobs
from docket.sources.tables import SCHEMAS, read_table


def test_rows_get_names(spark, scratch):
    rows = [("d1", 0, "Total Weight", "5"), ("d1", 1, "total weight", "6"), ("d1", 1, "total weight", "6"), ("d1", 2, "Totel weight", None),
            ("d1", 3, "something else entirely", "x"), ("d2", 0, None, "7"), ("d2", 1, "DATE", None)]
    spark.createDataFrame([(d, i, n, .9, v, .9) for d, i, n, v in rows], SCHEMAS["form_rows"]).write.parquet(f"{scratch}/form_rows.parquet")
    pairs = [(1, "d", "x", "Total weight"), (2, "d", "x", "TOTAL WEIGHT"), (3, "d", "x", "date"), (4, "d", "x", ""), (5, "d", "x", None)]
    spark.createDataFrame(pairs, SCHEMAS["labelled_pairs"]).write.parquet(f"{scratch}/labelled_pairs.parquet")
    found = jobs.standardise_documents(spark, scratch, out_dir=f"{scratch}/out").drop("likelihood", "posterior").collect()
    named = naming.name_labels(*(read_table(spark, scratch, "form_rows"), naming.true_names(read_table(spark, scratch, "labelled_pairs")).filter("field <> ''")))
    misread = named.filter("label = 'totel weight'").first().name is not None
    assert sorted(map(tuple, found)) == [("d1", "total weight", 2 + misread, 0, "5"), ("d2", "date", 1, 1, None)]
    left = {r.label: r.n_rows for r in spark.read.parquet(f"{scratch}/out/unnamed_labels").collect()}
    assert left == {"something else entirely": 1, "": 1} | ({} if misread else {"totel weight": 1})


def log_l(profile, rates):
    return sum((k * math.log(r) if r else -math.inf if k else 0) - r - math.lgamma(k + 1) for k, r in zip(profile, rates))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_held_out_labels_by_plain_counting(spark, data_root, which):
    pairs = read_table(spark, os.path.join(data_root, which), "labelled_pairs")
    truth = calibration.truth_pairs(pairs).collect()
    scores = matching.score_labels(pairs.selectExpr("lower(field_name) as label"), naming.true_names(pairs)).collect()
    profiles = defaultdict(dict)
    for r in scores:
        profiles[r.label][r.field] = (r.n_ins, r.n_del, r.n_rep)
    expected = {}
    for fold in {r.pair_id % 5 for r in truth}:
        fitted = calibration.fit_noise_rates(calibration.edit_profiles(pairs.filter(f"pair_id % 5 <> {fold}"))).first()
        models = {"shipped": (DEFAULT_MODEL.ins_rate, DEFAULT_MODEL.del_rate, DEFAULT_MODEL.rep_rate),
                  "fitted": (fitted.ins_scaled, fitted.del_scaled, fitted.rep_scaled)}
        mine = [r for r in truth if r.pair_id % 5 == fold]
        for model, rates in models.items():
            right, total = 0, 0.0
            for r in mine:
                every = {name: log_l(p, rates) for name, p in profiles[r.field_name.lower()].items()}
                own = every.pop(r.actual_field_name.lower())
                right += all(own > x + 1e-9 for x in every.values())
                total += own
            expected[fold, model] = (len(mine), right, right / len(mine), pytest.approx(total))
    assert {(r.fold, r.model): tuple(r)[2:] for r in naming.cross_validate(pairs).collect()} == expected


def test_without_other_folds_nothing_is_fitted(spark):
    pairs = spark.createDataFrame([(5, "d", "date", "Date"), (10, "d", "dat", "Date")], SCHEMAS["labelled_pairs"])
    rows = {r.model: r for r in naming.cross_validate(pairs).collect()}
    assert tuple(rows["fitted"]) == (0, "fitted", 2, None, None, None)
    assert (rows["shipped"].n_pairs, rows["shipped"].n_right) == (2, 2)
    assert naming.cross_validate(pairs.limit(0)).count() == 0
