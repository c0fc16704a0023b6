import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docket.functions import text
from docket.functions.edits import with_edit_profile

TARGET = "total weight"

PROFILE_CASES = [
    ("total weight", TARGET, (0, 0, 0), 0.1286870797),
    ("total weight:", TARGET, (1, 0, 0), 0.1048668233),
    ("total weigh", TARGET, (0, 1, 0), 0.0811867933),
    ("total wejght", TARGET, (0, 0, 1), 0.0778027118),
    ("otal weight", TARGET, (1, 0, 0), 0.1048668233),
    (":total weight", TARGET, (0, 1, 0), 0.0811867933),
    ("total wieght", TARGET, (1, 1, 0), 0.0661589425),
    ("total weight (kgs)", TARGET, (6, 0, 0), 5.233852136896056e-05),
    ("", TARGET, (12, 0, 0), 2.3037533583e-11),
    ("ab", "ba", (2, 0, 0), None),
    ("abc", "", (0, 3, 0), None),
]


NUMBER_CASES = [
    ("3 480 kg", "3480"), ("ca. 7,250.5 KG", "7250.5"), ("1.250,75 kg", "1.25075"), ("gross 18300 / net 9100", "18300"),
    ("+42.0t", "42.0"), ("n/a", None), ("\u0663\u0664", None), ("", None), (None, None),
]


def test_extract_number(spark):
    df = spark.createDataFrame(NUMBER_CASES, "v string, expected string")
    for row in df.select("expected", text.extract_number("v").alias("got")).collect():
        assert row.got == row.expected


DECIMAL_CASES = [("3480", True), ("7250.5", False), ("18.300", True), ("9.", True), ("0.0001", False)]


def test_decimal_place_check(spark):
    df = spark.createDataFrame(DECIMAL_CASES, "v string, expected boolean")
    for row in df.select("expected", text.decimal_place_check("v").alias("got")).collect():
        assert row.got == row.expected


def test_clean_text_and_file_names(spark):
    df = spark.createDataFrame(
        [("  Total\tWeight \r\n", "a.b.jpg"), ("\n x \n y  \n", "png"), (None, None), ("\u00a0ok\x1c", "f.JPG")],
        "t string, n string")
    rows = df.select(text.clean_text("t").alias("c"), text.stem("n").alias("s"),
                     text.extension("n").alias("e"),
                     text.mime_type(text.extension("n")).alias("m")).collect()
    assert [r.c for r in rows] == ["Total\tWeight", "x   y", None, "ok"]
    assert [(r.s, r.e) for r in rows] == [("a", "b.jpg"), ("png", "png"), (None, None), ("f", "JPG")]
    assert [r.m for r in rows] == ["image/jpeg", "image/png", "image/jpeg", "image/jpeg"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abcd :", max_size=16), st.text(alphabet="abcd :", max_size=16)),
                min_size=1, max_size=80))
def test_profile_total_is_levenshtein(spark, pairs):
    df = spark.createDataFrame(pairs, "o string, a string")
    out = with_edit_profile(df, "o", "a").select(
        (F.col("n_ins") + F.col("n_del") + F.col("n_rep")).alias("total"), F.levenshtein("o", "a").alias("lev"))
    for row in out.collect():
        assert row.total == row.lev


def test_short_labels_are_compared_many_at_once(spark):
    # Made-up labels, all different.
    labels = spark.range(100_000).select(F.concat(F.lit("special instructions "), F.hex(F.xxhash64("id"))).alias("o"), F.lit("delivery instructions").alias("a"))
    total = F.col("n_ins") + F.col("n_del") + F.col("n_rep")
    begun = time.monotonic()
    assert with_edit_profile(labels, "o", "a").filter(total != F.levenshtein("o", "a")).count() == 0
    assert time.monotonic() - begun < 20
