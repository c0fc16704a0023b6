"""Jobs that name every form row, and that test noise rates before a refit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docket.config import DEFAULT_MODEL, NoiseModel
from docket.operators import naming
from docket.plans import matcher_sql
from docket.session import run_dir
from docket.sources.tables import read_table


def standardise_documents(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL,
                          out_dir: str | None = None) -> DataFrame:
    """The true field names behind each document's form rows, so that any field
    can be looked up, not only requested ones. Writes the labels that got no
    name to ``unnamed_labels``, for further labelling."""
    out = run_dir(spark, "standardise_documents", out_dir)
    rows = read_table(spark, tables_dir, "form_rows")
    names = naming.true_names(read_table(spark, tables_dir, "labelled_pairs")).filter("field <> ''")
    named = naming.name_labels(rows, names, model)
    naming.unnamed_labels(rows, named).write.parquet(os.path.join(out, "unnamed_labels"))
    return naming.standardise(rows, named)


def cross_validate_noise_rates(spark: SparkSession, tables_dir: str, model: NoiseModel = DEFAULT_MODEL) -> DataFrame:
    """Whether refitted noise rates name held-out labels better than the
    shipped ones."""
    return naming.cross_validate(read_table(spark, tables_dir, "labelled_pairs"), model)


# Expected-answer SQL (DuckDB, tables registered as views under their names).
STANDARDISED_DOCUMENTS_SQL = f"""
WITH valid_fields AS (SELECT DISTINCT 0 AS field_pos, lower(actual_field_name) AS field FROM labelled_pairs WHERE actual_field_name <> ''),
{matcher_sql.DISTINCT_ROWS.strip()},
{matcher_sql.label_scores().strip()},
named AS (SELECT label, arg_max(field, likelihood) AS name, max(likelihood) AS likelihood, max(likelihood) / sum(likelihood) AS posterior
          FROM scores GROUP BY label HAVING max(likelihood) >= 0.1 AND max(likelihood) / sum(likelihood) >= 0.7),
found AS (SELECT r.doc_id, name, r.field_idx, r.field_value, likelihood, posterior, count(*) OVER (PARTITION BY r.doc_id, name) AS n_rows,
                 row_number() OVER (PARTITION BY r.doc_id, name ORDER BY likelihood DESC, r.field_idx) AS pick
          FROM rows_once r JOIN named ON lower(coalesce(r.field_name, '')) = label)
SELECT doc_id, name, n_rows, field_idx, field_value, likelihood, posterior FROM found WHERE pick = 1
"""
