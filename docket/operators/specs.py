"""Validation of the requested-field list.

A request names the fields to extract and the extractor for each. Names are
compared lower-cased (nothing else is normalised, so a trailing space makes a
different name). A spec is refused, checking in this order, when its name is
empty, its extractor is unknown, its name is one the result record uses for
itself, or an earlier spec (smaller ``field_pos``) already has the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.config import KNOWN_EXTRACTORS, RESERVED_FIELD_NAMES


def validate_field_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: ``field_pos, field, extractor, normalized, valid, reason``."""
    normalized = F.lower(F.col("field"))
    first_pos = F.min("field_pos").over(Window.partitionBy("normalized"))
    reason = (F.when(F.col("field").isNull() | (F.col("field") == ""), F.lit("empty"))
              .when(F.col("extractor").isNull() | ~F.col("extractor").isin(*KNOWN_EXTRACTORS),
                    F.lit("unknown extractor"))
              .when(F.col("normalized").isin(*RESERVED_FIELD_NAMES), F.lit("reserved"))
              .when(F.col("field_pos") > F.col("first_pos"), F.lit("duplicate")))
    return (specs.select("field_pos", "field", "extractor")
            .withColumn("normalized", normalized)
            .withColumn("first_pos", first_pos)
            .withColumn("reason", reason)
            .select("field_pos", "field", "extractor", "normalized",
                    F.col("reason").isNull().alias("valid"), "reason"))


def valid_fields(specs: DataFrame) -> DataFrame:
    """The usable specs as ``field_pos, field, extractor`` with lower-cased names."""
    return (validate_field_specs(specs).filter("valid")
            .select("field_pos", F.col("normalized").alias("field"), "extractor"))
