"""The name map: original file name to unique name.

Stored as a two-column table. The older JSON form, one object mapping every
original name to its unique name, can be imported and exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_name_map_json(spark: SparkSession, path: str) -> DataFrame:
    """Import JSON object files ``{"original": "unique", ...}`` as rows
    ``original_name, unique_name``; each file is read whole."""
    docs = spark.read.text(path, wholetext=True)
    pairs = docs.select(F.explode(F.from_json("value", "map<string,string>")).alias("original_name", "unique_name"))
    return pairs.select("original_name", "unique_name")


def write_name_map_json(name_map: DataFrame, path: str) -> None:
    """Export the map as one JSON object. The files in ``path``, in the order of
    their names, make up its text, with one name a line, so tasks write it side by
    side. ``read_name_map_json_lines`` reads it."""
    pair = F.regexp_extract(F.to_json(F.create_map("original_name", "unique_name")), r"(?s)^\{(.*)\}$", 1)
    ends = name_map.agg(F.min("original_name").alias("first"), F.max("original_name").alias("last")).first()
    if ends["first"] is None:
        name_map.sparkSession.createDataFrame([("{}",)], "value string").write.text(path)
        return
    start = F.when(F.col("original_name") == ends["first"], "{").otherwise("")
    end = F.when(F.col("original_name") == ends["last"], "}").otherwise(",")
    (name_map.repartitionByRange("original_name").sortWithinPartitions("original_name")
     .select(F.concat(start, pair, end).alias("value")).write.text(path))


def read_name_map_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Import a JSON object that has one name a line."""
    pair = F.concat(F.lit("{"), F.regexp_replace("value", r"^\{|[,}]$", ""), F.lit("}"))
    return spark.read.text(path).select(F.explode(F.from_json(pair, "map<string,string>")).alias("original_name", "unique_name"))


def write_name_map(name_map: DataFrame, path: str) -> None:
    """Write a name-map version as Parquet; each run writes a new version."""
    name_map.select("original_name", "unique_name", *[c for c in name_map.columns
                                                      if c not in ("original_name", "unique_name")]
                    ).write.parquet(path)
