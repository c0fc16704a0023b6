"""Reading a folder of written result files back as the ``result_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_result_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, written_at, body`` for every JSON result file under
    ``path``, each file read whole (pretty-printed bodies span lines)."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .text(path, wholetext=True))
    return files.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("written_at"),
                        F.col("value").alias("body"))
