"""Image files: scanning a folder into the image-store layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.config import ACCEPTED_EXTENSIONS


def scan_images(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read image files as ``unique_name, stored_at, size_bytes, content``.

    The name is the file's base name taken from its path (``_metadata``
    names are URL-encoded). Only the accepted extensions are read; the
    ``binaryFile`` source skips empty and ``_``-prefixed files.
    """
    reader = (spark.read.format("binaryFile")
              .option("pathGlobFilter", "*.{" + ",".join(ACCEPTED_EXTENSIONS) + "}")
              .option("recursiveFileLookup", str(recursive).lower()))
    files = reader.load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("unique_name"),
                        F.col("modificationTime").alias("stored_at"),
                        F.col("length").alias("size_bytes"), "content")
