"""Write and read files of raw bytes through Spark's own committed writers and readers.

Files reach any storage that Spark can reach, and a task that is run again after a lost
executor replaces its files. Spark's text writer puts a line separator behind each row;
every file holds one row, and the separator is made the format's own end mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary_files(contents: DataFrame, path: str, end: bytes) -> None:
    """One file for each row of the binary column ``content``, in order, followed by ``end``."""
    (contents.select(F.col("content").cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` of each file, whatever its name; their order follows the written rows within a partition."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
