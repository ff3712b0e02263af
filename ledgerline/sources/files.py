"""Read the input tables kept as one parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream table ``name`` from, and the file name pattern to keep.

    A table stored as a folder is streamed from that folder, whatever its files are called.
    A single file cannot be a stream's path, so its parent folder is read and only that
    file is kept.
    """
    folder = data_dir.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{folder}/{name}.parquet", None
    return folder, f"{name}.parquet"


def source_extract(raw: DataFrame) -> DataFrame:
    """The source-system view of a raw-layer table: its columns without the ``_`` stamps."""
    return raw.select([c for c in raw.columns if not c.startswith("_")])
