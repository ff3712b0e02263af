"""JDBC extraction of a source table, split into parallel key ranges, with retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Extract retries: attempts after the first, and the pause between them (seconds).
EXTRACT_RETRIES = 2
RETRY_WAIT_SECONDS = 30


def read_jdbc(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Full extract of ``table``. With a partition column the read is split into
    ``num_partitions`` parallel range queries; without bounds they are read from the
    table's own min and max of that column first. Credentials come in ``options``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (spark.read.format("jdbc").option("url", url)
                      .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                      .options(**dict(options or {})).load().first())
            lower_bound, upper_bound = bounds[0], bounds[1]
        if lower_bound is not None and upper_bound is not None:
            reader = (reader.option("partitionColumn", partition_column)
                            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return reader.load()


def with_retries(action: Callable[[], object], retries: int = EXTRACT_RETRIES,
                 wait_seconds: float = RETRY_WAIT_SECONDS, sleep: Callable[[float], None] = time.sleep):
    """Run ``action``; on failure retry up to ``retries`` times, ``wait_seconds`` apart."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            sleep(wait_seconds)
    raise AssertionError("unreachable")
