"""The stored tables of one catalog: a folder of Parquet tables, written by Spark's own writers.

A table is named ``<layer>.<table>`` and is changed in one of three ways:

* :meth:`Tables.replace` writes all of it anew (raw layer, marts, reports).
* :meth:`Tables.write_run` gives each run a partition of its own (histories). A run that is
  repeated finds its rows there, so it neither decides anew nor adds them twice.
* :meth:`Tables.upsert` changes rows by key. The table is partitioned by ranges of the key and
  only ranges with a changed row are rewritten.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN = "_run"
RANGE = "_range"
# Keys in one range of a table that is changed by key. Ids are given in order, so new rows share few ranges.
KEYS_PER_RANGE = 1_000_000


class RunInProgressError(RuntimeError):
    pass


class Tables:
    def __init__(self, spark: SparkSession, root: str, keys_per_range: int = KEYS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys_per_range = keys_per_range

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _file(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _present(self, path: str) -> bool:
        files, path = self._file(path)
        return files.exists(path)

    def exists(self, name: str) -> bool:
        return self._present(self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """All rows of a table. A missing one is empty where a schema is given, and an error otherwise."""
        if schema is not None and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(name)).drop(RUN, RANGE)

    def ensure(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if there is none."""
        if not self.exists(name):
            self.replace(self.spark.createDataFrame([], schema), name)

    def replace(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace a table's rows and columns. ``rows`` must not be read from the table itself."""
        rows.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    # --- histories --------------------------------------------------------------
    def has_run(self, name: str, run: str) -> bool:
        """Whether a run has written all its rows."""
        return self._present(f"{self.path(name)}/{RUN}={run}/_SUCCESS")

    def run_rows(self, name: str, run: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/{RUN}={run}")

    def write_run(self, rows: DataFrame, name: str, run: str, new_columns: bool = False) -> DataFrame:
        """Write the rows of a run, in place of those that it wrote before.

        Columns are matched by name. New ones must be allowed, and no column may change its type.
        """
        if self.exists(name):
            known = self.read(name)
            added = [c for c in rows.columns if c not in known.columns]
            if added and not new_columns:
                raise ValueError(f"{name} has no columns {added}")
            changed = [c for c, kind in rows.dtypes if c in known.columns and dict(known.dtypes)[c] != kind]
            if changed:
                raise ValueError(f"{name} has other types of {changed}")
            rows = known.limit(0).unionByName(rows, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/{RUN}={run}")
        return self.run_rows(name, run)

    def once(self, name: str, run: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The rows that a run wrote to a history; they are built and written unless they are there."""
        return self.run_rows(name, run) if self.has_run(name, run) else self.write_run(build(), name, run)

    def other_runs(self, name: str, run: str, schema: StructType | str) -> DataFrame:
        """A history without the rows of ``run``, as that run found it."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("mergeSchema", "true").option("basePath", self.path(name)).parquet(self.path(name))
        return rows.where(F.col(RUN).cast("string") != run).drop(RUN)

    # --- rows changed by key ----------------------------------------------------
    def key_range(self, key: str):
        return F.floor(F.col(key) / F.lit(self.keys_per_range)).alias(RANGE)

    def upsert(self, changes: DataFrame, name: str, key: str, run: str) -> None:
        """Put ``changes`` in place of the rows with their keys, and add those with new keys.

        ``changes`` has each key once; NULL is one key. Ranges with a change are merged into a
        staging copy, which then replaces them, so a run that was stopped at any point can be
        repeated. One that had ended changes nothing, also after later runs.
        """
        staged, applied = f"staging.{name}", f"applied.{name}"
        if self.has_run(applied, run):
            return
        rows = changes.withColumn(RANGE, self.key_range(key))
        if not self.exists(name):  # so that the table has its columns even without rows
            changes.limit(0).write.parquet(f"{self.path(name)}/{RANGE}=0")
        else:
            if not self.has_run(staged, run):
                self._merged(rows, name, key).write.mode("overwrite").parquet(f"{self.path(staged)}/{RUN}={run}")
            rows = self.run_rows(staged, run)
        (rows.repartition(RANGE, F.pmod(F.hash(key), F.lit(8))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(self.path(name)))
        self.write_run(self.spark.range(1), applied, run)

    def _merged(self, changes: DataFrame, name: str, key: str) -> DataFrame:
        """All rows of the ranges that ``changes`` touch, as they are to be."""
        touched = changes.select(F.col(RANGE).alias("_touched")).distinct()
        changed = changes.select(F.col(key).alias("_changed"))
        return (self.spark.read.parquet(self.path(name))
                .join(touched, F.col(RANGE).eqNullSafe(F.col("_touched")), "left_semi")
                .join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_anti").unionByName(changes))

    # --- one run at a time ------------------------------------------------------
    @contextlib.contextmanager
    def single_run(self, run: str, take_over: bool = False) -> Iterator[None]:
        """Keep other runs out while the block runs, also a second start of the same one.

        A run that was killed leaves its marker. ``take_over`` goes on in its place; it is for
        callers who know that the run is gone.
        """
        files, marker = self._file(f"{self.root}/_RUNNING")
        if not files.createNewFile(marker) and not take_over:
            raise RunInProgressError(f"{marker.toString()} exists: run {run} can't start before that run has ended")
        files.create(marker, True).close()
        try:
            yield
        finally:
            files.delete(marker, False)
