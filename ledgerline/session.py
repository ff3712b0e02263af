"""Session and run-time helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Run time used by the query jobs when the caller gives none: the nightly run
# after the 2024 business year.
DEFAULT_RUN_AT = dt.datetime(2025, 1, 1, 2, 0, 0, tzinfo=UTC)


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE re-plans joins from runtime sizes (broadcasting a side only once its
    materialized size is known to be small) and splits skewed shuffle
    partitions; time zone is pinned to UTC because every stored time is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/ledgerline/rdd")
    return base


def ts_lit(at: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        at = at.replace(tzinfo=UTC)
    micros = int(round(at.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a parquet table in the shared checkpoint folder and continue
    from the files.

    Later stages that read it several times (or re-read it to sample range
    bounds) then start from stored rows instead of replaying the lineage, and a
    lost executor only costs the stage that wrote it. One pass computes and
    stores the rows (an eager RDD checkpoint of an unpersisted frame computes
    them twice).
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
