"""Governance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import governance
from ledgerline.operators.governance import effective_privileges as resolve, grants_frame
from ledgerline.sources.files import load_table


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table privileges per group member and layer under the project's grants."""
    return resolve(load_table(spark, data_dir, "group_members"), grants_frame(spark))


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog memberships to add or remove so that they match the API roles."""
    return governance.access_review(*(load_table(spark, data_dir, name) for name in ("app_users", "group_members", "activity_log")))
