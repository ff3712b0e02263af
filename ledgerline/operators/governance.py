"""Access policies applied as data: row filters, column masks and resolved grants.

These compute views and decisions for a reader; they are not a security
boundary, since anyone with file access can read the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.masking import VISIBLE_CITIES, city_row_filter, mask_email, mask_phone

# Default policy of the cleansed customers table: row filter column and masked columns.
CUSTOMER_POLICY = {"row_filter": ("city", VISIBLE_CITIES), "masks": {"email": "email", "phone": "phone"}}

_MASKS = {"email": mask_email, "phone": mask_phone}


def governed_view(df: DataFrame, groups: Iterable[str], policy: Mapping | None = None) -> DataFrame:
    """Apply a table's row filter and column masks for a reader in ``groups``.
    Literal groups fold away in the optimizer, so a privileged reader's plan is the bare scan."""
    policy = policy or CUSTOMER_POLICY
    groups = tuple(groups)
    out = df
    if policy.get("row_filter"):
        column, allowed = policy["row_filter"]
        out = out.filter(city_row_filter(column, groups, allowed))
    masks = {col: _MASKS[kind](col, groups) for col, kind in policy.get("masks", {}).items()}
    return out.withColumns(masks) if masks else out


# Catalog grants of the project, in statement order: (action, group, layer or None for
# the whole catalog, privileges).
PROJECT_GRANTS = (
    ("GRANT", "admins", None, ("ALL PRIVILEGES",)),
    ("GRANT", "data_engineers", "bronze", ("SELECT", "MODIFY", "CREATE TABLE")),
    ("GRANT", "data_engineers", "silver", ("SELECT", "MODIFY", "CREATE TABLE")),
    ("GRANT", "data_engineers", "gold", ("SELECT", "MODIFY", "CREATE TABLE")),
    ("GRANT", "analysts", "gold", ("SELECT",)),
    ("GRANT", "analysts", "silver", ("SELECT",)),
    ("REVOKE", "analysts", "bronze", ("SELECT",)),
)
LAYERS = ("bronze", "silver", "gold")
TABLE_PRIVILEGES = ("SELECT", "MODIFY", "CREATE TABLE")


def grants_frame(spark: SparkSession, grants: Sequence = PROJECT_GRANTS) -> DataFrame:
    rows = [(i + 1, action, group, layer, list(privs)) for i, (action, group, layer, privs) in enumerate(grants)]
    return spark.createDataFrame(
        rows, "statement_no int, action string, group_name string, layer string, privileges array<string>")


def resolve_grants(grants: DataFrame) -> DataFrame:
    """(group, layer, privilege) held after all statements: catalog-level statements
    cover every layer, ``ALL PRIVILEGES`` every table privilege, and the last
    statement on a triple decides."""
    all_privs = F.array(*[F.lit(p) for p in TABLE_PRIVILEGES])
    layers = F.array(*[F.lit(layer) for layer in LAYERS])
    exploded = (grants
                .withColumn("layer", F.explode(F.when(F.col("layer").isNull(), layers)
                                               .otherwise(F.array(F.col("layer")))))
                .withColumn("privilege", F.explode(F.when(F.array_contains("privileges", "ALL PRIVILEGES"), all_privs)
                                                   .otherwise(F.col("privileges")))))
    last = exploded.groupBy("group_name", "layer", "privilege").agg(
        F.max_by("action", "statement_no").alias("action"))
    return last.filter(F.col("action") == "GRANT").select("group_name", "layer", "privilege")


def effective_privileges(memberships: DataFrame, grants: DataFrame) -> DataFrame:
    """Distinct (username, layer, privilege) earned through exact group membership.
    The resolved grant table is bounded by groups x layers x privileges, so it is broadcast."""
    held = resolve_grants(grants)
    return (memberships.select("username", "group_name").distinct()
                       .join(F.broadcast(held), "group_name", "inner")
                       .select("username", "layer", "privilege").distinct())


# The catalog group that each API role calls for. Other roles call for none.
ROLE_GROUPS = {"admin": "admins", "data_engineer": "data_engineers", "analyst": "analysts"}


def access_review(users: DataFrame, memberships: DataFrame, activity: DataFrame) -> DataFrame:
    """People whose catalog groups don't match their API role, with their last successful action.

    ``finding`` is ``missing`` for a group that the role calls for and the user isn't in, and ``excess``
    for a membership that no role calls for. Usernames, roles and groups compare exactly. Of users
    with the same name, the one with the least id counts.
    """
    roles = users.groupBy("username").agg(F.min(F.struct("id", "role")).getField("role").alias("role"))
    group = F.create_map(*[F.lit(x) for pair in ROLE_GROUPS.items() for x in pair])[F.col("role")]
    called_for = roles.select("username", group.alias("group_name"), F.lit("missing").alias("finding")).where("group_name IS NOT NULL")
    held = memberships.where(F.col("group_name").isin(*ROLE_GROUPS.values())).select(
        "username", "group_name", F.lit("excess").alias("finding"))
    one_sided = (called_for.unionByName(held).groupBy("username", "group_name")
                 .agg(F.min("finding").alias("finding"), F.max("finding").alias("other")).where("finding = other").drop("other"))
    last = activity.where("status_code < 400").groupBy("username").agg(F.max("created_at").alias("last_active"))
    return (one_sided.join(roles, "username", "left").join(last, "username", "left")
            .select("username", "group_name", "finding", "role", "last_active"))
