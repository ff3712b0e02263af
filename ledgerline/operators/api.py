"""Batches of API requests applied as table operations.

A batch is a table of requests in ``request_seq`` order. Each stage adds a
status code per request with the API's precedence: 401/403 (authorization),
422 (payload), then 404/400 (missing target), then 409 (conflict). Conflicts
inside a batch are resolved per key with an aggregate (first claimant wins),
and new ids are assigned with a distributed numbering, so no stage needs all
requests in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_fields as J
from ledgerline.functions.text import EMAIL_PATTERN
from ledgerline.operators.ordering import number_rows
from ledgerline.session import ts_lit

WRITE_ROLES = ("admin", "data_engineer")
AUDIT_ROLES = ("admin",)
CUSTOMER_FIELDS = ("name", "email", "phone", "city")
# Field limits of the API payloads (characters).
NAME_MAX, PHONE_MAX, CITY_MAX, PRODUCT_MAX = 200, 30, 120, 200
AMOUNT_LIMIT = 10 ** 10
QUANTITY_MAX = 2_147_483_647
# Default API users loaded at start-up, in load order: (username, role).
SEED_USERS = (("admin", "admin"), ("engineer", "data_engineer"), ("analyst", "analyst"))

DIGITS = r"^[0-9]+$"
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _route() -> Column:
    return F.substring_index(F.col("path"), "?", 1)


def request_kind() -> Column:
    """customer_create, customer_update, order_create, login, audit_read or read."""
    route, method = _route(), F.col("method")
    return (F.when((method == "POST") & (route == "/auth/login"), F.lit("login"))
             .when((method == "POST") & (route == "/customers"), F.lit("customer_create"))
             .when((method == "PUT") & route.rlike(r"^/customers/[^/]+$"), F.lit("customer_update"))
             .when((method == "POST") & (route == "/orders"), F.lit("order_create"))
             .when((method == "GET") & (route == "/auth/audit"), F.lit("audit_read"))
             .otherwise(F.lit("read")))


def request_authorization(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per request: the caller's role (exact username match) and the authorization status."""
    u = users.select("username", F.col("role").alias("_role"), F.lit(True).alias("_known"))
    r = (requests.withColumn("_kind", request_kind())
                 .join(u, "username", "left")
                 .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))))
    kind, role = F.col("_kind"), F.col("_role")
    status = (F.when(kind == "login",
                     F.when(F.col("_known") & F.coalesce(F.col("login_ok"), F.lit(False)), 200).otherwise(401))
               .when(F.col("username").isNull() | ~F.col("_known"), 401)
               .when(kind.isin("customer_create", "customer_update", "order_create")
                     & ~F.coalesce(role.isin(*WRITE_ROLES), F.lit(False)), 403)
               .when((kind == "audit_read") & ~F.coalesce(role.isin(*AUDIT_ROLES), F.lit(False)), 403)
               .otherwise(200))
    return r.select("request_seq", "username", role.alias("role"), status.cast("int").alias("auth_status"),
                    F.col("_kind").alias("kind"), "path", "body", "login_ok")


def _text_field(v: Column, name: str, low: int, high: int) -> Column:
    s = J.as_string(v, name)
    return J.is_string(v, name) & (F.length(s) >= low) & (F.length(s) <= high)


def _optional_text(v: Column, name: str, high: int) -> Column:
    return ~J.present(v, name) | J.is_null_value(v, name) | (
        J.is_string(v, name) & (F.length(J.as_string(v, name)) <= high))


def _email_field(v: Column) -> Column:
    return J.is_string(v, "email") & F.coalesce(J.as_string(v, "email").rlike(EMAIL_PATTERN), F.lit(False))


def path_customer_id() -> Column:
    return F.substring_index(_route(), "/", -1).try_cast("bigint")


def customer_request_validation(authorized: DataFrame) -> DataFrame:
    """Customer create/update payloads of authorized requests checked against the field rules.
    Adds ``valid`` and the parsed body ``_v``."""
    reqs = authorized.filter(F.col("kind").isin("customer_create", "customer_update") & (F.col("auth_status") == 200))
    v = J.parse_body(F.col("body"))
    is_update = F.col("kind") == "customer_update"
    create_ok = (_text_field(v, "name", 1, NAME_MAX) & _email_field(v)
                 & _optional_text(v, "phone", PHONE_MAX) & _optional_text(v, "city", CITY_MAX))
    update_ok = ((~J.present(v, "name") | _text_field(v, "name", 1, NAME_MAX))
                 & (~J.present(v, "email") | _email_field(v))
                 & _optional_text(v, "phone", PHONE_MAX) & _optional_text(v, "city", CITY_MAX)
                 & path_customer_id().isNotNull())
    valid = J.is_object(v) & F.coalesce(F.when(is_update, update_ok).otherwise(create_ok), F.lit(False))
    return reqs.withColumn("valid", valid)


def _integer_field(v: Column, name: str) -> Column:
    """A whole JSON number or digit text as bigint; NULL for anything else."""
    text = J.as_string(v, name)
    return F.when(J.is_string(v, name), F.when(text.rlike(DIGITS), text.try_cast("bigint"))).otherwise(
        J.as_integer(v, name))


def order_request_validation(authorized: DataFrame) -> DataFrame:
    """Order payloads of authorized requests checked against the field rules. Adds ``valid``
    and the parsed values ``_customer_id``, ``_product_name``, ``_quantity``, ``_amount``
    (rounded half up to cents) and ``_order_date``."""
    reqs = authorized.filter((F.col("kind") == "order_create") & (F.col("auth_status") == 200))
    v = J.parse_body(F.col("body"))
    cust, qty = _integer_field(v, "customer_id"), _integer_field(v, "quantity")
    amount_text = J.as_string(v, "amount")
    amount_raw = (F.when(J.is_number(v, "amount"), J.as_decimal(v, "amount", 38, 18))
                   .when(J.is_string(v, "amount") & amount_text.rlike(NUMERIC_TEXT),
                         amount_text.try_cast("decimal(38,18)")))
    amount = F.round(amount_raw, 2)
    date_text = J.as_string(v, "order_date")
    order_date = F.when(J.is_string(v, "order_date") & date_text.rlike(ISO_DATE),
                        F.try_to_date(date_text, "yyyy-MM-dd"))
    valid = (J.is_object(v) & cust.isNotNull() & _text_field(v, "product_name", 1, PRODUCT_MAX)
             & F.coalesce((qty > 0) & (qty <= QUANTITY_MAX), F.lit(False))
             & F.coalesce((amount > 0) & (amount < AMOUNT_LIMIT), F.lit(False))
             & order_date.isNotNull())
    return reqs.withColumns({
        "valid": F.coalesce(valid, F.lit(False)),
        "_customer_id": cust, "_product_name": J.as_string(v, "product_name"),
        "_quantity": qty.try_cast("int"), "_amount": amount.try_cast("decimal(12,2)"), "_order_date": order_date,
    })


def first_free_id(existing: DataFrame, id_col: str) -> int:
    """First free id after the greatest existing one (1 when empty): one scalar to the driver."""
    top = existing.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def _status(precedence: list[tuple[Column, int]], default: int) -> Column:
    out = F.lit(default)
    for cond, code in reversed(precedence):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out.cast("int")


def customer_inserts(authorized: DataFrame, customers: DataFrame, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply customer creates. Returns (outcomes ``request_seq, status_code, customer_id``,
    new customer rows). An e-mail already held by a source customer, or claimed by an
    earlier accepted request of the batch, gives 409; ids continue after the greatest id."""
    creates = authorized.filter(F.col("kind") == "customer_create")
    validated = customer_request_validation(creates).select("request_seq", "valid")
    v = J.parse_body(F.col("body"))
    reqs = (creates.join(validated, "request_seq", "left")
                   .withColumns({f"_{c}": J.as_string(v, c) for c in CUSTOMER_FIELDS}))
    taken = customers.select(F.col("email").alias("_email")).filter(F.col("_email").isNotNull()).distinct() \
                     .withColumn("_taken", F.lit(True))
    reqs = reqs.join(taken, "_email", "left")
    candidate = (F.col("auth_status") == 200) & F.col("valid") & F.col("_taken").isNull()
    firsts = (reqs.filter(candidate).groupBy("_email").agg(F.min("request_seq").alias("_first_seq")))
    reqs = reqs.join(firsts, "_email", "left")
    status = _status([(F.col("auth_status") != 200, -1), (~F.col("valid"), 422), (F.col("_taken"), 409),
                      (F.col("request_seq") != F.col("_first_seq"), 409)], 201)
    decided = reqs.withColumn("status_code", F.when(status == -1, F.col("auth_status")).otherwise(status))
    accepted = number_rows(decided.filter(F.col("status_code") == 201), [F.col("request_seq").asc()],
                           "customer_id", start=first_free_id(customers, "customer_id"))
    outcomes = (decided.filter(F.col("status_code") != 201).withColumn("customer_id", F.lit(None).cast("long"))
                .unionByName(accepted.select(*decided.columns, "customer_id")))
    new_rows = accepted.select("customer_id", *[F.col(f"_{c}").alias(c) for c in CUSTOMER_FIELDS],
                               ts_lit(at).alias("created_at"), "request_seq")
    return outcomes.select("request_seq", "status_code", "customer_id"), new_rows


def customer_updates(authorized: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial customer updates. Returns (outcomes ``request_seq, customer_id,
    status_code``, updated customer table). Only sent fields change, an explicit null
    clears phone or city, and later accepted updates win per field."""
    updates = authorized.filter(F.col("kind") == "customer_update")
    validated = customer_request_validation(updates).select("request_seq", "valid")
    v = J.parse_body(F.col("body"))
    reqs = (updates.join(validated, "request_seq", "left")
                   .withColumn("customer_id", path_customer_id())
                   .withColumn("_email", F.when(J.is_string(v, "email"), J.as_string(v, "email"))))
    known = customers.groupBy("customer_id").agg(F.first("email").alias("_own"), F.lit(True).alias("_known"))
    owned = customers.select(F.col("email").alias("_email"), F.lit(True).alias("_owned")).filter(
        F.col("_email").isNotNull()).distinct()
    reqs = reqs.join(known, "customer_id", "left").join(owned, "_email", "left")
    # The e-mail a customer had before never conflicts; a new one belongs to its first taker.
    new = F.col("_email").isNotNull() & ~F.col("_email").eqNullSafe(F.col("_own"))
    held = new & F.col("_owned").isNotNull()
    candidate = (F.col("auth_status") == 200) & F.col("valid") & F.col("_known").isNotNull() & new & ~held
    takers = reqs.filter(candidate).groupBy("_email").agg(F.min_by("customer_id", "request_seq").alias("_taker"))
    reqs = reqs.join(takers, "_email", "left")
    status = _status([(F.col("auth_status") != 200, -1), (~F.col("valid"), 422), (F.col("_known").isNull(), 404),
                      (held, 409), (new & (F.col("customer_id") != F.col("_taker")), 409)], 200)
    decided = reqs.withColumn("status_code", F.when(status == -1, F.col("auth_status")).otherwise(status))
    outcomes = decided.select("request_seq", "customer_id", "status_code")
    body = J.parse_body(F.col("body"))
    accepted = decided.filter(F.col("status_code") == 200)
    patches = accepted.groupBy("customer_id").agg(*[
        F.max_by(F.when(J.present(body, c), F.struct(J.as_string(body, c).alias("v"))),
                 F.when(J.present(body, c), F.col("request_seq"))).alias(f"_p_{c}")
        for c in CUSTOMER_FIELDS])
    updated = customers.join(patches, "customer_id", "left").select(
        *[F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c)
          if c in CUSTOMER_FIELDS else F.col(c) for c in customers.columns])
    return outcomes, updated


def order_inserts(authorized: DataFrame, customers: DataFrame, orders: DataFrame,
                  new_customers: DataFrame | None, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply order creates. Returns (outcomes ``request_seq, status_code, order_id``, new
    order rows). The customer must be a source customer or one created by an accepted
    request earlier in the batch (400 otherwise). ``orders`` only supplies the greatest
    existing order id."""
    validated = order_request_validation(authorized)
    creates = authorized.filter(F.col("kind") == "order_create").join(
        validated.select("request_seq", "valid", "_customer_id", "_product_name", "_quantity", "_amount",
                         "_order_date"), "request_seq", "left")
    since = customers.select(F.col("customer_id").alias("_customer_id")).filter(F.col("_customer_id").isNotNull()) \
                     .distinct().withColumn("_since", F.lit(None).cast("long"))
    if new_customers is not None:
        since = since.unionByName(new_customers.select(F.col("customer_id").alias("_customer_id"),
                                                       F.col("request_seq").alias("_since")))
    since = since.withColumn("_exists", F.lit(True))
    reqs = creates.join(since, "_customer_id", "left")
    exists = F.col("_exists").isNotNull() & (F.col("_since").isNull() | (F.col("_since") < F.col("request_seq")))
    status = _status([(F.col("auth_status") != 200, -1), (~F.col("valid"), 422), (~exists, 400)], 201)
    decided = reqs.withColumn("status_code", F.when(status == -1, F.col("auth_status")).otherwise(status))
    accepted = number_rows(decided.filter(F.col("status_code") == 201), [F.col("request_seq").asc()],
                           "order_id", start=first_free_id(orders, "order_id"))
    outcomes = (decided.filter(F.col("status_code") != 201).withColumn("order_id", F.lit(None).cast("long"))
                .unionByName(accepted.select(*decided.columns, "order_id")))
    new_rows = accepted.select("order_id", F.col("_customer_id").alias("customer_id"),
                               F.col("_product_name").alias("product_name"), F.col("_quantity").alias("quantity"),
                               F.col("_amount").alias("amount"), F.col("_order_date").alias("order_date"),
                               ts_lit(at).alias("created_at"), "request_seq")
    return outcomes.select("request_seq", "status_code", "order_id"), new_rows


def activity_rows(authorized: DataFrame, customer_outcomes: DataFrame, update_outcomes: DataFrame,
                  order_outcomes: DataFrame) -> DataFrame:
    """Loggable events of a batch (accepted writes and login results), without ids."""
    who = authorized.select("request_seq", "username", "role", "kind", "auth_status")
    created = customer_outcomes.filter(F.col("status_code") == 201).join(who, "request_seq").select(
        "request_seq", "username", "role", F.lit("CREATE").alias("action"), F.lit("customers").alias("resource"),
        F.format_string("customer_id=%d", F.col("customer_id")).alias("detail"), "status_code")
    updated = update_outcomes.filter(F.col("status_code") == 200).join(
        who.drop("kind"), "request_seq").select(
        "request_seq", "username", "role", F.lit("UPDATE").alias("action"), F.lit("customers").alias("resource"),
        F.format_string("customer_id=%d", F.col("customer_id")).alias("detail"), "status_code")
    ordered = order_outcomes.filter(F.col("status_code") == 201).join(who, "request_seq").select(
        "request_seq", "username", "role", F.lit("CREATE").alias("action"), F.lit("orders").alias("resource"),
        F.format_string("order_id=%d", F.col("order_id")).alias("detail"), "status_code")
    ok = F.col("auth_status") == 200
    logins = who.filter(F.col("kind") == "login").select(
        "request_seq", "username", F.when(ok, F.col("role")).alias("role"), F.lit("LOGIN").alias("action"),
        F.lit("auth").alias("resource"),
        F.when(ok, F.lit("successful login")).otherwise(F.lit("failed login")).alias("detail"),
        F.col("auth_status").alias("status_code"))
    return created.unionByName(updated).unionByName(ordered).unionByName(logins)


def activity_log_append(events: DataFrame, log: DataFrame, at: dt.datetime) -> DataFrame:
    """New activity rows with ids continuing after the log's greatest id, in request order."""
    numbered = number_rows(events, [F.col("request_seq").asc(), F.col("action").asc()], "id",
                           start=first_free_id(log, "id"))
    return numbered.select("id", "username", "role", "action", "resource", "detail",
                           F.col("status_code").cast("int"), ts_lit(at).alias("created_at"))


def user_seed_load(users: DataFrame, at: dt.datetime, seed=SEED_USERS) -> DataFrame:
    """Every existing user plus the seed users whose username is new, ids continuing
    after the greatest id in seed order. Loading the result again adds nothing."""
    spark = users.sparkSession
    seeds = spark.createDataFrame([(i, u, r) for i, (u, r) in enumerate(seed)],
                                  "_seed_no int, username string, role string")
    missing = seeds.join(users.select("username"), "username", "left_anti")
    added = number_rows(missing, [F.col("_seed_no").asc()], "id", start=first_free_id(users, "id"))
    return users.select("id", "username", "role", "created_at").unionByName(
        added.select("id", "username", "role", ts_lit(at).alias("created_at")))


def customer_write_emails(requests: DataFrame) -> DataFrame:
    """Distinct string e-mail values sent in customer create and update bodies."""
    v = J.parse_body(F.col("body"))
    return (requests.filter(request_kind().isin("customer_create", "customer_update"))
                    .select(F.when(J.is_string(v, "email"), J.as_string(v, "email")).alias("email"))
                    .filter(F.col("email").isNotNull()).distinct())
