"""API requests judged one after the other, without one task that holds them all.

Whether a request is accepted depends on what earlier requests left behind: who holds an
e-mail address, which customers exist and which id comes next. All requests are first taken as
accepted. Then every one is judged again, from what the earlier ones now leave behind, until
nothing changes. A request depends on earlier ones only, so each round settles at least the
first that was judged wrongly, and the end result is that of judging them in order.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_fields as J
from ledgerline.operators import api
from ledgerline.operators.joins import join_spread
from ledgerline.operators.ordering import running_before
from ledgerline.session import materialize, ts_lit

# Requests in one partition while they are judged.
REQUESTS_PER_PART = 200_000

CREATE, UPDATE, ORDER = "customer_create", "customer_update", "order_create"


class Applied(NamedTuple):
    """What a sequence of requests leads to: outcomes, new versions of customers, new orders and log rows."""

    outcomes: DataFrame
    customers: DataFrame
    orders: DataFrame
    activity: DataFrame


def _count(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _parts(requests: DataFrame) -> int:
    most = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(most, 1 + requests.count() // REQUESTS_PER_PART)


def judge_customer_writes(writes: DataFrame, customers: DataFrame, first_id: int, parts: int) -> DataFrame:
    """``writes`` with ``accepted``, the customer's id and whether that customer exists, after as many rounds as needed.

    ``writes``: valid customer creates and updates, with ``request_seq, kind, customer_id, email``.
    """
    sent = writes.select(F.col("email").alias("_sent")).where("_sent IS NOT NULL").distinct()
    holders = (customers.join(sent, F.col("email") == F.col("_sent"), "left_semi")
               .groupBy("email").agg(F.count(F.lit(1)).alias("first_holders")))
    named = writes.select(F.col("customer_id").alias("_named")).distinct()
    known = (customers.join(named, F.col("customer_id") == F.col("_named"), "left_semi")
             .groupBy("customer_id").agg(F.first("email").alias("first_email"), F.lit(True).alias("known")))
    columns = ["request_seq", "kind", "customer_id", "email", "first_holders", "first_email", "known"]
    found = join_spread(join_spread(writes, holders, "email", "request_seq", "left"), known, "customer_id", "request_seq", "left")
    state = materialize(found
                        .withColumns({"first_holders": F.coalesce("first_holders", F.lit(0)),
                                      "known": F.coalesce("known", F.lit(False))})
                        .select(*columns, F.lit(True).alias("accepted")))
    while True:
        state = materialize(_judge_again(state, columns, first_id, parts))
        if state.where("accepted != was_accepted").isEmpty():
            return state.drop("was_accepted")


def _judge_again(state: DataFrame, columns: list[str], first_id: int, parts: int) -> DataFrame:
    create = F.col("kind") == CREATE
    counted = running_before(state.select(*columns, "accepted"), [], "request_seq",
                             sums={"created": _count(create & F.col("accepted"))}, partitions=parts)
    next_id = F.col("created") + F.lit(first_id)
    # A new customer is named by the id that its request would get.
    numbered = counted.withColumns({
        "known": create | F.col("known") | F.coalesce(F.col("customer_id").between(first_id, next_id - 1), F.lit(False)),
        "customer": F.when(create, next_id).otherwise(F.col("customer_id"))}).drop("created")
    own = running_before(numbered, ["customer"], "request_seq",
                         newest={"set_email": F.when(F.col("accepted"), F.col("email"))}, partitions=parts)
    own = own.withColumn("own", F.when(~create, F.coalesce("set_email", "first_email"))).drop("set_email")
    moves = F.col("accepted") & F.col("email").isNotNull() & ~F.col("email").eqNullSafe(F.col("own"))
    taken = own.withColumns({"address": F.col("email"), "change": _count(moves), "asks": F.lit(True)})
    freed = own.where(moves & F.col("own").isNotNull()).withColumns(
        {"address": F.col("own"), "change": F.lit(-1), "asks": F.lit(False)})
    held = running_before(taken.unionByName(freed), ["address"], "request_seq", sums={"more_holders": F.col("change")},
                          partitions=parts).where("asks")
    free = F.col("email").isNull() | F.col("email").eqNullSafe(F.col("own")) | (F.col("first_holders") + F.col("more_holders") == 0)
    # Existence by a new id is worked out anew in each round.
    known = F.when(create | (F.col("customer_id") >= first_id), F.lit(False)).otherwise(F.col("known"))
    return held.select(*[c for c in columns if c != "known"], known.alias("known"), F.col("accepted").alias("was_accepted"),
                       (F.col("known") & free).alias("accepted"), F.col("known").alias("exists"), "customer")


def apply_in_order(requests: DataFrame, users: DataFrame, customers: DataFrame, first_order_id: int, first_log_id: int,
                   at: dt.datetime) -> Applied:
    """Apply requests as if each came alone, in ``request_seq`` order.

    ``customers`` are the stored customers; new ones, orders and log rows continue after the greatest ids.
    ``outcomes`` has a row for each customer or order write: ``request_seq, status_code, customer_id,
    order_id``; an update names its customer even when it is rejected. ``customers`` of the result holds
    new and changed ones as they stand after the last request.
    """
    authorized = materialize(api.request_authorization(requests, users))
    checked = api.customer_request_validation(authorized)
    body = J.parse_body(F.col("body"))
    writes = materialize(checked.select(
        "request_seq", "kind", "valid", "body", F.when(F.col("kind") == UPDATE, api.path_customer_id()).alias("customer_id"),
        F.when(J.is_string(body, "email"), J.as_string(body, "email")).alias("email")))
    parts = _parts(authorized)
    first_id = api.first_free_id(customers, "customer_id")
    judged = judge_customer_writes(writes.where("valid").drop("valid", "body"), customers, first_id, parts)

    status = (F.when(F.col("accepted"), F.when(F.col("kind") == CREATE, 201).otherwise(200))
              .when(~F.col("exists"), 404).otherwise(409))
    decided = judged.select("request_seq", "kind", "accepted", status.alias("status_code"), "customer")
    orders = _judge_orders(authorized, judged, customers, first_id, first_order_id, parts)

    refused = F.when(F.col("auth_status") != 200, F.col("auth_status")).otherwise(422)
    outcome = (authorized.where(F.col("kind").isin(CREATE, UPDATE, ORDER))
               .join(decided.drop("kind"), "request_seq", "left")
               .join(orders.select("request_seq", F.col("status_code").alias("order_status"), "order_id"), "request_seq", "left")
               .withColumn("status_code", F.coalesce("status_code", "order_status", refused).cast("int")))
    named = F.when(F.col("kind") == UPDATE, api.path_customer_id()).when(F.col("status_code") == 201, F.col("customer"))
    outcome = materialize(outcome.select("request_seq", "kind", "status_code", named.alias("customer_id"), "order_id"))

    activity = _activity(authorized, outcome, first_log_id, parts, at)
    changes = _changed_customers(customers, writes.join(decided.where("accepted").drop("kind"), "request_seq"), at)
    new_orders = orders.where("status_code = 201").select(
        "order_id", F.col("_customer_id").alias("customer_id"), F.col("_product_name").alias("product_name"),
        F.col("_quantity").alias("quantity"), F.col("_amount").alias("amount"), F.col("_order_date").alias("order_date"),
        ts_lit(at).alias("created_at"))
    return Applied(outcome.select("request_seq", "status_code", "customer_id", "order_id"), changes, new_orders, activity)


def _judge_orders(authorized: DataFrame, judged: DataFrame, customers: DataFrame, first_id: int, first_order_id: int,
                  parts: int) -> DataFrame:
    """Valid orders with their status and id. The customer must exist when the order arrives."""
    fields = ["_customer_id", "_product_name", "_quantity", "_amount", "_order_date"]
    valid = api.order_request_validation(authorized).where("valid").select("request_seq", *fields)
    asked = valid.select("_customer_id").distinct()
    known = customers.join(asked, F.col("customer_id") == F.col("_customer_id"), "left_semi").select(
        F.col("customer_id").alias("_customer_id"), F.lit(True).alias("known")).distinct()
    created = judged.where(F.col("accepted") & (F.col("kind") == CREATE)).select("request_seq", F.lit(1).alias("creates"))
    counted = running_before(valid.unionByName(created, allowMissingColumns=True), [], "request_seq",
                             sums={"created": F.coalesce("creates", F.lit(0))}, partitions=parts).where("creates IS NULL")
    found = join_spread(counted, known, "_customer_id", "request_seq", "left")
    exists = F.coalesce("known", F.lit(False)) | F.col("_customer_id").between(first_id, F.lit(first_id) + F.col("created") - 1)
    numbered = running_before(found.select("request_seq", *fields, exists.alias("exists")), [], "request_seq",
                              sums={"before": _count(F.col("exists"))}, partitions=parts)
    return materialize(numbered.select(
        "request_seq", *fields, F.when(F.col("exists"), 201).otherwise(400).alias("status_code"),
        F.when(F.col("exists"), F.col("before") + F.lit(first_order_id)).alias("order_id")))


def _changed_customers(customers: DataFrame, accepted: DataFrame, at: dt.datetime) -> DataFrame:
    """Each customer that an accepted write made or changed: for every field, what was sent last."""
    body, columns = J.parse_body(F.col("body")), api.CUSTOMER_FIELDS
    sent = lambda c: F.when(J.present(body, c), F.struct(J.as_string(body, c).alias("value")))
    patches = accepted.groupBy(F.col("customer").alias("customer_id")).agg(
        F.bool_or(F.col("kind") == CREATE).alias("_new"),
        *[F.max_by(sent(c), F.when(J.present(body, c), F.col("request_seq"))).alias(f"_{c}") for c in columns])
    old = customers.select("customer_id", *columns, "created_at")
    value = lambda c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}")["value"]).otherwise(F.col(c)).alias(c)
    return patches.join(old, "customer_id", "left").select(
        "customer_id", *[value(c) for c in columns], F.when(F.col("_new"), ts_lit(at)).otherwise(F.col("created_at")).alias("created_at"))


def _activity(authorized: DataFrame, outcome: DataFrame, first_log_id: int, parts: int, at: dt.datetime) -> DataFrame:
    """Log rows of accepted writes and login results, with ids in request order."""
    part = lambda kind: outcome.where((F.col("kind") == kind) & F.col("status_code").isin(200, 201)).drop("kind")
    events = api.activity_rows(authorized, part(CREATE), part(UPDATE), part(ORDER))
    numbered = running_before(events, [], "request_seq", sums={"before": F.lit(1)}, partitions=parts)
    return numbered.select((F.col("before") + F.lit(first_log_id)).alias("id"), "username", "role", "action", "resource", "detail",
                           F.col("status_code").cast("int").alias("status_code"), ts_lit(at).alias("created_at"))
