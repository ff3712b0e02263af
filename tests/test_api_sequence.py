"""Requests applied one after the other equal a plain loop over them; stored tables take each batch once."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import api_sequence
from ledgerline.operators.ordering import running_before
from ledgerline.plans import api as plans
from ledgerline.sources.tables import Tables

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REQUESTS = "request_seq bigint, received_at timestamp, username string, method string, path string, body string, login_ok boolean"
CUSTOMERS = "customer_id bigint, name string, email string, phone string, city string, created_at timestamp"
USERS = "id bigint, username string, role string, created_at timestamp"
ORDERS = "order_id bigint, customer_id bigint, product_name string, quantity int, amount decimal(12,2), order_date date, created_at timestamp"
LOG = "id bigint, username string, role string, action string, resource string, detail string, status_code int, created_at timestamp"
ORDER = {"product_name": "Widget", "quantity": 1, "amount": 12.345, "order_date": "2024-01-01"}


def plain_loop(requests, customers, orders):
    """Judge each request from the tables as the ones before left them."""
    emails, top_order, outcomes = {c[0]: c[2] for c in customers}, orders, []
    for seq, _, user, method, path, body, _ in requests:
        body, status, customer_id, order_id = json.loads(body), 403 if user == "ana" else None, None, None
        email = body.get("email")
        if path == "/orders":
            if not status:
                status = 201 if body["customer_id"] in emails else 400
                if status == 201:
                    top_order = order_id = top_order + 1
        elif method == "POST":
            if not status:
                status = 409 if email in emails.values() else 201
                if status == 201:
                    customer_id = max(emails, default=0) + 1
                    emails[customer_id] = email
        else:
            customer_id = int(path.rsplit("/", 1)[1])
            if not status:
                taken = email is not None and email != emails.get(customer_id) and email in emails.values()
                status = 404 if customer_id not in emails else 409 if taken else 200
                if status == 200 and email:
                    emails[customer_id] = email
        outcomes.append((seq, status, customer_id, order_id))
    return outcomes, emails


def made_up(seed, n):
    """Customers who hand few addresses round, create each other again and order for ids that may not exist yet."""
    pick, out = random.Random(seed), []
    address = lambda: f"{'hot' if pick.random() < 0.4 else pick.choice('abcdefgh')}@x.com"
    for seq in range(1, n + 1):
        kind, user = pick.choice(["create", "update", "update", "city", "order"]), pick.choice(["admin"] * 9 + ["ana"])
        some_id = pick.randrange(1, 16)
        method, path, body = {
            "create": ("POST", "/customers", {"name": "N", "email": address()}),
            "update": ("PUT", f"/customers/{some_id}", {"email": address()}),
            "city": ("PUT", f"/customers/{some_id}", {"city": "Pune"}),
            "order": ("POST", "/orders", ORDER | {"customer_id": some_id})}[kind]
        out.append((seq, T, user, method, path, json.dumps(body), None))
    return out


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, "admin", "admin", T), (2, "ana", "analyst", T)], USERS)


@pytest.mark.parametrize("seed, part", [(1, 200_000), (2, 60)])
def test_outcomes_equal_a_loop_over_the_requests(spark, users, monkeypatch, seed, part):
    monkeypatch.setattr(api_sequence, "REQUESTS_PER_PART", part)
    held = [(1, "A", "a@x.com", "1", "Rome", T), (2, "B", "hot@x.com", "2", "Rome", T), (3, "C", "hot@x.com", "3", None, T), (5, "E", None, None, None, T)]
    requests = made_up(seed, 150)
    expected, emails = plain_loop(requests, held, 40)
    got = api_sequence.apply_in_order(spark.createDataFrame(requests, REQUESTS), users, spark.createDataFrame(held, CUSTOMERS), 41, 8, AT)
    assert [tuple(r) for r in got.outcomes.orderBy("request_seq").collect()] == expected
    stored = {c[0]: c[2] for c in held} | {r.customer_id: r.email for r in got.customers.collect()}
    assert stored == emails
    accepted = [o for o in expected if o[1] in (200, 201)]
    assert [r.id for r in got.activity.orderBy("id").collect()] == list(range(8, 8 + len(accepted)))
    assert {r.amount for r in got.orders.collect()} == {Decimal("12.35")}


def test_running_values_of_a_key_that_fills_several_partitions(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice(["hot"] * 5 + ["a", "b", None]), pick.choice([None, i])) for i in range(400)]
    frame = spark.createDataFrame(rows, "n int, k string, v int").repartition(5)
    got = running_before(frame, ["k"], "n", sums={"rows": F.lit(1)}, newest={"last": F.col("v")}, partitions=7)
    expected = [(i, k, v, len(before := [x for x in rows[:i] if x[1] == k]), next((x[2] for x in reversed(before) if x[2] is not None), None))
                for i, k, v in rows]
    assert sorted(map(tuple, got.collect())) == expected


def test_a_stopped_run_goes_on_and_an_ended_one_changes_nothing(spark, users, scratch, monkeypatch):
    tables = Tables(spark, scratch)
    tables.upsert(spark.createDataFrame([(1, "A", "a@x.com", "1", "Rome", T), (2, "B", "b@x.com", "2", "Rome", T)], CUSTOMERS), plans.CUSTOMERS, "customer_id", "load")
    tables.upsert(spark.createDataFrame([], ORDERS), plans.ORDERS, "order_id", "load")
    tables.replace(users, plans.USERS)
    tables.write_run(spark.createDataFrame([], LOG), plans.ACTIVITY, "load")
    batches = [[(1, T, "admin", "PUT", "/customers/1", json.dumps({"email": "new@x.com", "phone": None}), None),
                (2, T, "admin", "POST", "/customers", json.dumps({"name": "C", "email": "a@x.com"}), None)],
               [(1, T, "admin", "PUT", "/customers/2", json.dumps({"email": "a@x.com"}), None),
                (2, T, "admin", "POST", "/orders", json.dumps(ORDER | {"customer_id": 3}), None)]]
    upsert = Tables.upsert

    def stop(self, changes, name, *rest):
        if name == plans.ORDERS:
            raise OSError("executor lost")  # made up for the test
        upsert(self, changes, name, *rest)

    monkeypatch.setattr(Tables, "upsert", stop)
    first, second = (spark.createDataFrame(batch, REQUESTS) for batch in batches)
    with pytest.raises(OSError):
        plans.apply_requests(tables, first, AT, "1")
    monkeypatch.undo()
    for run, batch in (("1", first), ("2", second), ("1", first), ("2", second)):
        codes = [r.status_code for r in plans.apply_requests(tables, batch, AT, run).orderBy("request_seq").collect()]
        assert codes == ([200, 201] if run == "1" else [409, 201])
    assert sorted((r.customer_id, r.email, r.phone) for r in tables.read(plans.CUSTOMERS).collect()) == [
        (1, "new@x.com", None), (2, "b@x.com", "2"), (3, "a@x.com", None)]
    assert [(r.order_id, r.customer_id, r.amount) for r in tables.read(plans.ORDERS).collect()] == [(1, 3, Decimal("12.35"))]
    assert sorted((r.id, r.detail) for r in tables.read(plans.ACTIVITY).collect()) == [
        (1, "customer_id=1"), (2, "customer_id=3"), (3, "order_id=1")]
