"""API behaviour applied to request batches: authorization, validation, inserts, updates,
orders and the activity log."""

import datetime as dt
import json

import pytest

from frames import customers, orders
from ledgerline.operators import api

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, "admin", "admin", T), (2, "engineer", "data_engineer", T),
                                  (3, "analyst", "analyst", T), (4, "viewer1", "viewer", T)],
                                 "id bigint, username string, role string, created_at timestamp")


def requests(spark, rows):
    out = [(i + 1, T, u, m, p, None if b is None else (b if isinstance(b, str) else json.dumps(b)), ok)
           for i, (u, m, p, b, ok) in enumerate(rows)]
    return spark.createDataFrame(out, "request_seq bigint, received_at timestamp, username string, method string, "
                                      "path string, body string, login_ok boolean")


BASE = {"name": "Alice", "email": "a@b.com", "phone": "1234567890", "city": "Chennai"}


def test_authorization(spark, users):
    reqs = requests(spark, [("admin", "POST", "/auth/login", None, False), (None, "GET", "/customers", None, None),
                            ("analyst", "POST", "/customers", BASE, None), ("analyst", "GET", "/customers?skip=0", None, None),
                            ("analyst", "GET", "/auth/audit", None, None), ("admin", "GET", "/auth/audit", None, None),
                            ("viewer1", "PUT", "/customers/1", {"city": "X"}, None), ("ghost", "GET", "/orders", None, None),
                            ("engineer", "POST", "/auth/login", None, True)])
    got = [r.auth_status for r in api.request_authorization(reqs, users).orderBy("request_seq").collect()]
    assert got == [401, 401, 403, 200, 403, 200, 403, 401, 200]


def test_create_duplicate_and_bad_email(spark, users):
    empty = customers(spark, []).filter("false")
    reqs = requests(spark, [("admin", "POST", "/customers", BASE, None), ("admin", "POST", "/customers", BASE, None),
                            ("admin", "POST", "/customers", dict(BASE, email="not-an-email"), None),
                            ("engineer", "POST", "/customers", dict(BASE, email="c@d.com", name=7), None),
                            ("engineer", "POST", "/customers", '{"name": "T", "email": ', None)])
    auth = api.request_authorization(reqs, users)
    outcomes, rows = api.customer_inserts(auth, empty, AT)
    got = [(r.status_code, r.customer_id) for r in outcomes.orderBy("request_seq").collect()]
    assert got == [(201, 1), (409, None), (422, None), (422, None), (422, None)]
    assert rows.first().email == "a@b.com"


def test_patch_changes_only_sent_fields(spark, users):
    base = customers(spark, [(1, "Alice", "a@b.com", "123", "Chennai"), (2, "Bob", "b@b.com", "9", "Pune")])
    reqs = requests(spark, [("admin", "PUT", "/customers/1", {"city": "Mumbai"}, None),
                            ("admin", "PUT", "/customers/9", {"city": "X"}, None),
                            ("admin", "PUT", "/customers/2", {"email": "a@b.com"}, None),
                            ("admin", "PUT", "/customers/2", {"name": None}, None),
                            ("admin", "PUT", "/customers/2", {"phone": None}, None)])
    outcomes, table = api.customer_updates(api.request_authorization(reqs, users), base)
    assert [r.status_code for r in outcomes.orderBy("request_seq").collect()] == [200, 404, 409, 422, 200]
    rows = {r.customer_id: r for r in table.collect()}
    assert (rows[1].city, rows[1].phone, rows[1].name) == ("Mumbai", "123", "Alice")
    assert (rows[2].phone, rows[2].email) == (None, "b@b.com")


def test_orders_unknown_customer_and_negative_amount(spark, users):
    base = customers(spark, [(1, "Alice", "a@b.com", "123", "Chennai")])
    order = {"customer_id": 1, "product_name": "Widget", "quantity": 2, "amount": 100, "order_date": "2024-01-01"}
    reqs = requests(spark, [("admin", "POST", "/orders", dict(order, customer_id=999), None),
                            ("admin", "POST", "/orders", dict(order, amount=-5), None),
                            ("admin", "POST", "/customers", dict(BASE, email="new@b.com"), None),
                            ("admin", "POST", "/orders", dict(order, customer_id="2"), None),
                            ("admin", "POST", "/orders", dict(order, quantity=2.5), None),
                            ("admin", "POST", "/orders", dict(order, amount="0.004"), None),
                            ("admin", "POST", "/orders", dict(order, order_date="2024-13-01"), None),
                            ("admin", "POST", "/orders", dict(order, amount="12.345"), None),
                            ("analyst", "POST", "/orders", order, None)])
    auth = api.request_authorization(reqs, users)
    _, new_customers = api.customer_inserts(auth, base, AT)
    outcomes, rows = api.order_inserts(auth, base, orders(spark, []).filter("false"), new_customers, AT)
    got = [(r.request_seq, r.status_code, r.order_id) for r in outcomes.orderBy("request_seq").collect()]
    assert got == [(1, 400, None), (2, 422, None), (4, 201, 1), (5, 422, None), (6, 422, None), (7, 422, None),
                   (8, 201, 2), (9, 403, None)]
    amounts = {r.order_id: str(r.amount) for r in rows.collect()}
    assert amounts == {1: "100.00", 2: "12.35"}


def test_activity_log_and_user_seed(spark, users):
    base = customers(spark, [(1, "Alice", "a@b.com", "123", "Chennai")])
    reqs = requests(spark, [("admin", "POST", "/customers", dict(BASE, email="z@b.com"), None),
                            ("nobody", "POST", "/auth/login", None, True), ("admin", "GET", "/orders", None, None)])
    auth = api.request_authorization(reqs, users)
    ins, _ = api.customer_inserts(auth, base, AT)
    upd, _ = api.customer_updates(auth, base)
    ords, _ = api.order_inserts(auth, base, orders(spark, []).filter("false"), None, AT)
    log = spark.createDataFrame([(41, "admin", "admin", "LOGIN", "auth", "successful login", 200, T)],
                                "id bigint, username string, role string, action string, resource string, "
                                "detail string, status_code int, created_at timestamp")
    new = api.activity_log_append(api.activity_rows(auth, ins, upd, ords), log, AT).orderBy("id").collect()
    assert [(r.id, r.action, r.resource, r.detail, r.status_code, r.role) for r in new] == [
        (42, "CREATE", "customers", "customer_id=2", 201, "admin"), (43, "LOGIN", "auth", "failed login", 401, None)]
    seeded = api.user_seed_load(users.filter("username != 'engineer'"), AT)
    added = {r.username: r.id for r in seeded.collect() if r.id > 4}
    assert added == {"engineer": 5}
    assert api.user_seed_load(seeded, AT).count() == seeded.count()
