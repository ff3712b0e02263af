"""Access review and customer retention on small tables made up for the tests."""

import datetime as dt

from frames import T0, T1, orders
from ledgerline.operators.governance import ROLE_GROUPS, access_review
from ledgerline.operators.marts import customer_retention

USERS = [(1, "ann", "admin"), (2, "bob", "analyst"), (3, "cy", "Analyst"), (4, "bob", "admin"), (5, "eve", "data_engineer")]
MEMBERS = [("bob", "admins"), ("bob", "admins"), ("cy", "analysts"), ("gone", "analysts"), ("eve", "data_engineers"),
           ("ann", "finance_readers"), ("ann", "Admins")]


def test_access_review_names_each_difference_and_repairs_it(spark):
    users = spark.createDataFrame(USERS, "id long, username string, role string")
    log = spark.createDataFrame([("bob", 200, T0), ("bob", 401, T1), ("gone", 201, T1)],
                                "username string, status_code int, created_at timestamp")

    def review(members):
        return access_review(users, spark.createDataFrame(members, "username string, group_name string"), log).collect()

    found = review(MEMBERS)
    at = {name: time.timestamp() for name, time in (("bob", T0), ("gone", T1))}
    assert {(r.username, r.group_name, r.finding, r.role, r.last_active and r.last_active.timestamp()) for r in found} == {
        ("ann", "admins", "missing", "admin", None), ("bob", "analysts", "missing", "analyst", at["bob"]),
        ("bob", "admins", "excess", "analyst", at["bob"]), ("cy", "analysts", "excess", "Analyst", None),
        ("gone", "analysts", "excess", None, at["gone"])}
    excess = {(r.username, r.group_name) for r in found if r.finding == "excess"}
    repaired = [m for m in MEMBERS if m not in excess] + [(r.username, r.group_name) for r in found if r.finding == "missing"]
    assert review(repaired) == []
    assert len(review([("nobody", group) for group in ROLE_GROUPS.values()])) == 3 + 3


def test_retention_counts_each_customer_once_a_month(spark):
    made = orders(spark, [
        (1, 1, "Pen", 1, "5.00", "2023-12-30"), (2, 1, "Pen", 1, "7.00", "2024-02-01"), (3, 1, "Ink", 1, "1.50", "2024-02-29"),
        (4, 2, "Pen", 1, "2.00", "2023-12-01"), (5, 3, "Pen", 1, "4.00", "2024-02-02"), (6, 3, "Pen", 1, "9.00", None)])
    december, february = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    found = {tuple(r)[:5]: float(r.revenue) for r in customer_retention(made).collect()}
    assert found == {(december, 0, 2, 2, 1.0): 7.0, (december, 2, 2, 1, 0.5): 8.5, (february, 0, 1, 1, 1.0): 4.0}
    assert customer_retention(made.limit(0)).isEmpty()
