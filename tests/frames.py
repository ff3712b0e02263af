"""Small hand-built inputs for tests."""

import datetime as dt
from decimal import Decimal

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 6, 1, tzinfo=UTC)
T1 = dt.datetime(2024, 6, 2, tzinfo=UTC)
CREATED = dt.datetime(2024, 5, 31, tzinfo=UTC)

CUSTOMER_SCHEMA = ("customer_id bigint, name string, email string, phone string, city string, created_at timestamp, "
                   "_ingested_at timestamp, _source_system string")
ORDER_SCHEMA = ("order_id bigint, customer_id bigint, product_name string, quantity int, amount decimal(12,2), "
                "order_date date, created_at timestamp, _ingested_at timestamp, _source_system string")

# The seven sample customers and eight sample orders of the source database.
SAMPLE_CUSTOMERS = [
    (1, "Alice Johnson", "alice@example.com", "9000000001", "Chennai"),
    (2, "Bob Smith", "bob@example.com", "9000000002", "Mumbai"),
    (3, "Carol White", "carol@example.com", "9000000003", "Bangalore"),
    (4, "David Lee", "david@example.com", "9000000004", "Delhi"),
    (5, "Eva Brown", "eva@example.com", "9000000005", "Hyderabad"),
    (6, "Frank Green", "frank-invalid-email", "9000000006", "Pune"),
    (7, "Grace Hall", None, "9000000007", "Chennai"),
]
SAMPLE_ORDERS = [
    (1, 1, "Laptop", 1, "1200.00", "2024-05-01"), (2, 1, "Mouse", 2, "40.00", "2024-05-03"),
    (3, 2, "Phone", 1, "800.00", "2024-05-05"), (4, 3, "Monitor", 2, "600.00", "2024-05-06"),
    (5, 3, "Keyboard", 1, "75.00", "2024-05-07"), (6, 4, "Tablet", 1, "450.00", "2024-05-09"),
    (7, 5, "Headphones", 3, "300.00", "2024-05-10"), (8, 2, "Laptop", 1, "1100.00", "2024-05-12"),
]


def customers(spark, rows, ingested=T0):
    return spark.createDataFrame([(*r, CREATED, ingested, "crm_primary") if len(r) == 5 else r for r in rows],
                                 CUSTOMER_SCHEMA)


def orders(spark, rows, ingested=T0):
    out = []
    for r in rows:
        if len(r) == 6:
            oid, cid, prod, qty, amount, day = r
            r = (oid, cid, prod, qty, None if amount is None else Decimal(amount),
                 None if day is None else dt.date.fromisoformat(day), CREATED, ingested, "crm_primary")
        out.append(r)
    return spark.createDataFrame(out, ORDER_SCHEMA)
