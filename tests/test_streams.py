"""Streaming jobs equal their batch definitions and resume from their checkpoints."""

import datetime as dt
import shutil

import pytest

from frames import SAMPLE_CUSTOMERS, T0, T1, customers, orders
from ledgerline.operators import cleanse
from ledgerline.operators.alerts import default_rules, metric_alerts
from ledgerline.plans import cleansing, streams
from ledgerline.plans.runs import stored_orders
from ledgerline.sources.files import load_table
from ledgerline.sources.tables import Tables
from ledgerline.streaming import alerts as alert_stream
from ledgerline.streaming import orders as order_stream


def test_order_stream_keeps_newest_version_across_batches_and_restarts(spark, scratch):
    cust = cleanse.silver_customers(customers(spark, SAMPLE_CUSTOMERS))
    newer = orders(spark, [(1, 1, "A", 2, "20", "2024-01-01"), (2, 2, "B", 1, "5", "2024-01-02")], T1)
    older = orders(spark, [(1, 1, "A", 1, "10", "2024-01-01"), (3, 9, "C", 1, "5", None)], T0)
    src = f"{scratch}/landing"
    newer.coalesce(1).write.parquet(f"{src}/part=1")
    tables = Tables(spark, f"{scratch}/tables")
    q = order_stream.start_orders_stream(spark, f"{src}/part=1", newer.schema, cust, tables)
    q.awaitTermination()
    older.coalesce(1).write.mode("append").parquet(f"{src}/part=1")
    q = order_stream.start_orders_stream(spark, f"{src}/part=1", newer.schema, cust, tables)
    q.awaitTermination()
    got = sorted(stored_orders(tables).collect(), key=repr)
    assert got == sorted(cleanse.silver_orders(newer.unionByName(older), cust).collect(), key=repr)
    assert {r.order_id: r.quantity for r in got} == {1: 2, 2: 1}


def test_alert_stream_drops_late_samples_and_matches_batch(spark, scratch):
    base = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)

    def sample(minute, value, late_hours=0.0):
        ts = base + dt.timedelta(minutes=minute)
        return ("db1", "connection_failed", ts, value, ts + dt.timedelta(hours=late_hours, seconds=30))

    rows = [sample(m, 1.0) for m in range(0, 40)] + [sample(41, 50.0, late_hours=8), sample(3, 1.0),
                                                      sample(600, 9.0)]
    schema = "resource string, metric_name string, ts timestamp, value double, arrived_at timestamp"
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.parquet(f"{scratch}/metrics")
    rules = default_rules(spark)
    tables = Tables(spark, f"{scratch}/tables")
    alert_stream.start_alert_stream(spark, f"{scratch}/metrics", df.schema, rules, tables).awaitTermination()
    emitted = tables.read(alert_stream.ALERTS)
    want = metric_alerts(alert_stream.counted_samples(df), rules).collect()
    passed = base + dt.timedelta(minutes=600 - 7 * 60, seconds=30)  # the last sample arrived half a minute late
    is_open = lambda r: r.window_end.replace(tzinfo=dt.timezone.utc) > passed
    assert sorted(emitted.collect()) == sorted(r for r in want if not is_open(r)) != []
    assert sorted(alert_stream.open_windows(tables, rules).collect()) == sorted(r for r in want if is_open(r)) != []
    assert all(r.value <= 15 for r in want)


def test_alert_stream_neither_loses_nor_repeats_after_a_stop(spark, scratch):
    base = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    schema = "resource string, metric_name string, ts timestamp, value double, arrived_at timestamp"
    times = [base + dt.timedelta(minutes=m) for m in range(0, 1800, 2)]
    df = spark.createDataFrame([("db1", "connection_failed", t, 4.0, t) for t in times], schema)
    rules = default_rules(spark)
    tables = Tables(spark, f"{scratch}/tables")
    for early in (True, False):
        half = df.where((df.ts < times[450]) == early)
        half.coalesce(1).write.mode("append").parquet(f"{scratch}/metrics")
        alert_stream.start_alert_stream(spark, f"{scratch}/metrics", df.schema, rules, tables).awaitTermination()
        # A batch that is repeated after a stop changes nothing.
        alert_stream.add_samples(tables, df.limit(1), rules, "batch000000000")
    emitted = tables.read(alert_stream.ALERTS)
    assert sorted(emitted.unionByName(alert_stream.open_windows(tables, rules)).collect()) == sorted(
        metric_alerts(df, rules).collect())


def test_a_late_arrival_closes_windows_and_no_rules_give_no_alerts(spark, scratch):
    base = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    minutes = lambda n: base + dt.timedelta(minutes=n)
    rows = [("db1", "connection_failed", minutes(m), 4.0, minutes(m)) for m in range(10)]
    late = ("db1", "connection_failed", minutes(11), 4.0, minutes(11 + 20 * 60))  # does not count, but shows how late it is
    df = spark.createDataFrame([*rows, late], "resource string, metric_name string, ts timestamp, value double, arrived_at timestamp")
    tables, rules = Tables(spark, f"{scratch}/tables"), default_rules(spark)
    alert_stream.add_samples(tables, df, rules, "1")
    assert tables.read(alert_stream.ALERTS).count() == metric_alerts(df.limit(10), rules).count() > 0
    assert alert_stream.open_windows(tables, rules).isEmpty()
    none = Tables(spark, f"{scratch}/none")
    alert_stream.add_samples(none, df, rules.limit(0), "1")
    assert none.read(alert_stream.ALERTS).isEmpty() and alert_stream.open_windows(none, rules.limit(0)).isEmpty()


def test_request_stream_takes_an_address_freed_before_a_restart(spark, scratch):
    at = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    made = {  # people, addresses and requests are made up for the test
        "customers_raw": customers(spark, [(1, "A", "a@x.com", "1", "Rome"), (2, "B", "b@x.com", "2", "Rome")]),
        "orders_raw": orders(spark, [(5, 1, "A", 1, "10", "2024-01-01")]),
        "app_users": spark.createDataFrame([(1, "admin", "admin", at)], "id bigint, username string, role string, created_at timestamp"),
        "activity_log": spark.createDataFrame([], "id bigint, username string, role string, action string, resource string, detail string, status_code int, created_at timestamp")}
    for name, rows in made.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    sent = [("PUT", "/customers/1", '{"email": "new@x.com"}'), ("POST", "/customers", '{"name": "C", "email": "a@x.com"}'),
            ("POST", "/customers", '{"name": "D", "email": "new@x.com"}')]
    for seq, (method, path, body) in enumerate(sent, 1):
        spark.createDataFrame([(seq, at, "admin", method, path, body, None)], "request_seq bigint, received_at timestamp, username string, method string, "
                              "path string, body string, login_ok boolean").write.mode("append").parquet(f"{scratch}/api_requests.parquet")
        if seq != 2:  # the second and third arrive together
            got = streams.api_writes_stream(spark, scratch, state_dir=f"{scratch}/state")
    assert sorted(map(tuple, got.collect())) == [(1, 200, 1, None), (2, 201, 3, None), (3, 409, None, None)]


@pytest.mark.parametrize("files", [None, 3])
def test_stream_jobs_read_tables_stored_as_a_file_or_a_folder(spark, small_dir, scratch, files):
    for name in ("customers_raw", "orders_raw", "resource_metrics", "alert_rules"):
        target = f"{scratch}/{name}.parquet"
        if files:
            load_table(spark, small_dir, name).repartition(files).write.parquet(target)
        else:
            shutil.copy(f"{small_dir}/{name}.parquet", target)
    streamed, cleansed = streams.silver_orders_stream(spark, scratch), cleansing.silver_orders(spark, scratch)
    assert streamed.count() == cleansed.count() > 0
    assert streamed.exceptAll(cleansed.select(streamed.columns)).isEmpty()
    assert streams.metric_alerts_stream(spark, scratch).count() > 0
