"""Nightly counts, merged customers and carried changes against plain definitions, on rows made up for the tests."""

import datetime as dt
import statistics

from frames import customers, orders
from jobs import job
from ledgerline.operators import cleanse, history, marts, people
from ledgerline.plans import history as plans
from ledgerline.plans import api, runs
from ledgerline.sources.files import load_table
from ledgerline.sources.tables import Tables

NIGHTS = [dt.datetime(2024, 6, n, 2, tzinfo=dt.timezone.utc) for n in (1, 2, 4, 5)]


def extracts(spark):
    """Customers lose and regain their e-mail and move; orders change hands, amount and date."""
    people_by_night = [
        [(1, "A", "a@x.com", "1", "Rome"), (2, "B", "b@x.com", "2", None), (3, "C", "bad", "3", "Oslo"), (None, "N", "n@x.com", "", "Rome")],
        [(1, "A", "bad", "1", "Rome"), (3, "C", "c@x.com", "3", "Oslo")],
        [(1, "A", "a@x.com", "1", "Pune"), (2, "B", "b@x.com", "2", "Pune"), (2, "B", "b@x.com", "2", "Pune")],
        [(2, "B", None, "2", "Pune")]]
    orders_by_night = [
        [(1, 1, "p", 1, "10", "2024-05-01"), (2, 2, "p", 1, "10", "2024-05-02"), (3, 3, "p", 1, "10", None), (4, 9, "p", 1, "1", None)],
        [(1, 1, "p", 1, "12", "2024-05-01"), (None, 2, "p", 1, "5", "2024-05-03"), (5, 3, "p", 0, "5", "2024-05-03")],
        [(2, 1, "p", 1, "10", "2024-05-04"), (5, 3, "p", 2, "5", "2024-05-03")],
        [(3, 3, "p", 1, "-1", None)]]
    c, o = customers(spark, []), orders(spark, [])
    for night, new_people, new_orders in zip(NIGHTS, people_by_night, orders_by_night):
        c, o = c.unionByName(customers(spark, new_people, night)), o.unionByName(orders(spark, new_orders, night))
    return c, o


def counted_by_a_run(c, o, at):
    """Row counts of the nine tables, built from the extracts until one night."""
    good = cleanse.silver_customers(c)
    classified = cleanse.classify_orders(o, good)
    kept = cleanse.kept(classified)
    tables = [c, o, good, cleanse.quarantine_customers(c, at), kept, cleanse.rejected(classified, at),
              marts.customer_sales(kept, good, at), marts.city_revenue(kept, good, at), marts.daily_revenue(kept, at)]
    counted = runs.mon.audit_row_counts(list(zip(runs.mon.AUDITED_TABLES, tables)), None, at)
    return {r.table_name: r.row_count for r in counted.collect()}


def test_nightly_counts_equal_a_run_on_each_night(spark, scratch):
    c, o = extracts(spark)
    found = history.nightly_anomalies(history.nightly_row_counts(c, o), threshold=1.1).collect()
    counts = {(r.night, r.table_name): r for r in found}
    past = {name: [] for name in runs.mon.AUDITED_TABLES}
    for night in NIGHTS:
        until = c._ingested_at <= night
        for name, n in counted_by_a_run(c.where(until), o.where(o._ingested_at <= night), night).items():
            past[name].append(n)
            row, deviation = counts.pop((night.date(), name)), statistics.stdev(past[name]) if len(past[name]) > 1 else 0
            z = abs(n - statistics.mean(past[name])) / deviation if deviation else 0
            assert (row.row_count, round(row.z_score, 9), row.is_anomaly) == (n, round(z, 9), z > 1.1), (night, name)
    assert not counts


def test_backfill_adds_only_nights_that_are_missing(spark, scratch):
    c, o = extracts(spark)
    for n, part in enumerate(("first", "all")):
        for name, rows in (("customers_raw", c), ("orders_raw", o)):
            (rows.where(rows._ingested_at <= NIGHTS[1]) if part == "first" else rows).write.parquet(f"{scratch}/{part}/{name}.parquet")
        for _ in range(2):
            plans.nightly_history_backfill(spark, f"{scratch}/{part}", state_dir=f"{scratch}/state")
        tables = Tables(spark, f"{scratch}/state")
        assert tables.read(runs.AUDIT_LOG).count() == 9 * (2, 4)[n] and tables.read(runs.PREDICTIONS).count() == (2, 4)[n]
    times = [r[0] for r in tables.read(runs.PREDICTIONS).select("predicted_at").distinct().collect()]
    assert len(times) == 4


def test_merged_customers_keep_revenue_and_orders(spark):
    c = customers(spark, [(1, "A", "a@x.com", "1", "Rome"), (2, "B", "a@x.com", "2", "Rome"), (3, "C", "c@x.com", "3", "Rome"), (7, "D", "a@x.com", "", "Rome")])
    o = orders(spark, [(1, 2, "p", 1, "10", None), (2, 2, "p", 1, "5", None), (None, 2, "p", 1, "1", None), (3, 3, "p", 1, "7", None), (4, 1, "p", 1, "2", None)])
    duplicates = people.duplicate_customers(c)
    assert sorted((r[0], r[1], r[2], str(r[3])) for r in people.moved_totals(o, duplicates).collect()) == [(2, 1, 3, "16.00"), (7, 1, 0, "0.00")]
    moved = people.move_orders(o, duplicates)
    assert sorted((r.order_id or 0, r.customer_id) for r in moved.collect()) == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 1)]


def test_changes_carried_to_the_mart_add_up_to_its_growth(spark, small_dir, scratch):
    changed = job("api_writes_to_marts")(spark, small_dir, state_dir=scratch)
    tables = Tables(spark, scratch)
    revenue = lambda rows: sum(r.total_revenue for r in rows.collect())
    before, after = tables.read("api.sales_before"), tables.read("gold.customer_sales")
    assert sum(r.revenue_change for r in changed.collect()) == revenue(after) - revenue(before) > 0
    assert before.join(after, "customer_id", "left_anti").isEmpty()
    accepted = tables.read(api.OUTCOMES).where("order_id IS NOT NULL").count()
    assert tables.read(api.ORDERS).count() == load_table(spark, small_dir, "orders_raw").select("order_id").dropna().distinct().count() + accepted
