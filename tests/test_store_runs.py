"""Stored tables, reruns without double history, the nightly run and the incremental merge."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from frames import SAMPLE_CUSTOMERS, SAMPLE_ORDERS, T0, T1, customers, orders
from ledgerline.operators import cleanse
from ledgerline.plans import runs
from ledgerline.session import materialize
from ledgerline.sources.files import source_extract
from ledgerline.sources.jdbc import with_retries
from ledgerline.sources.tables import RunInProgressError, Tables

AT = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def test_replaced_and_missing_tables(spark, scratch):
    tables = Tables(spark, scratch)
    tables.replace(spark.range(3), "gold.t")
    tables.replace(materialize(tables.read("gold.t").filter("id > 0").selectExpr("id", "'new' AS note")), "gold.t")
    assert sorted(map(tuple, tables.read("gold.t").collect())) == [(1, "new"), (2, "new")]
    assert not tables.exists("gold.missing")
    assert tables.read("gold.missing", "id long").count() == 0
    with pytest.raises(AnalysisException):
        tables.read("gold.missing")
    tables.ensure("gold.t", "other int")
    tables.ensure("gold.empty", "n int")
    assert tables.read("gold.t").count() == 2 and tables.read("gold.empty").columns == ["n"]


def test_history_rerun_replaces_its_rows_and_accepts_new_columns(spark, scratch):
    tables = Tables(spark, scratch)
    tables.write_run(spark.createDataFrame([(1, "a")], "n int, s string"), "gold.h", "r1")
    tables.write_run(spark.createDataFrame([(2, "b")], "n int, s string"), "gold.h", "r2")
    tables.write_run(spark.createDataFrame([(3, "c")], "n int, s string"), "gold.h", "r2")
    assert sorted(r.n for r in tables.read("gold.h").collect()) == [1, 3]
    for wrong in ("s string, n int, extra int", "s string, n string"):
        with pytest.raises(ValueError):
            tables.write_run(spark.createDataFrame([], wrong), "gold.h", "r3", new_columns="extra" not in wrong)
    tables.write_run(spark.createDataFrame([("x", 4, 1)], "s string, n int, extra int"), "gold.h", "r3", new_columns=True)
    assert {r.n: r.extra for r in tables.read("gold.h").collect()} == {1: None, 3: None, 4: 1}
    tables.write_run(spark.createDataFrame([], "n int, s string"), "gold.h", "r1")
    assert sorted(r.n for r in tables.read("gold.h").collect()) == [3, 4]
    assert [r.n for r in tables.other_runs("gold.h", "r2", "n int").collect()] == [4]


def test_one_run_at_a_time(spark, scratch):
    tables = Tables(spark, scratch)
    with tables.single_run("night-1"):
        for other in ("night-1", "night-2"):
            with pytest.raises(RunInProgressError):
                with tables.single_run(other):
                    pass
    (Path(scratch) / "_RUNNING").write_text("")  # as a killed run leaves it
    with pytest.raises(RunInProgressError):
        with tables.single_run("night-1"):
            pass
    with tables.single_run("night-1", take_over=True):
        pass
    with tables.single_run("night-2"):
        pass


def files(tables, name):
    return {str(f): f.stat().st_mtime_ns for f in Path(tables.path(name)).rglob("part-*")}


def test_upsert_rewrites_only_changed_ranges(spark, scratch):
    tables = Tables(spark, scratch, keys_per_range=10)
    rows = lambda *pairs: spark.createDataFrame(pairs, "id long, v string")
    tables.upsert(rows(*[(i, "old") for i in range(40)], (None, "old")), "silver.t", "id", "1")
    before = files(tables, "silver.t")
    for run in ("2", "2"):
        tables.upsert(rows((12, "new"), (55, "new"), (None, "new")), "silver.t", "id", run)
    tables.upsert(rows((12, "never")), "silver.t", "id", "1")  # this run had ended
    after = files(tables, "silver.t")
    kept = {f for f in before if "_range=1/" not in f and "HIVE_DEFAULT" not in f}
    assert len(kept) >= 3 and all(after[f] == before[f] for f in kept)
    assert not (before.keys() - kept) & after.keys()
    assert {r.id: r.v for r in tables.read("silver.t").collect()} == {
        i: "new" if i in (12, 55, None) else "old" for i in [*range(40), 55, None]}


def test_clean_rerun_of_a_failed_night_leaves_no_incident(spark, scratch, monkeypatch):
    tables = Tables(spark, scratch)
    source = source_extract(customers(spark, SAMPLE_CUSTOMERS)), source_extract(orders(spark, SAMPLE_ORDERS))
    report = runs.q.data_quality_report
    fails = lambda c, o, at: report(c, o, at).withColumn("status", F.lit("FAIL")).withColumn("failed_records", F.lit(3).cast("long"))
    monkeypatch.setattr(runs.q, "data_quality_report", fails)
    with pytest.raises(Exception, match="(?i)quality|critical"):
        runs.run_pipeline(tables, *source, AT, "c1")
    assert tables.read(runs.INCIDENTS).count() > 0
    monkeypatch.undo()
    summary = runs.run_pipeline(tables, *source, AT, "c1").first()
    assert (summary.incidents_raised, summary.status) == (0, "HEALTHY")
    assert tables.read(runs.INCIDENTS).count() == 0


def test_retries_wait_between_attempts():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("connection reset")
        return "done"

    assert with_retries(flaky, 2, 30, sleep=waits.append) == "done"
    assert waits == [30, 30]
    with pytest.raises(OSError):
        with_retries(lambda: (_ for _ in ()).throw(OSError("down")), 2, 30, sleep=waits.append)


def test_nightly_run_twice_keeps_one_history(spark, scratch):
    tables = Tables(spark, scratch)
    src_c = source_extract(customers(spark, SAMPLE_CUSTOMERS))
    src_o = source_extract(orders(spark, SAMPLE_ORDERS))
    s = runs.run_pipeline(tables, src_c, src_o, AT, "c1").first()
    assert (s.risk_level, s.risk_score, s.dq_pass_rate, s.incidents_raised, s.status) == ("LOW", 0, 100.0, 0, "HEALTHY")
    counts = {r.table_name: r.row_count for r in tables.read(runs.AUDIT_LOG).collect()}
    assert [counts[t] for t in runs.mon.AUDITED_TABLES] == [7, 8, 5, 2, 8, 0, 5, 5, 8]
    runs.run_pipeline(tables, src_c, src_o, AT, "c1")
    assert tables.read(runs.AUDIT_LOG).count() == 9
    later = AT + dt.timedelta(days=1)
    runs.run_pipeline(tables, src_c, src_o, later, "c1")
    assert tables.read(runs.AUDIT_LOG).count() == 18
    assert tables.read(runs.PREDICTIONS).count() == 2


def test_incremental_merge_equals_full_rebuild_and_resumes(spark, scratch):
    cust = cleanse.silver_customers(customers(spark, SAMPLE_CUSTOMERS))
    first = orders(spark, [(1, 1, "A", 1, "10", "2024-01-01"), (2, 1, "B", 1, "0", "2024-01-01"),
                           (3, 9, "C", 1, "5", None)], T0)
    second = orders(spark, [(1, 1, "A", 0, "10", "2024-01-01"), (2, 1, "B", 1, "4", "2024-01-01"),
                            (None, 1, "N", 1, "1", None)], T1)
    raw = first.unionByName(second)
    tables = Tables(spark, scratch)
    runs.merge_order_extracts(tables, first, cust, AT, extracts_per_merge=1)
    out = runs.merge_order_extracts(tables, raw, cust, AT, extracts_per_merge=1)
    want = cleanse.silver_orders(raw, cust)
    assert sorted(out.collect(), key=repr) == sorted(want.collect(), key=repr)
    q = {r.order_id: r._quarantine_reason for r in runs.stored_quarantine(tables).collect()}
    assert q == {1: "quantity_not_positive", 3: "customer_id_not_found"}
    assert tables.read(runs.EXTRACT_LEDGER).count() == 2


def test_jobs_go_on_in_their_folder_without_repeating_work(spark, small_dir, scratch):
    later = lambda days: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)
    for at, n_runs in ((later(0), 1), (later(1), 2)):
        runs.retail_daily_run(spark, small_dir, at=at, state_dir=f"{scratch}/nightly")
        stored = Tables(spark, f"{scratch}/nightly").read(runs.AUDIT_LOG)
        assert stored.where(F.col("audit_ts") >= later(0)).count() == 9 * n_runs
    first = runs.silver_orders_incremental(spark, small_dir, extracts_per_merge=400, state_dir=f"{scratch}/orders")
    tables = Tables(spark, f"{scratch}/orders")
    before, rows = files(tables, runs.CLASSIFIED_ORDERS), sorted(first.collect(), key=repr)
    again = runs.silver_orders_incremental(spark, small_dir, state_dir=f"{scratch}/orders")
    assert sorted(again.collect(), key=repr) == rows and files(tables, runs.CLASSIFIED_ORDERS) == before
