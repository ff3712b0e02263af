"""Edge cases of standardization, the e-mail rule, versioning and order checks."""

import datetime as dt

from frames import T0, T1, customers, orders
from ledgerline.operators import cleanse
from ledgerline.operators.dedupe import latest_customer_versions
from pyspark.sql import functions as F

AT = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def test_title_case_splits_on_spaces_only(spark):
    df = customers(spark, [(1, " o'NEIL mary-jane ", "  A@B.COM ", "+91 (900) 123-4567", "\tnew DELHI")])
    r = cleanse.standardize_customers(df).first()
    assert r.name == "O'neil Mary-jane"
    assert r.email == "a@b.com"
    assert r.phone == "919001234567"
    assert r.city == "\tnew Delhi"


def test_standardizing_twice_changes_nothing(spark):
    df = customers(spark, [(1, "  ZED  zoe ", " X@Y.ORG", "abc", "  "), (2, None, None, None, None)])
    once = cleanse.standardize_customers(df)
    assert sorted(once.collect()) == sorted(cleanse.standardize_customers(once).collect())


def test_email_rule(spark):
    emails = ["alice@example.com", None, "frank-invalid-email", "a@b", "", "a@b.co\n", "a@b.co\n\n", "a@@b.com",
              "A.B+c@Sub.Example.ORG"]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = {r.email: r.is_valid for r in df.withColumn("is_valid", cleanse.is_valid_email("email")).collect()}
    assert got == {"alice@example.com": True, None: False, "frank-invalid-email": False, "a@b": False, "": False,
                   "a@b.co\n": True, "a@b.co\n\n": False, "a@@b.com": False, "A.B+c@Sub.Example.ORG": True}


def test_newest_version_wins_and_hides_older_valid_one(spark):
    df = customers(spark, [(1, "Old", "ok@example.com", "1", "Chennai")], T0).unionByName(
        customers(spark, [(1, "New", "broken", "1", "Chennai")], T1))
    assert cleanse.silver_customers(df).count() == 0
    q = cleanse.quarantine_customers(df, AT).first()
    assert (q.name, q._quarantine_reason) == ("New", "email_invalid_format")


def test_null_ids_form_one_group_and_ties_break_on_columns(spark):
    df = customers(spark, [(None, "b", "b@x.com", "1", "X"), (None, "a", "a@x.com", "1", "X"),
                           (5, "z", "z@x.com", "1", None), (5, "y", None, "1", None), (5, "y", None, "1", None)])
    latest = {(r.customer_id, r.name) for r in latest_customer_versions(df).collect()}
    assert latest == {(None, "a"), (5, "y")}
    q = {r.customer_id: r._quarantine_reason for r in cleanse.quarantine_customers(df, AT).collect()}
    assert q == {None: "customer_id_null", 5: "email_null"}


def test_empty_city_becomes_unknown_only_in_silver(spark):
    df = customers(spark, [(1, "A", "a@x.com", "1", "   "), (2, "B", "b@x.com", "1", None)])
    assert {r.city for r in cleanse.silver_customers(df).collect()} == {"Unknown"}


def test_order_rules_in_order_and_split_is_complete(spark):
    cust = cleanse.silver_customers(customers(spark, [(1, "A", "a@x.com", "1", "C")]))
    raw = orders(spark, [(1, 1, " p ", 1, "10", "2024-01-01"), (2, 1, "p", 1, "0", None),
                         (3, 1, "p", 0, "-5", None), (4, 1, "p", None, "5", None), (5, 99, "p", 1, "5", None),
                         (6, None, "p", 1, "5", None), (7, 1, None, 1, None, None), (None, 1, None, 2, "3", None)])
    classified = cleanse.classify_orders(raw, cust)
    got = {r.order_id: r._quarantine_reason for r in classified.collect()}
    assert got == {1: None, 2: "amount_not_positive", 3: "amount_not_positive", 4: "quantity_not_positive",
                   5: "customer_id_not_found", 6: "customer_id_not_found", 7: "amount_not_positive", None: None}
    kept = cleanse.silver_orders(raw, cust)
    assert kept.filter(F.col("order_id") == 1).first().product_name == "p"
    assert kept.count() + cleanse.quarantine_orders(raw, cust, AT).count() == 8


def test_many_reference_keys_are_not_sent_through_the_driver(spark, scratch, capsys):
    from ledgerline.operators.joins import flag_reference
    spark.range(1_000_000).selectExpr("id AS customer_id").write.parquet(f"{scratch}/customers")
    spark.range(0, 4_000_000, 40).selectExpr("id AS order_id", "id AS customer_id").write.parquet(f"{scratch}/orders")
    flagged = flag_reference(spark.read.parquet(f"{scratch}/orders"), spark.read.parquet(f"{scratch}/customers"), "customer_id", "known")
    flagged.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert flagged.where("known").count() == 25_000 and flagged.count() == 100_000
