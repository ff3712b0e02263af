"""Anomaly z-scores, risk bands, pass rates and incidents on small histories."""

import datetime as dt

import pytest

from ledgerline.operators import monitoring as mon
from ledgerline.operators import quality as q

AT = dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)


def audit(spark, counts, table="silver.orders", catalog="c1"):
    rows = [(catalog, f"2024-01-{i + 1:02d}T02:00:00", "svc", table, n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "catalog string, audit_ts string, run_user string, table_name string, "
                                       "row_count bigint")


def report(spark, statuses, catalog="c1", run_ts="2024-01-05T02:10:00.5"):
    rows = [(catalog, f"check_{i}", "orders", 0 if s == "PASS" else 3, s, "critical", run_ts)
            for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, "catalog string, check_name string, entity string, failed_records bigint, "
                                       "status string, severity string, run_ts string")


@pytest.mark.parametrize("counts,z,anomaly", [([10], 0.0, False), ([7, 7, 7], 0.0, False),
                                              ([10, 10, 10, 10, 1000], 1.789, False),
                                              ([10, 10, 10, 10, 10, 1000], 2.041, True)])
def test_z_scores(spark, counts, z, anomaly):
    r = mon.row_count_anomalies(audit(spark, counts)).first()
    assert round(r.z_score, 3) == z and r.is_anomaly is anomaly


@pytest.mark.parametrize("a,f,score,level", [(0, 1, 20, "LOW"), (1, 0, 30, "LOW"), (0, 2, 40, "MEDIUM"),
                                             (1, 1, 50, "MEDIUM"), (2, 0, 60, "MEDIUM"), (1, 2, 70, "HIGH"),
                                             (2, 4, 100, "HIGH")])
def test_risk_bands(spark, a, f, score, level):
    from pyspark.sql import functions as F
    r = spark.range(1).select(mon.risk_score(F.lit(a), F.lit(f)).alias("s")).select(
        "s", mon.risk_level(F.col("s")).alias("l")).first()
    assert (r.s, r.l) == (score, level)


def test_pass_rate_zero_is_reported_as_zero(spark):
    r = mon.dq_pass_rate(report(spark, ["FAIL", "FAIL"]), audit(spark, [1])).first()
    assert (r.dq_pass_rate, r.dq_fail_count) == (0.0, 2)


def test_catalog_without_report_passes(spark):
    empty = report(spark, ["PASS"]).limit(0)
    r = mon.dq_pass_rate(empty, audit(spark, [1], catalog="c9")).first()
    assert (r.catalog, r.dq_pass_rate, r.dq_fail_count) == ("c9", 100.0, 0)


def test_only_the_newest_report_counts(spark):
    hist = report(spark, ["FAIL", "FAIL"], run_ts="2024-01-01T02:00:00").unionByName(
        report(spark, ["PASS", "FAIL", "PASS", "PASS"], run_ts="2024-01-02T02:00:00.123"))
    r = q.dq_pass_ratio(hist).first()
    assert (r.checks, r.pass_ratio) == (4, 0.75)


def test_recommendation_text_and_incidents(spark):
    hist = audit(spark, [10, 10, 10, 10, 10, 1000])
    rep = report(spark, ["FAIL", "PASS", "FAIL"])
    p = mon.health_prediction(hist, rep, AT).first()
    assert p.risk_score == 70.0 and p.risk_level == "HIGH"
    assert p.recommendation == ("Immediate attention required. Anomalies: silver.orders: count=1000 z=2.04. "
                                "2 DQ check(s) failing.")
    preds = spark.createDataFrame([("c1", AT, 70.0, "HIGH", 33.3, 1, 2, p.recommendation)],
                                  "catalog string, predicted_at timestamp, risk_score double, risk_level string, "
                                  "dq_pass_rate double, anomaly_count int, dq_fail_count int, recommendation string")
    empty = spark.createDataFrame([], "catalog string, incident_id bigint")
    new = sorted(mon.incident_log(rep, preds, empty, AT).collect(), key=lambda r: r.incident_id)
    assert [(r.incident_id, r.severity, r.source) for r in new] == [(1, "CRITICAL", "DataQuality"),
                                                                     (2, "HIGH", "PredictiveMaintenance")]
    assert new[0].title == "2 data quality check(s) failed"
    assert new[0].detail == "check_0 failed (3 records); check_2 failed (3 records)"
    assert new[1].title == "Pipeline health risk score is 70/100"


def test_low_risk_text_and_quality_gate(spark):
    p = mon.health_prediction(audit(spark, [5, 5]), report(spark, ["PASS"]), AT).first()
    assert p.recommendation == "Pipeline health is normal. No action required."
    rep = q.quality_report([("x_check", "orders", spark.range(1).selectExpr("7L as failed_records"))], AT)
    with pytest.raises(q.QualityGateError, match="x_check"):
        q.quality_gate(rep)
    assert q.quality_gate(rep, fail_on_critical=False).count() == 1
