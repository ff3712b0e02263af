"""The source database's sample data through the whole cleansing, mart and report chain."""

import datetime as dt
from decimal import Decimal

import pytest

from frames import SAMPLE_CUSTOMERS, SAMPLE_ORDERS, customers, orders
from ledgerline.operators import cleanse, marts, reports
from ledgerline.operators.governance import governed_view

AT = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sample(spark):
    raw_c = customers(spark, SAMPLE_CUSTOMERS)
    raw_o = orders(spark, SAMPLE_ORDERS)
    silver_c = cleanse.silver_customers(raw_c)
    silver_o = cleanse.silver_orders(raw_o, silver_c)
    return raw_c, raw_o, silver_c, silver_o


def test_silver_and_quarantine(sample):
    raw_c, raw_o, silver_c, silver_o = sample
    assert sorted(r.customer_id for r in silver_c.collect()) == [1, 2, 3, 4, 5]
    assert silver_o.count() == 8
    q = {r.customer_id: r._quarantine_reason for r in cleanse.quarantine_customers(raw_c, AT).collect()}
    assert q == {6: "email_invalid_format", 7: "email_null"}
    assert cleanse.quarantine_orders(raw_o, silver_c, AT).count() == 0


def test_marts(sample):
    _, _, silver_c, silver_o = sample
    sales = {r.customer_id: (r.total_revenue, r.order_count, r.avg_order_value)
             for r in marts.customer_sales(silver_o, silver_c, AT).collect()}
    assert sales == {2: (Decimal("1900.00"), 2, 950.0), 1: (Decimal("1240.00"), 2, 620.0),
                     3: (Decimal("675.00"), 2, 337.5), 4: (Decimal("450.00"), 1, 450.0),
                     5: (Decimal("300.00"), 1, 300.0)}
    cities = {r.city: r.revenue for r in marts.city_revenue(silver_o, silver_c, AT).collect()}
    assert cities == {"Mumbai": Decimal("1900.00"), "Chennai": Decimal("1240.00"), "Bangalore": Decimal("675.00"),
                      "Delhi": Decimal("450.00"), "Hyderabad": Decimal("300.00")}
    daily = marts.daily_revenue(silver_o, AT)
    assert daily.count() == 8 and {r.order_count for r in daily.collect()} == {1}


def test_totals_three_meanings_of_customers(sample):
    raw_c, raw_o, silver_c, silver_o = sample
    daily = marts.daily_revenue(silver_o, AT)
    sales = marts.customer_sales(silver_o, silver_c, AT)
    kpi = reports.kpi_summary(daily, silver_c).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.total_customers) == (Decimal("4565.00"), 8, 5)
    src = reports.source_totals(raw_c, raw_o).first()
    assert (src.total_revenue, src.total_orders, src.total_customers) == (Decimal("4565.00"), 8, 7)
    assert reports.bi_sales_measures(daily, sales).first().buying_customers == 5
    q = reports.failed_records_total(cleanse.quarantine_customers(raw_c, AT),
                                     cleanse.quarantine_orders(raw_o, silver_c, AT)).first()
    assert q.failed_records == 2


def test_analyst_view(sample):
    _, _, silver_c, _ = sample
    rows = sorted(governed_view(silver_c, ["analysts"]).collect(), key=lambda r: r.customer_id)
    assert [r.customer_id for r in rows] == [1, 3, 5]
    assert {r.email for r in rows} == {"***@example.com"}
    assert [r.phone for r in rows] == ["******0001", "******0003", "******0005"]
    assert governed_view(silver_c, ["admins"]).count() == 5


def test_empty_inputs_give_zero_or_null_figures(spark, sample):
    _, _, silver_c, silver_o = sample
    empty_o = silver_o.limit(0)
    daily = marts.daily_revenue(empty_o, AT)
    kpi = reports.kpi_summary(daily, silver_c.limit(0)).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.total_customers) == (Decimal("0.00"), 0, 0)
    bi = reports.bi_sales_measures(daily, marts.customer_sales(empty_o, silver_c, AT)).first()
    assert (bi.total_revenue, bi.total_orders, bi.buying_customers) == (None, None, 0)
    dash = reports.dashboard_metrics(silver_c.limit(0), empty_o).first()
    assert dash.top_customers == [] and dash.revenue_by_city == []
    counts = {r.source: r.failed_records for r in reports.quarantine_counts(
        {"customers_quarantine": silver_c.limit(0), "orders_quarantine": empty_o}).collect()}
    assert counts == {"customers_quarantine": 0, "orders_quarantine": 0}
