"""Name -> job lookup over the plan modules, for tests."""

from ledgerline.plans import alerts, api, cleansing, governance, history, monitoring, reporting, runs, streams

MODULES = (cleansing, reporting, governance, monitoring, api, alerts, runs, streams, history)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)


TABLES = ("customers_raw", "orders_raw", "app_users", "group_members", "activity_log", "api_requests",
          "resource_metrics", "alert_rules", "row_count_audit", "quality_report", "health_predictions", "incidents")
