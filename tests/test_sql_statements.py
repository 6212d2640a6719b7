"""Each job that has a SQL statement of its result matches it in DuckDB."""

import decimal
import os

import duckdb
import pytest

from driftflow.plans import monitoring, payments, state

CASES = {
    "hot_customer_keys": (monitoring.hot_customer_keys, monitoring.HOT_CUSTOMER_KEYS_SQL),
    "change_counts_by_operation": (monitoring.change_counts_by_operation,
                                   monitoring.CHANGE_COUNTS_BY_OPERATION_SQL),
    "sequence_text_order_mismatch": (monitoring.sequence_text_order_mismatch,
                                     monitoring.SEQUENCE_TEXT_ORDER_MISMATCH_SQL),
    "dedup_change_log": (monitoring.dedup_change_log, monitoring.DEDUP_CHANGE_LOG_SQL),
    "late_changes": (monitoring.late_changes, monitoring.LATE_CHANGES_SQL),
    "landing_file_stats": (monitoring.landing_file_stats, monitoring.LANDING_FILE_STATS_SQL),
    "redelivered_lines": (monitoring.redelivered_lines, monitoring.REDELIVERED_LINES_SQL),
    "customer_rejects_quarantine": (monitoring.customer_rejects_quarantine,
                                    monitoring.CUSTOMER_REJECTS_QUARANTINE_SQL),
    "corrupt_lines_quarantine": (monitoring.corrupt_lines_quarantine,
                                 monitoring.CORRUPT_LINES_QUARANTINE_SQL),
    "format_operation_timestamp": (monitoring.format_operation_timestamp,
                                   monitoring.FORMAT_OPERATION_TIMESTAMP_SQL),
    "parse_customer_key": (monitoring.parse_customer_key, monitoring.PARSE_CUSTOMER_KEY_SQL),
    "customer_state_scan": (state.customer_state_scan, state.CUSTOMER_STATE_SCAN_SQL),
    "project_customer_keys": (state.project_customer_keys, state.PROJECT_CUSTOMER_KEYS_SQL),
    "current_versions": (state.current_versions, state.CURRENT_VERSIONS_SQL),
    "sql_projection": (state.sql_projection, state.SQL_PROJECTION_SQL),
    "key_high_water_mark": (state.key_high_water_mark, state.KEY_HIGH_WATER_MARK_SQL),
    "sample_customer_keys": (state.sample_customer_keys, state.SAMPLE_CUSTOMER_KEYS_SQL),
    "payment_latest_by_intent": (payments.payment_latest_by_intent,
                                 payments.PAYMENT_LATEST_BY_INTENT_SQL),
    "payment_status_history": (payments.payment_status_history,
                               payments.PAYMENT_STATUS_HISTORY_SQL),
    "payment_products_flatten": (payments.payment_products_flatten,
                                 payments.PAYMENT_PRODUCTS_FLATTEN_SQL),
    "payment_corrupt_lines": (payments.payment_corrupt_lines, payments.PAYMENT_CORRUPT_LINES_SQL),
    "stream_table_scan": (state.stream_table_scan, state.STREAM_TABLE_SCAN_SQL),
    "customers_by_country_month": (state.customers_by_country_month, state.CUSTOMERS_BY_COUNTRY_MONTH_SQL),
    "format_customer_keys": (state.format_customer_keys, state.FORMAT_CUSTOMER_KEYS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    df = job(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    cursor = con.execute(sql)
    assert [d[0] for d in cursor.description] == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in cursor.fetchall()), key=repr)
    assert got == want
