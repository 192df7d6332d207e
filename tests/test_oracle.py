"""Reports against DuckDB SQL statements of the same results over the same tables."""

import math

import duckdb
import pytest

from rillet.plans import deliveries, numbers, receipts, rides, store_sales, weather, words

def cold_spells(spark, data_dir):
    return weather.cold_spells(weather.readings(spark, data_dir))


CASES = [
    (store_sales.valid_transactions, store_sales.VALID_TRANSACTIONS_SQL),
    (store_sales.store_sales_job, store_sales.STORE_SALES_JOB_SQL),
    (store_sales.strict_vs_loose_diff, store_sales.STRICT_VS_LOOSE_DIFF_SQL),
    (store_sales.stores_below_mean_sales, store_sales.STORES_BELOW_MEAN_SALES_SQL),
    (store_sales.store_product_totals, store_sales.STORE_PRODUCT_TOTALS_SQL),
    (store_sales.product_line_counts, store_sales.PRODUCT_LINE_COUNTS_SQL),
    (store_sales.mean_qty_by_product, store_sales.MEAN_QTY_BY_PRODUCT_SQL),
    (store_sales.transaction_ingest_balance, store_sales.TRANSACTION_INGEST_BALANCE_SQL),
    (store_sales.store_output_row_counts, store_sales.STORE_OUTPUT_ROW_COUNTS_SQL),
    (store_sales.store_daily_sales, store_sales.STORE_DAILY_SALES_SQL),
    (store_sales.txn_lines_fingerprint, store_sales.TXN_LINES_FINGERPRINT_SQL),
    (store_sales.resent_transaction_lines, store_sales.RESENT_TRANSACTION_LINES_SQL),
    (receipts.products_bought_together, receipts.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (deliveries.delivery_reconciliation, deliveries.DELIVERY_RECONCILIATION_SQL),
    (deliveries.transaction_late_lines, deliveries.TRANSACTION_LATE_LINES_SQL),
    (rides.ride_redeliveries, rides.RIDE_REDELIVERIES_SQL),
    (weather.global_mean_temperature, weather.GLOBAL_MEAN_TEMPERATURE_SQL),
    (weather.monthly_mean_temperature, weather.MONTHLY_MEAN_TEMPERATURE_SQL),
    (weather.station_mean_temperature, weather.STATION_MEAN_TEMPERATURE_SQL),
    (weather.cold_days_job, weather.COLD_DAYS_JOB_SQL),
    (weather.cold_day_counts_by_month, weather.COLD_DAY_COUNTS_BY_MONTH_SQL),
    (cold_spells, weather.COLD_SPELLS_SQL),
    (numbers.route_parity, numbers.ROUTE_PARITY_SQL),
    (numbers.route_divisible, numbers.ROUTE_DIVISIBLE_SQL),
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.mean_word_length, words.MEAN_WORD_LENGTH_SQL),
    (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    (words.small_word_counts, words.SMALL_WORD_COUNTS_SQL),
    (words.long_word_counts, words.LONG_WORD_COUNTS_SQL),
    (words.word_length_job, words.WORD_LENGTH_JOB_SQL),
    (words.word_count_text_lines, words.WORD_COUNT_TEXT_LINES_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        # Spark gives instants in local time without a zone.
        v = v.astimezone().replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if v.__class__.__name__ == "Decimal":
        return int(v)
    return v


def _bag(rows):
    def key(r):
        return repr(tuple(v for v in r if not isinstance(v, float)))

    return sorted((tuple(_norm(v) for v in r) for r in rows), key=key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or a == b
    return a == b


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, name, query, sql):
    d = data_root / name
    con = duckdb.connect()
    for table in ("txn_lines", "weather_readings", "number_values", "text_lines", "ride_messages", "txn_deliveries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{d / (table + '.parquet')}')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, str(d)).collect()]
    got, expected = _bag(got), _bag(expected)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)
