"""Transaction validation, store summaries and the store reports."""

import pandas as pd
from pyspark.sql import functions as F

import pyrules
from rillet.operators import aggregates
from rillet.operators.transactions import ingest_transactions, strict_check
from rillet.plans import store_sales

# Made up for these tests: two stores, one of them with a line that has no readable quantity.
LINES = [
    "2025-07-01 08:15:00,t-1,harbour,tea,2,5.50",
    "2025-06-30T23:59:59.5,t-2,harbour,jam,1,3.25",
    "not dated,t-3,harbour,tea,4,11",
    "2025-07-02 10:00:00,t-4,station,tea,two,5.50",
]


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, value string")


def test_unreadable_quantity_is_a_dead_letter(spark):
    routed = ingest_transactions(_lines(spark, LINES))
    assert sorted(r["line_id"] for r in routed.valid.collect()) == [0, 1, 2]
    assert [(e["line_id"], e["error"], e["payload"]) for e in routed.errors.collect()] == [
        (3, "invalid literal for int() with base 10: 'two'", LINES[3])
    ]


def test_store_summary_counts_undated_sales_and_joins_products(spark):
    (row,) = aggregates.summarize_stores(ingest_transactions(_lines(spark, LINES)).valid).collect()
    assert (row["store_id"], row["sales"]) == ("harbour", 19.75)
    assert str(row["start_date"]) == "2025-06-30 23:59:59.500000" and str(row["end_date"]) == "2025-07-01 08:15:00"
    assert [(p["product_name"], p["qty"]) for p in row["products"]] == [("jam", 1), ("tea", 6)]


def test_dates_may_stand_between_any_white_space(spark):
    line = "\u00a02025-07-01 08:15:00\u2003,t,s,p,1,1"
    (row,) = aggregates.summarize_stores(ingest_transactions(_lines(spark, [line])).valid).collect()
    assert str(row["start_date"]) == "2025-07-01 08:15:00"


def test_date_range_spans_products(spark):
    texts = ["2024-01-05 10:00:00,t,s,p1,1,1", "2024-02-05 10:00:00,t,s,p2,1,1", "N/A,t,s,p3,1,1"]
    row = aggregates.summarize_stores(ingest_transactions(_lines(spark, texts)).valid).first()
    assert str(row["start_date"]).startswith("2024-01-05") and str(row["end_date"]).startswith("2024-02-05")
    assert row["sales"] == 3.0


def test_odd_lines_match_python(spark):
    # Made-up lines, deliberately damaged in the ways raw CSV files are.
    texts = LINES + [
        "2026-03-09 17:05:21,t-81,store-4,oat biscuits,2",
        "a,b,c,d,x",
        "", "   ", "txn_date,txn_id,store_id,product_name,qty,amount",
        "d,t,s,p,6.0,1", "d,t,s,p,1,10.9d", "d,t,s,p,1,1,extra", "d,t,s,p, 12 ,1.234e+03\r",
        "d,t,s,p,1_05,inf", "d,t,s,p,\u0661\u0662,1", "d,t,s,p,99999999999999999999,1", "d,t,s,p,-3,nan",
        "d,t,s,p,+5,0x1p3", "d,t,s,p,5,", "d,t,s,p,5,it's",
    ]
    df = _lines(spark, texts)
    for strict in (False, True):
        if strict:
            got = {r["line_id"]: r["error"] for r in strict_check(df).collect()}
        else:
            routed = ingest_transactions(df)
            got = {r["line_id"]: None for r in routed.valid.collect()}
            got.update({r["line_id"]: r["error"] for r in routed.errors.collect()})
        expected = {i: pyrules.transaction_error(t, strict) for i, t in enumerate(texts)}
        assert got == expected


def test_table_validation_matches_python(spark, odd_dir, small_dir):
    for d in (odd_dir, small_dir):
        pdf = pd.read_parquet(f"{d}/txn_lines.parquet")
        expected = {r.line_id: pyrules.transaction_error(r.value) for r in pdf.itertuples()}
        got = {r["line_id"]: None for r in store_sales.valid_transactions(spark, d).collect()}
        dead = store_sales.transaction_dead_letters(spark, d).collect()
        got.update({r["line_id"]: r["error"] for r in dead})
        assert got == expected
        assert all(r["payload"] == pdf.set_index("line_id").value[r["line_id"]] for r in dead)


def test_summary_ignores_partitioning(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/txn_lines.parquet")

    def summary(df):
        out = aggregates.summarize_stores(ingest_transactions(df).valid)
        return sorted(
            (r["store_id"], "nan" if r["sales"] != r["sales"] else round(r["sales"], 4), str(r["start_date"]), str(r["end_date"]), tuple(map(tuple, r["products"])))
            for r in out.collect()
        )

    assert summary(lines.coalesce(1)) == summary(lines.repartition(8))


def test_reports_agree(spark, odd_dir):
    d = odd_dir
    totals = store_sales.store_product_totals(spark, d)
    summary = store_sales.store_sales_job(spark, d)
    by_store = {r["store_id"]: r for r in summary.collect()}
    qty = totals.groupBy("store_id").agg(F.sum("qty").alias("q")).collect()
    for r in qty:
        assert sum(p["qty"] for p in by_store[r["store_id"]]["products"]) == r["q"]
    balance = store_sales.transaction_ingest_balance(spark, d).collect()
    assert all(r["lines"] == r["valid"] + r["rejected"] for r in balance)
    counts = {r["output"]: r["row_count"] for r in store_sales.store_output_row_counts(spark, d).collect()}
    assert counts["store_table"] == len(by_store)
    assert counts["error_table"] == store_sales.transaction_dead_letters(spark, d).count()
    reasons = store_sales.transaction_error_reasons(spark, d).agg(F.sum("lines")).first()[0]
    assert reasons == counts["error_table"]


def test_strict_vs_loose_diff_brute_force(spark, odd_dir):
    d = odd_dir
    from collections import Counter

    def key(r):
        amount = r["amount"]
        return (r["store_id"], r["txn_date"], r["product_name"], r["qty"], "nan" if amount != amount else amount)

    left = Counter(key(r) for r in store_sales.valid_transactions(spark, d).collect())
    right = Counter(key(r) for r in store_sales.strict_transaction_check(spark, d).where("output = 'main'").collect())
    expected = {}
    for k in set(left) | set(right):
        if left[k] != right[k]:
            expected[k] = ("only_left" if left[k] > right[k] else "only_right", abs(left[k] - right[k]))
    got = {key(r): (r["side"], r["copies"]) for r in store_sales.strict_vs_loose_diff(spark, d).collect()}
    assert got == expected


def test_quantiles_and_distinct_within_bounds(spark, small_dir):
    import math

    valid = pd.DataFrame([r.asDict() for r in store_sales.valid_transactions(spark, small_dir).collect()])
    lines = pd.read_parquet(f"{small_dir}/txn_lines.parquet").set_index("line_id")
    valid["txn_id"] = [lines.value[i].split(",")[1] for i in valid.line_id]
    q = {r["store_id"]: r for r in store_sales.approx_store_qty_quantiles(spark, small_dir).collect()}
    dist = {r["store_id"]: r for r in store_sales.approx_distinct_txn_per_store(spark, small_dir).collect()}
    for store, g in valid.groupby("store_id"):
        qs = sorted(g.qty)
        n = len(qs)
        for col, p in (("qty_p50", 0.5), ("qty_p90", 0.9)):
            pos = max(1, math.ceil(p * n))
            slack = int(0.01 * n)
            allowed = set(qs[max(0, pos - 1 - slack): pos + slack])
            assert q[store][col] in allowed
        assert q[store]["lines"] == n
        exact = g.txn_id.nunique()
        assert abs(dist[store]["distinct_txns"] - exact) <= max(1, 0.05 * exact)
        assert dist[store]["lines"] == n
