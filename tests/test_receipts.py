"""Receipts against plain-Python recomputations, and resent files that must not count."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

import pyrules
from rillet.plans import receipts


def _expected(pdf):
    most = Counter()
    for (value, _), n in Counter(zip(pdf["value"], pdf["file_name"])).items():
        most[value] = max(most[value], n)
    found = defaultdict(lambda: [set(), 0, 0, 0.0])
    for value, copies in most.items():
        if value is None or pyrules.transaction_error(value) is not None:
            continue
        p = value.split(",")
        r = found[p[1]]
        r[0].add(p[2])
        r[1] += copies
        r[2] += copies * pyrules.python_int(p[4])
        r[3] += copies * pyrules.python_float(p[5])
    return found


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_receipts_match_python(spark, data_root, name):
    path = data_root / name / "txn_lines.parquet"
    expected = _expected(pd.read_parquet(path))
    got = {r["txn_id"]: r for r in receipts.receipts(spark.read.parquet(str(path))).collect()}
    assert set(got) == set(expected)
    for txn_id, (stores, lines, qty, amount) in expected.items():
        r = got[txn_id]
        assert (r["store_ids"], r["lines"]) == (sorted(stores), lines)
        assert r["qty"] == (qty if -(2**63) <= qty < 2**63 else None)
        assert r["amount"] == pytest.approx(amount, rel=1e-9, nan_ok=True)


def test_job_ignores_resent_files_and_keeps_repeats(spark, tmp_path):
    bread, milk = "2026-03-02 08:00:00,t1,s1,bread,2,3.0", "2026-03-02 07:59:00,t1,s2,milk,1,1.5"
    first = [("a", bread), ("a", bread), ("a", milk), ("a", "no line at all")]
    again = [("b", value) for _, value in first]
    spark.createDataFrame(first + again, "file_name string, value string").write.parquet(f"{tmp_path}/in")
    receipts.run_receipts(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/errors")
    (row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (row["txn_id"], row["store_ids"], row["lines"], row["qty"], row["amount"]) == ("t1", ["s1", "s2"], 3, 5, 7.5)
    assert row["sold_at"].isoformat() == "2026-03-02T07:59:00"
    assert spark.read.parquet(f"{tmp_path}/errors").count() == 2
