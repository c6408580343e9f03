import math
import random

from pyspark.sql import functions as F

from procurelens.operators import cleaning, estimates
from tests import fixtures as fx


def test_quantiles_lie_within_rank_tolerance(spark):
    rng = random.Random(3)
    rows = []
    for supplier, n in (("SUP-11", 1500), ("SUP-24", 7), ("SUP-37", 400)):
        for i in range(n):
            rows.append((f"{supplier}-{i}", supplier, "Delivered", True, rng.choice([rng.randint(0, 40), 5, 5, 90])))
    df = spark.createDataFrame(rows, "po_id string, supplier_id string, po_status string, supplier_known boolean, lead_time_days int")
    got = {r["supplier_id"]: r for r in estimates.approx_lead_time_quantiles(df).collect()}
    for supplier in ("SUP-11", "SUP-24", "SUP-37"):
        values = sorted(r[4] for r in rows if r[1] == supplier)
        n = len(values)
        assert got[supplier]["n"] == n
        for q, column in zip(estimates.QUANTILES, ("p50_lead_time_days", "p90_lead_time_days", "p99_lead_time_days")):
            value = got[supplier][column]
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_estimate_within_five_percent(spark):
    rows = []
    for i in range(3000):
        rows.append((f"PO-{i % 2000}", "SUP-11", "2025-01-05"))
    rows += [("PO-x", "SUP-24", "2025-02-01")] * 4
    df = spark.createDataFrame(rows, "po_id string, supplier_id string, po_date string")
    got = {(r["supplier_id"], r["po_month"]): r for r in estimates.approx_distinct_pos(df).collect()}
    big = got[("SUP-11", "2025-01")]
    assert big["raw_rows"] == 3000 and abs(big["approx_distinct_pos"] - 2000) <= 100
    assert got[("SUP-24", "2025-02")]["approx_distinct_pos"] == 1


def test_audit_sample_sizes_and_reproducibility(spark):
    rows = [(f"PO-{s}-{i}", s) for s, n in (("A", 5000), ("B", 3), ("C", 250)) for i in range(n)]
    clean = spark.createDataFrame(rows, "po_id string, supplier_id string")
    sample = estimates.audit_sample(clean, fraction=0.05, seed=9)
    counts = {r["supplier_id"]: r["count"] for r in sample.groupBy("supplier_id").count().collect()}
    for supplier, n in (("A", 5000), ("B", 3), ("C", 250)):
        k = counts[supplier]
        assert abs(k - max(1, 0.05 * n)) <= 3 * math.sqrt(0.05 * n) + 1
    assert sample.select("po_id").distinct().count() == sample.count()
    again = estimates.audit_sample(clean, fraction=0.05, seed=9)
    assert sorted(r[0] for r in sample.collect()) == sorted(r[0] for r in again.collect())
    other = estimates.audit_sample(clean, fraction=0.05, seed=10)
    assert sorted(r[0] for r in sample.collect()) != sorted(r[0] for r in other.collect())


def test_sample_keeps_clean_values(spark):
    t = fx.inputs(spark)
    clean = cleaning.clean_orders(t["purchase_orders"], t["suppliers"], t["tariff_reference"])
    sample = estimates.audit_sample(clean, fraction=0.5, seed=1)
    assert sample.columns == clean.columns
    assert set(map(tuple, sample.collect())) <= set(map(tuple, clean.collect()))
    assert sample.where(F.col("supplier_id") == "SUP-37").count() == 1
