from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens.config import ScorecardConfig, ScoreWeights
from procurelens.functions.kpis import rag_status
from procurelens.operators import cleaning, reports, scorecard
from tests import fixtures as fx


def score_inputs(spark, po_rows=None, supplier_rows=None):
    t = fx.inputs(spark, po_rows=po_rows, supplier_rows=supplier_rows)
    clean = cleaning.clean_orders(t["purchase_orders"], t["suppliers"], t["tariff_reference"])
    return clean, t["suppliers"]


def card(spark, **kw):
    clean, suppliers = score_inputs(spark, **kw)
    return {r["supplier_id"]: r for r in scorecard.supplier_scorecard(clean, suppliers).collect()}


def test_fixture_scorecard(spark):
    rows = card(spark)
    a, b, c = rows["SUP-11"], rows["SUP-24"], rows["SUP-37"]
    assert (a["delivered_pos"], a["in_transit_pos"], a["on_time_rate"]) == (2, 1, 1.0)
    assert (a["avg_lead_time_days"], a["median_lead_time_days"], a["lead_time_stdev_days"]) == (15.0, 15.0, 3.0)
    assert a["total_base_spend"] == Decimal("15000.00")
    assert (a["composite_risk_score"], a["rag_status"]) == (3.0, "Green")
    assert (b["on_time_rate"], b["lead_time_stdev_days"], b["avg_customs_days"]) == (0.5, 4.0, 1.5)
    assert (b["composite_risk_score"], b["rag_status"]) == (19.0, "Yellow")
    assert c["total_landed_spend"] == Decimal("5712.00") and c["tariff_dollars"] == Decimal("912.00")
    assert (c["tariff_exposure_pct"], c["defect_rate_pct"], c["avg_customs_days"]) == (0.19, 0.5, 6.5)
    # 15 + 7 + 4.75 + 12.5 is exactly 39.25: ties go to even, so the score is 39.2, not 39.3.
    assert (c["composite_risk_score"], c["rag_status"]) == (39.2, "Red")


def test_columns(spark):
    clean, suppliers = score_inputs(spark)
    assert scorecard.supplier_scorecard(clean, suppliers).columns == scorecard.SCORECARD_COLUMNS


def test_supplier_without_orders_scores_thirty_red(spark):
    rows = card(spark, po_rows=[])
    for row in rows.values():
        assert row["delivered_pos"] == 0 and row["total_landed_spend"] == Decimal("0.00")
        assert (row["composite_risk_score"], row["rag_status"]) == (30.0, "Red")


def test_unknown_supplier_orders_are_ignored(spark):
    extra = fx.PO_ROWS + [fx.po_row(9, "PO-900", "SUP-99", "2025-01-01", "2025-01-15", "2025-01-20", 1, 5, 0, "Y", "Delivered")]
    rows = card(spark, po_rows=extra)
    assert set(rows) == {"SUP-11", "SUP-24", "SUP-37"}


def test_null_cost_counts_but_adds_no_spend(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", "2025-01-10", 5, None, 2, "N", "Delivered"),
        fx.po_row(2, "PO-2", "SUP-24", "2025-01-01", "2025-01-15", "2025-01-10", 5, 100, 2, "N", "Delivered"),
    ]
    row = card(spark, po_rows=rows)["SUP-24"]
    assert row["delivered_pos"] == 2 and row["total_base_spend"] == Decimal("500.00")


def test_volatility_penalty_is_capped(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-11", "2025-01-01", "2025-12-31", "2025-01-02", 1, 10, 0, "N", "Delivered"),
        fx.po_row(2, "PO-2", "SUP-11", "2025-01-01", "2025-12-31", "2025-04-01", 1, 10, 0, "N", "Delivered"),
    ]
    clean, suppliers = score_inputs(spark, po_rows=rows)
    figures = scorecard.supplier_figures(clean, suppliers)
    parts = {r["driver"]: r for r in reports.risk_components(figures).where(F.col("supplier_id") == "SUP-11").collect()}
    assert parts["volatility"]["penalty"] == 100.0
    assert card(spark, po_rows=rows)["SUP-11"]["composite_risk_score"] == 20.0


def test_weights_must_sum_to_one():
    with pytest.raises(ValueError, match="sum to 1.0"):
        ScorecardConfig(weights=ScoreWeights(0.5, 0.5, 0.5, 0.5))
    ScorecardConfig(weights=ScoreWeights(0.3, 0.2, 0.25, 0.25 + 5e-7))


@pytest.mark.parametrize("score,tier", [(14.9, "Green"), (15.0, "Yellow"), (29.9, "Yellow"), (30.0, "Red")])
def test_tier_bounds_are_inclusive(spark, score, tier):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(rag_status(F.col("s"), ScorecardConfig().tiers)).first()[0] == tier


def test_components_add_up_to_the_score(spark):
    clean, suppliers = score_inputs(spark)
    figures = scorecard.supplier_figures(clean, suppliers)
    parts = reports.risk_components(figures).groupBy("supplier_id").agg(F.sum("weighted_points").alias("p"))
    joined = parts.join(figures.select("supplier_id", "raw_score"), "supplier_id").collect()
    for row in joined:
        assert row["p"] == pytest.approx(row["raw_score"], abs=1e-9)


def test_committed_scorecard_counts_every_status(spark):
    clean, suppliers = score_inputs(spark)
    rows = {r["supplier_id"]: r for r in scorecard.committed_scorecard(clean, suppliers).collect()}
    assert rows["SUP-11"]["total_base_spend"] == Decimal("22500.00")
    assert rows["SUP-11"]["delivered_pos"] == 2


def test_scorecards_agree_when_everything_is_delivered_priced_and_matched(spark):
    rows = [r for r in fx.PO_ROWS if r[13] == "Delivered"]
    clean_df, suppliers = score_inputs(spark, po_rows=rows)
    main = {r["supplier_id"]: r for r in scorecard.supplier_scorecard(clean_df, suppliers).collect()}
    committed = {r["supplier_id"]: r for r in scorecard.committed_scorecard(clean_df, suppliers).collect()}
    t = fx.inputs(spark, po_rows=rows)
    priced = {r["supplier_id"]: r for r in reports.priced_scorecard(
        cleaning.clean_order_rows(t["purchase_orders"], t["suppliers"], t["tariff_reference"])).collect()}
    for sid, row in main.items():
        assert committed[sid]["composite_risk_score"] == row["composite_risk_score"]
        assert priced[sid]["composite_risk_score"] == row["composite_risk_score"]
        assert priced[sid]["rag_status"] == row["rag_status"]


def test_totals_row(spark):
    clean, suppliers = score_inputs(spark)
    rows = {r["row_label"]: r for r in reports.scorecard_totals(scorecard.supplier_figures(clean, suppliers)).collect()}
    total = rows["TOTAL"]
    assert total["delivered_pos"] == 6 and total["on_time_pos"] == 4
    assert total["total_landed_spend"] == Decimal("22232.00")
    assert total["on_time_rate"] == 0.6667
    assert total["tariff_exposure_pct"] == round(912 / 21320, 4)
