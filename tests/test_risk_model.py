import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from procurelens.operators import quality, risk_model
from procurelens.plans import queries as q
from procurelens.schemas import TARIFF_REFERENCE
from tests import fixtures as fx


@pytest.fixture(scope="module")
def clean(spark):
    return q.clean_orders(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).cache()


def test_late_risk_scores_open_orders_with_held_out_auc(spark, clean):
    scores, _, holdout = risk_model.late_delivery_risk(clean, max_iter=30)
    expected_ids = clean.where(F.col("po_status").isin("Open", "In Transit")).select("po_id")
    assert scores.count() == expected_ids.count() == scores.select("po_id").distinct().count()
    assert scores.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(holdout)
    assert auc >= 0.60


def test_forecast_level_matches_a_direct_computation(spark, clean):
    forecast = {r["supplier_id"]: r for r in risk_model.lead_time_forecast(clean, decay=0.7, damping=0.0).collect()}
    rows = clean.where((F.col("po_status") == "Delivered") & F.col("actual_delivery_date").isNotNull()).select(
        "supplier_id", "actual_delivery_date", "lead_time_days").toPandas()
    rows["m"] = pd.to_datetime(rows["actual_delivery_date"]).dt.year * 12 + pd.to_datetime(rows["actual_delivery_date"]).dt.month - 1
    for supplier, group in list(rows.groupby("supplier_id"))[:25]:
        monthly = group.groupby("m")["lead_time_days"].mean()
        weights = pd.Series(0.7 ** (monthly.index.max() - monthly.index).to_numpy(), index=monthly.index)
        level = (weights * monthly).sum() / weights.sum()
        assert forecast[supplier]["forecast_lead_time_days"] == pytest.approx(max(level, 0.0), rel=1e-9)
        assert forecast[supplier]["history_months"] == len(monthly)


def test_rate_consistency_finds_planted_row(spark):
    rows = fx.TARIFF_ROWS + [("Peru", "1.10", "X", Decimal("0.1"), Decimal("0.1"), Decimal("0"), "Y", Decimal("0.3"))]
    found = quality.tariff_rate_consistency(spark.createDataFrame(rows, TARIFF_REFERENCE)).collect()
    assert [(r["country"], r["difference"]) for r in found] == [("Peru", Decimal("0.1000"))]
