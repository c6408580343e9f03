"""Typed schemas and required columns of the five procurement inputs."""

from __future__ import annotations

from pyspark.sql import types as T

INPUT_TABLES = (
    "suppliers",
    "tariff_reference",
    "tariff_scenarios",
    "purchase_orders",
    "quality_defects",
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("primary_category", T.StringType()),
        T.StructField("onboarded_date", T.DateType()),
        T.StructField("usmca_qualifying", T.StringType()),
    ]
)

TARIFF_REFERENCE = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("hs_code", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("base_mfn_rate", T.DecimalType(5, 4)),
        T.StructField("section_301_rate", T.DecimalType(5, 4)),
        T.StructField("section_122_surcharge", T.DecimalType(5, 4)),
        T.StructField("usmca_qualifying", T.StringType()),
        T.StructField("base_effective_rate", T.DecimalType(5, 4)),
    ]
)

TARIFF_SCENARIOS = T.StructType(
    [
        T.StructField("scenario_name", T.StringType()),
        T.StructField("adjustment_type", T.StringType()),
        T.StructField("adjustment_value", T.DecimalType(5, 4)),
        T.StructField("description", T.StringType()),
    ]
)

# Raw submissions keep their dates as text: parsing is a cleaning step.
PURCHASE_ORDERS = T.StructType(
    [
        T.StructField("po_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("hs_code", T.StringType()),
        T.StructField("po_date", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_cost_usd", T.DecimalType(12, 2)),
        T.StructField("incoterm", T.StringType()),
        T.StructField("freight_mode", T.StringType()),
        T.StructField("promised_delivery_date", T.StringType()),
        T.StructField("actual_delivery_date", T.StringType()),
        T.StructField("customs_clearance_days", T.IntegerType()),
        T.StructField("defect_flag", T.StringType()),
        T.StructField("po_status", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

QUALITY_DEFECTS = T.StructType(
    [
        T.StructField("defect_id", T.StringType()),
        T.StructField("po_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("defect_type", T.StringType()),
        T.StructField("defect_qty", T.IntegerType()),
        T.StructField("detected_date", T.DateType()),
        T.StructField("resolution", T.StringType()),
    ]
)

SCORECARD_HISTORY = T.StructType(
    [
        T.StructField("snapshot_seq", T.IntegerType()),
        T.StructField("snapshot_tag", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("delivered_pos", T.LongType()),
        T.StructField("on_time_rate", T.DoubleType()),
        T.StructField("avg_lead_time_days", T.DoubleType()),
        T.StructField("lead_time_stdev_days", T.DoubleType()),
        T.StructField("total_landed_spend", T.DoubleType()),
        T.StructField("tariff_exposure_pct", T.DoubleType()),
        T.StructField("defect_rate_pct", T.DoubleType()),
        T.StructField("composite_risk_score", T.DoubleType()),
        T.StructField("rag_status", T.StringType()),
    ]
)

SCHEMAS = {
    "suppliers": SUPPLIERS,
    "tariff_reference": TARIFF_REFERENCE,
    "tariff_scenarios": TARIFF_SCENARIOS,
    "purchase_orders": PURCHASE_ORDERS,
    "quality_defects": QUALITY_DEFECTS,
    "scorecard_history": SCORECARD_HISTORY,
}

# Columns a raw input must carry; others may be absent and are then null.
REQUIRED_COLUMNS = {
    "suppliers": ["supplier_id", "supplier_name", "country", "region", "primary_category"],
    "purchase_orders": [
        "po_id",
        "supplier_id",
        "product_category",
        "hs_code",
        "po_date",
        "quantity",
        "unit_cost_usd",
        "promised_delivery_date",
        "po_status",
        "defect_flag",
    ],
    "tariff_reference": ["country", "hs_code", "base_effective_rate"],
    "tariff_scenarios": ["scenario_name", "adjustment_type", "adjustment_value"],
    "quality_defects": ["defect_id", "po_id", "supplier_id", "defect_qty"],
}

# Primary keys of the dimension and log tables.
PRIMARY_KEYS = {
    "suppliers": ["supplier_id"],
    "tariff_reference": ["country", "hs_code"],
    "tariff_scenarios": ["scenario_name"],
    "quality_defects": ["defect_id"],
}
