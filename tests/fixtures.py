"""A small procurement month, made up for the tests: a transformer maker at home, a cable
tray maker next door and a chiller maker overseas, with eight order submissions of
which the last repeats the first.  Expected figures in the tests are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from procurelens.schemas import PURCHASE_ORDERS, QUALITY_DEFECTS, SUPPLIERS, TARIFF_REFERENCE, TARIFF_SCENARIOS

SUPPLIER_ROWS = [
    ("SUP-11", "Tallgrass Power", "United States", "Domestic", "Omaha", "Transformers", dt.date(2021, 3, 8), "Y"),
    ("SUP-24", "Cobalto Redes", "Mexico", "Nearshore", None, "Cable Trays", dt.date(2022, 9, 19), "Y"),
    ("SUP-37", "Hoa Sen Cooling", "Vietnam", "Offshore", "Hai Phong", "Chillers", dt.date(2019, 11, 4), "N/A"),
]

TARIFF_ROWS = [
    ("United States", "8504.34", "Transformers", Decimal("0"), Decimal("0"), Decimal("0"), "Y", Decimal("0")),
    ("Mexico", "7308.90", "Cable Trays", Decimal("0"), Decimal("0"), Decimal("0"), "Y", Decimal("0")),
    ("Vietnam", "8418.60", "Chillers", Decimal("0.04"), Decimal("0"), Decimal("0.15"), "N", Decimal("0.19")),
]

_GOODS = {supplier[0]: (tariff[2], tariff[1]) for supplier, tariff in zip(SUPPLIER_ROWS, TARIFF_ROWS)}


def po_row(seq, po_id, supplier, ordered, promised, actual, qty, cost, customs, defect, status, **overrides):
    category, hs_code = _GOODS.get(supplier, ("Unlisted", "9999.99"))
    ocean = supplier == "SUP-37"
    row = {
        "po_id": po_id,
        "supplier_id": supplier,
        "product_category": category,
        "hs_code": hs_code,
        "po_date": ordered,
        "quantity": qty,
        "unit_cost_usd": None if cost is None else Decimal(str(cost)),
        "incoterm": "CIF" if ocean else "FOB",
        "freight_mode": "Ocean" if ocean else "Truck",
        "promised_delivery_date": promised,
        "actual_delivery_date": actual,
        "customs_clearance_days": customs,
        "defect_flag": defect,
        "po_status": status,
        "ingest_seq": seq,
        "loaded_at": dt.datetime(2025, 1, 1) + dt.timedelta(days=seq),
    }
    row.update(overrides)
    return tuple(row[f.name] for f in PURCHASE_ORDERS.fields)


PO_ROWS = [
    po_row(1, "PO-T1", "SUP-11", "2025-03-03", "2025-03-21", "2025-03-15", 4, 2500, 0, "N", "Delivered"),
    po_row(2, "PO-C1", "SUP-24", "2025-02-03", "2025-02-20", "2025-02-23", 12, 80, 1, "N", "Delivered"),
    po_row(3, "PO-H1", "SUP-37", "2025-04-01", "2025-05-10", "2025-05-04", 6, 300, 4, "Y", "Delivered"),
    po_row(4, "PO-T2", "SUP-11", "2025-03-10", "2025-03-28", "2025-03-28", 2, 2500, 0, "N", "Delivered"),
    po_row(5, "PO-C2", "SUP-24", "2025-02-10", "2025-03-01", "2025-02-22", 7, 80, 2, "N", "Delivered"),
    po_row(6, "PO-H2", "SUP-37", "2025-04-01", "2025-05-10", "2025-05-18", 10, 300, 9, "N", "Delivered"),
    po_row(7, "PO-T3", "SUP-11", "2025-08-04", "2025-08-25", "", 3, 2500, 0, "N", "In Transit"),
    po_row(8, "PO-T1", "SUP-11", "2025-03-03", "2025-03-21", "2025-03-15", 4, 2500, 0, "N", "Delivered"),
]

SCENARIO_ROWS = [
    ("As scheduled", "Additive", Decimal("0"), "No change"),
    ("Seven points more", "Additive", Decimal("0.07"), None),
    ("Flat thirty", "Absolute", Decimal("0.3"), "One rate for all"),
]

DEFECT_ROWS = [("DEF-51", "PO-H1", "SUP-37", "Bent fins", 3, dt.date(2025, 5, 6), "Replaced")]


def frame(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def inputs(spark: SparkSession, po_rows=None, supplier_rows=None, tariff_rows=None) -> dict[str, DataFrame]:
    return {
        "suppliers": frame(spark, SUPPLIER_ROWS if supplier_rows is None else supplier_rows, SUPPLIERS),
        "tariff_reference": frame(spark, TARIFF_ROWS if tariff_rows is None else tariff_rows, TARIFF_REFERENCE),
        "tariff_scenarios": frame(spark, SCENARIO_ROWS, TARIFF_SCENARIOS),
        "purchase_orders": frame(spark, PO_ROWS if po_rows is None else po_rows, PURCHASE_ORDERS),
        "quality_defects": frame(spark, DEFECT_ROWS, QUALITY_DEFECTS),
    }


def write_inputs(tables: dict[str, DataFrame], folder: str) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
