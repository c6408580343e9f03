import datetime as dt
from decimal import Decimal

from procurelens.operators import cleaning, quality
from procurelens.schemas import QUALITY_DEFECTS, SUPPLIERS, TARIFF_REFERENCE, TARIFF_SCENARIOS
from tests import fixtures as fx


def planted(spark):
    t = fx.inputs(spark)
    bad_po = [
        fx.po_row(20, "PO-X", "SUP-11", "2025-13-01", "2025-01-15", "TBD", 0, -1, -2, "maybe", "Lost"),
        fx.po_row(21, "PO-Y", None, "2025-01-01", "2025-01-15", "", 1, 1, 0, "N", "Open"),
    ]
    t["purchase_orders"] = t["purchase_orders"].unionByName(spark.createDataFrame(bad_po, t["purchase_orders"].schema))
    t["suppliers"] = t["suppliers"].unionByName(spark.createDataFrame(
        [("SUP-77", "Odd", "Peru", "Far", None, "X", dt.date(2020, 1, 1), "Maybe")], SUPPLIERS))
    t["tariff_reference"] = t["tariff_reference"].unionByName(spark.createDataFrame(
        [("Peru", "1.1", "X", Decimal("1.5"), Decimal("0"), Decimal("0"), "Y", Decimal("1.5"))], TARIFF_REFERENCE))
    t["tariff_scenarios"] = t["tariff_scenarios"].unionByName(spark.createDataFrame(
        [("Odd", "Scaled", Decimal("1"), None)], TARIFF_SCENARIOS))
    t["quality_defects"] = t["quality_defects"].unionByName(spark.createDataFrame(
        [("DEF-9", "PO-NONE", "SUP-99", "Scratch", 0, dt.date(2025, 2, 2), "lost")] * 2, QUALITY_DEFECTS))
    return t


def test_every_rule_catches_its_planted_violation(spark):
    found = {tuple(r) for r in quality.row_rule_violations(planted(spark)).collect()}
    expected = {
        ("purchase_orders", "20", "po_date", "type"),
        ("purchase_orders", "20", "actual_delivery_date", "type"),
        ("purchase_orders", "20", "quantity", "range"),
        ("purchase_orders", "20", "unit_cost_usd", "range"),
        ("purchase_orders", "20", "customs_clearance_days", "range"),
        ("purchase_orders", "20", "defect_flag", "enum"),
        ("purchase_orders", "20", "po_status", "enum"),
        ("purchase_orders", "21", "supplier_id", "not_null"),
        ("suppliers", "SUP-77", "region", "enum"),
        ("suppliers", "SUP-77", "usmca_qualifying", "enum"),
        ("tariff_reference", "Peru|1.1", "base_mfn_rate", "range"),
        ("tariff_reference", "Peru|1.1", "base_effective_rate", "range"),
        ("tariff_scenarios", "Odd", "adjustment_type", "enum"),
        ("quality_defects", "DEF-9", "defect_qty", "range"),
        ("quality_defects", "DEF-9", "resolution", "enum"),
    }
    assert found == expected


def test_keys_and_orphans(spark):
    t = planted(spark)
    keys = {(r["table_name"], r["key_value"]): r["rows"] for r in quality.key_violations(t).collect()}
    assert keys == {("quality_defects", "DEF-9"): 2}
    orphans = {tuple(r) for r in quality.orphan_rows(t["purchase_orders"], t["suppliers"], t["quality_defects"]).collect()}
    assert orphans == {
        ("defect_supplier", "DEF-9", "SUP-99"),
        ("defect_po", "DEF-9", "PO-NONE"),
    }


def test_audit_counts(spark):
    t = fx.inputs(spark)
    audit = quality.cleaning_audit(t["purchase_orders"]).first().asDict()
    assert audit == {
        "raw_po_count": 8, "clean_po_count": 7, "duplicate_po_count": 1,
        "missing_cost_count": 0, "in_transit_count": 1, "delivered_count": 6,
    }
    log = {r["check_name"]: r["result"] for r in quality.quality_log(t["purchase_orders"]).collect()}
    assert log["duplicate_rows"] == 1 and log["incoterm_case_mismatch"] == 0 and log["in_transit"] == 1


def test_resubmission_conflicts_and_spellings(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", "", 5, None, 2, "N", "In Transit"),
        fx.po_row(2, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", "2025-01-10", 5, 500, 2, "N", "Delivered"),
        fx.po_row(3, "PO-2", "SUP-24", "2025-01-01", "2025-01-15", "", 5, None, 2, "N", "Open", incoterm=None),
        fx.po_row(4, "PO-2", "SUP-24", "2025-01-01", "2025-01-15", "", 5, None, 2, "N", "Open", incoterm=None),
    ]
    raw = fx.inputs(spark, po_rows=rows)["purchase_orders"]
    conflicts = quality.resubmission_conflicts(raw).collect()
    assert [(r["po_id"], r["versions"], r["first_status"], r["last_status"], r["first_cost"], r["last_cost"])
            for r in conflicts] == [("PO-1", 2, "In Transit", "Delivered", None, Decimal("500.00"))]
    spellings = {tuple(r) for r in quality.distinct_spellings(raw).collect()}
    assert ("incoterm", None) in spellings and ("incoterm", "FOB") in spellings


def test_defect_reconciliation_counts_repeats_once(spark):
    t = fx.inputs(spark)
    clean = cleaning.clean_orders(t["purchase_orders"], t["suppliers"], t["tariff_reference"])
    log = spark.createDataFrame(
        fx.DEFECT_ROWS * 2 + [("DEF-2", "PO-T2", "SUP-11", "Scratch", 3, dt.date(2025, 2, 2), "Pending")],
        QUALITY_DEFECTS,
    )
    rows = {r["po_id"]: r for r in quality.defect_log_reconciliation(clean, log).collect()}
    assert set(rows) == {"PO-T2"}
    assert (rows["PO-T2"]["issue"], rows["PO-T2"]["defect_rows"], rows["PO-T2"]["defect_units"]) == (
        "log_without_flag", 1, 3)


def test_name_collisions_and_late_arrivals(spark):
    suppliers = spark.createDataFrame(
        fx.SUPPLIER_ROWS + [("SUP-41", "Tallgrass Power", "Canada", "Nearshore", None, "X", dt.date(2020, 1, 1), "Y"),
                            ("SUP-52", "Tallgrass Power ", "Canada", "Nearshore", None, "X", dt.date(2020, 1, 1), "Y")],
        SUPPLIERS,
    )
    rows = quality.supplier_name_collisions(suppliers).collect()
    assert [(r["supplier_name"], r["suppliers"], r["supplier_ids"]) for r in rows] == [
        ("Tallgrass Power", 2, ["SUP-11", "SUP-41"])]
    po = [fx.po_row(1, "PO-1", "SUP-11", "2025-01-01", "2025-01-15", "", 1, 1, 0, "N", "Open",
                    loaded_at=dt.datetime(2025, 1, 20, 6)),
          fx.po_row(2, "PO-2", "SUP-11", "2025-01-01", "2025-01-15", "", 1, 1, 0, "N", "Open",
                    loaded_at=dt.datetime(2025, 1, 15, 0))]
    late = quality.late_arrivals(fx.inputs(spark, po_rows=po)["purchase_orders"]).collect()
    assert [(r["po_id"], r["days_late"]) for r in late] == [("PO-1", 19)]


def test_null_dates_break_no_type_rule(spark):
    orders = spark.createDataFrame([(1, None), (2, "2025-02-30"), (3, "2025-02-28")], "ingest_seq long, po_date string")
    rules = {(column, rule): broken for column, rule, broken in quality._value_rules("purchase_orders", set(orders.columns))}
    assert [r["ingest_seq"] for r in orders.where(rules["po_date", "type"]).collect()] == [2]
