import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens.operators import cleaning
from tests import fixtures as fx


def clean(spark, po_rows=None, **kw):
    t = fx.inputs(spark, po_rows=po_rows, **kw)
    return cleaning.clean_orders(t["purchase_orders"], t["suppliers"], t["tariff_reference"])


def by_id(df):
    return {r["po_id"]: r for r in df.collect()}


def test_eight_submissions_become_seven_orders(spark):
    rows = by_id(clean(spark))
    assert len(rows) == 7
    assert rows["PO-T1"]["ingest_seq"] == 1
    assert rows["PO-H1"]["landed_spend_usd"] == Decimal("2142.000000")
    assert rows["PO-H1"]["tariff_dollars"] == Decimal("342.000000")
    assert rows["PO-H1"]["landed_cost_per_unit"] == Decimal("357.000000")
    assert rows["PO-T3"]["lead_time_days"] == 0
    assert rows["PO-T3"]["on_time_flag"] is None
    assert rows["PO-C1"]["on_time_flag"] == 0
    assert rows["PO-C2"]["on_time_flag"] == 1


def test_columns_and_types(spark):
    df = clean(spark)
    assert df.columns == cleaning.CLEAN_COLUMNS
    types = dict(df.dtypes)
    assert types["base_spend_usd"] == "decimal(38,2)"
    assert types["landed_spend_usd"] == "decimal(38,6)"
    assert types["po_date"] == "date"
    assert types["lead_time_days"] == "int"


def test_first_submission_wins_even_if_later_copy_is_more_complete(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", "", 5, None, 2, "N", "In Transit"),
        fx.po_row(2, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", "2025-01-10", 5, 500, 2, "N", "Delivered"),
    ]
    only = clean(spark, rows).collect()
    assert len(only) == 1
    assert only[0]["po_status"] == "In Transit"
    assert only[0]["unit_cost_usd"] is None
    assert only[0]["base_spend_usd"] is None and only[0]["landed_spend_usd"] is None


def test_text_is_stripped_and_recased(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", "2025-01-10", 5, 500, 2, " y\t", " delivered ",
                  incoterm="\tfob ", freight_mode="  ocean", product_category="Cable Trays  "),
        fx.po_row(2, "PO-2", "SUP-24", "2025-01-01", "2025-01-15", "", 5, 500, 2, "N", "in-transit",
                  incoterm=None, freight_mode=None),
    ]
    got = by_id(clean(spark, rows))
    first = got["PO-1"]
    assert (first["po_status"], first["defect_flag"], first["incoterm"], first["freight_mode"]) == (
        "Delivered", "Y", "FOB", "Ocean")
    assert first["product_category"] == "Cable Trays"
    assert got["PO-2"]["po_status"] == "In-Transit"
    assert got["PO-2"]["incoterm"] is None and got["PO-2"]["freight_mode"] is None


@pytest.mark.parametrize("actual", ["TBD", "2025-02-30", " ", ""])
def test_bad_actual_date_gives_zero_lead_time_and_late(spark, actual):
    rows = [fx.po_row(1, "PO-1", "SUP-24", "2025-01-01", "2025-01-15", actual, 5, 500, 2, "N", "Delivered")]
    row = clean(spark, rows).first()
    assert row["actual_delivery_date"] is None
    assert row["lead_time_days"] == 0
    assert row["on_time_flag"] == 0


def test_actual_on_promised_date_is_on_time_and_negative_lead_kept(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-24", "2025-01-10", "2025-01-15", "2025-01-15", 5, 500, 2, "N", "Delivered"),
        fx.po_row(2, "PO-2", "SUP-24", "2025-01-10", "2025-01-15", "2025-01-08", 5, 500, 2, "N", "Delivered"),
    ]
    got = by_id(clean(spark, rows))
    assert got["PO-1"]["on_time_flag"] == 1
    assert got["PO-2"]["lead_time_days"] == -2


def test_unknown_supplier_and_missing_tariff(spark):
    rows = [
        fx.po_row(1, "PO-1", "SUP-98", "2025-01-01", "2025-01-15", "2025-01-10", 5, 500, 2, "N", "Delivered"),
        fx.po_row(2, "PO-2", "SUP-37", "2025-01-01", "2025-01-15", "2025-01-10", 5, 100, 2, "N", "Delivered",
                  hs_code="8418.6"),
    ]
    got = by_id(clean(spark, rows))
    assert got["PO-1"]["country"] is None and got["PO-1"]["base_effective_rate"] == Decimal("0")
    assert got["PO-2"]["country"] == "Vietnam"
    assert got["PO-2"]["base_effective_rate"] == Decimal("0")
    assert got["PO-2"]["tariff_dollars"] == Decimal("0")


def test_repeated_supplier_key_stops_the_job(spark):
    doubled = fx.SUPPLIER_ROWS + [fx.SUPPLIER_ROWS[0]]
    with pytest.raises(Exception, match="suppliers repeats key"):
        clean(spark, supplier_rows=doubled).collect()


def test_repeated_tariff_key_stops_the_job(spark):
    doubled = fx.TARIFF_ROWS + [fx.TARIFF_ROWS[2]]
    with pytest.raises(Exception, match="tariff_reference repeats key"):
        clean(spark, tariff_rows=doubled).collect()


def test_result_does_not_depend_on_partitioning(spark):
    t = fx.inputs(spark)
    base = sorted(map(tuple, clean(spark).collect()))
    for n in (1, 3, 7):
        raw = t["purchase_orders"].repartition(n)
        again = cleaning.clean_orders(raw, t["suppliers"], t["tariff_reference"])
        assert sorted(map(tuple, again.collect())) == base


def test_deduplication_is_idempotent(spark):
    t = fx.inputs(spark)
    once = cleaning.first_submissions(t["purchase_orders"])
    twice = cleaning.first_submissions(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_landed_equals_base_plus_tariff(spark):
    df = clean(spark).where(F.col("unit_cost_usd").isNotNull())
    assert df.where(F.col("landed_spend_usd") != F.col("base_spend_usd") + F.col("tariff_dollars")).count() == 0


def test_dates_parse_from_date_columns_too(spark):
    t = fx.inputs(spark)
    typed = t["purchase_orders"].withColumn("po_date", F.to_date("po_date"))
    out = cleaning.clean_orders(typed, t["suppliers"], t["tariff_reference"])
    assert out.where(F.col("po_id") == "PO-T1").first()["po_date"] == dt.date(2025, 3, 3)
