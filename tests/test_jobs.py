import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from procurelens.operators import cleaning, scorecard
from procurelens.plans import queries, runs
from procurelens.sources.store import PartStore
from tests import fixtures as fx

MORE_PO = [
    fx.po_row(9, "PO-500", "SUP-24", "2025-02-01", "2025-02-20", "2025-02-25", 3, 100, 1, "N", "Delivered",
              loaded_at=dt.datetime(2025, 2, 2)),
    fx.po_row(10, "PO-500", "SUP-24", "2025-02-01", "2025-02-20", "2025-02-25", 3, 120, 1, "N", "Delivered",
              loaded_at=dt.datetime(2025, 3, 2)),
    fx.po_row(11, "PO-501", "SUP-37", "2025-02-01", "2025-02-20", "", 3, None, 1, "N", "Open",
              loaded_at=dt.datetime(2025, 3, 5)),
]


@pytest.fixture()
def source(spark, workdir):
    tables = fx.inputs(spark, po_rows=fx.PO_ROWS + MORE_PO)
    folder = f"{workdir}/inputs"
    fx.write_inputs(tables, folder)
    return folder, tables


def sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def expected_clean(tables):
    return cleaning.clean_orders(tables["purchase_orders"], tables["suppliers"], tables["tariff_reference"])


def test_ingest_fails_on_missing_input_and_column(spark, workdir, source):
    folder, tables = source
    with pytest.raises(FileNotFoundError):
        runs.raw_ingest(spark, f"{workdir}/nowhere", target=f"{workdir}/out0")
    broken = f"{workdir}/broken"
    fx.write_inputs({k: (v.drop("defect_qty") if k == "quality_defects" else v) for k, v in tables.items()}, broken)
    with pytest.raises(ValueError, match="quality_defects.defect_qty"):
        runs.raw_ingest(spark, broken, target=f"{workdir}/out1")
    assert PartStore(spark, f"{workdir}/out1").latest_part() is None


def test_ingest_keeps_every_row(spark, workdir, source):
    folder, tables = source
    counts = {r["table_name"]: r["row_count"] for r in runs.raw_ingest(spark, folder, target=f"{workdir}/out").collect()}
    assert counts == {name: df.count() for name, df in tables.items()}


def test_uncommitted_outputs_stay_invisible(spark, workdir, source):
    folder, tables = source
    store = PartStore(spark, f"{workdir}/store")
    store.write(tables["suppliers"], "t", "0001", "a")
    store.commit("0001", "a")
    store.write(tables["suppliers"].limit(1), "t", "0002", "b")
    assert store.read_latest("t").count() == 3


def test_incremental_merge_equals_clean_orders_in_any_batching(spark, workdir, source):
    folder, tables = source
    expected = sorted_rows(expected_clean(tables), runs.MERGE_COLUMNS)
    for unit in ("day", "month", "year"):
        got = runs.incremental_order_merge(spark, folder, batch_unit=unit, target=f"{workdir}/merge-{unit}")
        assert sorted_rows(got, runs.MERGE_COLUMNS) == expected


def test_orders_that_land_later_in_a_merged_window_are_merged(spark, workdir, source):
    _, tables = source
    folder, target = f"{workdir}/growing", f"{workdir}/growing-merge"
    orders = tables["purchase_orders"]
    landed = [r["loaded_at"] for r in orders.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    fx.write_inputs({k: v for k, v in tables.items() if k != "purchase_orders"}, folder)
    half = landed[len(landed) // 2]
    orders.where(F.col("loaded_at") <= F.lit(half)).write.parquet(f"{folder}/purchase_orders.parquet")
    runs.incremental_order_merge(spark, folder, batch_unit="year", target=target)
    orders.where(F.col("loaded_at") > F.lit(half)).write.mode("append").parquet(f"{folder}/purchase_orders.parquet")
    for unit in ("day", "year"):
        got = runs.incremental_order_merge(spark, folder, batch_unit=unit, target=target)
        assert sorted_rows(got, runs.MERGE_COLUMNS) == sorted_rows(expected_clean(tables), runs.MERGE_COLUMNS)


def test_stopped_commit_does_not_block_the_retry(spark, workdir):
    store = PartStore(spark, f"{workdir}/retry")
    rows = spark.range(3)
    store.write(rows, "t", "p1", "stopped")
    os.makedirs(f"{workdir}/retry/_commits/p1-stopped/_temporary")
    assert not store.is_committed("p1")
    store.write(rows, "t", "p1", "again")
    store.commit("p1", "again")
    assert store.read("t").count() == 3


def landed_folder(spark, workdir, tables):
    """Inputs where purchase orders land as three files in landing order."""
    folder = f"{workdir}/landed"
    fx.write_inputs({k: v for k, v in tables.items() if k != "purchase_orders"}, folder)
    po = tables["purchase_orders"]
    for low, high in ((0, 4), (4, 9), (9, 99)):
        part = po.where((F.col("ingest_seq") > low) & (F.col("ingest_seq") <= high)).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/purchase_orders.parquet")
        time.sleep(1.1)
    return folder


def test_backfill_matches_scorecard_at_each_cut_off(spark, workdir, source):
    folder, tables = source
    cards = runs.snapshot_backfill(spark, folder, target=f"{workdir}/bf")
    clean = expected_clean(tables)
    for month, cut in (("2025-03", "2025-04-01"), ("2025-08", "2025-09-01")):
        direct = scorecard.supplier_scorecard(clean.where(F.col("po_date") < cut), tables["suppliers"])
        want = sorted_rows(direct, ["supplier_id", "delivered_pos", "on_time_rate", "composite_risk_score", "rag_status"])
        got = sorted_rows(cards.where(F.col("as_of_month") == month),
                          ["supplier_id", "delivered_pos", "on_time_rate", "composite_risk_score", "rag_status"])
        assert got == want
    assert cards.select("as_of_month").distinct().count() == 7
    parts = [r["part_id"][-7:] for r in PartStore(spark, f"{workdir}/bf").commits().collect()]
    assert parts == [f"2025-0{month}" for month in range(2, 9)]


def test_export_round_trip(spark, workdir, source):
    folder, tables = source
    rows = {r["po_id"]: r for r in runs.bi_flat_export(spark, folder, target=f"{workdir}/x").collect()}
    assert rows["PO-T3"]["actual_delivery_date"] is None
    assert rows["PO-H1"]["po_year_month"] == "2025-04"
    assert rows["PO-H1"]["landed_spend_usd"] == "2142.000000"
    runs.bi_flat_export(spark, folder, target=f"{workdir}/x")
    current = spark.read.csv(f"{workdir}/x/bi_export_list", header=True).orderBy(F.desc("export")).first()["folder"]
    assert spark.read.csv(current, header=True).count() == 9


def test_ingest_reads_csv_by_column_name(spark, workdir, source):
    _, tables = source
    folder = f"{workdir}/csv"
    for name, df in tables.items():
        columns = list(reversed(df.columns)) + ["extra_column"]
        df.withColumn("extra_column", F.lit("x")).select(*columns).coalesce(1).write.option("header", True).csv(
            f"{folder}/{name}.csv")
    counts = {r["table_name"]: r["row_count"] for r in runs.raw_ingest(spark, folder, target=f"{workdir}/c", fmt="csv").collect()}
    assert counts["purchase_orders"] == 11 and counts["suppliers"] == 3
    stored = PartStore(spark, f"{workdir}/c").read_latest("purchase_orders")
    assert dict(stored.dtypes)["unit_cost_usd"] == "decimal(12,2)"
    row = stored.where(F.col("po_id") == "PO-H1").first()
    assert row["hs_code"] == "8418.60" and row["actual_delivery_date"] == "2025-05-04"


def test_everything_runs_from_csv_in_feed_order(spark, workdir, source):
    _, tables = source
    folder, stored = f"{workdir}/feed", f"{workdir}/feed-stored"
    for name, df in tables.items():
        if name != "purchase_orders":
            df.coalesce(1).write.option("header", True).csv(f"{folder}/{name}.csv")
    orders = tables["purchase_orders"].toPandas().drop(columns=["ingest_seq", "loaded_at"])
    orders.loc[0, "freight_mode"] = 'Truck, "express"\nvia depot'
    os.makedirs(f"{folder}/purchase_orders.csv")
    # The second file is the longer one, which Spark reads first.
    for name, part in (("week 1.csv", orders[:2]), ("week 2 é%.csv", orders[2:])):
        part.to_csv(f"{folder}/purchase_orders.csv/{name}", index=False)
    runs.raw_ingest(spark, folder, target=stored)
    columns = ["po_id", "po_status", "unit_cost_usd", "landed_spend_usd"]
    for place in (folder, stored):
        clean = queries.clean_orders(spark, place)
        assert sorted(map(str, clean.select(*columns).collect())) == sorted(map(str, expected_clean(tables).select(*columns).collect()))
        in_order = [r["po_id"] for r in clean.orderBy("ingest_seq").collect()]
        assert in_order == list(dict.fromkeys(orders["po_id"]))
        assert clean.where("po_id = 'PO-T1'").first()["freight_mode"] == 'Truck, "Express"\nVia Depot'
    assert runs.scorecard_refresh(spark, folder, target=f"{workdir}/feed-refresh").count() == 3


def test_history_kept_as_json_is_taken_over(spark, workdir, source):
    _, tables = source
    folder = f"{workdir}/json-history"
    fx.write_inputs(tables, folder)
    row = {"Supplier_ID": "SUP-37", "Supplier_Name": "Hoa Sen Cooling", "Composite_Risk_Score": 4.0, "RAG_Status": "Green"}
    with open(f"{folder}/scorecard_history.json", "w") as handle:
        json.dump([{"snapshot_tag": "2025-07", "recorded_at": "2025-07-31T06:00:00", "scorecard": [row]}], handle)
    alerts = runs.monthly_refresh_alerts(spark, folder, tag="2025-08", target=f"{workdir}/json-run").collect()
    assert {a["supplier_id"] for a in alerts} == {"SUP-37"} and "RISK SCORE SURGE" in {a["alert_type"] for a in alerts}
