"""Change history, restated scores and shortlists over hand-worked orders."""

import datetime as dt
from decimal import Decimal

from procurelens.operators import alternates, backfill, cleaning, versions
from procurelens.plans.order_history import OrderHistory
from procurelens.schemas import PURCHASE_ORDERS, SUPPLIERS, TARIFF_REFERENCE
from tests.fixtures import SUPPLIER_ROWS, TARIFF_ROWS, frame, po_row


def submission(seq, status, cost=10, po_id="PO-1"):
    return po_row(seq, po_id, "SUP-11", "2025-01-02", "2025-02-01", "", 5, cost, 0, "N", status)


FEED = [
    submission(1, "Open"), submission(2, "Open"), submission(3, "Open", None), submission(4, "Open", None), submission(5, "open", None),
    submission(6, "Open", None), submission(7, "Open", po_id="PO-2"), submission(8, "Delivered"), submission(9, "Delivered"),
]
DAY = lambda seq: dt.datetime(2025, 1, 1) + dt.timedelta(days=seq)
EXPECTED = {
    ("PO-1", 1, DAY(1), DAY(3), False, 2, "Open"), ("PO-1", 2, DAY(3), DAY(5), False, 2, "Open"), ("PO-1", 3, DAY(5), DAY(6), False, 1, "open"),
    ("PO-1", 4, DAY(6), DAY(8), False, 1, "Open"), ("PO-1", 5, DAY(8), None, True, 2, "Delivered"), ("PO-2", 1, DAY(7), None, True, 1, "Open"),
}


def shown(rows):
    columns = ("po_id", "version", "valid_from", "valid_to", "is_current", "submissions", "po_status")
    found = [tuple(r[c] for c in columns) for r in rows.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_versions_of_one_run(spark):
    assert shown(versions.order_versions(frame(spark, FEED, PURCHASE_ORDERS))) == EXPECTED


def test_any_batches_give_the_same_history(spark, workdir):
    feed = frame(spark, FEED, PURCHASE_ORDERS)
    history = OrderHistory(spark, workdir)
    assert history.read().count() == 0
    for until in (3, 5, 5, 9):  # a batch that comes again changes nothing
        history.add(feed.where(f"ingest_seq <= {until}"))
    assert shown(history.read()) == EXPECTED


def test_a_late_landing_restates_the_month(spark):
    on_time = po_row(1, "PO-A", "SUP-11", "2025-01-02", "2025-02-01", "2025-01-12", 1, 10, 0, "N", "Delivered", loaded_at=dt.datetime(2025, 1, 31, 23))
    late = po_row(2, "PO-B", "SUP-11", "2025-01-03", "2025-01-05", "2025-01-13", 1, 10, 0, "N", "Delivered", loaded_at=dt.datetime(2025, 3, 1))
    last = po_row(3, "PO-C", "SUP-11", "2025-03-04", "2025-04-01", "2025-03-14", 1, 10, 0, "N", "Delivered", loaded_at=dt.datetime(2025, 3, 20))
    tables = frame(spark, [on_time, late, last], PURCHASE_ORDERS), frame(spark, SUPPLIER_ROWS, SUPPLIERS), frame(spark, TARIFF_ROWS, TARIFF_REFERENCE)
    found = {tuple(r) for r in backfill.score_restatements(cleaning.clean_order_rows(*tables), tables[1]).collect()}
    # One of two deliveries on time costs 0.3 * 50 points; both take ten days.  In March the late order is known.
    assert found == {("2025-01", "SUP-11", 1, 0.0, 15.0, "Green", "Yellow"), ("2025-02", "SUP-11", 1, 0.0, 15.0, "Green", "Yellow")}


def test_shortlists_of_the_cheapest_green_suppliers(spark):
    orders = [("R", "1.10", 9), ("R", "1.20", 5), ("G1", "1.10", 8), ("G1", "1.10", 4), ("G2", "1.10", 6), ("G3", "1.10", 7), ("Y", "1.10", 1), ("Y", "1.20", 1)]
    rows = [(s, code, Decimal(cost), "Delivered") for s, code, cost in orders] + [("G3", "1.20", None, "Delivered"), ("G2", "1.20", Decimal(1), "Open")]
    clean = spark.createDataFrame(rows, "supplier_id string, hs_code string, landed_cost_per_unit decimal(38,6), po_status string")
    card = spark.createDataFrame([("R", "Red", 40.0), ("Y", "Yellow", 20.0), ("G1", "Green", 1.0), ("G2", "Green", 2.0), ("G3", "Green", 3.0)],
                                 "supplier_id string, rag_status string, composite_risk_score double")
    found = {tuple(r) for r in alternates.alternate_suppliers(clean, card, k=2).collect()}
    assert found == {("R", "1.10", 1, 9.0, "G1", 6.0, 1.0), ("R", "1.10", 2, 9.0, "G2", 6.0, 2.0), ("R", "1.20", 0, 5.0, None, None, None)}
