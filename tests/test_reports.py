"""Reports over five orders, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from procurelens.operators import reports

COLUMNS = (
    "po_status string, supplier_known boolean, supplier_name string, region string, country string, product_category string, "
    "landed_spend_usd decimal(20,6), tariff_dollars decimal(20,6), on_time_flag int, defect_flag string, "
    "customs_clearance_days int, po_date date, lead_time_days int"
)


@pytest.fixture(scope="module")
def orders(spark):
    january, february = dt.date(2025, 1, 5), dt.date(2025, 2, 1)
    return spark.createDataFrame([
        ("Delivered", True, "Acme", "East", "Japan", "Pumps", D("100"), D("10"), 1, "N", 2, january, 10),
        ("Delivered", True, "Acme", "East", "Japan", "Pumps", D("50.005"), D("5.005"), 0, "Y", 4, january, 13),
        ("Delivered", True, "Acme", "East", "Korea", "Pumps", None, None, 1, "N", 1, february, 20),
        ("Delivered", False, None, None, None, "Pumps", D("7"), D("1"), 1, "N", 9, february, 30),
        ("In Transit", True, "Acme", "East", "Japan", "Pumps", D("900"), D("90"), 0, "Y", 9, february, 0),
    ], COLUMNS)


def rows(report):
    return {tuple(r) for r in report.collect()}


def test_cube_counts_delivered_orders_of_known_suppliers_at_each_level(orders):
    assert rows(reports.measures_cube(orders)) == {
        (3, "East", "Japan", "Pumps", 2, D("150.00"), D("15.00"), 0.5),
        (3, "East", "Korea", "Pumps", 1, D("0.00"), D("0.00"), 1.0),
        (2, "East", "Japan", None, 2, D("150.00"), D("15.00"), 0.5),
        (2, "East", "Korea", None, 1, D("0.00"), D("0.00"), 1.0),
        (1, "East", None, None, 3, D("150.00"), D("15.00"), 2 / 3),
        (0, None, None, None, 3, D("150.00"), D("15.00"), 2 / 3),
    }


def test_portfolio_includes_unknown_suppliers(orders):
    assert rows(reports.portfolio_kpis(orders)) == {(D("157.00"), D("16.00"), 0.75, 0.25)}


def test_country_and_month_averages(orders):
    assert rows(reports.country_quality(orders)) == {("Japan", 2, 0.5, 3.0), ("Korea", 1, 0.0, 1.0)}
    assert rows(reports.monthly_lead_time(orders)) == {("2025-01", "Acme", 2, 11.5), ("2025-02", "Acme", 1, 20.0)}
