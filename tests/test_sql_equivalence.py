"""Published views and headline metrics equal other ways to compute them on the dirty sample tables."""

import pytest

from tallyhouse.operators import dashboard
from tallyhouse.plans.layers import Layers
from tallyhouse.sources.tables import read_raw_sales


@pytest.fixture(scope="module")
def odd_layers(spark, data_root):
    return Layers(spark, read_raw_sales(spark, f"{data_root}/odd"))


def test_kpi_equals_sales_rows(spark, odd_layers):
    L = odd_layers
    sales = dashboard.sales_rows(L.orders, L.product, L.country)
    literal = sales.agg({"revenue": "sum"}).first()[0], sales.select("source_order_id").distinct().where("source_order_id is not null").count()
    fast = dashboard.kpi_summary(dashboard.order_measures(L.orders, L.product, L.country)).first()
    assert round(fast["total_revenue"], 2) == round(literal[0], 2)
    assert fast["order_count"] == literal[1]


def test_revenue_by_geography_equals_sales_rows(spark, odd_layers):
    L = odd_layers
    sales = dashboard.sales_rows(L.orders, L.product, L.country)
    literal = {r[0]: round(r[1], 2) for r in sales.groupBy("country").sum("revenue").collect()}
    fast = {r[0]: round(r[1], 2) for r in dashboard.revenue_by_geography(dashboard.order_measures(L.orders, L.product, L.country)).collect()}
    assert fast == literal
