"""A small hand-worked marketplace with every awkward case, and its expected results.

Rows are made up for the test: an upper-case status, an accented and
capitalised category name, a product without a category, an order whose
buyer record is missing, an order with two reviews, lines with missing,
zero or negative amounts, an orphan line, a seller listed twice, and
repeated and null-zip location points.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from salesmart.plans import checks
from salesmart.sources.specs import SPECS

T = dt.datetime


def _rows(spec_name, rows):
    names = SPECS[spec_name].columns
    return [tuple(r.get(n) for n in names) for r in rows]


GOLDEN = {
    "customers": [
        dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix=1037, customer_city="são paulo",
             customer_state="SP"),
        dict(customer_id="c2", customer_unique_id="u1", customer_zip_code_prefix=1037, customer_city="são paulo",
             customer_state="SP"),
        dict(customer_id="c3", customer_unique_id="u2", customer_zip_code_prefix=20040,
             customer_city="rio de janeiro", customer_state="RJ"),
        dict(customer_id="c4", customer_unique_id="u3", customer_zip_code_prefix=30110,
             customer_city="belo horizonte", customer_state="MG"),
    ],
    "order_headers": [
        dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp=T(2018, 1, 10, 23),
             order_delivered_customer_date=T(2018, 1, 12, 1), order_estimated_delivery_date=T(2018, 1, 20)),
        dict(order_id="o2", customer_id="c2", order_status="delivered", order_purchase_timestamp=T(2018, 2, 1, 10),
             order_delivered_customer_date=T(2018, 2, 10, 18), order_estimated_delivery_date=T(2018, 2, 10)),
        dict(order_id="o3", customer_id="c3", order_status="DELIVERED", order_purchase_timestamp=T(2018, 2, 5, 12),
             order_delivered_customer_date=T(2018, 2, 20, 11), order_estimated_delivery_date=T(2018, 2, 15)),
        dict(order_id="o4", customer_id="c9", order_status="delivered", order_purchase_timestamp=T(2018, 2, 7, 9),
             order_estimated_delivery_date=T(2018, 2, 25)),
        dict(order_id="o5", customer_id="c4", order_status="canceled", order_purchase_timestamp=T(2018, 2, 8, 9),
             order_estimated_delivery_date=T(2018, 2, 28)),
        dict(order_id="o6", customer_id="c4", order_status="delivered", order_purchase_timestamp=T(2018, 3, 1, 8),
             order_delivered_customer_date=T(2018, 3, 5, 8), order_estimated_delivery_date=T(2018, 3, 10)),
    ],
    "order_items": [
        dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=D("100.00"), freight_value=D("10.00")),
        dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s1", price=D("50.00"), freight_value=D("5.00")),
        dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s2", price=D("80.00")),
        dict(order_id="o3", order_item_id=1, product_id="p3", seller_id="s2", price=D("40.00"), freight_value=D("-1.00")),
        dict(order_id="o4", order_item_id=1, product_id="p9", seller_id="s1", price=D("30.00"), freight_value=D("0.00")),
        dict(order_id="o5", order_item_id=1, product_id="p1", seller_id="s1", price=D("70.00"), freight_value=D("7.00")),
        dict(order_id="o6", order_item_id=1, product_id="p1", seller_id="s1", price=D("0.00"), freight_value=D("2.00")),
        dict(order_id="o6", order_item_id=2, product_id="p1", seller_id="s1", freight_value=D("2.00")),
        dict(order_id="o9", order_item_id=1, product_id="p1", seller_id="s1", price=D("20.00"), freight_value=D("2.00")),
    ],
    "products": [
        dict(product_id="p1", product_category_name="livros"),
        dict(product_id="p2", product_category_name="jogos"),
        dict(product_id="p3"),
    ],
    "category_translation": [dict(product_category_name="Lívros", product_category_name_english="books")],
    "sellers": [dict(seller_id="s1", seller_state="SP"), dict(seller_id="s2", seller_state="PR"),
                dict(seller_id="s2", seller_state="SC")],
    "order_reviews": [
        dict(review_id="r1", order_id="o1", review_score=5), dict(review_id="r2", order_id="o2", review_score=4),
        dict(review_id="r3", order_id="o2", review_score=2), dict(review_id="r4", order_id="o3", review_score=1),
    ],
    "geolocation_raw": [
        dict(geolocation_zip_code_prefix=1037, geolocation_lat=D("-23.5"), geolocation_lng=D("-46.6")),
        dict(geolocation_zip_code_prefix=1037, geolocation_lat=D("-23.5"), geolocation_lng=D("-46.6")),
        dict(geolocation_zip_code_prefix=1037, geolocation_lat=D("-23.8"), geolocation_lng=D("-46.9")),
        dict(geolocation_zip_code_prefix=20040, geolocation_lat=D("-22.9")),
        dict(geolocation_lat=D("-10.0"), geolocation_lng=D("-50.0")),
    ],
    "order_payments": [],
}


def _write(spark, tables):
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, rows in tables.items():
        schema = SPECS[name].schema
        spark.createDataFrame(_rows(name, rows), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def golden(spark):
    return _write(spark, GOLDEN)


@pytest.fixture(scope="module")
def empty(spark):
    return _write(spark, {name: [] for name in GOLDEN})


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_checks(spark, golden):
    assert [tuple(r) for r in checks.order_status_counts(spark, golden).collect()] == [("delivered", 5), ("canceled", 1)]
    assert one(checks.item_amount_audit(spark, golden)) == (1, 1, 1, 1)
    assert one(checks.delivered_date_audit(spark, golden)) == (0, 1)
    assert one(checks.sales_wide_count(spark, golden)) == (6,)
    assert one(checks.fact_sales_count(spark, golden)) == (6,)
    assert one(checks.purchase_time_range(spark, golden)) == (T(2018, 1, 10, 23), T(2018, 2, 7, 9))
    assert [tuple(r) for r in checks.top_categories_by_rows(spark, golden).collect()] == [("Unknown", 3), ("books", 3)]
    assert one(checks.customer_key_audit(spark, golden)) == (4, 4)
    assert one(checks.product_key_audit(spark, golden)) == (3, 3)
    assert one(checks.seller_key_audit(spark, golden)) == (3, 2)
    assert one(checks.order_date_range(spark, golden)) == (dt.date(2018, 1, 10), dt.date(2018, 2, 7))
