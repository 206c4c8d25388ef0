"""Specs of the nine marketplace tables.

Each spec states a table's typed schema once; the CSV loader derives its
casts from it, the warehouse derives its DDL from it and the length
checks come from the ``max_length`` field metadata.

Roles follow the extract loader: timestamp columns parse leniently (bad
text becomes null), int and decimal columns parse leniently as numbers,
except zip prefixes, which must convert strictly; review title and
message get their line breaks flattened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = 32  # identifiers are 32-character hex strings


def _s(name: str, length: int | None = None) -> T.StructField:
    meta = {"max_length": length} if length else {}
    return T.StructField(name, T.StringType(), True, meta)


def _i(name: str) -> T.StructField:
    return T.StructField(name, T.IntegerType(), True)


def _ts(name: str) -> T.StructField:
    return T.StructField(name, T.TimestampNTZType(), True)


def _dec(name: str, precision: int, scale: int) -> T.StructField:
    return T.StructField(name, T.DecimalType(precision, scale), True)


@dataclass(frozen=True)
class TableSpec:
    """One raw table: its name, typed schema and cleaning roles."""

    name: str
    schema: T.StructType
    text_cleanup: tuple[str, ...] = ()
    strict: tuple[str, ...] = ()
    multiline: bool = True
    file_name: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def csv_file(self) -> str:
        return self.file_name or f"{self.name}.csv"


CUSTOMERS = TableSpec(
    "customers",
    T.StructType([
        _s("customer_id", ID), _s("customer_unique_id", ID), _i("customer_zip_code_prefix"),
        _s("customer_city", 100), _s("customer_state", 2),
    ]),
    strict=("customer_zip_code_prefix",),
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    T.StructType([
        _s("order_id", ID), _s("customer_id", ID), _s("order_status", 30),
        _ts("order_purchase_timestamp"), _ts("order_approved_at"), _ts("order_delivered_carrier_date"),
        _ts("order_delivered_customer_date"), _ts("order_estimated_delivery_date"),
    ]),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    T.StructType([
        _s("order_id", ID), _i("order_item_id"), _s("product_id", ID), _s("seller_id", ID),
        _ts("shipping_limit_date"), _dec("price", 12, 2), _dec("freight_value", 12, 2),
    ]),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    T.StructType([
        _s("order_id", ID), _i("payment_sequential"), _s("payment_type", 30),
        _i("payment_installments"), _dec("payment_value", 12, 2),
    ]),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    T.StructType([
        _s("review_id", ID), _s("order_id", ID), _i("review_score"), _s("review_comment_title", 255),
        _s("review_comment_message"), _ts("review_creation_date"), _ts("review_answer_timestamp"),
    ]),
    text_cleanup=("review_comment_title", "review_comment_message"),
)

PRODUCTS = TableSpec(
    "products",
    T.StructType([
        _s("product_id", ID), _s("product_category_name", 100), _i("product_name_lenght"),
        _i("product_description_lenght"), _i("product_photos_qty"), _i("product_weight_g"),
        _i("product_length_cm"), _i("product_height_cm"), _i("product_width_cm"),
    ]),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    T.StructType([_s("product_category_name", 100), _s("product_category_name_english", 100)]),
)

SELLERS = TableSpec(
    "sellers",
    T.StructType([
        _s("seller_id", ID), _i("seller_zip_code_prefix"), _s("seller_city", 100), _s("seller_state", 2),
    ]),
    strict=("seller_zip_code_prefix",),
)

GEOLOCATION_RAW = TableSpec(
    "geolocation_raw",
    T.StructType([
        _i("geolocation_zip_code_prefix"), _dec("geolocation_lat", 10, 6), _dec("geolocation_lng", 10, 6),
        _s("geolocation_city", 100), _s("geolocation_state", 2),
    ]),
    strict=("geolocation_zip_code_prefix",),
)

ALL_SPECS: tuple[TableSpec, ...] = (
    CATEGORY_TRANSLATION, CUSTOMERS, GEOLOCATION_RAW, ORDER_HEADERS, ORDER_ITEMS,
    ORDER_PAYMENTS, ORDER_REVIEWS, PRODUCTS, SELLERS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_SPECS}
