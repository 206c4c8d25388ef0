"""Access to the marketplace tables stored as Parquet.

A folder holds one ``<table>.parquet`` per table.  Reads are lazy and
project nothing themselves: Catalyst prunes columns and pushes filters
into each scan from the queries built on top.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Marketplace:
    """The raw tables of one marketplace snapshot, read on first use.

    By default each table is ``<folder>/<table>.parquet``; ``tables`` maps
    names to ready DataFrames instead (for example catalog tables).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise KeyError(f"no table {name}")
        return read_table(self.spark, self.folder, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def category_translation(self) -> DataFrame:
        return self.table("category_translation")

    @cached_property
    def geolocation_raw(self) -> DataFrame:
        return self.table("geolocation_raw")
