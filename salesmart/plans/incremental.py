"""Keep the narrow sales fact up to date from batches of orders, lines and reviews.

A batch may hold lines whose order comes later, orders whose lines came long
ago, and reviews that change rows published before.  What it changes are the
fact rows of the orders it names, so only those are joined anew, over all rows
received so far.  The fact is stored by month of purchase; months without such
orders keep their files as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.key_sets import KeySet
from salesmart.plans.star import fact_sales_from, sales_wide_from
from salesmart.session import new_scratch_path
from salesmart.sources.parts import Part, PartStore
from salesmart.sources.specs import SPECS
from salesmart.sources.tables import Marketplace

ARRIVING = ["order_headers", "order_items", "order_reviews"]
FACT = "fact_sales"
UNDATED = "undated"


def month_of(day: str) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


class SalesFact:
    """The sales fact stored under ``location``, over the products, category names and customers of ``lookups``."""

    def __init__(self, spark: SparkSession, location: str, lookups: Marketplace):
        self.spark, self.lookups = spark, lookups
        self.store = PartStore(spark, location)
        self.schema = fact_sales_from(sales_wide_from(self._tables(self._received()))).schema

    def _received(self) -> dict[str, DataFrame]:
        return {name: self.store.read(name, SPECS[name].schema) for name in ARRIVING}

    def _tables(self, received: dict[str, DataFrame]) -> Marketplace:
        return Marketplace(self.spark, tables={
            name: self.lookups.table(name) for name in ("products", "category_translation", "customers")} | received)

    def read(self) -> DataFrame:
        """The published fact."""
        return self.store.read(FACT, self.schema)

    def totals(self) -> tuple[int, object]:
        """The published fact's number of rows and revenue, from the manifest alone."""
        parts = self.store.of(FACT).values()
        sums = [p.total for p in parts if p.total is not None]
        return sum(p.n_rows for p in parts), sum(sums) if sums else None

    def apply(self, batch: str, rows: dict[str, DataFrame]) -> None:
        """Add the rows of a batch (by table) and publish the fact that results.

        A batch of the same name replaces the earlier one, so sending it again
        changes nothing.  The previous fact stays readable until the new parts
        are complete; then both they and the batch count at once.
        """
        changes, after = {}, {}
        replaced = {name: self.store.read(name, SPECS[name].schema, {batch}) for name in ARRIVING}
        concerned = [df.select("order_id") for df in replaced.values()]
        for name in ARRIVING:
            others = self.store.read(name, SPECS[name].schema, set(self.store.of(name)) - {batch})
            if name in rows:
                path = self.store.new_folder(name)
                rows[name].select(*SPECS[name].schema.fieldNames()).write.parquet(path)
                arrived = self.spark.read.schema(SPECS[name].schema).parquet(path)
                changes[name, batch] = Part(path)
                concerned.append(arrived.select("order_id"))
                others = others.unionByName(arrived)
            else:
                changes[name, batch] = None
            after[name] = others

        # What was received grows with every batch, so only rows of the concerned orders are sent to be joined.
        orders = KeySet(reduce(DataFrame.union, concerned))
        headers_path = new_scratch_path(self.spark, "concerned-orders")
        orders.matching(after["order_headers"]).write.parquet(headers_path)
        headers = self.spark.read.schema(SPECS["order_headers"].schema).parquet(headers_path)
        known = headers.unionByName(replaced["order_headers"])
        months = {r[0] for r in known.select(month_of("order_purchase_timestamp")).distinct().collect()}

        # The joins with these orders drop what else these tables hold.
        fresh = fact_sales_from(sales_wide_from(self._tables({
            "order_headers": headers, "order_items": orders.likely(after["order_items"]), "order_reviews": orders.likely(after["order_reviews"]),
            "customers": KeySet(headers.select("customer_id")).likely(self.lookups.customers)})))
        kept = orders.others(self.store.read(FACT, self.schema, months))
        path = self.store.new_folder(FACT)
        # Rows that stay come month by month already; only new ones are gathered by month.
        fresh.withColumn("month", month_of("order_date")).hint("rebalance", "month") \
            .unionByName(kept.withColumn("month", month_of("order_date"))).write.partitionBy("month").parquet(path)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("month", T.StringType())])).parquet(path) \
            .groupBy("month").agg(F.count("*").alias("n"), F.sum("item_price").alias("total")).collect()
        changes |= {(FACT, m): None for m in months}
        changes |= {(FACT, r["month"]): Part(f"{path}/month={r['month']}", r["n"], r["total"]) for r in written}
        self.store.commit(changes)
