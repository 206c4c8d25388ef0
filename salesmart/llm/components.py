"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` holds pairs (a, b) of long ids in any order.  Returns node and
    component.  Every pass first hooks the neighbours of each node to its
    smallest one, then each node's smaller neighbours; trees flatten in a
    number of passes that grows with the logarithm of a component's size.
    Each pass ends in a stored table, and only a checksum reaches the driver.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    last = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        links = stage(large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                      .union(down.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        last = now
