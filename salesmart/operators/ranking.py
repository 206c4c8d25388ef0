"""Exact ranks over a whole table without a single-task window.

``rank() OVER (ORDER BY v)`` with no partition key moves every row into
one task.  Here the rank of a value is computed as one plus the number of
rows with a strictly smaller value, from a histogram of distinct values:

1. count rows per distinct value (a partial aggregation, so a value held
   by a third of all rows is one histogram row after the map side);
2. cut the distinct values into ``buckets`` contiguous ranges at
   approximate quantiles (only the ``buckets - 1`` cut points reach the
   driver);
3. the rows below each bucket come from a prefix sum over the bucket
   totals (``buckets`` rows), the rows below a value inside its bucket
   from a window partitioned by bucket (about ``distinct / buckets``
   values each);
4. a score that cuts the ranks into a few tiles is a step function of the
   value, so rows are scored by comparing with the first value of each
   tile (``tile_starts``, ``tile_of``) and never join on a hot value.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256

# Aim for at most this many values per bucket, i.e. per window task.
VALUES_PER_BUCKET = 1_000_000


def buckets_for(rows: int, per_bucket: int = VALUES_PER_BUCKET) -> int:
    """Bucket count that keeps each bucket near ``per_bucket`` values."""
    return max(DEFAULT_BUCKETS, -(-rows // per_bucket))


def cut_points(df: DataFrame, columns: list[str], buckets: int = DEFAULT_BUCKETS) -> dict[str, list[float]]:
    """Approximate quantile cut points of several numeric columns in one pass.

    Quantiles are taken over rows, so a value held by many rows gets
    several equal cuts, which ``value_ranks`` merges; its buckets stay
    balanced in rows.
    """
    if buckets <= 1:
        return {c: [] for c in columns}
    probabilities = [i / buckets for i in range(1, buckets)]
    doubles = df.select([F.col(c).cast("double").alias(c) for c in columns])
    found = doubles.approxQuantile(columns, probabilities, 1.0 / (4 * buckets))
    return dict(zip(columns, found))


def value_ranks(df: DataFrame, column: str, ascending: bool = True,
                buckets: int = DEFAULT_BUCKETS, cuts: list[float] | None = None) -> DataFrame:
    """Per distinct non-null value of ``column``: ``rank`` (ties share the
    lowest rank, as SQL ``rank()``) and ``total`` (rows with a value).

    ``cuts`` are ascending cut points of the column's values (see
    ``cut_points``); without them they are found on the distinct values.
    """
    v = F.col(column)
    hist = df.filter(v.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    order_value = v.cast("double") if ascending else -v.cast("double")
    hist = hist.withColumn("_ord", order_value)

    if cuts is None:
        probabilities = [i / buckets for i in range(1, buckets)]
        cuts = hist.approxQuantile("_ord", probabilities, 1.0 / (4 * buckets)) if buckets > 1 else []
    elif not ascending:
        cuts = [-c for c in cuts]
    inner = sorted(set(c for c in cuts if c == c and abs(c) != float("inf")))
    if inner:
        splits = [float("-inf")] + inner + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="_ord", outputCol="_bucket",
                              handleInvalid="keep").transform(hist)
    else:
        bucketed = hist.withColumn("_bucket", F.lit(0.0))

    totals = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    # At most ``buckets`` rows: a single ordered window is cheap here.
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_n").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bucket_n").over(Window.partitionBy()).alias("total"),
    )
    order = v.asc() if ascending else v.desc()
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_below", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return (
        within.join(F.broadcast(offsets), "_bucket")
        .select(column, (F.lit(1) + F.col("_before") + F.col("_below")).cast("long").alias("rank"), "total")
    )


def tile_starts(ranks: DataFrame, column: str, ascending: bool = True, tiles: int = 5) -> list[tuple[int, object]]:
    """The first value of each tile that has any, as (tile, value) in tile order.

    ``ranks`` is a result of ``value_ranks``.  At most ``tiles`` rows reach the driver.
    """
    first = F.min(column) if ascending else F.max(column)
    return [tuple(r) for r in ranks.groupBy(quintile_score(tiles=tiles).alias("tile")).agg(first).orderBy("tile").collect()]


def tile_of(column: str, starts: list[tuple[int, object]], ascending: bool = True) -> F.Column:
    """The tile of a value given its ``tile_starts``; null for null."""
    value, tile = F.col(column), F.lit(None).cast("int")
    for number, start in starts:
        tile = F.when(value >= F.lit(start) if ascending else value <= F.lit(start), number).otherwise(tile)
    return tile


def quintile_score(rank: str = "rank", total: str = "total", tiles: int = 5) -> F.Column:
    """1 + floor(tiles * (rank - 1) / total): the tile of a rank, 1..tiles."""
    return (F.lit(1) + F.floor(F.lit(tiles) * (F.col(rank) - 1) / F.col(total))).cast("int")
