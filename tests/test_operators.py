"""Operators against brute force, error bounds and plan shape."""

from __future__ import annotations

import random

import pytest

from salesmart.functions.time import whole_days
from salesmart.operators.ranking import quintile_score, value_ranks
from salesmart.plans import approx, checks, sales_analysis


@pytest.mark.parametrize("ascending", [True, False])
@pytest.mark.parametrize("buckets", [1, 4, 256])
def test_value_ranks_equal_sql_rank(spark, ascending, buckets):
    rng = random.Random(11)
    values = [rng.choice([None, 0, 1, 1, 1, 2, 5, 7.5, -3]) if i % 3 else rng.uniform(-5, 5) for i in range(3000)]
    values += [42.0] * 1000  # one value holding a quarter of all rows
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
    got = {r.v: (r.rank, r.total) for r in value_ranks(df, "v", ascending, buckets).collect()}
    known = sorted((v for v in values if v is not None), reverse=not ascending)
    for v, (rank, total) in got.items():
        below = sum(1 for u in known if (u < v if ascending else u > v))
        assert rank == below + 1
        assert total == len(known)
    assert set(got) == set(float(v) for v in known)


def test_quintile_score_bounds(spark):
    df = spark.createDataFrame([(r, 10) for r in range(1, 11)], "rank long, total long")
    assert [r.s for r in df.select(quintile_score().alias("s")).collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_whole_days_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.sql("SELECT timestamp_ntz'2017-10-15 00:00:00' a, timestamp_ntz'2017-10-16 00:30:00' b, "
                        "timestamp_ntz'2018-01-12 01:00:00' c, timestamp_ntz'2018-01-10 12:00:00' d").select(
            whole_days("a", "b").alias("x"), whole_days("c", "d").alias("y")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.x, row.y) == (1, -1)


def test_frequent_products_are_exact(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines for r in approx.approx_top_products_from(items).collect()}
    assert got == {p: c for p, c in counts.items() if c >= 0.01 * n}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_taken_per_partition(spark, sf001):
    plan = _plan(checks.top_categories_by_rows(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_rank_filter_limits_groups_before_the_window(spark, sf001):
    plan = _plan(sales_analysis.seller_rank_within_state(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_value_ranks_with_row_quantile_cuts(spark):
    from salesmart.operators.ranking import cut_points
    rng = random.Random(5)
    values = [rng.choice([1, 1, 1, 1, 2, 3]) for _ in range(2000)] + [rng.uniform(0, 100) for _ in range(500)]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    cuts = cut_points(df, ["v"], 16)["v"]
    for ascending in (True, False):
        got = {r.v: r.rank for r in value_ranks(df, "v", ascending, cuts=cuts).collect()}
        for v, rank in got.items():
            assert rank == 1 + sum(1 for u in values if (u < v if ascending else u > v))


def test_bucket_count_grows_with_rows():
    from salesmart.operators.ranking import DEFAULT_BUCKETS, buckets_for
    assert buckets_for(10) == DEFAULT_BUCKETS
    assert buckets_for(1_000_000_000, 1_000_000) == 1000
