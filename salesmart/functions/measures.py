"""Dashboard measures as aggregate expressions over sales fact rows.

Each measure is the plainest aggregate over the rows of the wide sales
fact, so it works under any ``groupBy`` and any filter on the fact (a
dashboard slicer).  Averages are weighted by fact row: an item repeated
by a second review of its order counts twice, exactly as the fact holds
it.  Ratios divide an exact sum by a count at the very end, so the
result does not depend on how Spark splits the partial aggregation.

The measure formulas are this library's own reading of the dashboard's
tile names: revenue excludes freight, orders are distinct order ids,
order value is revenue per order, on time means no whole day after the
estimate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue(price: str = "item_price") -> Column:
    """Exact decimal sum of item prices, freight excluded."""
    return F.sum(price)


def order_count(order_id: str = "order_id") -> Column:
    """Distinct orders; not additive across groups."""
    return F.count_distinct(order_id)


def exact_mean(value: str | Column) -> Column:
    """Mean of the non-null values as a double: exact sum divided by count.

    Null when no value is known.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(v).cast("double"), F.count(v))


def share_of_known(flag: Column) -> Column:
    """Share of rows where ``flag`` holds among rows where it is known."""
    return F.try_divide(F.sum(flag.cast("int")).cast("double"), F.count(flag))


def average_order_value(price: str = "item_price", order_id: str = "order_id") -> Column:
    """Revenue as a double divided by distinct orders; null without orders."""
    return F.try_divide(revenue(price).cast("double"), order_count(order_id))


def on_time_rate(days_vs_estimated: str = "days_vs_estimated") -> Column:
    """Share of rows with no whole day past the estimate, among rows where it is known."""
    return share_of_known(F.col(days_vs_estimated) <= 0)


def average_days_to_deliver(days: str = "days_to_deliver") -> Column:
    return exact_mean(days)


def average_review_score(score: str = "review_score") -> Column:
    return exact_mean(score)


def headline(prefix: str = "") -> list[Column]:
    """The six headline tiles, named as the dashboard shows them."""
    return [
        revenue().alias(prefix + "revenue"),
        order_count().alias(prefix + "order_count"),
        average_order_value().alias(prefix + "average_order_value"),
        on_time_rate().alias(prefix + "on_time_rate"),
        average_days_to_deliver().alias(prefix + "average_days_to_deliver"),
        average_review_score().alias(prefix + "average_review_score"),
    ]
