"""Reusable audit operators: value counts, flag counts, key audits, ranges.

All of them are single aggregations, so Spark computes partial results in
every partition before shuffling; a hot group costs one row per
partition in the shuffle, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import LOOSE_COLLATION, loose_key


def loose_value_counts(df: DataFrame, column: str, count_name: str = "n",
                       collation: str = LOOSE_COLLATION, extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows per value, values equal under the loose collation forming one group.

    Each group is labelled with its greatest spelling in binary order.
    ``extra`` adds more aggregates per group.
    """
    aggs = [F.max(column).alias(column), F.count(F.lit(1)).alias(count_name)]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    return df.groupBy(loose_key(column, collation).alias("_group_key")).agg(*aggs)


def flag_count(predicate: Column) -> Column:
    """Sum of a predicate as 0/1 over rows where it is known.

    Null when no row has a known value (and on empty input), which a
    ``count_if`` would report as 0.
    """
    return F.sum(predicate.cast("int"))


def flag_counts(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One row with one flag count per named predicate."""
    return df.agg(*[flag_count(p).alias(name) for name, p in flags.items()])


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """Rows against distinct non-null keys (binary comparison)."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("n_distinct"))


def value_range(df: DataFrame, column: str, low: str = "min_dt", high: str = "max_dt") -> DataFrame:
    """Least and greatest non-null value; both null when there is none."""
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def long_form(df: DataFrame, check_name: str, metrics: list[str], value_type: str = "bigint") -> DataFrame:
    """One-row results as (check_name, metric, value) rows."""
    return df.select(
        F.lit(check_name).alias("check_name"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast(value_type).alias("value")) for m in metrics
        ])).alias("_m"),
    ).select("check_name", "_m.metric", "_m.value")
