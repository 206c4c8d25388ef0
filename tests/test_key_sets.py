"""Joins with a set of keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.key_sets import KeySet


def test_rows_are_found_by_key_and_hardly_any_other_is_sent(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 != 9, F.col("id") % 9_000).alias("k"), F.concat(F.lit("row "), "id").alias("text"))
    wanted = KeySet(spark.range(0, 9_000, 3).select(F.col("id").alias("k")).union(spark.sql("SELECT CAST(NULL AS BIGINT) UNION ALL SELECT 3")))
    found, rest = F.coalesce(F.col("k") % 3 == 0, F.lit(False)), F.coalesce(F.col("k") % 3 != 0, F.lit(True))
    expected = sorted(rows.where(found).collect())
    assert sorted(wanted.matching(rows).collect()) == expected
    assert sorted(wanted.matching_in_place(rows).collect()) == expected
    assert sorted(wanted.others(rows).collect(), key=str) == sorted(rows.where(rest).collect(), key=str)
    likely = wanted.likely(rows)
    assert len(expected) <= likely.count() < 1.2 * len(expected)
    assert "hashpartitioning" not in likely._jdf.queryExecution().toString()


def test_rows_that_only_look_like_matches_are_not_sent(spark, monkeypatch):
    rows = spark.range(40_000).select(F.col("id").alias("k"), F.concat(F.lit("row "), "id").alias("text"))
    wanted, sent, matching = KeySet(spark.range(0, 40_000, 4).select(F.col("id").alias("k"))), [], KeySet.matching
    assert wanted.likely(rows).count() > 10_500
    monkeypatch.setattr(KeySet, "matching", lambda keys, unsure: sent.append(keys.likely(unsure).count()) or matching(keys, unsure))
    assert sorted(r["k"] for r in wanted.matching_in_place(rows).collect()) == list(range(0, 40_000, 4))
    assert len(sent) == 1 and sent[0] < 200


def test_an_empty_set_matches_nothing(spark):
    none, rows = KeySet(spark.range(0).select(F.col("id").alias("k"))), spark.range(5).select(F.col("id").alias("k"))
    assert none.matching(rows).isEmpty() and none.matching_in_place(rows).isEmpty() and none.others(rows).count() == 5
