"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_scratch_path

#: A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: A key that more than one in so many rows has is joined by broadcast.
HOT_SHARE = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    What follows reads the written rows, so that it neither repeats the work
    before them nor depends on executors that have since been lost.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand whole texts to Python in batches of so many rows, so that neither side holds many texts at once.

    This holds for what runs inside of the block; the session's own setting is back after it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], rows_each: str) -> DataFrame:
    """Left join of ``rows`` with one row of ``facts`` for each key, of which ``rows_each`` tells how common it is.

    Keys that very many rows have can't be more than ``HOT_SHARE``; those are
    broadcast, so that no task gets all rows of one.
    """
    least = (facts.agg(F.sum(rows_each)).first()[0] or 0) // HOT_SHARE
    hot = facts.where(F.col(rows_each) > least)
    common = rows.join(F.broadcast(hot), on)
    rest = rows.join(F.broadcast(hot), on, "left_anti").join(facts.where(F.col(rows_each) <= least), on, "left")
    return common.unionByName(rest)


def shuffle_width(spark: SparkSession) -> int:
    """The number of partitions that the session deals shuffled rows to."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive items."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = (out + hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix64(out)
