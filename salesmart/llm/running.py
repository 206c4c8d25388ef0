"""Running sums within keys of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.common import stage


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch | None]]:
    """Each batch that has rows, with the one after it."""
    held = None
    for batch in batches:
        if len(batch):
            if held is not None:
                yield held, batch
            held = batch
    if held is not None:
        yield held, None


def running_sums(rows: DataFrame, key: str, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Sum long columns over the rows of the same key up to each row, in the given order.

    ``sums`` maps new columns to those they add up, modulo 2^64.  ``last`` tells
    whether a row is its key's last.  The key is a long without nulls.

    One key may hold any share of the rows: sorted rows are cut anywhere, and a
    part starts with what its first key has gathered in the parts before.  Only
    one row for each part reaches the driver.  ``rows`` is read twice, so pass
    stored rows or cheap ones.
    """
    new, old = list(sums), list(sums.values())
    fields = [f for f in rows.schema.fields if f.name not in (*new, "last")]
    kept = [f.name for f in fields]
    added = [T.StructField(c, T.LongType()) for c in new] + [T.StructField("last", T.BooleanType())]
    placed = [T.StructField("_part", T.IntegerType()), T.StructField("_row", T.LongType())]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        before, gathered = None, np.zeros(len(new), dtype=np.int64)
        for batch, after in with_next(batches):
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            fresh = np.append(keys[0] != before, keys[1:] != keys[:-1])
            last = np.append(fresh[1:], after is None or after.column(key)[0].as_py() != keys[-1])
            group = np.cumsum(fresh) - fresh[0]
            first = np.flatnonzero(np.append(True, fresh[1:]))
            columns = []
            for k, name in enumerate(old):
                value = batch.column(name).to_numpy(zero_copy_only=False)
                total = np.cumsum(value, dtype=np.int64)
                start = (total - value)[first]
                if not fresh[0]:
                    start[:1] -= gathered[k:k + 1]
                columns.append(total - start[group])
            before, gathered = keys[-1], np.array([c[-1] for c in columns], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(c) for c in columns]
                + [pa.array(last), pa.array(np.full(len(keys), part, dtype=np.int32)), pa.array(row + np.arange(len(keys)))],
                names=[*kept, *new, "last", "_part", "_row"])
            row += len(keys)

    ordered = rows.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    parts = stage(ordered.mapInArrow(add, T.StructType(fields + added + placed)), "running-sums")
    ends = parts.groupBy("_part").agg(F.min(key).alias("first"), F.max_by(F.struct(F.col(key).alias("key"), *new), "_row").alias("end")) \
        .orderBy("_part").collect()
    carried, following = {}, {}
    key_before, total = None, np.zeros(len(new), dtype=np.int64)
    for k, row in enumerate(ends):
        if row["first"] == key_before:
            carried[row["_part"]] = (key_before, total)
            following[ends[k - 1]["_part"]] = key_before
        own = np.array(row["end"][1:], dtype=np.int64)
        total = own + total if row["end"]["key"] == key_before else own
        key_before = row["end"]["key"]

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            part = batch.column("_part").to_numpy(zero_copy_only=False)
            columns = [batch.column(c).to_numpy(zero_copy_only=False).copy() for c in new]
            last = batch.column("last").to_numpy(zero_copy_only=False).copy()
            for p in np.unique(part).tolist():
                if p in carried:
                    begun = (part == p) & (keys == carried[p][0])
                    for column, more in zip(columns, carried[p][1]):
                        column[begun] += more
                if p in following:
                    last[(part == p) & (keys == following[p])] = False
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(c) for c in columns] + [pa.array(last)],
                                             names=[*kept, *new, "last"])

    return parts.mapInArrow(carry, T.StructType(fields + added))
