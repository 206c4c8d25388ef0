"""Tables that outlive a session, folder tables in streams, and headers of CSV parts."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from salesmart.streaming import jobs

LOAD = """
import sys
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
spark = build_session(master="local[2]", shuffle_partitions=2, extra_conf={"spark.sql.warehouse.dir": sys.argv[2]})
wh = Warehouse(spark, sys.argv[1], namespace="again")
rows = spark.createDataFrame([(1, "x"), (2, "y")], "id int, day string")
wh.replace("plain", rows)
wh.replace("parted", rows, ["day"])
"""


@pytest.mark.parametrize("query, table", [
    (jobs.stream_order_status_counts, "order_headers"), (jobs.stream_review_score_by_day, "order_reviews"),
    (jobs.stream_hourly_revenue, "order_items"),
])
def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path, query, table):
    for name in {"order_headers", table}:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = sorted(map(str, query(spark, str(tmp_path)).collect()))
    assert rows
    assert rows == sorted(map(str, query(spark, sf0001).collect()))


ATTACH = """
import sys
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
spark = build_session(master="local[2]", shuffle_partitions=2, extra_conf={"spark.sql.warehouse.dir": sys.argv[2]})
assert Warehouse(spark, sys.argv[1], namespace="other").attach() == ["parted", "plain"]
assert sorted(map(tuple, spark.table("parted").collect())) == [("x", 1), ("y", 2)]
assert spark.table("plain").columns == ["id"] and spark.table("plain").count() == 3
"""
