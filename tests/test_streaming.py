"""Streams resumed from their checkpoint equal a single pass over all rows.

The order rows are split into files that arrive in two installments, with
copies of earlier rows arriving again later; each installment runs the job
to completion with the same checkpoint, one file per micro-batch.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from salesmart.plans.checks import order_status_counts_from
from salesmart.streaming import jobs
from tests.conftest import as_bag


def _arrivals(spark, folder, table, n_files=4):
    rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    source = tempfile.mkdtemp(prefix="arrivals-")
    parts = rows.withColumn("_part", F.abs(F.hash("order_id")) % n_files)
    for i in range(n_files):
        parts.filter(F.col("_part") == i).drop("_part").write.parquet(os.path.join(source, f"part{i}"))
    # Copies of the first installment's rows arrive again with the second one.
    parts.filter(F.col("_part") == 0).drop("_part").limit(50).write.parquet(os.path.join(source, "part9"))
    return rows, source


def _stage(source, names):
    staged = tempfile.mkdtemp(prefix="stream-source-")
    for name in names:
        src_dir = os.path.join(source, name)
        for f in os.listdir(src_dir):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_dir, f), os.path.join(staged, f"{name}-{f}"))
    return staged


def _add(staged, source, names):
    for name in names:
        src_dir = os.path.join(source, name)
        for f in os.listdir(src_dir):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_dir, f), os.path.join(staged, f"{name}-{f}"))


def test_orders_to_table_resumes_without_loss_or_copies(spark, sf001):
    rows, source = _arrivals(spark, sf001, "order_headers")
    staged = _stage(source, ["part0", "part1"])
    work = tempfile.mkdtemp(prefix="stream-work-")
    ck, target = os.path.join(work, "ck"), os.path.join(work, "table")
    first = jobs.orders_to_table(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=1).count()
    _add(staged, source, ["part2", "part3", "part9"])
    final = jobs.orders_to_table(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=1)
    assert 0 < first < final.count()
    assert as_bag(final.collect()) == as_bag(rows.distinct().collect())


def test_status_counts_resume(spark, sf001):
    rows, source = _arrivals(spark, sf001, "order_headers")
    staged = _stage(source, ["part0"])
    work = tempfile.mkdtemp(prefix="stream-work-")
    ck, target = os.path.join(work, "ck"), os.path.join(work, "log")
    jobs.order_status_counts(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=1).collect()
    _add(staged, source, ["part1", "part2", "part3"])
    final = jobs.order_status_counts(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=1)
    assert as_bag(final.collect()) == as_bag(order_status_counts_from(rows).collect())


def test_review_scores_resume(spark, sf001):
    rows, source = _arrivals(spark, sf001, "order_reviews")
    staged = _stage(source, ["part0", "part1"])
    work = tempfile.mkdtemp(prefix="stream-work-")
    ck, target = os.path.join(work, "ck"), os.path.join(work, "log")
    jobs.daily_review_scores(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=1).collect()
    _add(staged, source, ["part2", "part3"])
    final = jobs.daily_review_scores(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=1)
    expected = rows.groupBy(F.to_date("review_creation_date").alias("d")).agg(F.count("*").alias("n"), F.avg("review_score").alias("mean"))
    assert as_bag(final.collect()) == as_bag(expected.collect())


def test_late_alerts_emit_once(spark, sf001):
    rows, source = _arrivals(spark, sf001, "order_headers")
    staged = _stage(source, ["part0", "part1", "part2", "part3"])
    work = tempfile.mkdtemp(prefix="stream-work-")
    ck, target = os.path.join(work, "ck"), os.path.join(work, "alerts")
    jobs.late_alerts(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=2).collect()
    _add(staged, source, ["part9"])
    final = jobs.late_alerts(spark, staged, checkpoint=ck, target=target, max_files_per_trigger=2)
    ids = [r.order_id for r in final.collect()]
    assert len(ids) == len(set(ids)) > 0
    expected = jobs.late_delivery_alerts(rows).distinct()
    assert as_bag(final.collect()) == as_bag(expected.collect())


def test_a_started_job_keeps_running_and_stops_cleanly(spark, sf001):
    rows, source = _arrivals(spark, sf001, "order_headers")
    staged = _stage(source, ["part0", "part1", "part2", "part3"])
    work = tempfile.mkdtemp(prefix="stream-work-")
    job = jobs.orders_to_table_job(spark, staged, checkpoint=os.path.join(work, "ck"),
                                   target=os.path.join(work, "table"))
    query = jobs.start(job, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert as_bag(jobs.orders_table(spark, job).collect()) == as_bag(rows.distinct().collect())
