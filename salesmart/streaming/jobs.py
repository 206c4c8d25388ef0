"""Structured Streaming jobs over extracts arriving as Parquet files.

A source is a folder that receives Parquet files over time; a glob picks
one table's files when several tables share the folder.  Every job keeps
its progress and state in a checkpoint folder, so a stopped job resumes
where it left off without losing or double-counting rows.

Two sink shapes are used:

- append jobs (orders to a table, late-delivery alerts) drop copies with
  streaming ``dropDuplicates`` on the order id and append to a Parquet
  file sink, which commits each micro-batch exactly once.  Copies may
  arrive arbitrarily late, so the seen-keys state is kept without a
  watermark; use the RocksDB state store provider for large key counts.
- aggregate jobs emit changed groups per micro-batch (``update`` mode)
  into a change log partitioned by batch id; a replayed batch overwrites
  only its own partition.  The current state is each group's newest row.

Each job is defined once (``*_job``) and then either drained
(``drain``: process what has arrived and stop, for scheduled incremental
runs) or started (``start``: keep running with a processing-time trigger).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.functions.text import LOOSE_COLLATION, is_delivered, loose_key
from salesmart.functions.time import month_start, whole_days
from salesmart.session import checkpoint_dir, new_scratch_path
from salesmart.sources.specs import SPECS
from salesmart.sources.tables import read_table, table_path

BATCH = "batch_id"


def arriving(spark: SparkSession, source: str, table: str, glob: str | None = None,
             schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema(schema or SPECS[table].schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def change_log_writer(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's changed groups under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(target))

    return write


def read_output(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows a job has committed to ``target``; empty while no batch has committed."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def current_state(spark: SparkSession, target: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Each group's row from the newest batch that changed it.

    An aggregation (``max_by`` on the batch id) rather than a window, so a
    group that changes in every micro-batch is reduced per partition
    before the shuffle instead of sorting its whole history in one task.
    """
    log = read_output(spark, target, T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return newest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Query definitions -------------------------------------------------------------

def deduplicated_orders(orders: DataFrame) -> DataFrame:
    """Arriving order rows with copies of already seen orders dropped."""
    return orders.dropDuplicates(["order_id"])


def spelling_counts(orders: DataFrame) -> DataFrame:
    """Running rows per exact status spelling.

    Streaming state needs binary keys, so the state counts exact
    spellings; loosely equal spellings are merged when the (small)
    current state is read, see ``merge_spellings``.
    """
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n"))


def merge_spellings(counts: DataFrame, collation: str = LOOSE_COLLATION) -> DataFrame:
    """Sum spelling counts per loose group, labelled with the greatest spelling."""
    return counts.groupBy(loose_key("order_status", collation)).agg(
        F.max("order_status").alias("order_status"), F.sum("n").alias("n")).select("order_status", "n")


def purchase_times(order_headers: DataFrame) -> DataFrame:
    """One (order id, purchase time) row per order with a known purchase time.

    Rows sharing an order id are copies, so one per order is kept and a
    line matches at most once.  The result is checkpointed, so every
    micro-batch joins against this compact table instead of deduplicating
    the raw orders again.
    """
    checkpoint_dir(order_headers.sparkSession)
    return (order_headers.select("order_id", "order_purchase_timestamp")
            .filter(F.col("order_purchase_timestamp").isNotNull())
            .dropDuplicates(["order_id"])
            .checkpoint(eager=True))


def hourly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and revenue per hour of their order's purchase time.

    ``orders`` is a static table of one purchase time per order (see
    ``purchase_times``).
    """
    matched = lines.join(orders, "order_id")
    return matched.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("revenue"))


def late_delivery_alerts(orders: DataFrame, days: int = 7, collation: str = LOOSE_COLLATION) -> DataFrame:
    """One alert per order delivered more than ``days`` whole days after its estimate."""
    late = whole_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return (
        orders.filter(is_delivered("order_status", collation))
        .select("order_id", "customer_id", "order_estimated_delivery_date",
                "order_delivered_customer_date", late.alias("days_late"))
        .filter(F.col("days_late") > days)
        .dropDuplicates(["order_id"])
    )


def review_score_by_day(reviews: DataFrame) -> DataFrame:
    """Reviews per creation date with the exact sum and count behind the mean."""
    return reviews.groupBy(F.col("review_creation_date").cast("date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_n"),
    )


def credited_lines(lines: DataFrame, orders: DataFrame, collation: str = LOOSE_COLLATION) -> DataFrame:
    """Each line of a delivered order once, whichever of the two arrives first.

    Both streams wait for each other as state, without a time limit, so a line
    is never lost because its order comes late.
    """
    lines = lines.select("order_id", "order_item_id", "seller_id", "price").dropDuplicates(["order_id", "order_item_id"])
    delivered = orders.filter(is_delivered("order_status", collation) & F.col("order_delivered_customer_date").isNotNull()) \
        .select("order_id", F.col("order_delivered_customer_date").cast("date").alias("credit_date")).dropDuplicates(["order_id"])
    return lines.join(delivered, "order_id")


def purchase_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each month in which a person bought, once."""
    people = customers.select("customer_id", "customer_unique_id")
    return orders.filter(F.col("order_purchase_timestamp").isNotNull()).join(people, "customer_id") \
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month")).dropDuplicates(["customer_unique_id", "month"])


# Jobs: a defined stream and sink, then drained or started ---------------------------

@dataclass(frozen=True)
class StreamJob:
    """A stream wired to its sink and checkpoint, not yet started."""

    writer: DataStreamWriter
    schema: T.StructType
    checkpoint: str
    target: str


def drain(job: StreamJob) -> None:
    """Process everything that has arrived, in micro-batches, then stop."""
    run(job.writer.trigger(availableNow=True).start())


def start(job: StreamJob, every: str = "1 minute") -> StreamingQuery:
    """Keep the job running, starting a micro-batch every ``every``."""
    return job.writer.trigger(processingTime=every).start()


def _paths(spark: SparkSession, name: str, checkpoint: str | None, target: str | None) -> tuple[str, str]:
    base = None if checkpoint and target else new_scratch_path(spark, name)
    return checkpoint or f"{base}/checkpoint", target or f"{base}/table"


def _append_job(stream: DataFrame, checkpoint: str, target: str) -> StreamJob:
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", target).outputMode("append"))
    return StreamJob(writer, stream.schema, checkpoint, target)


def _change_log_job(stream: DataFrame, checkpoint: str, target: str) -> StreamJob:
    writer = (stream.writeStream.foreachBatch(change_log_writer(target))
              .option("checkpointLocation", checkpoint).outputMode("update"))
    return StreamJob(writer, stream.schema, checkpoint, target)


def orders_to_table_job(spark: SparkSession, source: str, glob: str | None = None, checkpoint: str | None = None,
                        target: str | None = None, max_files_per_trigger: int | None = None) -> StreamJob:
    checkpoint, target = _paths(spark, "orders-table", checkpoint, target)
    stream = deduplicated_orders(arriving(spark, source, "order_headers", glob, None, max_files_per_trigger))
    return _append_job(stream, checkpoint, target)


def order_status_counts_job(spark: SparkSession, source: str, glob: str | None = None,
                            checkpoint: str | None = None, target: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamJob:
    checkpoint, target = _paths(spark, "status-counts", checkpoint, target)
    stream = spelling_counts(arriving(spark, source, "order_headers", glob, None, max_files_per_trigger))
    return _change_log_job(stream, checkpoint, target)


def hourly_line_revenue_job(spark: SparkSession, source: str, order_headers: DataFrame, glob: str | None = None,
                            checkpoint: str | None = None, target: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamJob:
    checkpoint, target = _paths(spark, "hourly-revenue", checkpoint, target)
    stream = hourly_revenue(arriving(spark, source, "order_items", glob, None, max_files_per_trigger),
                            purchase_times(order_headers)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_lines", "revenue")
    return _change_log_job(stream, checkpoint, target)


def late_alerts_job(spark: SparkSession, source: str, glob: str | None = None, checkpoint: str | None = None,
                    target: str | None = None, max_files_per_trigger: int | None = None) -> StreamJob:
    checkpoint, target = _paths(spark, "late-alerts", checkpoint, target)
    stream = late_delivery_alerts(arriving(spark, source, "order_headers", glob, None, max_files_per_trigger))
    return _append_job(stream, checkpoint, target)


def daily_review_scores_job(spark: SparkSession, source: str, glob: str | None = None,
                            checkpoint: str | None = None, target: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamJob:
    checkpoint, target = _paths(spark, "review-days", checkpoint, target)
    stream = review_score_by_day(arriving(spark, source, "order_reviews", glob, None, max_files_per_trigger))
    return _change_log_job(stream, checkpoint, target)


def seller_credits_job(spark: SparkSession, lines: DataFrame, orders: DataFrame, checkpoint: str | None = None,
                       target: str | None = None) -> StreamJob:
    """``lines`` and ``orders`` are streams of arriving rows."""
    return _append_job(credited_lines(lines, orders), *_paths(spark, "seller-credits", checkpoint, target))


def purchase_months_job(spark: SparkSession, orders: DataFrame, customers: DataFrame, checkpoint: str | None = None,
                        target: str | None = None) -> StreamJob:
    """``orders`` is a stream of arriving rows; ``customers`` is a table."""
    return _append_job(purchase_months(orders, customers), *_paths(spark, "purchase-months", checkpoint, target))


# Final state of each job: the target table, or the change log's current state.

def orders_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_output(spark, job.target, job.schema)


def status_counts_state(spark: SparkSession, job: StreamJob) -> DataFrame:
    return merge_spellings(current_state(spark, job.target, ["order_status"], job.schema))


def hourly_revenue_state(spark: SparkSession, job: StreamJob) -> DataFrame:
    return current_state(spark, job.target, ["window_start"], job.schema).select(
        "window_start", "window_end", "n_lines", "revenue")


def review_scores_state(spark: SparkSession, job: StreamJob) -> DataFrame:
    state = current_state(spark, job.target, ["review_date"], job.schema)
    return state.select("review_date", "n_reviews",
                        F.try_divide(F.col("_score_sum").cast("double"), F.col("_score_n")).alias("average_score"))


def seller_credits_state(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Lines and amount credited to each seller by day of delivery."""
    return read_output(spark, job.target, job.schema).groupBy("seller_id", "credit_date").agg(
        F.count("*").alias("n_lines"), F.sum("price").cast("decimal(22,2)").alias("amount"))


def new_customers_state(spark: SparkSession, job: StreamJob) -> DataFrame:
    """People buying for the first time and people buying again, by month.

    First months are found from what has arrived by now, so an earlier purchase
    that comes late corrects the months it concerns.
    """
    bought = read_output(spark, job.target, job.schema)
    first = bought.groupBy("customer_unique_id").agg(F.min("month").alias("first"))
    return bought.join(first, "customer_unique_id").groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first")).alias("new_customers"), F.count_if(F.col("month") > F.col("first")).alias("returning_customers"))


# Drain a job and return its final state.

def orders_to_table(spark: SparkSession, source: str, glob: str | None = None, checkpoint: str | None = None,
                    target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    job = orders_to_table_job(spark, source, glob, checkpoint, target, max_files_per_trigger)
    drain(job)
    return orders_table(spark, job)


def order_status_counts(spark: SparkSession, source: str, glob: str | None = None, checkpoint: str | None = None,
                        target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    job = order_status_counts_job(spark, source, glob, checkpoint, target, max_files_per_trigger)
    drain(job)
    return status_counts_state(spark, job)


def hourly_line_revenue(spark: SparkSession, source: str, order_headers: DataFrame, glob: str | None = None,
                        checkpoint: str | None = None, target: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    job = hourly_line_revenue_job(spark, source, order_headers, glob, checkpoint, target, max_files_per_trigger)
    drain(job)
    return hourly_revenue_state(spark, job)


def late_alerts(spark: SparkSession, source: str, glob: str | None = None, checkpoint: str | None = None,
                target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    job = late_alerts_job(spark, source, glob, checkpoint, target, max_files_per_trigger)
    drain(job)
    return orders_table(spark, job)


def daily_review_scores(spark: SparkSession, source: str, glob: str | None = None, checkpoint: str | None = None,
                        target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    job = daily_review_scores_job(spark, source, glob, checkpoint, target, max_files_per_trigger)
    drain(job)
    return review_scores_state(spark, job)


# Queries over a folder of marketplace tables: each table's file streams in. ----------

def arrivals(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Source folder and file filter of a table stored as one file or as a folder of part files."""
    path = table_path(folder, table)
    files = spark.read.schema(SPECS[table].schema).parquet(path).inputFiles()
    return (folder, f"{table}.parquet") if len(files) == 1 and files[0].endswith(f"/{table}.parquet") else (path, None)


def stream_orders_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Orders appended to a table as they arrive, copies dropped."""
    return orders_to_table(spark, *arrivals(spark, folder, "order_headers"))


def stream_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of arriving order rows by status."""
    return order_status_counts(spark, *arrivals(spark, folder, "order_headers"))


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of arriving order lines per hour of purchase."""
    source, glob = arrivals(spark, folder, "order_items")
    return hourly_line_revenue(spark, source, read_table(spark, folder, "order_headers"), glob)


def stream_late_delivery_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per order delivered more than a week after its estimate."""
    return late_alerts(spark, *arrivals(spark, folder, "order_headers"))


def stream_review_score_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review count and mean score from arriving survey answers."""
    return daily_review_scores(spark, *arrivals(spark, folder, "order_reviews"))


def stream_seller_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits for delivered lines while lines and orders arrive as separate streams."""
    lines, orders = (arriving(spark, source, table, glob) for table in ("order_items", "order_headers")
                     for source, glob in [arrivals(spark, folder, table)])
    job = seller_credits_job(spark, lines, orders)
    drain(job)
    return seller_credits_state(spark, job)


def stream_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning buyers by month from arriving orders."""
    source, glob = arrivals(spark, folder, "order_headers")
    job = purchase_months_job(spark, arriving(spark, source, "order_headers", glob), read_table(spark, folder, "customers"))
    drain(job)
    return new_customers_state(spark, job)


# Reference SQL (DuckDB dialect) over the whole tables for the final state of
# each stream; the test suite compares the two.

STREAM_ORDERS_TO_TABLE_SQL = "SELECT DISTINCT * FROM order_headers"

STREAM_ORDER_STATUS_COUNTS_SQL = """
SELECT max(order_status) AS order_status, count(*) AS n
FROM order_headers GROUP BY strip_accents(lower(rtrim(order_status, ' ')))
"""

STREAM_HOURLY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers
           WHERE order_purchase_timestamp IS NOT NULL)
SELECT date_trunc('hour', o.order_purchase_timestamp) AS window_start,
       date_trunc('hour', o.order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_lines, CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
FROM order_items i JOIN o USING (order_id) GROUP BY 1, 2
"""

STREAM_LATE_DELIVERY_ALERTS_SQL = """
SELECT DISTINCT order_id, customer_id, order_estimated_delivery_date, order_delivered_customer_date,
       CAST(date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS BIGINT) AS days_late
FROM order_headers
WHERE strip_accents(lower(rtrim(order_status, ' '))) = 'delivered'
  AND date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) > 7
"""

STREAM_REVIEW_SCORE_BY_DAY_SQL = """
SELECT CAST(review_creation_date AS DATE) AS review_date, count(*) AS n_reviews,
       CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS average_score
FROM order_reviews GROUP BY 1
"""

STREAM_SELLER_CREDITS_SQL = """
SELECT seller_id, CAST(order_delivered_customer_date AS DATE) AS credit_date, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(22,2)) AS amount
FROM (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items) i
JOIN (SELECT DISTINCT order_id, order_status, order_delivered_customer_date FROM order_headers) o USING (order_id)
WHERE strip_accents(lower(rtrim(order_status, ' '))) = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_NEW_CUSTOMERS_SQL = """
WITH b AS (SELECT DISTINCT customer_unique_id AS who, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM order_headers JOIN customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY who) AS first_month FROM b)
SELECT month, count(*) FILTER (month = first_month) AS new_customers, count(*) FILTER (month > first_month) AS returning_customers FROM f GROUP BY 1
"""
