"""Exact top-k search by inner product with ball trees.

Queries are dealt to blocks and candidates to parts, and each block meets each
part once, so what is sent grows with the number of blocks and parts, not with
that of pairs.  A task builds a ball tree for every few thousand vectors of its
part and opens its balls in order of the highest score that any vector inside
could reach.  It leaves a ball shut, with all balls inside, when it can't beat
any query's k-th score, which it carries from one tree to the next.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, stage

TOP = 5
#: Vectors that one ball tree holds.
SHARD = 4096
LEAF = 128
#: Queries that a task holds at most, about.
BLOCK = 32_768
#: Candidates are dealt to parts of at least so many, about, up to ``PARTS`` parts; only larger parts than ``LARGEST_PART`` are cut further.
PART, PARTS, LARGEST_PART = 8192, 128, 262_144
LOWEST = np.iinfo(np.int64).min


def ball_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]], dict[int, tuple[int, int]], np.ndarray, np.ndarray]:
    """Order rows into nested balls, of which the first holds all.

    Returns the order, each ball's rows in it, the two balls inside each ball
    that has any, centres and radii.  A ball is halved at the median of the
    axis along which it is widest.
    """
    order, balls, inside = np.arange(len(vectors)), [(0, len(vectors))], {}
    for ball, (low, high) in enumerate(balls):  # halves join the list while it is read
        if high - low > LEAF:
            own = vectors[order[low:high]]
            axis, half = int(np.argmax(own.max(axis=0) - own.min(axis=0))), (high - low) // 2
            order[low:high] = order[low:high][np.argpartition(own[:, axis], half)]
            inside[ball] = (len(balls), len(balls) + 1)
            balls += [(low, low + half), (low + half, high)]
    centres = np.stack([vectors[order[a:b]].mean(axis=0) for a, b in balls])
    radii = np.array([np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(balls, centres)])
    return order, balls, inside, centres, radii


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 best_scores: np.ndarray, best_ids: np.ndarray) -> None:
    """Improve each query's best scores and ids, both of shape (queries, k), by one shard."""
    order, balls, inside, centres, radii = ball_tree(vectors)
    lengths, k = np.linalg.norm(queries, axis=1), best_scores.shape[1]
    bounds = queries @ centres.T + lengths[:, None] * radii * (1 + 1e-9) + 1
    if lengths.max(initial=0) * np.linalg.norm(vectors, axis=1).max() < 2**24:  # short floats are exact then
        queries, vectors = queries.astype(np.float32), vectors.astype(np.float32)
    highest, waiting = bounds.max(axis=0), [(0.0, 0)]
    while waiting:
        ball = heapq.heappop(waiting)[1]
        active = np.flatnonzero(bounds[:, ball] >= best_scores[:, -1])
        if not len(active):
            continue
        if ball in inside:
            for half in inside[ball]:
                heapq.heappush(waiting, (-highest[half], half))
            continue
        rows = order[slice(*balls[ball])]
        scores = queries[active] @ vectors[rows].T
        scores[query_ids[active][:, None] == ids[rows]] = -np.inf
        least = best_scores[active, -1].astype(np.float64)
        if len(rows) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        at, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        changed, owner = np.unique(at, return_inverse=True)
        better = active[changed]
        owners = np.concatenate([np.repeat(np.arange(len(better)), k), owner])
        all_scores = np.concatenate([best_scores[better].ravel(), np.rint(scores[at, column]).astype(np.int64)])
        all_ids = np.concatenate([best_ids[better].ravel(), ids[rows[column]]])
        by = np.lexsort((all_ids, ~all_scores, owners))  # ~ turns the order round without overflow
        top = by[np.searchsorted(owners[by], np.arange(len(better)))[:, None] + np.arange(k)]
        best_scores[better], best_ids[better] = all_scores[top], all_ids[top]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    return np.concatenate([c.flatten().to_numpy() for c in vectors.chunks]).reshape(len(vectors), -1).astype(np.float64)


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds id (long) and vector, an array of whole numbers without
    nulls.  Vectors that are null, empty or of another length than most take no
    part, as they have no product with the others.  Ties go to the smaller id.  Returns query_id,
    rank, id and score; a query without other rows gets none.  Repeated ids
    are candidates one by one, but never for a query of the same id.  Products
    below 2**53 are exact.
    """
    vectors = stage(vectors.where("size(vector) > 0"), "vectors")
    usual = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if(is_query).alias("queries"), F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")) \
        .orderBy(F.desc("n"), "size").first()
    size, n, n_queries, low, high = usual or (0, 0, 0, 0, 0)
    small = -2**15 <= low and high < 2**15
    vectors = vectors.where(F.size("vector") == size).withColumn("vector", F.col("vector").cast("array<smallint>" if small else "array<bigint>"))
    parts, blocks = max(1, min(-(-n // PART), PARTS), -(-n // LARGEST_PART)), max(1, -(-n_queries // BLOCK))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = vectors.where(is_query).dropDuplicates(["id"]).select("id", "vector", own(blocks).alias("block"), every(parts).alias("part"))
    candidates = vectors.select("id", "vector", every(blocks).alias("block"), own(parts).alias("part"))

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        query_ids, ids = block["id"].to_numpy(), part["id"].to_numpy()
        scores, found = np.full((len(query_ids), k), LOWEST), np.full((len(query_ids), k), np.iinfo(np.int64).max)
        if len(query_ids):
            wanted = matrix(block["vector"])
            for start in range(0, len(ids), SHARD):
                search_shard(query_ids, wanted, ids[start:start + SHARD], matrix(part["vector"].slice(start, SHARD)), scores, found)
        real = scores > LOWEST
        return pa.table({"query_id": np.broadcast_to(query_ids[:, None], scores.shape)[real], "id": found[real], "score": scores[real]})

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")) \
        .applyInArrow(search, "query_id long, id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest products of every fiftieth embedding with all others.

    Embeddings become whole numbers, 256 to the unit.  Vectors that are null
    or hold a null or a number that is not finite take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where("vec_id is not null").where(sound) \
        .select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
