"""The trie of the beginnings that conversations share.

A node stands for a sequence of first turns; every conversation that begins
with it is a member.  Nodes are told apart by depth and a 128-bit digest of
their turns, so texts are read once and never shuffled.

1. A count-min sketch of all prefix digests is filled by every task and merged.
   Counters stop at two, as only one or several matters.  An estimate of one
   proves that a single conversation has the prefix, and so everything after it.
2. Such tails become nodes where they are, without a shuffle.
3. Prefixes that several conversations may share are grouped exactly.
4. Sums over subtrees need no walk through the tree: each node counts for its
   smallest member, and a node's subtree is what its members' nodes from there
   on count for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import join_facts, mix64, stage, word_count
from salesmart.llm.running import running_sums

#: Rows of the sketch; a shared cell in all of them sends a lone prefix to the exact way.
SKETCH_ROWS = 3
#: Cells of a sketch row: four for each prefix, up to this many (24 MB broadcast in all).
MOST_CELLS = 1 << 26
#: Cells that are merged and sent together.
BLOCK = 1 << 16
#: Cells that a task holds before it passes them on.
HELD_CELLS = 1 << 23

DIGEST = ["depth", "p1", "p2"]


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: conv_id (smallest member) and depth name a node, then parent_conv_id, n_convs, n_children, n_leaves
    and saved_tokens.  ``ends``: for each conversation (member) the node that holds all its turns."""

    nodes: DataFrame
    ends: DataFrame


def sketch_cells(p1: np.ndarray, p2: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch, numbered through all rows."""
    a, b = p1.view(np.uint64), p2.view(np.uint64) | np.uint64(1)
    return np.stack([(mix64(a + np.uint64(k) * b) % np.uint64(width)).astype(np.int64) + k * width for k in range(SKETCH_ROWS)])


def shared_cells(prefixes: DataFrame, width: int) -> Broadcast:
    """One bit for each cell of the sketch: whether it counted more than one of the prefixes (p1, p2)."""

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, n = np.unique(np.concatenate([c.ravel() for c in held]) if held else np.empty(0, dtype=np.int64), return_counts=True)
        cells = np.repeat(cells, np.minimum(n, 2))
        parts = np.split(cells, np.flatnonzero(np.diff(cells // BLOCK)) + 1) if len(cells) else []
        return pa.RecordBatch.from_arrays(
            [pa.array([int(p[0]) // BLOCK for p in parts], pa.int64()), pa.array([(p % BLOCK).astype("<u2").tobytes() for p in parts], pa.binary())],
            names=["block", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(sketch_cells(*(batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)), width))
            if sum(c.size for c in held) > HELD_CELLS:
                yield rows(held)
                held = []
        yield rows(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = np.bincount(np.frombuffer(cells, dtype="<u2"), minlength=BLOCK)
                counts[block] = np.minimum(counts.get(block, 0) + seen, 2).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array([np.packbits(c > 1).tobytes() for c in counts.values()], pa.binary())],
                                         names=["block", "bits"])

    merged = prefixes.select("p1", "p2").mapInArrow(count, "block long, cells binary").repartition("block").mapInArrow(merge, "block long, bits binary")
    bits = np.zeros((SKETCH_ROWS * width // BLOCK, BLOCK // 8), dtype=np.uint8)
    for block, found in merged.collect():
        bits[block] = np.frombuffer(found, dtype=np.uint8)
    return prefixes.sparkSession.sparkContext.broadcast(bits.ravel())


def screened(prefixes: DataFrame, bits: Broadcast, width: int) -> DataFrame:
    """Mark prefixes that only one conversation has (alone), and those whose parent is such a one (parent_alone).

    The parent's digest (q1, q2) is the prefix's without its last turn.
    """

    def lone(p1: np.ndarray, p2: np.ndarray) -> np.ndarray:
        cells = sketch_cells(p1, p2, width)
        return ~((bits.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, depth, p1, p2, t1, t2, words, last = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            q1, q2 = p1 - t1, p2 - t2
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (conv, depth, p1, p2, q1, q2, words, last, lone(p1, p2), lone(q1, q2) & (depth > 1))],
                                             names=["conv_id", "depth", "p1", "p2", "q1", "q2", "words", "last", "alone", "parent_alone"])

    return prefixes.select("conv_id", "depth", "p1", "p2", "t1", "t2", "words", "last").mapInArrow(
        run, "conv_id long, depth long, p1 long, p2 long, q1 long, q2 long, words long, last boolean, alone boolean, parent_alone boolean")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal ones in an order of their
    own that doesn't change.  Repeated rows are repeated turns.  A null role or
    text is an empty one.  Rows without conv_id are left out.  ``conversations``
    (conv_id) may name more conversations, which have no turns.  They end at the
    root, which exists as soon as there is a conversation.  The root has depth
    0 and no parent.  ``saved_tokens`` sums up what storing each node's last
    text once instead of for every member saves, in words, over its subtree.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        word_count(text).alias("words"), F.lit(1).cast("long").alias("one"))
    placed = running_sums(stage(said, "turns"), "conv_id", [F.col("turn"), F.col("h1"), F.col("h2")], {"depth": "one"}) \
        .select("conv_id", "depth", "words", F.xxhash64("depth", "h1", "h2").alias("t1"), F.xxhash64("h2", "depth", "h1").alias("t2"))
    prefixes = stage(running_sums(stage(placed, "placed-turns"), "conv_id", [F.col("depth")], {"p1": "t1", "p2": "t2"}), "prefixes")

    n = prefixes.count()
    width = max(BLOCK, min(MOST_CELLS, 1 << (4 * n).bit_length()))
    marked = stage(screened(prefixes, shared_cells(prefixes, width), width), "screened-prefixes")

    # Exact groups, of what may be shared only.
    groups = stage(marked.where("not alone").groupBy(*DIGEST).agg(
        F.min("conv_id").alias("head"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.first("words").alias("node_words"),
        F.first("q1").alias("q1"), F.first("q2").alias("q2")), "shared-prefixes")
    kept = marked.where("last or not alone").select("conv_id", *DIGEST, "last", "alone")
    known = join_facts(kept, groups.select(*DIGEST, "head", "n_convs", "n_ends", "node_words"), DIGEST, "n_convs")
    first = F.col("alone") | (F.col("head") == F.col("conv_id"))
    own = stage(known.select(
        "conv_id", *DIGEST, "last", "alone", F.when(F.col("alone"), F.col("conv_id")).otherwise(F.col("head")).alias("head"), (-F.col("depth")).alias("up"),
        F.when(first & ~F.col("alone"), (F.col("n_convs") - 1) * F.col("node_words")).otherwise(0).alias("saves"),
        F.when(first & F.col("last") & (F.col("alone") | (F.col("n_ends") == F.col("n_convs"))), 1).otherwise(0).cast("long").alias("leaf")), "known-prefixes")
    below = stage(running_sums(own.select("conv_id", *DIGEST, "alone", "up", "saves", "leaf"), "conv_id", [F.col("up")],
                               {"saved": "saves", "leaves": "leaf"}).withColumnRenamed("last", "top"), "subtrees")

    # A node's parent is found by digest; where there is none, only this conversation has it.
    heads = groups.select("head", *DIGEST, "q1", "q2", F.lit(None).cast("boolean").alias("last")).unionByName(
        marked.where("alone and not parent_alone").select(F.col("conv_id").alias("head"), *DIGEST, "q1", "q2", "last"))
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("head").alias("parent"), "n_convs")
    heads = stage(join_facts(heads, parents, ["depth", "q1", "q2"], "n_convs").drop("n_convs"), "heads")

    everyone = turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = stage(everyone.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("member")).distinct(), "conversations")
    least = everyone.agg(F.min("member")).first()[0]
    parent = F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.coalesce("parent", "head")).alias("parent_conv_id")

    sums = below.where("not alone").select(*DIGEST, "saved", "leaves", F.lit(0).alias("child")) \
        .unionByName(heads.select((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2"),
                                  F.lit(0).alias("saved"), F.lit(0).alias("leaves"), F.lit(1).alias("child"))) \
        .groupBy(*DIGEST).agg(F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    shared = groups.select(*DIGEST, "n_convs").join(heads.where("last is null"), DIGEST).join(sums, DIGEST) \
        .select(F.col("head").alias("conv_id"), "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens")
    single = [F.lit(1).alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens")]
    branches = heads.where("last is not null").select(F.col("head").alias("conv_id"), "depth", parent, *single)
    tails = marked.where("alone and parent_alone").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    whole = own.agg(F.sum("leaf"), F.sum("saves")).first()
    root = everyone.agg(F.min("member").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        F.lit(heads.where("depth = 1").count()).alias("n_children"), F.lit(whole[0] or 1).alias("n_leaves"), F.lit(whole[1] or 0).alias("saved_tokens"))
    nodes = shared.unionByName(branches).unionByName(tails).unionByName(root)

    ended = own.where("last").select(F.col("conv_id").alias("member"), F.col("head").alias("conv_id"), "depth")
    turnless = everyone.join(ended, "member", "left_anti").select("member", F.lit(least).alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    return PrefixTrie(nodes.select([F.col(c).cast("long") for c in nodes.columns]), ended.unionByName(turnless))
