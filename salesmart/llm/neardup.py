"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. Texts of equal word sequence collapse into one class, so a group of copies
   costs one member from here on.
2. A class gets a sketch of 256 registers.  A register keeps the smallest
   shingle hash of its bucket as a count of leading zeros and ten bits of
   mantissa, 16 bits in all.  Classes that agree in all registers of a band
   are candidates.
3. In each band bucket every member is compared with one hub, not with every
   other member: first by the similarity that the sketches estimate, corrected
   for registers that collide by chance, then on the full sets.
4. Where a bucket still holds several components, its members go through an
   exact prefix-filter join: two sets this similar must share one of their
   rarest shingles.  So a link that the hub doesn't show is still found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from salesmart.llm.common import hash_runs, hash_words, read_table, stage
from salesmart.operators.key_sets import KeySet
from salesmart.llm.components import connected_components

SHINGLE = 5
#: Least similarity in hundredths, unless the caller sets another.
PERCENT = 85
REGISTERS = 256
#: How often a pair just similar enough may agree in no band.
MISSED = 1e-8
MANTISSA = 10


def shingle_set(words: list[bytes], length: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one none."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(hash_runs(hash_words(words), min(length, len(words))))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted shingle set; 0 marks an empty one."""
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = (shingles[first] << np.uint64(8)).astype(np.float64) + 1.0
    mantissa, exponent = np.frexp(least)
    zeros = np.maximum(64 - exponent, 0)
    registers[bucket[first]] = ((zeros + 1) << MANTISSA) + ((2 * mantissa - 1) * (1 << MANTISSA)).astype(np.int64)
    return registers


def sketch_classes(docs: DataFrame) -> DataFrame:
    """For each text: class_key (two hashes of its words), n_shingles and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, more, sizes, registers = [], [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").lower().split()
                key = xxhash.xxh128_intdigest(b" ".join(words))
                shingles = shingle_set(words)
                keys.append((key >> 64) - (1 << 63))
                more.append((key & ((1 << 64) - 1)) - (1 << 63))
                sizes.append(len(shingles))
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(more, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(registers, pa.binary())], names=["doc_id", "key", "key2", "n_shingles", "registers"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(run, "doc_id long, key long, key2 long, n_shingles long, registers binary")


def band_length(percent: int) -> int:
    """The most registers a band can have for pairs of this similarity to agree in one."""
    fits = [n for n in range(1, 17) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED]
    return max(fits, default=1)


def band_keys(sketches: DataFrame, percent: int) -> DataFrame:
    """One row (id, band) for each band in which a sketch has a filled register."""
    length = band_length(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // length
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16) \
                .reshape(len(ids), REGISTERS)[:, :bands * length].reshape(len(ids), bands, length)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(ids), bands)).copy()
            for k in range(length):
                keys = (keys ^ registers[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(31)
            filled = registers.any(axis=2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, bands)[filled.ravel()]), pa.array(keys[filled].view(np.int64))], names=["id", "band"])

    return sketches.select("id", "registers").mapInArrow(run, "id long, band long")


def chance_collision(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of these sizes agree by chance."""
    zeros = np.arange(48)[:, None]

    def share(n: np.ndarray) -> np.ndarray:
        per = np.maximum(n / REGISTERS, 1.0)
        return np.exp(-per * 2.0 ** -(zeros + 1)) - np.exp(-per * 2.0 ** -zeros)

    return (share(a) * share(b)).sum(axis=0) / (1 << MANTISSA)


def may_be_similar(percent: int) -> Callable[..., Column]:
    """Whether the estimated similarity leaves the threshold within five standard errors."""
    least = percent / 100

    @F.pandas_udf(BooleanType())
    def judge(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x = np.frombuffer(b"".join(a), dtype=np.uint16).reshape(len(a), REGISTERS)
        y = np.frombuffer(b"".join(b), dtype=np.uint16).reshape(len(a), REGISTERS)
        filled = ((x > 0) | (y > 0)).sum(axis=1)
        agree = ((x == y) & (x > 0)).sum(axis=1) / filled
        chance = chance_collision(size_a.to_numpy(), size_b.to_numpy())
        return pd.Series((agree - chance) / (1 - chance) >= least - 5 * np.sqrt(least * (1 - least) / filled) - 1 / filled)

    return judge


def shingle_arrays(docs: DataFrame) -> DataFrame:
    """The shingle set of each (id, text) as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set((t.as_py() or b"").lower().split()).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, "id long, shingles array<long>")


def similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The stored pairs (a, b) whose whole shingle sets are similar enough; sends no sets but theirs."""
    left, right = (KeySet(pairs.select(end)).likely(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"s{end}")))
                   for end in ("a", "b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b") \
        .where(similar(F.size(F.array_intersect("sa", "sb")), F.size("sa"), F.size("sb"), percent)).select("a", "b")


def prefix_pairs(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that could be similar, by prefix and position filter.

    With shingles in order from rare to frequent, two similar sets share one
    in the first part of both, and what follows it must still be long enough.
    """
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    often = rows.groupBy("s").agg(F.count("*").alias("often")).where("often > 1")
    # A shingle that only one set has can't be shared, but it counts as a rare one before the others.
    shared = rows.join(often, "s")
    place = Window.partitionBy("id").orderBy("often", "s")
    kept = shared.withColumn("own", F.col("n") - F.count("*").over(Window.partitionBy("id"))) \
        .withColumn("at", F.col("own") + F.row_number().over(place)) \
        .where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) \
        .join(labels, "id").select("id", "n", "s", "at", "component")
    a = kept.select(*[F.col(c).alias(f"{c}_a") for c in kept.columns])
    b = kept.select(*[F.col(c).alias(f"{c}_b") for c in kept.columns])
    longest = 1 + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return a.join(b, (F.col("s_a") == F.col("s_b")) & (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
                  & similar(longest, F.col("n_a"), F.col("n_b"), percent)) \
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents (doc_id, text) that are linked by a similarity of ``percent`` hundredths or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (whether that is the document itself).  Null and empty
    texts have no shingles and stay alone.  Rows of a repeated doc_id each
    give a row.  Rows without doc_id are left out of the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = stage(sketch_classes(texts), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = stage(filled.groupBy("key", "key2").agg(F.min("doc_id").alias("id")), "classes")
    ids = stage(filled.join(classes, ["key", "key2"]).select("doc_id", "id"), "class-members")
    heads = stage(filled.join(classes, ["key", "key2"]).where("doc_id = id").dropDuplicates(["id"])
                  .select("id", "n_shingles", "registers"), "class-sketches")

    bands = stage(band_keys(heads, percent), "bands")
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    buckets = stage(bands.join(hubs, "band").select("id", "band", "hub", "members"), "buckets")
    pairs = buckets.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near = pairs.join(heads.select(F.col("id").alias("a"), F.col("registers").alias("ra"), F.col("n_shingles").alias("na")), "a") \
        .join(heads.select(F.col("id").alias("b"), F.col("registers").alias("rb"), F.col("n_shingles").alias("nb")), "b") \
        .where(similar(F.least("na", "nb"), F.col("na"), F.col("nb"), percent)) \
        .where(may_be_similar(percent)("ra", "rb", "na", "nb")).select("a", "b")
    near = stage(near, "near")
    crowd = buckets.where("members > 2").select("id").distinct()
    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).union(crowd).distinct()
    sets = stage(shingle_arrays(KeySet(wanted).matching(texts.withColumnRenamed("doc_id", "id")).dropDuplicates(["id"])), "sets")
    links = stage(confirmed(near, sets, percent), "links")

    components = connected_components(links)
    labelled = buckets.where("members > 2 and id != hub").join(components.withColumnRenamed("node", "id"), "id", "left") \
        .select("band", "id", "hub", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = stage(labelled.join(mixed.select("band"), "band", "left_semi").select("id", "component").distinct(), "unsettled")
    # A few other sets may come along; they have no label, so they make no pairs.
    more = stage(prefix_pairs(KeySet(unsettled.select("id")).likely(sets), unsettled, percent), "more-pairs")
    added = stage(confirmed(more, sets, percent), "more-links")
    if not added.isEmpty():
        components = connected_components(links.union(added))

    found = ids.join(components.select(F.col("node").alias("id"), "component"), "id", "left") \
        .select("doc_id", F.coalesce("component", "id").alias("linked")).distinct()
    return sketches.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("linked", "doc_id").alias("component_id"),
        (F.coalesce("linked", "doc_id") == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` of which no earlier near-duplicate exists."""
    gone = near_duplicates(docs, percent).where("not kept").select("doc_id")
    return KeySet(gone).others(docs)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
