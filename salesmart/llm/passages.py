"""Remove passages that already occur earlier in the corpus.

Every run of 20 words is hashed.  Hashes are dealt to shards in packed
columns, each shard finds the runs that start earlier elsewhere, and each
document then loses the words that such runs cover.  Batches send a hash
once, so a passage that half of all documents share stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import hash_runs, hash_words, mix64, read_table

WINDOW = 20
#: Text bytes whose runs one shard compares at a time.
SHARD_BYTES = 8 << 20
#: Text bytes whose runs a task packs together.
PACK_BYTES = 8 << 20


def by_plane(values: np.ndarray, width: int) -> bytes:
    """Integers as bytes, all lowest bytes first, which compresses well for slowly growing numbers."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def pack_runs(texts: list[tuple[int, bytes]], shards: int, window: int) -> Iterator[tuple]:
    """Rows (shard, doc_ids, starts, runs) of some documents.

    Runs that occur earlier in the same documents are known to be repeats and
    come without hashes.
    """
    texts.sort(key=lambda x: x[0])
    runs = [hash_runs(hash_words(text.split()), window) for _, text in texts]
    sizes = np.array([len(r) for r in runs], dtype=np.int64)
    hashes = np.concatenate(runs)
    if not len(hashes):
        return
    owner = np.repeat(np.arange(len(texts)), sizes)
    start = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ids = np.array([doc_id for doc_id, _ in texts], dtype=np.int64)[owner]
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    first = first[which]
    again = (first != np.arange(len(hashes))) & ((ids != ids[first]) | (start != start[first]))
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    fresh = np.flatnonzero(first == np.arange(len(hashes)))
    for rows, to, known in ((fresh, shard[fresh], False), (np.flatnonzero(again), owner[again] % shards, True)):
        order = np.argsort(to, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
            if len(part):
                own = rows[part]
                yield (int(to[part[0]]), by_plane(ids[own].view(np.uint64), 8), by_plane(start[own], 4),
                       None if known else by_plane(hashes[own], 8))


def repeats(table: pa.Table, shards: int) -> pa.Table:
    """The runs of one shard that start earlier elsewhere, packed by the shard of their document."""
    ids, starts, hashes, known = [], [], [], []
    for row in table.select(["doc_ids", "starts", "runs"]).to_pylist():
        ids.append(from_planes(row["doc_ids"], 8).view(np.int64))
        starts.append(from_planes(row["starts"], 4).view(np.int64))
        known.append(np.full(len(ids[-1]), row["runs"] is None))
        hashes.append(from_planes(row["runs"], 8) if row["runs"] is not None else np.zeros(len(ids[-1]), dtype=np.uint64))
    ids, starts, hashes, known = map(np.concatenate, (ids, starts, hashes, known))
    fresh = np.flatnonzero(~known)
    fresh = fresh[np.argsort(hashes[fresh])]
    same = hashes[fresh][1:] == hashes[fresh][:-1]
    fresh = fresh[np.append(same, False) | np.append(False, same)]
    fresh = fresh[np.lexsort((starts[fresh], ids[fresh], hashes[fresh]))]
    begins = np.flatnonzero(np.append(True, hashes[fresh][1:] != hashes[fresh][:-1])) if len(fresh) else np.empty(0, dtype=np.int64)
    first = fresh[np.repeat(begins, np.diff(np.append(begins, len(fresh))))]
    later = fresh[(ids[fresh] != ids[first]) | (starts[fresh] != starts[first])]
    found = np.concatenate([later, np.flatnonzero(known)])
    to = (mix64(ids[found].view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(to[order])) + 1) if len(found) else []
    return pa.table({"shard": pa.array([int(to[p[0]]) for p in parts], pa.int64()),
                     "doc_ids": pa.array([by_plane(ids[found[p]].view(np.uint64), 8) for p in parts], pa.binary()),
                     "starts": pa.array([by_plane(starts[found[p]], 4) for p in parts], pa.binary())})


def by_document(table: pa.Table) -> pa.Table:
    """One row (doc_id, starts) for each document of a shard that has repeats."""
    ids = np.concatenate([from_planes(x, 8).view(np.int64) for x in table.column("doc_ids").to_pylist()])
    starts = np.concatenate([from_planes(x, 4) for x in table.column("starts").to_pylist()])
    order = np.argsort(ids, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(ids[order])) + 1)
    return pa.table({"doc_id": pa.array([int(ids[p[0]]) for p in parts], pa.int64()),
                     "starts": pa.array([starts[p].astype("<u4").tobytes() for p in parts], pa.binary())})


def without_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """Remove the words that runs of ``window`` words cover when the same run starts earlier.

    ``docs`` holds doc_id and text.  Earlier means a smaller doc_id, or an
    earlier start in the same document.  Returns doc_id, n_words, n_removed
    and kept_sha256 of the remaining words joined by spaces, and that text if
    asked for.  Null texts have no words.  Rows of equal doc_id and equal text
    count as one document and keep their words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 2 * (total // SHARD_BYTES // 2) + 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            columns = list(zip(*pack_runs(held, shards, window))) or [[]] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                names=["shard", "doc_ids", "starts", "runs"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if doc_id is not None and text:
                    held.append((doc_id, text))
                    size += len(text)
                if size > PACK_BYTES:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    found = texts.mapInArrow(runs, "shard long, doc_ids binary, starts binary, runs binary") \
        .groupBy("shard").applyInArrow(lambda table: repeats(table, shards), "shard long, doc_ids binary, starts binary") \
        .groupBy("shard").applyInArrow(by_document, "doc_id long, starts binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                n, starts = len(words), starts.as_py()
                if starts:
                    edges = np.zeros(n + 1, dtype=np.int64)
                    at = np.frombuffer(starts, dtype="<u4")
                    at = at[at + window <= n]
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                kept = b" ".join(words)
                rows.append((doc_id, n, n - len(words), hashlib.sha256(kept).hexdigest()) + (kept,) * with_text)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()][:4 + with_text]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"][:len(types)])

    return texts.join(found, "doc_id", "left").select("doc_id", "text", "starts") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages that occur earlier."""
    return without_repeats(read_table(spark, folder, "documents"))
