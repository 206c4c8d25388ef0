"""Counts of character n-grams over a small fixed alphabet.

Texts are read as bytes and bytes as one of a few dozen symbols, so a table
over all n-grams has a known largest size, whatever the corpus.  Counting
covers all texts: tasks add up their own n-grams, and one shuffle adds the
tasks' sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: n-grams looked at together.
CHUNK = 4 << 20


def prose_alphabet() -> np.ndarray:
    """The symbol of each byte: letters one by one, capitals, digits and rarer signs as classes."""
    symbol = np.full(256, 1, dtype=np.int64)  # other signs
    for k, c in enumerate("abcdefghijklmnopqrstuvwxyz"):
        symbol[ord(c)] = 2 + k
    symbol[65:91], symbol[48:58] = 28, 29
    for k, signs in enumerate((" ", "\n\t\r", ".", ",", "'\"-", ":;?!()")):
        symbol[[ord(c) for c in signs]] = 30 + k
    symbol[0x80:0xC0] = 36 + np.arange(64) % 12  # what follows in a letter of several bytes
    symbol[0xC0:] = 0
    return symbol


def url_alphabet() -> np.ndarray:
    """The symbol of each byte of a URL, without regard to case."""
    symbol = np.full(256, 1, dtype=np.int64)
    for k, c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789/.-?=&#_%"):
        symbol[[ord(c), ord(c.upper())]] = 2 + k
    return symbol


SYMBOLS = 48


def codes(texts: list[bytes], alphabet: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and the number of bytes of each text plus one.

    Texts start after ``order`` - 1 symbols 0 and end with one, so n-grams never
    span two texts.
    """
    pad = b"\xff" * (order - 1)
    joined = alphabet[np.frombuffer(pad + pad.join(t + b"\xff" for t in texts), dtype=np.uint8)]
    out = np.zeros(len(joined) - order + 1, dtype=np.int64)
    for k in range(order):
        out = out * SYMBOLS + joined[k:len(joined) - order + 1 + k]
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    # Drop those that end in the padding between texts.
    starts = np.cumsum(sizes + order - 1) - (sizes + order - 1)
    keep = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return out[keep], sizes


def in_chunks(values: list[bytes], most: int = CHUNK) -> Iterator[slice]:
    """Slices of ``values`` that end once they have more than ``most`` bytes."""
    size = begin = 0
    for k, value in enumerate(values):
        size += len(value) + 8
        if size > most:
            yield slice(begin, k + 1)
            size, begin = 0, k + 1
    if begin < len(values):
        yield slice(begin, len(values))


def count_ngrams(texts: DataFrame, alphabet: np.ndarray, order: int) -> DataFrame:
    """Sum up the n-grams of (label, text) as (label, code, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), dtype=np.int64)
            values = [v or b"" for v in batch.column(1).to_pylist()]
            for label in np.unique(labels).tolist():
                own = [values[k] for k in np.flatnonzero(labels == label).tolist()]
                for part in in_chunks(own):
                    code, n = np.unique(codes(own[part], alphabet, order)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(code), label)), pa.array(code), pa.array(n)], names=["label", "code", "n"])

    return texts.select(F.col("label").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(run, "label long, code long, n long").groupBy("label", "code").agg(F.sum("n").alias("n"))


def dense(counts: DataFrame, label: int, order: int) -> np.ndarray:
    """The counts of one label as a table of ``order`` dimensions, at most SYMBOLS ** order cells."""
    found = counts.where(F.col("label") == label).select("code", "n").toArrow()
    table = np.zeros(SYMBOLS ** order, dtype=np.float32)
    table[found.column("code").to_numpy()] = found.column("n").to_numpy()
    return table.reshape((SYMBOLS,) * order)
