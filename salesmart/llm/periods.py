"""Periodic runs of words: stretches that repeat the same few words over and over.

Words are read in order, and each looks for its latest earlier occurrence.  The
distance to it is a lag; as long as the next words have the same lag, the match
on that diagonal grows, and where it ends, a run has ended.

A frequent word has many earlier occurrences, nearly all of them by chance.  So
a word counts together with the words after it: where a run repeats its last q
words, the latest earlier occurrence of any q or more words in a row is exactly
q words back.  Periods are searched by octaves, those of 5 to 8 with 8 words in
a row, for example.  What doesn't recur with half as many words is left out of
the next octave, so that usual texts take little more than one look at each word,
and a text of one word repeated a million times is no worse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.char_counts import in_chunks

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4


def recurring(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions ``at`` whose key occurs more than once, a number for their key, and the latest earlier such position or -1."""
    order = np.argsort(keys, kind="stable")
    ranked, place = keys[order], at[order]
    same, often = np.zeros(len(at), dtype=bool), np.zeros(len(at), dtype=bool)
    same[1:] = ranked[1:] == ranked[:-1]
    often[:-1] = same[1:]
    often |= same
    before = np.where(same, np.roll(place, 1), -1)
    number = np.cumsum(~same)
    back = np.argsort(place[often])
    return place[often][back], number[often][back], before[often][back]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the runs in texts of ``sizes`` words, ``words`` numbering them all one after the other."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)[of]
    at, number, before = recurring(of * (words.max(initial=0) + 1) + words, np.arange(len(words)))
    row = 1  # how many words in a row are compared
    found = []
    while len(at):
        lag = np.where(before >= 0, at - before, 0)
        active = (lag > row // 2) & (lag <= row)
        place, lag = at[active], lag[active]
        begin = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(lag) != 0))) if len(place) else np.empty(0, dtype=np.int64)
        end = np.append(begin[1:], len(place)) - 1 if len(begin) else begin
        start, period = place[begin] - lag[begin], lag[begin]
        length = place[end] + row - start
        enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append((start[enough], length[enough], period[enough]))
        # Twice as many words recur only where both halves do.
        named = np.full(len(words), -1, dtype=np.int64)
        named[at] = number
        at = at[at + 2 * row <= ends[at]]
        at = at[named[at + row] >= 0]
        at, number, before = recurring(named[at] * (len(words) + 1) + named[at + row], at)
        row *= 2
    start, length, period = (np.concatenate(c) if c else np.empty(0, dtype=np.int64) for c in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 3
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def kept_words(n: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The words that no run repeats; a run's first period stays unless another run repeats it."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return np.cumsum(edges[:-1]) == 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find periodic runs in each text of ``docs`` (doc_id, text), and the text without the repeats.

    A run is a stretch of words whose smallest period q it holds at least four
    times, in six words or more, and that no neighbouring word extends.  Returns
    doc_id, n_words, runs (start, length, period; by start, then period) and
    collapsed: the words that are left, joined by one space, when each run keeps
    only its first q words.  Null and empty texts have no words.  Repeated rows
    give a row each.  A text is looked at as a whole, whatever its length; it
    has to fit into a task's memory some ten times.
    """
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for part in in_chunks(texts):
                split = [t.split() for t in texts[part]]
                words = [w for text in split for w in text]
                ids = dict(zip(dict.fromkeys(words), range(len(words))))
                sizes = np.array([len(text) for text in split], dtype=np.int64)
                runs = find_runs(np.fromiter(map(ids.__getitem__, words), dtype=np.int64, count=len(words)), sizes)
                first = np.cumsum(sizes) - sizes
                cuts = np.append(np.searchsorted(runs[0], first), len(runs[0]))
                keep = kept_words(len(words), *runs)
                collapsed = []
                for k, text in enumerate(split):
                    if cuts[k] < cuts[k + 1]:
                        text = [text[i] for i in np.flatnonzero(keep[first[k]:first[k] + sizes[k]]).tolist()]
                    collapsed.append(b" ".join(text))
                owner = np.repeat(np.arange(len(sizes)), np.diff(cuts))
                fields = [pa.array(runs[0] - first[owner]), pa.array(runs[1]), pa.array(runs[2])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(sizes), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(struct))),
                     pa.array(collapsed, pa.binary())], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary") \
        .withColumn("collapsed", F.col("collapsed").cast("string"))
