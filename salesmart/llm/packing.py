"""Pack documents into fixed-length token sequences, best fit first.

Best-fit packing looks for the fullest sequence that still has room, which
is a serial search when done document by document.  Documents of one length
are interchangeable, so the search runs over counts instead: there are at
most as many lengths as a sequence has tokens, however many documents there
are.  The plan says which sequence and offset the n-th piece of each length
takes; pieces find their place by joining on their rank within the length.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, shuffle_width, stage

CAPACITY = 2048
END_OF_TEXT = 0
#: Words whose token ids one worker remembers; it forgets them all when there are more.
REMEMBERED_WORDS = 700_000
#: Marks that often end a word.
MARKS = ".,!?;:"
MARK_AFTER_LETTER = re.compile(rb"([.,!?;:])(?<=[a-z].)(?=[\x20\x09-\x0D]|$)")
#: Letters of most words, in the form that tokenizers leave as it is.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Places of one plan entry that one row expands to.
BLOCK = 10_000


class WordEncoder:
    """Encodes white-space separated text with a tokenizer, remembering words.

    For tokenizers that drop white space, the ids of a text are those of its
    words one after the other, so each distinct word is encoded once.  Where the
    tokenizer ignores case and parts letters from the mark after them, words
    differ neither by case nor by mark, which leaves far fewer of them.  Words of
    ``LETTERS`` alone go straight to the tokenizer's model if it gets them whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        capitals = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normal is not None and all(normal.normalize_str(f"{a}{a.lower()}") == 2 * a.lower() for a in capitals)
        self.parts_marks = parts is not None and all(
            [t for t, _ in parts.pre_tokenize_str(a.lower() + mark)] == [a.lower(), mark] for a in capitals for mark in MARKS)
        piece = parts.pre_tokenize_str if parts is not None else lambda text: [(text, (0, len(text)))]
        spelled = [piece(c)[0][0] for c in LETTERS]
        whole = [t for t, _ in piece(LETTERS)] == ["".join(spelled)] and (normal is None or normal.normalize_str(LETTERS) == LETTERS)
        self.plain_word = re.compile(f"[{LETTERS}]+" if whole else "(?!)").fullmatch
        self.spelling = str.maketrans(dict(zip(LETTERS, spelled)))

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``."""
        others, tokenize = [], self.tokenizer.model.tokenize
        for word in words:
            text = word.decode()
            if self.plain_word(text):
                ids = [token.id for token in tokenize(text if text.isascii() else text.translate(self.spelling))]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        if others:
            self.learn_together(others)

    def learn_together(self, words: list[bytes]) -> None:
        """Encode ``words`` as one text and cut its ids where they begin."""
        texts = [w.decode() for w in words]
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        firsts = np.array([first for first, _ in encoded.offsets], dtype=np.int64)
        cuts = (4 * np.searchsorted(firsts, starts)).tolist()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.ignores_case:
            text = text.lower()
        if self.parts_marks:
            text = MARK_AFTER_LETTER.sub(rb" \1", text)
        words = text.split()
        ids = list(map(self.known.get, words))
        if None in ids:
            new = {w for w, found in zip(words, ids) if found is None}
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = set(words)
            self.learn(list(new))
            ids = map(self.known.__getitem__, words)
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode (doc_id, text) and cut what is longer than ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 for each piece, and
    its ids if asked for.  A document's ids end with ``END_OF_TEXT``, so an
    empty or null text is one piece of length 1.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            ids_of: list[np.ndarray] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids_of.append(np.frombuffer(part, dtype="<i4"))
            columns = list(zip(*rows)) or [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if with_ids:
                arrays.append(pa.array(ids_of, pa.list_(pa.int32())))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(encode, schema)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Each entry (length, first_rank, first_sequence, offset, n) puts the pieces
    of that length ranked first_rank, first_rank + 1, ... (from 0) at
    ``offset`` of the sequences first_sequence, first_sequence + 1, ..., n in all.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free room -> runs (first sequence, n) of sequences
    rooms: list[int] = []
    sequences = 0
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        rank, left = 0, counts[length]
        fitting = sorted(r for r in rooms if r >= length)
        heapq.heapify(fitting)
        while left:
            if fitting:
                room = fitting[0]
                if not open_runs.get(room):
                    heapq.heappop(fitting)
                    continue
                first, n = open_runs[room].pop()
            else:
                room = capacity
                first, n = sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
            for k in range(each):
                if full:
                    plan.append((length, rank, first, capacity - room + k * length, full))
                    rank += full
            for k in range(rest):
                plan.append((length, rank, first + full, capacity - room + k * length, 1))
                rank += 1
            left -= full * each + rest
            used = full + bool(rest)
            for free, run in ((room - each * length, (first, full)), (room - rest * length, (first + full, bool(rest))),
                              (room, (first + used, n - used))):
                if free and run[1]:
                    open_runs.setdefault(free, []).append((run[0], int(run[1])))
        rooms = [r for r, runs in open_runs.items() if runs]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a sequence_id and an offset in it.

    ``pieces`` needs doc_id, piece and a length of 1 to ``capacity``; other
    columns pass through, except earlier sequence_id and offset columns.
    Repeated rows are packed one by one.  Reads ``pieces`` several times, so
    pass a stored table.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    entries = spark.createDataFrame(
        plan_packing(counts, capacity) or [], "p_length long, p_rank long, p_sequence long, p_offset long, p_n long")
    places = entries.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("p_n") - 1, F.lit(BLOCK)))) \
        .repartition("p_length", "p_rank", "block") \
        .withColumn("k", F.explode(F.sequence("block", F.least(F.col("block") + BLOCK, F.col("p_n")) - 1))) \
        .select("p_length", (F.col("p_rank") + F.col("k")).alias("p_rank"),
                (F.col("p_sequence") + F.col("k")).alias("sequence_id"), F.col("p_offset").alias("offset"))

    # One length may hold a large share of all pieces, so ranks are counted in slots.
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    hashed = [c for c in kept if not pieces.schema[c].dataType.typeName() in ("map", "variant")]
    slotted = pieces.select(*kept).withColumn("_slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * shuffle_width(spark))))
    earlier = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slotted.groupBy("length", "_slot").agg(F.count("*").alias("n")) \
        .select(F.col("length").alias("s_length"), F.col("_slot").alias("s_slot"),
                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_slot").orderBy("doc_id", "piece", F.xxhash64(*hashed))
    ranked = slotted.withColumn("_row", F.row_number().over(within)) \
        .join(starts, (F.col("length") == F.col("s_length")) & (F.col("_slot") == F.col("s_slot"))) \
        .withColumn("_rank", F.col("_start") + F.col("_row") - 1)
    return ranked.join(places, (F.col("length") == F.col("p_length")) & (F.col("_rank") == F.col("p_rank"))) \
        .select(*kept, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode and pack the texts of ``docs`` (doc_id, text); one row for each piece."""
    return pack(stage(token_pieces(docs, tokenizer_file, capacity, with_ids), "pieces"), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
