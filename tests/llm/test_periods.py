"""Periodic runs against brute force on made-up texts."""

from __future__ import annotations

import random

from salesmart.llm.periods import periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - begin + q >= max(6, 4 * q):
                runs.setdefault((begin - q, i - begin + q), q)
            i += i == begin
    return sorted((start, length, q) for (start, length), q in runs.items())


def test_runs_match_brute_force(spark):
    # Made-up texts of repeated pieces, with nulls, empty texts, repeated rows and one very long text.
    rng = random.Random(9)
    piece = lambda: [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 7))] * rng.randint(1, 9)
    texts = ["\n".join(w for _ in range(rng.randrange(6)) for w in piece()) for _ in range(300)]
    texts += [None, "", " \t", "a a a a a", "a a a a a a", "x y " * 20_000 + "x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1)], "doc_id long, text string, runs int")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        runs = brute_force(words) if len(words) < 1000 else [(0, 40_001, 2)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs.limit(0)).count() == 0
