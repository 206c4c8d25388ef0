"""The trie of conversation beginnings against brute force on small made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.llm.prefixes import prefix_trie
from salesmart.llm.running import running_sums


def brute_force(conversations: dict[int, list[tuple]]) -> tuple[dict, dict]:
    members, children, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int)
    for c, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
        for k in range(len(turns)):
            children[tuple(turns[:k])].add(turns[k])
    for path, who in members.items():
        for k in range(len(path) + 1):
            leaves[path[:k]] += not children[path]
            saved[path[:k]] += (len(who) - 1) * len(path[-1][1].encode().split()) if path else 0
    nodes = {(who[0], len(p)): (members[p[:-1]][0] if p else None, len(who), len(children[p]), leaves[p], saved[p]) for p, who in members.items()}
    return nodes, {c: (members[tuple(t)][0], len(t)) for c, t in conversations.items()}


def test_trie_matches_brute_force(spark):
    # Made-up chats: few different turns, so many beginnings are shared; copies, a very long one, null fields, one without turns.
    rng = random.Random(8)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a b", "a  b", "c", "", "d e f"]))
    chats = {c: [say() for _ in range(rng.randrange(6))] for c in range(150)}
    chats |= {200 + k: list(chats[7]) for k in range(40)} | {300: [say() for _ in range(90)], 301: [("", ""), ("", "x " * 5000)]}
    rows = [(c, k if k else None, role or None, text or None, "x", 5) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x", 5)],
                                  "conv_id long, turn long, role string, text string, last string, depth int")
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    nodes, ends = brute_force(chats)
    found = trie.nodes.collect()
    assert len(found) == len(nodes) and {(r[0], r[1]): tuple(r)[2:] for r in found} == nodes
    assert {r["member"]: (r["conv_id"], r["depth"]) for r in trie.ends.collect()} == ends


def test_repeated_turns_count_and_empty_tables_give_nothing(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert {r["depth"] for r in prefix_trie(turns).nodes.collect()} == {0, 1, 2}
    empty = prefix_trie(turns.limit(0))
    assert empty.nodes.count() == empty.ends.count() == 0


def test_running_sums_of_a_key_that_spans_parts(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 8, 5).otherwise(F.col("id") % 7).alias("k"), F.lit(2**62).alias("v"), F.lit(1).cast("long").alias("one"), "id")
    want, seen = {}, defaultdict(list)
    for r in rows.orderBy("id").collect():
        seen[r["k"]].append(r["id"])
        want[r["id"]] = len(seen[r["k"]])
    found = running_sums(rows, "k", [F.col("id")], {"n": "one", "total": "v"}).collect()
    assert {r["id"]: r["n"] for r in found} == want
    assert all(r["total"] % 2**64 == r["n"] * 2**62 % 2**64 for r in found)
    assert {r["id"] for r in found if r["last"]} == {ids[-1] for ids in seen.values()}
