"""The corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import fingerprints, mixing, nearest, neardup, packing, passages, surrogates, toxicity, urls


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, empty, null and long ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    base = [word() for _ in range(120)]
    rows = [" ".join(base)] * 2
    for _ in range(12):
        own = list(base)
        for _ in range(rng.randint(1, 5)):
            own[rng.randrange(len(own))] = word()
        rows.append("\n".join(own))
    rows += [" ".join([word() for _ in range(n)] + base[20:60]) for n in (3, 30, 3000)]
    return list(enumerate([*rows, "", None, "one", "one two", "ONE two", " \t "]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in neardup.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_pipeline_drops_copies_of_similarity_080(spark):
    # Made-up texts that share 83 of 100 shingles, 43 of 53 and 39 of 50.
    rows = []
    for k, (shared, own_a, own_b) in enumerate(((87, 8, 9), (47, 5, 5), (43, 5, 6))):
        rows += [(2 * k + j, " ".join([f"w{k}x{i}" for i in range(shared)] + [f"v{k}y{j}z{i}" for i in range(own)]))
                 for j, own in enumerate((own_a, own_b))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2, 4, 5}
    assert neardup.without_near_duplicates(docs).count() == 6


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in texts:
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in passages.without_repeats(docs).collect()} == want


def test_fingerprints_estimate_weighted_jaccard(spark):
    # Texts of words drawn independently, so that the errors of their samples average out.
    rng = random.Random(4)
    texts = [(i, " ".join(f"w{int(rng.expovariate(0.02))}q{i % 40}" for _ in range(rng.randint(20, 80)))) for i in range(120)]
    texts += [(120, ""), (121, None), (122, texts[0][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert found[0]["fingerprint"] == found[122]["fingerprint"] != found[1]["fingerprint"]
    errors = []
    for k, (i, t) in enumerate(texts):
        t, after = t or "", texts[(k + 1) % len(texts)][1] or ""
        cut = len(t) // 4
        edited = t[:len(t) - cut] + after[:cut]
        assert found[i]["n_chars"] == len(t)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, found[i]["near_edited"]), (after, found[i]["near_next"])):
            a, b = Counter(t.split()), Counter(other.split())
            errors.append(near - (sum((a & b).values()) / max(sum((a | b).values()), 1) if a or b else 1))
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.15
    assert any(r["near_edited"] * 32 % 1 for r in found.values()), "likeness moves in steps finer than 1/32"


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, ["a", "b", "c", None][i % 4 if i % 3 else 0], 1 + i % 7) for i in range(3000)] + [(9999, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mixing.mix_sources(docs, docs["n"]).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs, docs["n"]).collect()))
    total, taken, target = Counter(), Counter(), {}
    for r in mixed:
        total[r["source"]] += r["n"]
        taken[r["source"]] += r["n"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    for s in total:
        assert target[s] <= 2 * total[s] + 1e-6 and abs(taken[s] - target[s]) <= 15


def test_packing_is_gapless_and_tight():
    rng = random.Random(1)
    counts = Counter(rng.randint(1, 100) for _ in range(5000)) + Counter({100: 300, 1: 50})
    places = {}
    for length, rank, sequence, offset, n in packing.plan_packing(counts, 100):
        for k in range(n):
            places[length, rank + k] = (sequence + k, offset)
    assert len(places) == sum(counts.values())
    used = {}
    for (length, _), (sequence, offset) in places.items():
        used.setdefault(sequence, []).append((offset, length))
    for spans in used.values():
        spans.sort()
        assert [o for o, _ in spans] == list(np.cumsum([0] + [n for _, n in spans[:-1]])) and sum(n for _, n in spans) <= 100
    assert len(used) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_packed_tokens_are_the_tokenizers(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    found = {}
    for r in packing.pack_documents(docs, packing.default_tokenizer(), 64, with_ids=True).collect():
        found.setdefault(r["doc_id"], {})[r["piece"]] = r["ids"]
    for i, t in texts:
        ids = [x for k in sorted(found[i]) for x in found[i][k]]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]


def test_nearest_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (700, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    want = set()
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        want |= {(q, r + 1, int(j), int(scores[j])) for r, j in enumerate([j for j in np.lexsort((np.arange(700), -scores)) if j != q][:5])}
    assert {tuple(r) for r in nearest.top_products(frame, F.col("id") % 50 == 0).collect()} == want


@pytest.mark.parametrize("scale", [1, 10**6])
def test_nearest_deals_vectors_to_blocks_and_parts(spark, monkeypatch, scale):
    monkeypatch.setattr(nearest, "PART", 60)
    monkeypatch.setattr(nearest, "BLOCK", 7)
    monkeypatch.setattr(nearest, "SHARD", 40)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (400, 6)) * scale  # small numbers give many ties
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = nearest.top_products(frame, F.col("id") % 20 == 0)
    # Joined pairs of blocks and parts would hold a copy of both for each pair.
    assert "Join" not in found._jdf.queryExecution().toString()
    want = set()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        want |= {(q, r + 1, int(j), int(scores[j])) for r, j in enumerate([j for j in np.lexsort((np.arange(400), -scores)) if j != q][:5])}
    assert {tuple(r) for r in found.collect()} == want


def test_url_rules(spark):
    urls_in = ["http://a.Example.ORG/es/1", "https://example.org/en/12?x", "x://org/", "no scheme", None, "http://b.com/de/#a", "http://porg/"]
    pages = spark.createDataFrame(list(enumerate(urls_in)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in urls.filter_urls(pages).collect()}
    assert found == {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"), 2: ("org", "/", "org/"),
                     3: ("", "", None), 4: ("", "", None), 5: ("b.com", "/de/", "com/de/"), 6: ("porg", "/", None)}


def test_urls_without_rule_are_judged_by_host_too(spark):
    # Made-up URLs: hosts of one kind are blocked by rule, those of the other allowed.
    rows = [f"http://{name}{i}.example.com/{lang}/{i}" for i in range(200) for name, lang in (("casino-win", "de"), ("library", "fr"))]
    rows += ["http://casino-win.example.net/1", "http://library.example.net/1"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.filter_urls(pages).where("page_id >= 400").collect()}
    assert found == {400: (None, "block"), 401: (None, "allow")}


def test_surrogates_are_consistent_and_distinct(spark):
    # All personal data here is made up for the test.
    texts = [f"Write to p{i}@mail.example.org or +1 (555) 010-{i:04d}, card 49{i:014d}." for i in range(200)]
    texts += [texts[0], "Mrs. Smith and Anna Smith", "", None]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    found = {r["doc_id"]: r["text"] for r in rows}
    assert found[0] == found[200] and len({found[i] for i in range(200)}) == 200
    assert found[202] == "" and found[203] is None and "Smith" not in found[201]
    assert found[201].split()[1] == found[201].split()[4]
    assert all(f"p{i}@" not in found[i] and f"49{i:014d}" not in found[i] for i in range(200))


def test_surrogates_for_more_formats(spark):
    # All numbers, keys and names here are made up for the test.
    private = ["(555) 010-1234", "555-010-1234", "030 1234567", "01 23 45 67 89", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
               "2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4", "token = zq_Live-93kXw", 'api_key: "Zx81/pQ+77aa"', "Oluwaseun Adeyemi"]
    plain = ["on 01.02.2024 10:30:45", "pages 100-200", "std::vector", "the key: nothing", "in 2024 and 2025"]
    docs = spark.createDataFrame(list(enumerate(f"Here {t} ends." for t in private + plain)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in surrogates.with_surrogates(docs, "key", male=[*surrogates.MALE, "Oluwaseun"]).collect()}
    for k, t in enumerate(private):
        assert t not in found[k] and found[k].startswith("Here ") and found[k].endswith(" ends."), found[k]
    assert [found[len(private) + k] for k in range(len(plain))] == [f"Here {t} ends." for t in plain]
    account = found[4][5:-6].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_tokens_do_not_depend_on_remembered_words():
    encoder = packing.WordEncoder(packing.default_tokenizer())
    for text in ("Ab's. it's, X.. Y.' É. a.b. c!? don't.", "a.́ b.", "İI. K.", "A.B., c. .d e .", "x. y z, w", "",
                 "straße Straße garçon, naïveté ÿæþ éé. École e\u0301te\u0301 ünïcödé1 thereinafterwards æ÷æ"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), dtype="<u4").tolist() == ids


def test_the_mix_does_not_depend_on_shuffle_partitions(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 1 + i % 7) for i in range(500)], "doc_id long, source string, n long")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("4", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(sorted(map(tuple, mixing.mix_sources(docs, docs["n"]).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_surrogates_of_odd_data(spark):
    # Made up: a very long mail domain, every number of a short format, a very long key, and a column of the result's name.
    texts = ["a@b" + ".c" * 20_000, "key " + "0123456789abcdef" * 20, *(f"+1 {i:02d} {j:02d}" for i in range(30, 40) for j in range(100))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _replaced string")
    rows = {r["doc_id"]: r for r in surrogates.with_surrogates(docs, "key").collect()}
    assert all(r["_replaced"] == 1 and r["text"] != texts[i] for i, r in rows.items())
    assert len({r["text"] for r in rows.values()} - set(texts)) == len(texts)


def test_nearest_leaves_out_vectors_of_other_lengths(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, []), (3, None), (4, [9]), (5, [5, 6])], "id long, vector array<long>")
    assert {tuple(r) for r in nearest.top_products(frame, F.col("id") % 2 == 0).collect()} == {(0, 1, 5, 17), (0, 2, 1, 11)}


def test_only_near_copies_count_once(spark):
    # Made-up word sets: 40 that share half of their words, and of one of them a copy and a near copy.
    common = [f"usual{i}" for i in range(50)]
    sets = [common + [f"own{k}x{i}" for i in range(50)] for k in range(40)]
    sets += [sets[7], sets[7][:-3] + ["changed"], []]
    rows = [(i, 0, toxicity.word_samples(words)) for i, words in enumerate(sets)] + [(99, 1, toxicity.word_samples(sets[7]))]
    texts = spark.createDataFrame(rows, "id long, toxic int, samples array<long>")
    assert {r["id"] for r in toxicity.later_copies(texts).collect()} == {40, 41}


def test_nearest_search_leaves_whole_balls_shut():
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.integers(-9, 10, (1000, 8)) + 400 * np.eye(8, dtype=int)[k] for k in range(4)]).astype(float)
    order, balls, inside, centres, radii = nearest.ball_tree(vectors)
    assert sorted(order) == list(range(4000)) and balls[0] == (0, 4000)
    for ball, (low, high) in enumerate(balls):
        assert np.linalg.norm(vectors[order[low:high]] - centres[ball], axis=1).max() <= radii[ball] + 1e-9
        assert ball in inside or high - low <= nearest.LEAF
    ids, queries = np.arange(4000), vectors[::100]
    scores, found = np.full((40, 5), nearest.LOWEST), np.full((40, 5), np.iinfo(np.int64).max)
    nearest.search_shard(ids[::100], queries, ids, vectors, scores, found)
    for q, got in zip(ids[::100], found):
        products = vectors @ vectors[q]
        assert got.tolist() == [j for j in np.lexsort((ids, -products)) if j != q][:5]
