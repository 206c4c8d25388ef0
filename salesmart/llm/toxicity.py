"""Score texts for toxicity from weak votes.

Words that labelled toxic texts favour become lexicon
voters; patterns of writing vote too.  A generative label model estimates how
reliable each voter is and which voters merely repeat each other, and turns
the votes on a text into a posterior.  A linear classifier learns from these
posteriors and scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import hash_words, mix64, read_table, stage

#: Labelled texts to fit on at most; a hash of the doc_id chooses them.
FIT_TEXTS = 20_000
#: A voter must favour toxic texts by this log ratio.
LEAST_LOG_RATIO = 2.0
#: ... and by more than chance allows among very many words: a likelihood ratio statistic.
LEAST_SIGNIFICANCE = 28.0
#: Samples of a text's words that tell how much it has in common with others, and how many of them must agree at once to compare two texts.
SAMPLES, BAND = 32, 4
#: Texts of one label that share this part of their words count once.
COPY_LIKENESS = 0.8
WORDS = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "(shouts)": re.compile(r"(?:[A-Z]{3,}[!?.,]*\s+){4}"),
    "(exclaims)": re.compile(r"!!"),
    "(second person)": re.compile(r"\b(?:you are|you're|du bist|tu es|eres)\b", re.IGNORECASE),
    "(stretches letters)": re.compile(r"([^\W\d_])\1{3}"),
}


def voters_of(text: str) -> set[str]:
    """The distinct words of a text in lower case and the patterns that it shows."""
    return {*WORDS.findall(text.lower()), *(name for name, pattern in PATTERNS.items() if pattern.search(text))}


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The posterior chance of toxicity of each row of 0/1 ``votes``.

    Vote rates of toxic and other texts start from the labels and are refined
    by expectation maximisation, with the labels as prior evidence.  Voters
    that also agree within a class say the same thing twice, so the evidence
    of a voter is divided by how much agreement it has with the others present.
    A voter that is silent abstains, which is no evidence.
    """
    prior = np.clip(labels.mean(), 0.01, 0.99)
    belief = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        weight = np.stack([1 - belief, belief])
        rates = (weight @ votes + [[0.02], [0.02]]) / (weight.sum(axis=1, keepdims=True) + 1)
        evidence = np.log(rates[1] / rates[0])
        centred = (votes - belief[:, None] * rates[1] - (1 - belief[:, None]) * rates[0])
        spread = np.sqrt((centred ** 2).mean(axis=0)) + 1e-6
        agreement = np.clip(centred.T @ centred / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(agreement, 0)
        agreement[agreement < 0.1] = 0
        score = (votes * evidence / (1 + votes @ agreement)).sum(axis=1)
        score += np.log(prior / (1 - prior)) + np.where(labels == 1, 1.0, -1.0)
        belief = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return belief


def linear_classifier(votes: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; both classes weigh the same."""
    weights, bias = np.zeros(votes.shape[1]), 0.0
    toxic = max(target.sum(), 1e-3)
    balance = np.where(target > 0.5, len(target) / (2 * toxic), len(target) / (2 * max(len(target) - toxic, 1e-3)))
    balance /= balance.mean()
    moments = np.zeros((2, votes.shape[1] + 1))
    for step in range(1, steps + 1):
        error = balance * (1 / (1 + np.exp(-(votes @ weights + bias))) - target)
        slope = np.append(votes.T @ error / len(votes) + 1e-4 * weights, error.mean())
        moments = np.stack([0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope ** 2])
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def word_samples(words: list[str]) -> list[int]:
    """MinHash samples of a set of words: two sets agree in about as many as they share words."""
    hashes = hash_words([w.encode("utf-8", "surrogatepass") for w in words])
    seeds = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64))
    return mix64(hashes[None, :] ^ seeds[:, None]).min(axis=1, initial=np.iinfo(np.uint64).max).view(np.int64).tolist()


def later_copies(texts: DataFrame) -> DataFrame:
    """The ids of those (id, toxic, samples) that nearly repeat the words of a text with the same label and a smaller id."""
    bands = F.transform(F.sequence(F.lit(1), F.lit(SAMPLES), F.lit(BAND)), lambda at: F.struct(at.alias("at"), F.slice("samples", at, BAND).alias("part")))
    first = F.min("id").over(Window.partitionBy("toxic", "band"))
    pairs = texts.select("id", "toxic", F.explode(bands).alias("band")).select("id", first.alias("first")).where("id > first").distinct()
    agreeing = F.size(F.filter(F.zip_with("samples", "first_samples", lambda a, b: a == b), lambda same: same))
    return pairs.join(texts.select("id", "samples"), "id") \
        .join(texts.select(F.col("id").alias("first"), F.col("samples").alias("first_samples")), "first") \
        .where(agreeing >= COPY_LIKENESS * SAMPLES).select("id").distinct()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Learn voter weights and a bias from (doc_id, text) and (doc_id, toxic).

    Repeated rows and texts that are nearly the same count once for each
    label; null texts count as empty.
    Without labels of both kinds there is nothing to learn, and every text
    gets the same low score.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FIT_TEXTS)
    chosen = stage(chosen, "toxicity-labels")
    sample = stage(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id"), "toxicity-texts")

    def voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(voters_of(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string())), pa.array(map(word_samples, found), pa.list_(pa.int64()))],
                                             names=["toxic", "voters", "samples"])

    shown = sample.select(F.col("toxic").cast("int"), "text").mapInArrow(voters, "toxic int, voters array<string>, samples array<long>")
    shown = stage(shown.withColumn("id", F.monotonically_increasing_id()), "toxicity-voters")
    # Copies of one text would make all of its words look telling, so they count once.
    copies = stage(later_copies(shown.select("id", "toxic", "samples")), "toxicity-copies")
    shown = shown.join(F.broadcast(copies), "id", "left_anti").select("toxic", "voters")
    sizes = {r["toxic"]: r["count"] for r in shown.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}, -3.0
    ratio = F.log((F.col("toxic") + 0.1) / F.lit(sizes[1] + 1.0)) - F.log((F.col("other") + 0.5) / F.lit(sizes[0] + 1.0))
    share = sizes[1] / (sizes[0] + sizes[1])
    seen = F.col("toxic") + F.col("other")
    significance = 2 * (F.col("toxic") * F.log((F.col("toxic") + 1e-9) / (seen * share)) + F.col("other") * F.log((F.col("other") + 1e-9) / (seen * (1 - share))))
    lexicon = [r["voter"] for r in shown.select("toxic", F.explode("voters").alias("voter")).groupBy("voter")
               .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"))
               .where(F.col("voter").isin(*PATTERNS) | (ratio >= LEAST_LOG_RATIO) & (significance >= LEAST_SIGNIFICANCE))
               .orderBy(ratio.desc(), "voter").collect()]
    if not lexicon:
        return {}, -3.0
    rows = shown.select("toxic", F.array_intersect("voters", F.array(*map(F.lit, lexicon))).alias("voters")).collect()
    index = {v: k for k, v in enumerate(lexicon)}
    votes = np.zeros((len(rows), len(lexicon)))
    for k, row in enumerate(rows):
        votes[k, [index[v] for v in row["voters"]]] = 1
    weights, bias = linear_classifier(votes, label_model(votes, np.array([r["toxic"] for r in rows])))
    return dict(zip(lexicon, weights.tolist())), bias


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """A score from 0 to 1 for each (doc_id, text), repeated rows included; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for batch in batches:
            sums = np.array([sum(weights[v] for v in voters_of(t or "") & known) for t in batch.column(1).to_pylist()], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    weights, bias = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, weights, bias).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
