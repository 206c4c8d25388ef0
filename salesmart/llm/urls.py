"""Judge URLs by host and path rules, and the rest by how their characters run.

Rules decide the URLs they fit.  Two variable-order Markov models, one of
allowed and one of blocked URLs, learn from all of those.  For any other URL
the difference of the two log likelihoods per character is compared with the
threshold that separates rule-decided URLs best that no model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.char_counts import SYMBOLS, codes, count_ngrams, dense, in_chunks, url_alphabet
from salesmart.llm.common import read_table, stage

#: (host with path prefix, verdict).
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
ORDER = 4
#: One in so many rule-decided URLs calibrates the threshold instead of training.
HELD_OUT = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def markov(counts: np.ndarray) -> np.ndarray:
    """Log probabilities of each n-gram's last symbol, every context leaning on the next shorter one.

    A context that many different symbols follow leans on it more.
    """
    below = np.full((), 1 / SYMBOLS, dtype=np.float32)
    for drop in range(counts.ndim - 1, -1, -1):
        table = counts.sum(axis=tuple(range(drop))) if drop else counts
        kinds = (table > 0).sum(axis=-1, keepdims=True)
        below = (table + kinds * below) / np.maximum(table.sum(axis=-1, keepdims=True) + kinds, 1) + (kinds == 0) * below
    return np.log(below)


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Judge each url of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null where none fits), verdict and
    score, the log likelihood difference per character.  A null URL is like
    an empty one.  If the rules allow none or block none, the rest is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, says = longest_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("says", says) \
        .withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0)
    taught = judged.where("says is not null and not held_out").select((F.col("says") == "allow").cast("int").alias("label"), F.col("url").alias("text"))
    counts = stage(count_ngrams(taught, url_alphabet(), ORDER), "url-ngrams")
    allowed, blocked = (dense(counts, label, ORDER) for label in (1, 0))
    model = pages.sparkSession.sparkContext.broadcast((markov(allowed) - markov(blocked)).ravel().astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = url_alphabet()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for part in in_chunks(texts):
                code, sizes = codes(texts[part], alphabet, ORDER)
                sums = np.add.reduceat(model.value[code], np.cumsum(sizes) - sizes, dtype=np.float64)
                yield pa.RecordBatch.from_arrays([*(c[part] for c in batch.columns[:-1]), pa.array(sums / sizes)],
                                                 names=[*batch.schema.names[:-1], "score"])

    columns = judged.select(F.col("page_id").cast("long"), "host", "path", "rule", "says", "held_out", F.col("url").cast("binary").alias("text"))
    scored = columns.mapInArrow(run, "page_id long, host string, path string, rule string, says string, held_out boolean, score double")
    threshold = best_threshold(scored.where("held_out and says is not null")) if allowed.any() and blocked.any() else float("-inf")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("says", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")


def best_threshold(scored: DataFrame) -> float:
    """The score that separates allowed from blocked best, both kinds weighing the same.

    Scores are counted in hundredths between -20 and 20, so few rows reach the driver.
    """
    bins = scored.groupBy(F.greatest(F.lit(-2000), F.least(F.lit(2000), F.floor(F.col("score") * 100))).alias("bin")) \
        .agg(F.count_if(F.col("says") == "allow").alias("allow"), F.count_if(F.col("says") == "block").alias("block")) \
        .orderBy("bin").collect()
    if not bins:
        return 0.0
    allow, block = (np.array([b[k] for b in bins], dtype=float) for k in ("allow", "block"))
    # Threshold before bin k: those below are blocked.
    right = np.append(0, np.cumsum(block)) / max(block.sum(), 1) + np.append(allow[::-1].cumsum()[::-1], 0) / max(allow.sum(), 1)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    at = best[len(best) // 2]
    # Halfway between the nearest scores, so that neither kind is favoured where none was seen.
    above = bins[at]["bin"] if at < len(bins) else bins[-1]["bin"] + 1
    return (above + (bins[at - 1]["bin"] + 1 if at else above)) / 200


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(read_table(spark, folder, "pages"))
