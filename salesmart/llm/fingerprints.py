"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by their counts.  Each sample draws,
for every word, two gamma variables and a uniform one from a hash of the
word, turns the weight into a level, and keeps the word and level of the
smallest draw.  Two documents agree in a sample with a probability equal to
their generalised Jaccard similarity, so the share of equal samples
estimates it.  With 64 samples its standard error is at most 0.0625, and 0.05
at a similarity of 0.8.

Everything is DataFrame operations: a minimum per sample over exploded words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, shuffle_width

#: Samples of a fingerprint: so many groups of four.
GROUPS = 16
PER_GROUP = 4
SPACE = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column) -> Column:
    """A number between 0 and 1 from the low 32 bits."""
    return (bits.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) * F.lit(1 / (1 << 32))


def gamma_draws(word: Column, sample: Column) -> tuple[Column, Column, Column]:
    """What one sample draws for a word, whatever its weight: a rate, the logarithm of a cost, and a shift."""
    first, second = F.xxhash64(word, sample, F.lit(1)), F.xxhash64(word, sample, F.lit(2))
    rate = -F.log(_uniform(first) * _uniform(F.shiftrightunsigned(first, 32)))
    cost = F.log(-F.log(_uniform(second) * _uniform(F.shiftrightunsigned(second, 32))))
    return rate, cost, _uniform(F.shiftrightunsigned(first.bitwiseXOR(second), 16))


def weighted_sample(word: Column, log_weight: Column, rate: Column, cost: Column, shift: Column) -> Column:
    """A word's draw at its weight, as a long: the draw's logarithm above, 16 bits for word and level below.

    The smallest value over a document's words is its sample.
    """
    level = F.floor(log_weight / rate + shift)
    low = F.xxhash64(word, level).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft(((cost - rate * (level - shift + 1) + 256) * F.lit(float(1 << 38))).cast("long"), 16).bitwiseOR(low)


def in_id_order(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) to ranges of doc_id, each followed by the next range's first rows.

    Adds range, after (1 for the borrowed rows) and place, the position in the
    range.  The last range borrows from the first, and null ids come last.
    Only the ids at which ranges begin reach the driver.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    n = 8 * shuffle_width(docs.sparkSession)
    points = docs.select(key.alias("key")).agg(F.percentile_approx("key", [k / n for k in range(n)], 100 * n)).first()[0] or []
    begins = sorted(set(points))
    number = F.size(F.filter(F.lit(begins).cast("array<bigint>"), lambda b: b <= key))
    before = F.when(number == 1, len(begins)).otherwise(number - 1)
    places = F.when(F.array_contains(F.lit(begins).cast("array<bigint>"), key),
                    F.array(F.struct(number.alias("range"), F.lit(0).alias("after")), F.struct(before.alias("range"), F.lit(1).alias("after")))) \
        .otherwise(F.array(F.struct(number.alias("range"), F.lit(0).alias("after"))))
    order = Window.partitionBy("range").orderBy("after", key, "text")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.inline(places)) \
        .withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints held as arrays."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(GROUPS * PER_GROUP))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare them and the next document.

    The edited text replaces the last quarter of the code points by the first
    as many of the next text, by doc_id.  Null texts count as empty; texts
    without words share one fingerprint.  Repeated doc_ids follow one another
    by text.  A table of one row is its own next document.
    """
    rows = in_id_order(docs.select("doc_id", "text"))
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 4).cast("int")
    texts = rows.select(
        "range", "after", "place", "doc_id", n_chars.cast("long").alias("n_chars"),
        F.substring("text", F.lit(1), n_chars - cut).alias("head"), F.substring("text", n_chars - cut + 1, cut).alias("tail"),
        F.when(cut > 0, F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut)).otherwise("").alias("new"))

    # Words of the common part count for both texts; the word at the cut belongs to what follows.
    common = F.regexp_extract("head", r"(?s)^(.*[\x20\x09-\x0D])", 1)
    rest = F.substring(F.col("head"), F.char_length("common") + 1, F.char_length("head"))
    parts = texts.withColumn("common", common).withColumn("rest", rest).select(
        "range", "place", F.inline(F.array(
            F.struct(F.col("common").alias("part"), F.lit(1).alias("own"), F.lit(1).alias("edited")),
            F.struct(F.concat("rest", "tail").alias("part"), F.lit(1).alias("own"), F.lit(0).alias("edited")),
            F.struct(F.concat("rest", "new").alias("part"), F.lit(0).alias("own"), F.lit(1).alias("edited")))))
    words = parts.select("range", "place", "own", "edited", F.explode(F.split("part", SPACE)).alias("word")).where("word != ''") \
        .groupBy("range", "place", F.xxhash64("word").alias("word")).agg(F.sum("own").alias("own"), F.sum("edited").alias("edited"))

    # Both texts use the same draws for a word, and one sample unless both have the word at different weights.
    weight = F.when(F.col("own") > 0, F.col("own")).otherwise(F.col("edited"))
    grouped = words.withColumn("log_weight", F.log(weight)).withColumn("log_edited", F.log(F.greatest("edited", F.lit(1)))) \
        .withColumn("group", F.explode(F.array(*map(F.lit, range(GROUPS)))))
    names = [(f"rate{k}", f"cost{k}", f"shift{k}") for k in range(PER_GROUP)]
    grouped = grouped.select("*", *[c.alias(name) for k, own in enumerate(names)
                                    for c, name in zip(gamma_draws(F.col("word"), F.col("group") * PER_GROUP + k), own)])
    grouped = grouped.select("*", *[weighted_sample(F.col("word"), F.col("log_weight"), *map(F.col, own)).alias(f"sample{k}")
                                    for k, own in enumerate(names)])
    draws = []
    for k, own in enumerate(names):
        again = F.when(F.col("own").isin(0, F.col("edited")), F.col(f"sample{k}")) \
            .when(F.col("edited") > 0, weighted_sample(F.col("word"), F.col("log_edited"), *map(F.col, own)))
        draws += [F.min(F.when(F.col("own") > 0, F.col(f"sample{k}"))).alias(f"own{k}"), F.min(again).alias(f"edited{k}")]
    samples = grouped.groupBy("range", "place", "group").agg(*draws)

    def low(which: str) -> Column:
        return F.concat(*[F.lpad(F.lower(F.hex(F.coalesce(F.col(f"{which}{k}").bitwiseAND(F.lit(0xFFFF)), F.lit(0)))), 4, "0")
                          for k in range(PER_GROUP)]).alias(which)

    prints = samples.select("range", "place", "group", low("own"), low("edited")).groupBy("range", "place") \
        .agg(F.sort_array(F.collect_list(F.struct("group", "own", "edited"))).alias("all")) \
        .select("range", "place", F.array_join("all.own", "").alias("own"), F.array_join("all.edited", "").alias("edited"))
    none = F.lit("0" * (4 * GROUPS * PER_GROUP))
    hashed = texts.select("range", "after", "place", "doc_id", "n_chars", F.sha2(F.concat("head", "new"), 256).alias("edited_sha256"))
    joined = hashed.join(prints, ["range", "place"], "left") \
        .withColumn("own", F.coalesce("own", none)).withColumn("edited", F.coalesce("edited", none)) \
        .withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("place")))

    def cells(column: str) -> Column:
        return F.regexp_extract_all(F.col(column), F.lit("(.{4})"), 1)

    return joined.where("after = 0").select(
        "doc_id", "n_chars", "edited_sha256", F.col("own").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"),
        likeness(cells("own"), cells("edited")).alias("near_edited"), likeness(cells("own"), cells("next")).alias("near_next"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
