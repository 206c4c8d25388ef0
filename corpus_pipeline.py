"""Turn raw documents into packed training sequences.

Each stage takes the session, its predecessor's documents and the folder of
the tables, and returns what it keeps.  ``run`` stores every stage's result
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import mixing, neardup, packing, quality, surrogates
from salesmart.llm.common import read_table, stage


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    return quality.accepted_documents(docs, quality.trusted_ids(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    return neardup.without_near_duplicates(docs, percent=80)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exchange personal data for surrogates."""
    return surrogates.with_surrogates(docs, key="corpus").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source by its weight; some come twice, some not at all."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of fixed length."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
