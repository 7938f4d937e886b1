"""From raw documents to packed training sequences.

Documents whose language can't be told are dropped, then those of poor quality, then all but one of each
group of near-duplicates; what is left is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import language_id, quality_votes, sequence_packing, simhash
from larder.llm.texts import read_documents, tokenizer_path
from larder.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return language_id.keep_identified(docs)


def judge_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return quality_votes.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, words=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return sequence_packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", judge_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; each result is written to the shared
    checkpoint folder and read back, so that a lost executor never repeats earlier stages."""
    docs = read_documents(spark, location)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
