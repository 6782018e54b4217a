"""From raw documents to token ids for training, in five stages.

Toxic documents go first, so that they name no group of copies; then exact
copies, which are cheap to find, then near copies. What is left is mixed to the
sources' target weights and encoded.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is
written before the next one starts, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import bpe, exact_dedup, mixing, simhash, toxicity
from contrail.session import cut_lineage
from contrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic by a model trained on the labelled ones."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.keep_one_per_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked by two bits or fewer."""
    return simhash.keep_one_per_group(docs, shingle_words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out until sources have their share of words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the text they decode to."""
    return bpe.encoding_report(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
