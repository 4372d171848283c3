"""From raw documents to the token ids of a training corpus.

Each stage takes the documents that the one before it kept. Between stages the
table is written to the session's shared work folder, so a stage that fails can
start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.llm.bpe import read_rank_file, tokenize
from clickfunnel.llm.jaccard import keep_one_of_each
from clickfunnel.llm.mixing import mix
from clickfunnel.llm.quality import keep_good
from clickfunnel.llm.secret_scan import mask_secrets
from clickfunnel.llm.tables import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules together take for bad."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take sources by weight, some documents twice and some not at all."""
    return mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    return tokenize(docs, read_rank_file())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of all stages over the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
