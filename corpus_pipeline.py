"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept.  A stage is a function of (spark, docs, folder); ``folder``
holds the input tables.  All but the last return documents with the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablebridge.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from tablebridge.llm.common import stored, table


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents whose texts are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; a document may come up to three times."""
    return mixing.take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", keep_civil), ("exact copies", keep_one_copy), ("near copies", keep_one_version),
          ("mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
