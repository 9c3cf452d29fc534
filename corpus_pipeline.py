"""Turn raw documents into token ids: clean, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept. ``run`` applies all
stages to the documents table of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from downfield.llm.byte_pairs import encode_documents
from downfield.llm.components import stored
from downfield.llm.exact_copies import drop_exact_copies
from downfield.llm.mixing import mixed_documents
from downfield.llm.near_copies import drop_near_copies
from downfield.llm.toxicity import drop_toxic, train_on_labels
from downfield.session import prepare


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    labels = prepare(spark).read.parquet(f"{folder}/labels.parquet")
    return drop_toxic(docs, train_on_labels(docs, labels))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with fingerprints at most four bits apart."""
    return drop_near_copies(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source up to its target weight, some of them repeatedly."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix by byte-level BPE."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(docs, ranks)


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each one's rows stored before the next begins."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
