"""Jobs over the raw tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import (
    byte_pairs,
    exact_copies,
    line_rules,
    mixing,
    near_copies,
    ngram_scores,
    passages,
    repeated_bytes,
    token_files,
    token_links,
    toxicity,
    web_archive,
    whitening,
)
from downfield.session import prepare, run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into packed id files and index what the files hold."""
    docs = _table(spark, folder, "documents")
    manifest = token_files.write_token_files(
        docs, run_dir(spark, "token-files"), _tokenizer_file("word_bpe_49k.json")
    )
    return token_files.read_token_files(manifest)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all documents line by line and say which to keep."""
    return line_rules.judge_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_chars",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document holds, and digest the rest."""
    cleaned = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model of all the others."""
    return ngram_scores.score_documents(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most four bits apart."""
    return near_copies.group_near_copies(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    pages = _table(spark, folder, "pages")
    manifest = web_archive.write_archives(pages, run_dir(spark, "archives"))
    return web_archive.read_archives(manifest, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode the ids again and digest both."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_documents(_table(spark, folder, "documents"), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_pairs.ids_sha256("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of identical text and say which of each group stays."""
    return exact_copies.group_exact_copies(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and score all."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_on_labels(docs, _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how a byte-level and a piece vocabulary cut every document."""
    return token_links.align_tokenizers(
        _table(spark, folder, "documents"),
        _tokenizer_file("byte_bpe_50k.json"),
        _tokenizer_file("piece_bpe_32k.model"),
    ).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings along their eight strongest components.

    A deviation beyond the range of long, as in very large tables, is NULL.
    """
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove byte strings of 100 bytes that start earlier, and digest what is left."""
    cleaned = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
