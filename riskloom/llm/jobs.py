"""One job per operator over a folder of source tables: ``(spark, path)`` to a result with a row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import encode_texts
from riskloom.llm.exact import duplicate_groups
from riskloom.llm.katz import score_texts
from riskloom.llm.language import language_detector
from riskloom.llm.mixing import mixture
from riskloom.llm.packing import pack_documents
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.staging import saved
from riskloom.llm.substrings import remove_repeats
from riskloom.llm.toxicity import toxicity_scorer
from riskloom.llm.vectors import near_vectors
from riskloom.llm.warc import assemble_captures, page_of, read_records, write_archives
from riskloom.session import work_dir


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def _fold(id_col: str, folds: int):
    """The fold of a row: its id's CRC-32 modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes."""
    return mixture(_table(spark, path, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return near_duplicates(_table(spark, path, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return duplicate_groups(_table(spark, path, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def near_duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links between embeddings with a cosine of at least 0.9, and the groups they form."""
    return near_vectors(_table(spark, path, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def packed_sequences(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, path, "documents"), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Main language of each document, learned from three quarters of those with a known language."""
    docs = _table(spark, path, "documents")
    held_out = _fold("doc_id", 4) == 2
    detect = language_detector(docs.where(~held_out).select("text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), detect(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture")


def archived_pages(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Archive all pages, read the archives back, and report what each capture holds."""
    target = target or work_dir(spark, "archives")
    write_archives(_table(spark, path, "pages"), target)
    page = F.udf(page_of, "long", useArrow=True)
    # The report needs no payloads; kept as a table, so that the archives are parsed once.
    records = saved(read_records(spark, target).drop("payload"), "records")
    return assemble_captures(records).select(
        page("capture_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), page("response.refers_to").alias("refers_to"),
        F.col("response.target_uri").alias("url"))


def toxic_documents(spark: SparkSession, path: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    docs, labels = _table(spark, path, "documents"), _table(spark, path, "labels")
    held_out = _fold("doc_id", 3) == 1
    score = toxicity_scorer(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
        "found.evidence")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier one holds."""
    return remove_repeats(_table(spark, path, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def text_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of each document under a language model trained on four fifths of them."""
    return score_texts(_table(spark, path, "documents"), _fold("doc_id", 5) == 1)


def encoded_documents(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and a digest of the text they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(_table(spark, path, "documents"), ranks, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
