"""The operators applied to a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.llm import (archive, contamination, language, licences, nearest, neardup, overlap, pieces, quality,
                        token_files, whitening)
from skyops.session import read_table


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = pieces.encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2("ends", 256).alias("ends_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the two thirds of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages say of each page when they are read back."""
    return archive.read_archives(archive.write_archives(read_table(spark, tables_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best vectors for every hundredth vector."""
    return nearest.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, its source taken as host and its declared language as path."""
    return quality.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates over runs of four words."""
    return neardup.near_duplicates(read_table(spark, tables_dir, "documents"), size=4)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and whether that is too much."""
    found = contamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0)).alias("longest_match"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the token files, with their checksum."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), definition, end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 32 leading components; a deviation too large for a long is null."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS long)"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group by overlap of its runs of five words."""
    return overlap.join_overlapping(read_table(spark, tables_dir, "documents"))
