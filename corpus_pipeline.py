"""A training corpus from raw documents in five stages.

Each stage takes what the one before it kept, is written as Parquet and read
again: low-quality texts go, then texts without a language, then all but one
document of each group of near duplicates, then documents that hold benchmark
passages; what remains is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.llm import contamination, language, neardup, quality, queries
from skyops.llm.pieces import encode_pieces
from skyops.llm.sets import may_be_among
from skyops.llm.store import stage, with_row_keys
from skyops.session import read_table


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose row key is not among the rejected ones.

    Most rows are surely not, and stay where they are; only the others are
    shuffled to be compared with the rejected keys.
    """
    rejected = stage(rejected.select("row_key"), "rejected")
    marked = keyed.withColumn("doubtful", may_be_among(rejected.withColumnRenamed("row_key", "id"), "row_key"))
    kept = marked.where("doubtful").join(rejected, "row_key", "left_anti")
    return marked.where("not doubtful").select("row.*").union(kept.select("row.*"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    keyed = with_row_keys(docs)
    plain = keyed.select("row_key", "row.doc_id", "row.text", "row.source", "row.lang")
    scored = quality.score_documents(plain, read_table(spark, sf_dir, "labels"), row_key="row_key")
    return _without(keyed, scored.where("not kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are recognisably in some language, mixtures included."""
    return language.keep_known_languages(docs, language.learn_languages(docs), least=0.35)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group that shares four fifths of its runs of five words, the document with the smallest id."""
    keyed = with_row_keys(docs)
    groups = neardup.near_duplicates(keyed.select("row_key", "row.text"), size=5, percent=80, doc_id="row_key").select(
        F.col("doc_id").alias("row_key"), "component_id")
    members = stage(groups.join(keyed.select("row_key", "row.doc_id"), "row_key"), "members")
    kept = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")).select("first.row_key")
    return _without(keyed, members.join(kept, "row_key", "left_anti"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a notable share of benchmark passages."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the byte range that each stands for."""
    return encode_pieces(docs, queries.tokenizer_file("piece_bpe_32k.model"), decode=False).drop("decoded").withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", remove_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
