"""Prepare a corpus for training: filter, deduplicate, mix and encode the documents.

Each stage takes the documents that the one before it kept, and is written to the session's shared
folder before the next begins, so that lost executors cost at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.components import cut_lineage
from kpiflow.llm.domain_mixing import LANGUAGE_WEIGHTS, mix_domains, repeat_documents
from kpiflow.llm.jaccard_join import similar_documents
from kpiflow.llm.line_dedup import remove_repeated_lines
from kpiflow.llm.piece_encoding import default_model, encode_texts
from kpiflow.llm.quality_model import score_quality, train_quality_network

#: Documents below this probability of being good are dropped.
LEAST_QUALITY = 0.3


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality network takes for good."""
    network = train_quality_network(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, network, "_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take runs of lines out of the texts that occur before."""
    return remove_repeated_lines(docs).select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of similar ones; all without an id stay."""
    known = docs.where("doc_id is not null")
    groups = similar_documents(known, percent=80, words_in_shingle=5)
    kept = known.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id is null"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of languages that are short of their share; none is dropped."""
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    return repeat_documents(docs, mix_domains(docs, labelled, LANGUAGE_WEIGHTS, least_rate=1.0))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by piece ids."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("mixing to target weights", mix_languages),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
