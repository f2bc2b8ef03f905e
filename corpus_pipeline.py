"""Corpus pipeline: toxicity filtering, exact and near deduplication, PII redaction and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last return document rows with all their columns. Nulls, duplicate rows and empty tables are handled as
documented in ``riskloom.llm``: in particular, exact deduplication keeps only one row across all null and blank texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.pii import fit_pii
from riskloom.llm.queries import read, toxicity_model
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars`` without dropping any documents."""
    return (
        fit_pii(docs)
        .redact(docs)
        .withColumn("n_chars", F.zeroifnull(F.length("text")).cast("bigint"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into 1,024-token sequences and add a checksum to each segment."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
