"""Jobs that run each operator on the ``documents``, ``labels`` and ``pages`` tables in a data directory.

Large outputs, such as token ids, are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, sentence_pieces
from riskloom.llm.html_extraction import fit_extractor
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.packing import pack_documents
from riskloom.llm.pii import fit_pii
from riskloom.llm.pii_kinds import PII_KINDS
from riskloom.llm.quality import fit_quality
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity
from riskloom.sources.storage import to_spark_path

DECISION_THRESHOLD = 0.7

EXACT_DUPLICATES_SQL = r"""
select doc_id, first(doc_id) over ranked as keep_id, count(*) over (partition by text_sha256) as group_size,
       row_number() over ranked = 1 as kept, text_sha256
from (select doc_id, length(coalesce(text, '')) as size,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
      from documents)
window ranked as (partition by text_sha256 order by size desc, doc_id nulls last)"""


@dataclass(frozen=True)
class HoldOut:
    """A deterministic hold-out split whose labels are excluded from training.

    A document is held out when the CRC-32 of its id, cast to string, equals ``remainder`` modulo ``modulus``.
    """

    modulus: int
    remainder: int

    def contains(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


QUALITY_HOLD_OUT = HoldOut(4, 2)
TOXICITY_HOLD_OUT = HoldOut(3, 1)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{to_spark_path(data_dir)}/{table}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    return pack_documents(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are within edit distance 1 of an earlier line in the corpus."""
    deduplicated_df = dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "text", "bigint(size(dropped_lines)) as n_dropped", "dropped_lines"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = find_near_duplicates(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""
    docs = read(spark, data_dir, "documents")
    count_template = "bigint(size(filter(spans, span -> span.kind = '{0}'))) as n_{0}"
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return (
        fit_pii(docs)
        .find(docs)
        .selectExpr(
            "doc_id",
            *(count_template.format(kind.name) for kind in PII_KINDS if kind.base),
            f"sha2({span_list_template.format('filter(spans, span -> span.base)')}, 256) as base_sha256",
            f"{span_list_template.format('spans')} as spans",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality(
        docs, read(spark, data_dir, "labels").filter(~QUALITY_HOLD_OUT.contains())
    )
    return _select_predictions(model.score(docs), QUALITY_HOLD_OUT)


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded_df = sentence_pieces.encode_and_decode(read(spark, data_dir, "documents"))
    return encoded_df.select("doc_id", "pieces.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read(spark, data_dir, "pages")
    return (
        fit_extractor(pages)
        .extract(pages)
        .selectExpr("page_id", "url", "text", "bigint(length(text)) as n_chars")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its duplicate group's retained id and a digest of its text, ignoring whitespace."""
    digest = F.sha2(exact_dedup.normalise_text(F.col("text")), 256).alias("text_sha256")
    groups_df = exact_dedup.find_exact_duplicates(
        read(spark, data_dir, "documents").select("doc_id", "text", digest)
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a third of the labels from training."""
    return _select_predictions(
        toxicity_model(spark, data_dir).score(read(spark, data_dir, "documents")),
        TOXICITY_HOLD_OUT,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read(spark, data_dir, "labels").filter(~TOXICITY_HOLD_OUT.contains())
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def _select_predictions(scored_df: DataFrame, hold_out: HoldOut) -> DataFrame:
    prediction = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        hold_out.contains().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )
