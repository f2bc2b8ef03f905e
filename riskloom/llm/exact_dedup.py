"""Exact deduplication with multi-stage blocking, using only built-in Spark functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Documents are blocked by
normalised length, then by the hash of a short prefix; only the remaining candidates are re-read and hashed
in full. Each step is a grouped count, which Spark partially aggregates before the shuffle, so large duplicate
groups don't cause skew. Finding duplicates never shuffles the text column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.sieve import BloomFilter
from riskloom.operators.skew import salted_join
from riskloom.session import materialize

PREFIX_CHARS = 64

_WHITESPACE = " \t\n\v\f\r"
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def normalise_text(text: Column) -> Column:
    """Normalise text for comparison by removing ASCII whitespace and replacing null with an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        _WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return all rows of ``docs`` without the text column, adding ``keep_id``, ``group_size`` and ``kept``.

    Each duplicate group keeps exactly one row: the one with the most code points, with ties broken by smallest id
    (nulls last). Null, empty and blank texts form one group. Identical rows each count towards ``group_size``.
    """
    row_struct = F.struct("*").dropFields(text_col, *_RESULT_COLUMNS).alias("row")
    input_df = docs.select(
        row_struct, docs[id_col].alias("id"), docs[text_col].alias("text")
    )
    blocking_df = materialize(
        input_df.select("row", "id", *_blocking_keys(F.col("text")))
    )
    candidate_filter = _build_candidate_filter(blocking_df)

    hashed_df = materialize(
        candidate_filter.caught(input_df, "id").select(
            "row",
            _text_digest(),
            _dedup_sort_key(),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    groups_df = hashed_df.groupBy("digest").agg(
        F.count("*").alias("size"), F.min(F.struct("merit", "copy")).alias("best")
    )
    candidates_df = salted_join(
        hashed_df, materialize(groups_df), ["digest"], ["copy"], "inner"
    ).selectExpr(
        "row.*",
        "best.merit.id as keep_id",
        "size as group_size",
        "copy = best.copy as kept",
    )
    unique_df = candidate_filter.passed(blocking_df, "id").selectExpr(
        "row.*", "id as keep_id", "1L as group_size", "true as kept"
    )
    return unique_df.union(candidates_df)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the full rows that ``find_exact_duplicates`` marks as kept. Only candidate texts are shuffled."""
    input_df = docs.select(
        F.struct("*").alias("row"),
        docs[id_col].alias("id"),
        docs[text_col].alias("text"),
    )
    candidate_filter = _build_candidate_filter(
        materialize(input_df.select("id", *_blocking_keys(F.col("text"))))
    )
    hashed_df = candidate_filter.caught(input_df, "id").select(
        "row", _text_digest(), _dedup_sort_key()
    )
    deduplicated_df = hashed_df.groupBy("digest").agg(
        F.min_by("row", "merit").alias("row")
    )
    return (
        candidate_filter.passed(input_df, "id")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _blocking_keys(text: Column) -> tuple[Column, Column]:
    normalised = normalise_text(text)
    return F.octet_length(normalised).alias("length"), F.xxhash64(
        F.substring(normalised, 1, PREFIX_CHARS)
    ).alias("prefix")


def _build_candidate_filter(blocking_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter of candidate duplicate ids by blocking on length, then on length and prefix hash."""
    candidates_df = blocking_df
    for key_columns in (["length"], ["length", "prefix"]):
        duplicate_keys_df = (
            candidates_df.groupBy(*key_columns)
            .count()
            .filter("count > 1")
            .select(*key_columns)
        )
        candidates_df = BloomFilter(duplicate_keys_df).caught(
            candidates_df, *key_columns
        )
    return BloomFilter(candidates_df.select("id"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(normalise_text(F.col("text")), 256)).alias("digest")


def _dedup_sort_key() -> Column:
    """Return a sort key whose minimum is the row to keep: longest text, then smallest id, nulls last."""
    return F.expr(
        "struct(-coalesce(length(text), 0) as shortness, id is null as nameless, id) as merit"
    )
