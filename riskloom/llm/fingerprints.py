"""Threshold-scaled sketches of documents (FracMinHash), in built-in functions only.

A sketch holds every shingle hash that lies in the lowest ``fraction`` of the hash range. Unlike a sketch of
fixed size it grows with its text, and all texts keep the same shingles. The share of one sketch that is found
in another therefore estimates containment even between a paragraph and a book, and the union of sketches is
exactly the sketch of the texts taken together. Sketches can be compared only if they were made alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import salted_join
from riskloom.session import materialize

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8

_HASH_BITS = 60


def sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The retained hashes of a text's word shingles, distinct and ascending.

    Letter case and the kind of white space do not matter. A text with fewer words than a shingle is one
    shingle; a null or blank text has an empty sketch, and so may a text of a few words.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"fraction must lie above 0 and at most at 1, not at {fraction}"
        )

    def retained(words: Column) -> Column:
        def shingle_hash(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 64 - _HASH_BITS
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.lit(1), F.size(words) - shingle_words + 1)
        )
        threshold = F.when(
            F.size(words) > 0, int(fraction * 2**_HASH_BITS)
        ).otherwise(0)
        return F.filter(
            F.transform(starts, shingle_hash), lambda value: value < threshold
        )

    words = F.filter(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), lambda word: word != ""
    )
    # As the argument of a lambda, the words are computed once and not again for every shingle.
    hashes = F.transform(
        F.array(F.transform(words, lambda word: F.xxhash64(word))), retained
    )[0]
    return F.sort_array(F.array_distinct(hashes))


def with_sketch(
    docs: DataFrame,
    text: str = "text",
    output: str = "sketch",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each row's ``sketch``. Rows are independent, so nothing is shuffled."""
    return docs.withColumn(output, sketch(docs[text], fraction, shingle_words))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 15 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                hashes, lambda value: F.lpad(F.hex(value), _HASH_BITS // 4, "0")
            ),
            "",
        )
    )


def estimate_containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that occur in another, from their sketches.

    An empty sketch gives no evidence: it counts 1 against another empty one, which it equals, and otherwise 0.
    """
    shared = F.size(F.array_intersect(part, whole))
    return F.coalesce(
        F.try_divide(shared, F.size(part)), (F.size(whole) == 0).cast("double")
    )


def merge_sketches(
    sketches: DataFrame, by: Sequence[str] = (), column: str = "sketch"
) -> DataFrame:
    """The sketch of each group's texts together, as one row per ``hash``, so that a group may be of any size."""
    return sketches.select(*by, F.explode(column).alias("hash")).distinct()


def estimate_corpus_containment(
    sketches: DataFrame, merged: DataFrame, key: str = "doc_id", column: str = "sketch"
) -> DataFrame:
    """Per id, the ``containment`` of its text in a whole collection, given as ``merge_sketches`` returns it.

    Rows that share an id, or lack one, are pooled. An empty sketch has containment 0.
    """
    hashes = materialize(
        sketches.select(
            sketches[key].alias("id"), F.explode_outer(column).alias("hash")
        )
    )
    known = materialize(merged.select("hash").distinct().withColumn("found", F.lit(1)))
    matched = salted_join(hashes, known, ["hash"], ["id"])
    return matched.groupBy(F.col("id").alias(key)).agg(
        F.avg(F.zeroifnull("found")).alias("containment")
    )
