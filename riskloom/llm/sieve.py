"""Pick a few rows out of a table of texts without shuffling the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize

# At most this many 64-bit words are ever broadcast, 64 MB with their places, however many keys there are.
BITSET_WORDS = 2**22


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, made of built-in functions alone.

    It catches every row whose key is among them, and by chance a share of about ``keys / (64 * words)`` of the
    others. Callers decide exactly among the caught rows, so a full sieve costs time and never changes a result.
    Null is a key like any other.
    """

    def __init__(self, keys: DataFrame, words: int = BITSET_WORDS) -> None:
        self._words = words
        place, bit = self._slot(F.xxhash64("*"))
        bits = (
            keys.select(place, bit).groupBy("place").agg(F.bit_or("bit").alias("bits"))
        )
        self._bits = materialize(bits.repartition(1))

    def caught(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """The rows whose key may be in the sieve. The key's types must be those that it was built from."""
        return self._tested(rows, key, "inner").filter("hit").select("row.*")

    def passed(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """All other rows: their key is certainly not in the sieve."""
        return self._tested(rows, key, "left").filter("not hit").select("row.*")

    def _tested(
        self, rows: DataFrame, key: tuple[Column | str, ...], how: str
    ) -> DataFrame:
        slots = rows.select(F.struct("*").alias("row"), *self._slot(F.xxhash64(*key)))
        joined = slots.join(F.broadcast(self._bits), "place", how)
        return joined.selectExpr("row", "coalesce(bits & bit, 0) != 0 as hit")

    def _slot(self, key_hash: Column) -> tuple[Column, Column]:
        place = F.pmod(F.shiftright(key_hash, 6), F.lit(self._words))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return place.alias("place"), bit.alias("bit")
