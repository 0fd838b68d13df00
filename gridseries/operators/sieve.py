"""A Bloom filter for splitting rows by key without shuffling them, at any key cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gridseries.operators import skew
from gridseries.session import materialize, materialize_with_metric

_PRINT = "_sieve_print"
_BLOCK = "_sieve_block"
_PASSES = "_sieve_passes"
_WORD_COLUMNS = [f"_sieve_word_{n}" for n in range(8)]
# Size of one block in a broadcast table, including index overhead.
_BLOCK_BYTES = 128
# This load factor gives a false positive rate of about 1%.
_KEYS_PER_BLOCK = 32
# Empty blocks are not stored, so small key sets get a lower false positive rate at no extra cost.
_MIN_BLOCKS = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored in a broadcast table, capped at the broadcast size limit.

    There are no false negatives. The false positive rate is about 1%, and rises once the cap is
    reached. Rows with the same key always get the same result, so an exact check can follow.
    """

    keys: Sequence[Column | str]
    blocks: int
    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[Column | str], row_count: int | None = None
    ) -> BloomFilter:
        """Build a filter from the keys in `df`. Pass `row_count` to avoid an extra scan."""
        fingerprints = df.select(_fingerprint(keys).alias(_PRINT))
        return cls._filled(
            keys, fingerprints, df.count() if row_count is None else row_count
        )

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Sequence[Column | str]) -> BloomFilter:
        """Build a filter from the duplicate keys in `df`, shuffling only their fingerprints."""
        counts = df.groupBy(_fingerprint(keys).alias(_PRINT)).count()
        duplicates = counts.filter(col("count") > 1).select(_PRINT)
        return cls._filled(keys, *materialize_with_metric(duplicates, count("*")))

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain each row's key."""
        fingerprint = col(_PRINT)
        word_index = _word_index(fingerprint)
        mask = _bit_mask(fingerprint)
        words = (
            when(word_index == n, col(name)) for n, name in enumerate(_WORD_COLUMNS)
        )
        return (
            df.withColumn(_PRINT, _fingerprint(self.keys))
            .join(
                broadcast(self.table), fingerprint % self.blocks == col(_BLOCK), "left"
            )
            .withColumn(output_col, coalesce(*words, lit(0)).bitwiseAND(mask) == mask)
            .drop(_PRINT, _BLOCK, *_WORD_COLUMNS)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        flagged_df = self.marked(df, _PASSES)
        might_match = col(_PASSES)
        return flagged_df.filter(might_match).drop(_PASSES), flagged_df.filter(
            ~might_match
        ).drop(_PASSES)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(df)[0]

    @classmethod
    def _filled(
        cls, keys: Sequence[Column | str], fingerprints: DataFrame, key_count: int
    ) -> BloomFilter:
        max_blocks = max(
            1,
            skew.limit(fingerprints.sparkSession, skew.BROADCAST_BYTES_CONF)
            // _BLOCK_BYTES,
        )
        n_blocks = min(max(key_count // _KEYS_PER_BLOCK, _MIN_BLOCKS), max_blocks)
        fingerprint = col(_PRINT)
        word_keys = (fingerprint % n_blocks).alias(_BLOCK), _word_index(
            fingerprint
        ).alias("word")
        # Aggregate by word first, so tasks shuffle narrow rows instead of partially filled blocks.
        words_df = fingerprints.groupBy(*word_keys).agg(
            bit_or(_bit_mask(fingerprint)).alias("bits")
        )
        word_index, bits = col("word"), col("bits")
        words = (
            F.max(when(word_index == n, bits)).alias(name)
            for n, name in enumerate(_WORD_COLUMNS)
        )
        return cls(keys, n_blocks, materialize(words_df.groupBy(_BLOCK).agg(*words)))


def _fingerprint(keys: Sequence[Column | str]) -> Column:
    """Hash `keys` to 40 bits. The top 21 select a word in the block and three bits in that word."""
    return shiftrightunsigned(xxhash64(*keys), 24)


def _word_index(fingerprint: Column) -> Column:
    return shiftright(fingerprint, 37)


def _bit_mask(fingerprint: Column) -> Column:
    positions = (
        shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in (19, 25, 31)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
