"""Prefilter a wide table with a Bloom filter to reduce the shuffle for a selective join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 22


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a blocked Bloom filter of at most ``_MAX_WORDS`` 64-bit words. The
    filter saturates at about 100 million keys, after which most rows pass through.
    """
    word_count = min(key_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(xxhash64(key), word_count).alias("_word")
    bits = (
        expr(f"shiftleft(1L, hash({seed}, {key}))") for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom = keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom), "_word")
    return joined.where(col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")
