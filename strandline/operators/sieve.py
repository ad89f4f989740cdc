"""A blocked Bloom filter stored as a DataFrame, for pre-filtering large tables before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    when,
)

_N_BLOCKS = 1 << 17
_WORDS_PER_BLOCK = 8


def apply_bloom_filter(
    df: DataFrame, key: Column, hashes_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose ``key`` may be in ``hashes_df``, a single column of 64-bit hashes.

    There are no false negatives. With ``how="left_anti"``, all other rows are returned instead. The
    bit array is at most 8 MB regardless of the number of hashes, so it is safe to broadcast. Beyond
    roughly ten million hashes, the rising false positive rate makes the filter less effective.
    """

    def locate_bits(hash_col: Column) -> tuple[Column, Column, Column]:
        def extract_index(shift: int, size: int) -> Column:
            return shiftright(hash_col, shift).bitwiseAND(size - 1).cast("int")

        one = lit(1).cast("bigint")
        first_bit, second_bit = (
            call_function("shiftleft", one, extract_index(shift, 64))
            for shift in (40, 48)
        )
        return (
            extract_index(0, _N_BLOCKS),
            extract_index(32, _WORDS_PER_BLOCK),
            first_bit.bitwiseOR(second_bit),
        )

    block_index, word_index, mask = locate_bits(col("_hash"))
    words = (
        bit_or(when(col("word") == i, col("bits"))) for i in range(_WORDS_PER_BLOCK)
    )
    bit_masks = (
        hashes_df.toDF("_hash")
        .select(block_index, word_index, mask)
        .toDF("_block", "word", "bits")
    )
    blocks = bit_masks.groupBy("_block").agg(array(*words).alias("_words"))
    block_index, word_index, mask = locate_bits(key)
    might_contain = (block_index == col("_block")) & (
        col("_words")[word_index].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(blocks), might_contain, how)
