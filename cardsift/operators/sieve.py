"""Bloom filter that preselects the rows for a join or window, so the rest can skip the shuffle.

The filter only routes rows: the exact operation still runs on every row that passes, so false
positives do not affect results. Its size is capped, so the false positive rate rises once it fills.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Blocked Bloom filter of 64-bit words, at most 8 MiB. Each value sets a few bits in a single word.
MOST_WORDS = 2**20
VALUES_PER_WORD = 2
BITS_PER_VALUE = 3

# Saturation threshold: at this many values, the largest filter's false positive rate is about 1 in 15.
CROWDED = 10 * MOST_WORDS

_BIT_INDEX_WIDTH = 6


def bloom_might_contain(
    value: Column, values_df: DataFrame, count: int | None = None
) -> Column:
    """Test whether `value` may be in the single-column `values_df`, allowing false positives.

    Returns false for null. Unless its row `count` is given, `values_df` is scanned twice, so it
    should be materialized or cheap to compute.
    """
    count = values_df.count() if count is None else count
    size = min(count // VALUES_PER_WORD + 1, MOST_WORDS)
    word_index, mask = _bloom_word_and_mask(values_df[0], size)
    word_masks = (
        values_df.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, size], words)})
    bloom_filter = values_df.sparkSession.createDataFrame(filter_table).scalar()

    # Cast first, because equal values only hash equally if they have the same type.
    word_index, mask = _bloom_word_and_mask(
        value.try_cast(values_df.schema[0].dataType), size
    )
    return value.isNotNull() & (
        bitwise_not(get(bloom_filter, word_index)).bitwiseAND(mask) == 0
    )


def _bloom_word_and_mask(value: Column, size: int) -> tuple[Column, Column]:
    """Return a value's word index in a filter of `size` words, and its bit mask for that word."""
    hash_value, mask = xxhash64(value), lit(0)
    for i in range(BITS_PER_VALUE):
        bit_index = shiftright(hash_value, i * _BIT_INDEX_WIDTH).bitwiseAND(
            2**_BIT_INDEX_WIDTH - 1
        )
        bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
        mask = mask.bitwiseOR(bit)
    high_bits = shiftrightunsigned(hash_value, BITS_PER_VALUE * _BIT_INDEX_WIDTH)
    return (high_bits % size).cast("int"), mask
