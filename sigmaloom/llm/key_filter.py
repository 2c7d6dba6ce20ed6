"""A Spark SQL Bloom filter on a table's join keys, used to drop unmatched rows before the shuffle.

Each key sets a few bits in a single 64-bit word. The words are broadcast as a table of pages, so each row is probed
in the task that read it. At two bytes per key, the filter can be broadcast even when the table is far too large.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from sigmaloom.functions.numbers import integer_divide
from sigmaloom.operators.skew import get_broadcast_limit
from sigmaloom.session import checkpoint

_WORD_BYTES = 8
_PAGE_WORDS = 256
_BITS_PER_KEY = 4

# The false positive rate is 0.5% at the target load. At the maximum load it is 50%, and filtering is not worthwhile.
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on a table's join keys. `keys` holds the name and data type of each key column."""

    keys: Sequence[tuple[str, str]]
    words: int
    pages: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeyFilter | None":
        """Eagerly build a filter no larger than half the broadcast limit, or return None if there are too many keys."""
        spark = keys_df.sparkSession
        num_keys = max(keys_df.count(), 1)
        num_words = min(
            math.ceil(num_keys / _KEYS_PER_WORD),
            get_broadcast_limit(spark) // 2 // _WORD_BYTES,
        )
        if num_keys > num_words * _MOST_KEYS_PER_WORD:
            return None
        word_index, bitmask = _locate_key_bits(keys_df.dtypes, num_words)
        masks = keys_df.select(word_index.alias("word"), bitmask.alias("bits")).union(
            spark.range(num_words).select("id", lit(0))
        )
        words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
        pages = words.groupBy(
            integer_divide(col("word"), _PAGE_WORDS).alias("_page")
        ).agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words"))
        return cls(keys_df.dtypes, num_words, checkpoint(pages))

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the table: all true matches, plus any false positives."""
        return self._tested(df, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects. Their keys are definitely not in the table."""
        return self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = _locate_key_bits(self.keys, self.words)
        unset_bits = bitmask.bitwiseAND(
            bitwise_not(get("_words", (word_index % _PAGE_WORDS).cast("int")))
        )
        page_matches = col("_page") == integer_divide(word_index, _PAGE_WORDS)
        return df.join(broadcast(self.pages), page_matches & (unset_bits == 0), how)


def _locate_key_bits(
    key_dtypes: Sequence[tuple[str, str]], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Each mask bit uses six bits of the hash, and the rest select the word."""
    key_hash = xxhash64(*(col(name).try_cast(dtype) for name, dtype in key_dtypes))
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
