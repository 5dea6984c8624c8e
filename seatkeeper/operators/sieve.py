"""Use a Bloom filter on the join keys to exclude most non-matching rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from seatkeeper.functions.columns import is_true
from seatkeeper.session import broadcast_limit

# Below this count, the join broadcasts the keys itself and needs no filter.
MIN_KEYS = 100_000
# Each key sets three bits in one 64-bit word. These loads give false positive rates of about 5% and 50%.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 8, 32
_MAX_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match one of the `n_keys` keys in `build_side` and rows that definitely do not.

    Key types must be the same on both sides; matching is null-safe. The filter is capped at 16 MB. If it would
    be saturated, or the session disables broadcasts, all rows are returned in the first DataFrame.
    """
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    if (
        broadcast_limit(df.sparkSession) < 0
        or not MIN_KEYS <= n_keys <= n_words * _MAX_KEYS_PER_WORD
    ):
        return df, df.limit(0)

    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, 18) % {n_words}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = is_true(col("_bits").bitwiseAND(bitmask) == bitmask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)
