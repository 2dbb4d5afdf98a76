"""Bloom filter pruning that drops rows with no matching join key before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Caps the broadcast at this many rows of two longs. Exceeding the key capacity only raises the false positive rate.
MAX_CELLS = 1 << 21
_KEYS_PER_CELL = 8


def bloom_prefilter(rows: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Filter ``rows`` with a blocked Bloom filter built from the materialised table ``keys``.

    Keeps every row whose ``join_key`` occurs in ``keys``, plus a few false positives.
    """
    num_blocks = min(keys.count() // _KEYS_PER_CELL + 1, MAX_CELLS)
    block_id = expr(f"pmod(xxhash64({join_key}) >> 24, {num_blocks})")
    bitmask = expr(
        " | ".join(
            f"(1L << int((xxhash64({join_key}) >> {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom_df = keys.groupBy(block_id.alias("filter_cell")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (block_id == col("filter_cell")) & (
        bitmask.bitwiseAND(col("filter_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")
