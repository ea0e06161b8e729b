"""Look up the texts of a small subset of documents without shuffling the full corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the bitmap filter, which caps the number of rows broadcast.
BITMAP_FILTER_WORDS = 2**20


def join_with_bitmap_filter(
    wide_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join ``wide_df`` with a materialized table that matches a small fraction of its rows.

    A broadcast bitmap of the hashed lookup keys filters out most non-matching rows at scan time.
    More keys raise the false positive rate but do not change the join result.
    """
    word_index = f"pmod(xxhash64({join_key}), {BITMAP_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned(xxhash64({join_key}), 58)))"
    bitmap = lookup_df.groupBy(F.expr(word_index).alias("word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    might_match = F.expr(f"word = {word_index} AND (bits & {bit_mask}) <> 0")
    return wide_df.join(F.broadcast(bitmap), might_match, "left_semi").join(
        lookup_df, join_key
    )
