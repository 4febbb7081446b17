"""Join keys and Bloom filters for joining derived results back to their documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, getbit, struct, xxhash64

from callrank.llm.chunks import normalise_text

_BITS_PER_KEY = 64
_MAX_FILTER_WORDS = 1 << 21


def row_key() -> Column:
    """Build the `row_key` column, which distinguishes texts even with null or duplicate ids."""
    return struct("doc_id", xxhash64(normalise_text()).alias("text_hash")).alias(
        "row_key"
    )


def bloom_might_contain(df: DataFrame, key: str = "row_key") -> Column:
    """Build a Bloom filter predicate on a materialised table's `key` to prune rows before a join.

    The filter is capped at 16 MB. Beyond a few million keys the false positive rate rises, which
    costs time but never drops a matching row.
    """
    n_words = min(1 + df.count() * _BITS_PER_KEY // 64, _MAX_FILTER_WORDS)
    word_index = expr(f"int(pmod(shiftright(xxhash64({key}), 6), {n_words}))")
    bit_index = f"int(xxhash64({key}) & 63)"
    word_masks = (
        df.groupBy(word_index)
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index}))"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    bitmap_df = df.sparkSession.createDataFrame(pa.table({"bitmap": [bitmap]}))
    return getbit(get(bitmap_df.scalar(), word_index), expr(bit_index)) == 1
