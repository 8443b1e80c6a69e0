"""Broadcast joins that encode integer keys as bitmaps.

Surrogate keys are dense, and a merge assigns only a few distinct statuses. One bitmap per key
range and status is therefore about 100 times smaller than one row per key, so much larger
change sets can be joined to the stored rows without shuffling those rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from filmstrata.operators.sizing import fits_broadcast

# A bitmap is eight 64-bit words, small enough for each task to emit a partial bitmap for every key range it sees.
_WORD_SHIFT = 6
_RANGE_SHIFT = 9
_WORDS_PER_RANGE = 2 ** (_RANGE_SHIFT - _WORD_SHIFT)

# The Bloom filter's false positive rate is 1 / bits per value, until the filter reaches its 128 MB cap.
_FILTER_BITS_PER_VALUE = 64
_MAX_FILTER_BITS = 2**30


def can_broadcast_as_bitmaps(lookup: DataFrame, key: str) -> bool:
    """Check whether ``bitmap_join`` would stay within the broadcast threshold, without building any bitmaps."""
    if not isinstance(lookup.schema[key].dataType, IntegralType):
        return False
    return fits_broadcast(
        lookup.withColumn(key, _range_id(key)).distinct(), 8 * _WORDS_PER_RANGE
    )


def bitmap_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with a unique ``key``, without shuffling ``rows``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Check ``can_broadcast_as_bitmaps`` first.
    """
    long_key = F.col(key).cast("bigint")
    word_index = (
        F.shiftright(long_key, _WORD_SHIFT).bitwiseAND(_WORDS_PER_RANGE - 1).cast("int")
    )
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        long_key.bitwiseAND(2**_WORD_SHIFT - 1).cast("int"),
    )
    words = F.array(
        *(
            F.bit_or(F.when(word_index == i, mask).otherwise(0))
            for i in range(_WORDS_PER_RANGE)
        )
    )
    bitmaps = lookup.groupBy(
        _range_id(key).alias("_bucket"), *lookup.drop(key).columns
    ).agg(words.alias("_bitmap"))
    bucket = bitmaps["_bucket"]
    bitmap = bitmaps["_bitmap"]
    same_range = (
        _range_id(key).eqNullSafe(bucket) if null_safe else _range_id(key) == bucket
    )
    contains_key = long_key.isNull() | (bitmap[word_index].bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bitmaps), same_range & contains_key, how).drop(
        bucket, bitmap
    )


def sieve(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, to those that may match a ``wanted`` row on all of its columns.

    This is a single-hash Bloom filter, meant to run before an exact join. Its size is capped, so the false
    positive rate rises once ``wanted`` exceeds several million rows. Identical rows are kept or dropped together.
    """
    num_bits = min(max(wanted.count(), 1) * _FILTER_BITS_PER_VALUE, _MAX_FILTER_BITS)
    slot = F.pmod(F.xxhash64(*wanted.columns), F.lit(num_bits)).alias("_slot")
    # Cast to matching types first, since equal numbers of different types hash differently.
    slots = wanted.select(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in wanted.columns)
    ).select(slot)
    return bitmap_join(rows.select("*", slot), slots, "_slot", "left_semi").drop(
        "_slot"
    )


def _range_id(key: str) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), _RANGE_SHIFT)
