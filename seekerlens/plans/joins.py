"""Salted joins for skewed keys, and Bloom-filtered joins for selective keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 10_000

# Salt buckets beyond the number of tasks in a stage add no parallelism.
MAX_SALT_BUCKETS = 200_000

# Caps the size of the hot-key broadcast. A key outside the top 100,000 has under 0.001% of the
# rows and is joined without salting.
MAX_SPREAD_KEYS = 100_000

SALT = "_salt"

# Up to this many keys, broadcasting them is cheaper than building a Bloom filter.
FEW_KEYS = 10_000

# The Bloom filter has one 64-bit word (one row) per eight keys. MAX_WORDS caps the broadcast size;
# beyond it, the filter just passes more false positives to the exact join.
KEYS_PER_WORD = 8
MAX_WORDS = 2**20


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    row_count_col: str,
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
    keep_salt: bool = False,
) -> DataFrame:
    """Inner-join `facts` to `lookup`, whose `row_count_col` holds the fact row count per key.

    A key with more than `rows_per_share` fact rows is split into salt buckets, and its lookup row
    is replicated for each bucket. Spark still auto-broadcasts `lookup` if it is small enough.

    With `keep_salt`, the output includes each row's bucket in the `SALT` column, so a downstream
    step can work per bucket and reuse the join's partitioning.
    """
    required_buckets = F.ceil(F.col(row_count_col) / rows_per_share)
    num_buckets = F.least(
        F.greatest(required_buckets, F.lit(1)), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = (
        lookup.filter(F.col(row_count_col) > rows_per_share)
        .orderBy(F.desc(row_count_col), key)
        .limit(MAX_SPREAD_KEYS)
        .select(key, num_buckets.alias("_shares"))
    )
    # The partition id spreads duplicate rows and, unlike a random salt, is stable on task retry.
    row_hash = F.xxhash64(F.spark_partition_id(), *facts.columns)
    salted_facts = facts.join(F.broadcast(hot_keys), key, "left").withColumn(
        SALT,
        F.when(F.col("_shares").isNotNull(), F.pmod(row_hash, "_shares")).otherwise(0),
    )
    max_salt = F.coalesce(F.col("_shares") - 1, F.lit(0))
    replicated_lookup = lookup.join(F.broadcast(hot_keys), key, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined = salted_facts.join(replicated_lookup, [key, SALT]).drop("_shares")
    return joined if keep_salt else joined.drop(SALT)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, key_count: int | None = None
) -> DataFrame:
    """Filter `rows` with a null-safe "semi" or "anti" join on all columns of `keys`.

    If `key_count` is given, only candidate matches are shuffled: a Bloom filter of the keys rules
    out the other rows map-side. Both DataFrames may then be scanned twice.
    """

    def null_safe_join(left: DataFrame, right: DataFrame) -> DataFrame:
        conditions = [
            F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys.columns
        ]
        return left.join(
            right.toDF(*(f"_other_{name}" for name in keys.columns)), conditions, how
        )

    # Equal values of different types hash differently, so the Bloom filter needs matching types.
    if key_count is None or rows.select(keys.columns).dtypes != keys.dtypes:
        return null_safe_join(rows, keys)
    if key_count <= FEW_KEYS:
        return null_safe_join(rows, F.broadcast(keys))
    word, mask = _bloom_word_and_mask(
        keys.columns, min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    )
    bloom = F.broadcast(
        keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    verified = null_safe_join(rows.join(bloom, may_match, "semi"), keys)
    return (
        verified
        if how == "semi"
        else rows.join(bloom, may_match, "anti").unionByName(verified)
    )


def _bloom_word_and_mask(columns: list[str], words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its four bit positions."""
    digest = F.xxhash64(*columns)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(digest, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return F.pmod(F.shiftright(digest, 24), F.lit(words)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
