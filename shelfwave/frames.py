"""DataFrame helpers shared by operators and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

# About 130 MB as a hash table in each executor.
MAX_BROADCAST_KEYS = 4_000_000
# Bloom filter size in 64-bit words: 134 million bits, using less executor memory than
# broadcasting MAX_BROADCAST_KEYS keys.
_SCREEN_WORDS = 2**21
_SALTS = 64


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name, such as one from a CSV header."""
    return "`" + name.replace("`", "``") + "`"


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    repeats expensive parsing for every column reference. It does not push through a generator.
    """
    return df.select(inline(array(struct("*"))))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so skewed groups are safe.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(window)).where(col(rank) <= n)


def prefilter_by_key_hash(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table with a broadcast semi join before joining it with ``wanted``.

    Only the 8-byte key hashes are broadcast, and only if ``wanted`` has at most
    ``MAX_BROADCAST_KEYS`` rows. Otherwise ``df`` is returned unchanged and the join shuffles it all.
    """
    if wanted.count() > MAX_BROADCAST_KEYS:
        return df
    hashes_df = broadcast(wanted.select(xxhash64(*keys).alias("wanted_hash")))
    return df.join(hashes_df, xxhash64(*keys) == col("wanted_hash"), "left_semi")


def prefilter_by_bloom_filter(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before joining it with ``wanted``, which may be of any size.

    If there are too many keys for ``prefilter_by_key_hash``, use a fixed-size, single-hash Bloom
    filter. It has no false negatives, but its false positive rate grows with the number of keys.
    """
    if (filtered_df := prefilter_by_key_hash(df, wanted, keys)) is not df:
        return filtered_df
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), _SCREEN_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bloom_df = wanted.groupBy(word_index.alias("screen_word")).agg(
        bit_or(bit_mask).alias("screen_bits")
    )
    is_set = (word_index == col("screen_word")) & (
        bit_mask.bitwiseAND(col("screen_bits")) != 0
    )
    return df.join(broadcast(bloom_df), is_set, "left_semi")


def anti_join_by_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join on ``keys``. If ``excluded_df`` is small, shuffle only rows with a matching hash."""
    excluded_df = excluded_df.select(*keys)
    if excluded_df.count() > MAX_BROADCAST_KEYS:
        return df.join(excluded_df, list(keys), "left_anti")
    hashes_df = broadcast(excluded_df.select(xxhash64(*keys).alias("unwanted_hash")))
    hash_matches = xxhash64(*keys) == col("unwanted_hash")
    collisions_df = df.join(hashes_df, hash_matches, "left_semi").join(
        excluded_df, list(keys), "left_anti"
    )
    return collisions_df.unionByName(df.join(hashes_df, hash_matches, "left_anti"))


def salted_join(
    df: DataFrame, small_df: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Join with a much smaller table, salting the join key to spread skewed keys across tasks.

    ``salt_columns`` must vary among rows with the same key.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(*salt_columns), _SALTS))
    replicated_df = small_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALTS - 1)))
    )
    # Without the hint, Spark would use the pre-explode size estimate and broadcast the replicas.
    return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "salt"]).drop(
        "salt"
    )
