"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**52


def bounded_sample(df: DataFrame, key: str, n_rows: int, seed: int = 0) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest ``key`` hashes, ordered by hash.

    The result is the same on any cluster. A pre-filter passes only about twice ``n_rows`` rows to
    the global sort, regardless of the number of tasks.
    """
    key_hash = pmod(xxhash64(lit(seed), key), _HASH_RANGE)
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.where(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(n_rows)
    )
