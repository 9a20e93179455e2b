"""Skew-resistant aggregations, lookups and prefix sums for groups that may hold most of the rows.

Each group is salted into buckets that are shuffled separately. Only one row per group and salt
bucket is shuffled by the group key alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

_SALT_COLUMN = "_lane"
_JOIN_SALT_BUCKETS = 64
_SUM_BUCKET_BITS = 12


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    salt_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add per-group ``aggregations`` to each row, and drop the groups that fail ``having``.

    ``salt_by`` names columns that vary within a group. Rows with a null key are dropped.
    """
    salted = _with_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(
        _salt_bitmask(),
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
    )
    if having is not None:
        groups = groups.where(having)
    return salted.join(_explode_salts(groups), [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df`` on a salted key. ``lookup_df`` must be unique by key."""
    salted = _with_salt(df, salt_by)
    matched = salted.groupBy(key).agg(_salt_bitmask()).join(lookup_df, key)
    return salted.join(_explode_salts(matched), [key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*salt_by), lit(_JOIN_SALT_BUCKETS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return bit_or(expr(f"shiftleft(1L, {_SALT_COLUMN})")).alias(_SALT_COLUMN)


def _explode_salts(groups: DataFrame) -> DataFrame:
    all_salts = sequence(lit(0), lit(_JOIN_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get(_SALT_COLUMN, salt) == 1)
    return groups.withColumn(_SALT_COLUMN, explode(used_salts))


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    value: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Order each group pseudo-randomly, and add the sum of ``value`` over the preceding rows.

    The order depends only on ``seed`` and ``id_cols``, so it is reproducible on any cluster. Rows
    with equal values in those columns must be interchangeable. The key must not be null.
    """
    sort_key = xxhash64(lit(seed), *id_cols)
    bucketed = df.withColumn(_SALT_COLUMN, shiftright(sort_key, 64 - _SUM_BUCKET_BITS))

    def exclusive_sum(addend: Column, window) -> Column:
        return (
            F.sum(addend).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - addend
        )

    bucket_offsets = (
        bucketed.groupBy(key, _SALT_COLUMN)
        .agg(F.sum(value).alias(output_col))
        .withColumn(
            output_col,
            exclusive_sum(
                col(output_col), Window.partitionBy(key).orderBy(_SALT_COLUMN)
            ),
        )
    )
    sum_within_bucket = exclusive_sum(
        value, Window.partitionBy(key, _SALT_COLUMN).orderBy(sort_key, *id_cols)
    )
    return (
        bucketed.join(bucket_offsets, [key, _SALT_COLUMN])
        .withColumn(output_col, col(output_col) + sum_within_bucket)
        .drop(_SALT_COLUMN)
    )
