"""Exact order statistics without a sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, percentile_approx

_RANK_ERROR = 1e-4


def find_kth_smallest(df: DataFrame, column: str, k: int, n_rows: int) -> float:
    """Return the exact ``k``-th smallest (1-based) of the ``n_rows`` non-null ``column`` values.

    As in quickselect, each pass narrows the search range: a quantile sketch picks two pivots
    around the target rank, and exact counts determine which range contains it. Each pass keeps
    about one value in 2,500, so a trillion values take four passes, with no shuffle of the rows.
    """
    if not 1 <= k <= n_rows:
        raise ValueError(f"There is no value number {k} among {n_rows}")
    value = col(column)
    while True:
        quantile = (k - 0.5) / n_rows
        pivot_quantiles = [
            max(0.0, quantile - 2 * _RANK_ERROR),
            min(1.0, quantile + 2 * _RANK_ERROR),
        ]
        low, high = df.agg(
            percentile_approx(value, pivot_quantiles, int(1 / _RANK_ERROR))
        ).first()[0]
        buckets = [
            (value < low, None),
            (value == low, low),
            ((value > low) & (value < high), None),
            ((value > low) & (value == high), high),
            (value > high, None),
        ]
        bucket_sizes = df.agg(
            *(count_if(condition) for condition, _ in buckets)
        ).first()
        for (condition, pivot), size in zip(buckets, bucket_sizes):
            if k <= size:
                break
            k -= size
        if pivot is not None:
            return pivot
        df, n_rows = df.where(condition), size
