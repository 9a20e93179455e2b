"""Rolling-origin backtesting: retrain at several cutoff dates and test on the following months."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, count, lit, when

from shelfwave.columns import FEATURES, TARGET
from shelfwave.functions.scores import mae, rmse
from shelfwave.models.forest import Forest
from shelfwave.models.serving import ServingModel
from shelfwave.models.training import ForestSettings, Periods, fit_forest
from shelfwave.operators.features import compute_features_with_target_date
from shelfwave.sources.folders import materialize

# Early folds contain each week of the year only once or twice, so deep trees would overfit to its
# demand level. A high bin count lets shallow trees still separate the few high-volume series.
FOLD_SETTINGS = ForestSettings(n_estimators=20, max_depth=5, max_bins=512)


def rolling_origin_backtest(
    silver: DataFrame,
    test_starts: Sequence[dt.date],
    test_months: int = 3,
    train_start: dt.date = Periods.train_start,
    settings: ForestSettings = FOLD_SETTINGS,
) -> DataFrame:
    """Return error metrics for a retrained forest and the rolling-mean baseline per test start.

    To prevent label leakage, each fold trains only on rows whose target date is before its test
    start. Metrics are null for a fold with no training or test rows.
    """
    features_df = compute_features_with_target_date(silver).dropna(
        subset=[*FEATURES, TARGET]
    )
    backtest_df = materialize(features_df.where(col("date") >= train_start))

    def evaluate_fold(test_start: dt.date) -> DataFrame:
        start = lit(test_start)
        train = backtest_df.where(col("target_date") < start)
        test = backtest_df.where(
            col("date").between(start, add_months(start, test_months) - 1)
        )
        n_train = train.count()
        if n_train:
            test = ServingModel(
                Forest(fit_forest(train, settings).nodes)
            ).with_forecast(test)
        else:
            test = test.withColumn("y_hat", lit(None).cast("double"))
        return test.agg(
            start.alias("test_start"),
            lit(n_train).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            when(lit(n_train > 0), mae("rolling_mean_7", TARGET)).alias("baseline_mae"),
            mae("y_hat", TARGET).alias("mae"),
            rmse("y_hat", TARGET).alias("rmse"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_fold, test_starts))
