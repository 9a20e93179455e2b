"""Predict the probability of a next-day demand shock for each series."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from shelfwave.columns import FEATURES, TARGET
from shelfwave.functions.scores import EPSILON, shock_flag, shock_score
from shelfwave.models.training import ForestSettings, laid_out_for_trees

LABEL = "next_is_shock"

# Shocks are defined in standard deviations, independent of a series' volume. Trees cannot derive
# ratios, so these are supplied as features.
_RATIOS = {
    "relative_spread": f"rolling_std_7 / (rolling_mean_7 + {EPSILON})",
    "dispersion": f"rolling_std_7 / sqrt(rolling_mean_7 + {EPSILON})",
    "z_today": f"(demand - rolling_mean_7) / (rolling_std_7 + {EPSILON})",
    "z_lag_7": f"abs(lag_7 - rolling_mean_7) / (rolling_std_7 + {EPSILON})",
}


def with_next_is_shock(df: DataFrame) -> DataFrame:
    """Label each complete gold row with the flag ``prior_window_shocks`` assigns to the next row.

    The current row's rolling window is exactly the seven rows preceding the next row, so no
    second pass over the series is needed.
    """
    score = shock_score(TARGET, "rolling_mean_7", "rolling_std_7")
    return df.withColumn(LABEL, shock_flag(score))


def fit_shock_classifier(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(n_estimators=20, max_depth=6),
) -> PipelineModel:
    """Fit a random forest on labelled rows using the seven features, demand and derived ratios.

    Regression trees on a 0/1 label estimate its probability. MLlib's classification trees merge
    sibling leaves that predict the same class, which would be nearly all leaves as shocks are rare.
    """
    class_counts = dict(train.groupBy(LABEL).count().collect())
    if len(class_counts) < 2:
        raise ValueError(
            f"Training needs rows with and without a shock, but found {class_counts}"
        )
    ratio_exprs = ", ".join(f"{formula} AS {name}" for name, formula in _RATIOS.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {ratio_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*FEATURES, "demand", *_RATIOS], outputCol="features"
        ),
        RandomForestRegressor(
            labelCol=LABEL,
            predictionCol="shock_probability",
            numTrees=settings.n_estimators,
            maxDepth=settings.max_depth,
            minInstancesPerNode=20,
            seed=settings.random_state,
        ),
    ]
    n_partitions = settings.partitions_for(sum(class_counts.values()))
    return Pipeline(stages=stages).fit(laid_out_for_trees(train, n_partitions))


def with_shock_probability(df: DataFrame, classifier: PipelineModel) -> DataFrame:
    return classifier.transform(df).select(*df.columns, "shock_probability")
