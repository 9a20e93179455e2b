"""Validation and scoring of forecast requests: JSON payloads with features but no series keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    make_interval,
    nullif,
    rint,
    struct,
    to_json,
    when,
    window,
)

from shelfwave.columns import CALENDAR_FEATURES, FEATURES, RESPONSE_COLUMNS
from shelfwave.frames import block_filter_pushdown
from shelfwave.functions.parsing import parse_json_object, parse_number
from shelfwave.functions.scores import (
    SHOCK_THRESHOLD,
    is_finite,
    shock_flag,
    shock_score,
)
from shelfwave.models.serving import ServingModel

# Inclusive (min, max) bounds for the range-checked request fields.
_FEATURE_BOUNDS = {
    "rolling_std_7": (0, float("inf")),
    "dow": (1, 7),
    "weekofyear": (1, 53),
    "month": (1, 12),
}


def _is_valid_feature(name: str) -> Column:
    value = col(name)
    is_valid = value.isNotNull()
    if name in _FEATURE_BOUNDS:
        is_valid &= value.between(*_FEATURE_BOUNDS[name])
    if name in CALENDAR_FEATURES:
        is_valid &= value == rint(value)
    return is_valid


def validate_requests(requests_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse, validate and deduplicate logged requests.

    All seven features are required and must be finite, as JSON numbers or numeric strings.
    Accepted requests get feature columns. Rejected requests keep their ``body`` and get
    ``errors``: the invalid field names, or "body" if the body is not a single JSON object.
    """
    input_cols = ["request_id", "received_at", "body", *extra_cols]
    parsed_df = requests_df.select(
        *input_cols, parse_json_object(col("body"), FEATURES).alias("json")
    )
    features_df = block_filter_pushdown(parsed_df).select(
        *input_cols,
        col("json").isNotNull().alias("is_object"),
        *(parse_number(col("json")[name]).alias(name) for name in FEATURES),
    )
    invalid_fields = concat_ws(
        ",", *(when(~_is_valid_feature(name), name) for name in FEATURES)
    )
    errors = when(col("is_object"), nullif(invalid_fields, lit(""))).otherwise("body")
    is_accepted = isnull("errors")
    feature_types = {
        name: "int" if name in CALENDAR_FEATURES else "double" for name in FEATURES
    }
    # Deduplicate after parsing, so that the bodies of accepted requests are not shuffled.
    return (
        block_filter_pushdown(features_df.withColumn("errors", errors))
        .select(
            "request_id",
            "received_at",
            when(~is_accepted, col("body")).alias("body"),
            is_accepted.alias("is_accepted"),
            "errors",
            *(
                when(is_accepted, col(name)).cast(dtype).alias(name)
                for name, dtype in feature_types.items()
            ),
            *extra_cols,
        )
        .distinct()
    )


def filter_accepted_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("is_accepted").select(
        "request_id", "received_at", *FEATURES
    )


def filter_rejected_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("NOT is_accepted").select(
        "request_id", "received_at", "body", "errors"
    )


def _with_shock_score(
    requests_df: DataFrame, value: Column, threshold: float
) -> DataFrame:
    score = shock_score(value, "rolling_mean_7", "rolling_std_7")
    return requests_df.withColumns(
        {"shock_score": score, "is_shock_pred": shock_flag(score, threshold)}
    )


def score_requests(
    validated_df: DataFrame, model: ServingModel, threshold: float = SHOCK_THRESHOLD
) -> DataFrame:
    """Score the accepted requests, returning the results as columns and as a JSON ``response``.

    Actual demand is not known yet, so the shock score is computed from the forecast.
    """
    forecasts_df = model.with_forecast(filter_accepted_requests(validated_df))
    return _with_shock_score(forecasts_df, col("y_hat"), threshold).select(
        "request_id",
        "received_at",
        *RESPONSE_COLUMNS,
        to_json(struct(*RESPONSE_COLUMNS)).alias("response"),
    )


def filter_valid_actuals(actuals_df: DataFrame) -> DataFrame:
    """Keep the actual demand records whose value is finite and non-negative."""
    valid_df = actuals_df.where(is_finite("actual") & (col("actual") >= 0))
    return valid_df.select("request_id", "observed_at", F.abs("actual").alias("actual"))


def compute_realised_scores(
    validated_df: DataFrame,
    actuals_df: DataFrame,
    model: ServingModel,
    threshold: float = SHOCK_THRESHOLD,
) -> DataFrame:
    """Score each accepted request on its latest valid actual, falling back to the forecast."""
    latest_actual = F.max(struct("observed_at", "actual"))["actual"].alias("actual")
    latest_actuals_df = (
        filter_valid_actuals(actuals_df).groupBy("request_id").agg(latest_actual)
    )
    requests_df = model.with_forecast(filter_accepted_requests(validated_df)).join(
        latest_actuals_df, "request_id", "left"
    )
    return _with_shock_score(
        requests_df, coalesce("actual", "y_hat"), threshold
    ).select("request_id", "y_hat", "actual", "shock_score", "is_shock_pred")


def join_responses_to_actuals(
    responses_df: DataFrame, actuals_df: DataFrame, within_hours: int
) -> DataFrame:
    """Join each response to its valid actuals observed up to ``within_hours`` after the request."""
    deadline = col("received_at") + make_interval(hours=lit(within_hours))
    return (
        responses_df.join(actuals_df, "request_id")
        .where(col("observed_at").between(col("received_at"), deadline))
        .select("request_id", "received_at", "observed_at", "actual", "y_hat")
        .withColumn("abs_error", F.abs(col("actual") - col("y_hat")))
    )


def aggregate_hourly_traffic(
    responses_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Count requests, rejections and alerts per UTC hour. Supports batch and streaming input."""
    requests_df = responses_df.unionByName(rejected_df, allowMissingColumns=True)
    hourly_df = requests_df.groupBy(window("received_at", "1 hour")).agg(
        count("*").alias("n_requests"),
        count("errors").alias("n_refused"),
        count_if(col("is_shock_pred") == 1).alias("n_alerts"),
        avg("y_hat").alias("avg_y_hat"),
        F.max("shock_score").alias("max_shock_score"),
    )
    return hourly_df.select(col("window.start").alias("hour_start"), "*").drop("window")
