"""Queries that batch process the forecast request log."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.columns import DEMAND_FEATURES, FEATURES, RESPONSE_COLUMNS
from shelfwave.models.training import select_train_rows, train_valid_split
from shelfwave.operators import model_checks, requests
from shelfwave.plans.scoring import record_rejected_requests, process_requests
from shelfwave.queries.feature_sets import TRAIN_VALID_SPLIT_SQL
from shelfwave.queries.forecasts import forecast_sql, shock_columns_sql
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import DECIMAL_PATTERN
from shelfwave.sources import specs
from shelfwave.sources.folders import materialize


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON forecast requests, list their invalid fields and persist rejected requests."""
    inputs = QueryInputs(spark, data_dir)
    validated_df = materialize(inputs.validated_requests())
    record_rejected_requests(inputs.warehouse(), validated_df)
    return validated_df.select("request_id", "is_accepted", "errors", *FEATURES)


VALIDATE_REQUESTS_SQL = f"""
    WITH requests AS (
        SELECT DISTINCT request_id,
               if(json_valid(body) AND regexp_matches(body, '^\\s*{{'), body, NULL) AS object
        FROM predict_requests),
    given AS (
        SELECT request_id, key AS name, max_by(value ->> '$', id) AS text
        FROM requests, json_each(object) GROUP BY ALL),
    fields AS (
        SELECT *, if(regexp_full_match(text, '{DECIMAL_PATTERN}'), try_cast(text AS DOUBLE), NULL)
                  AS x
        FROM (SELECT *, unnest({FEATURES}) AS name, unnest(range(7)) AS place FROM requests)
        LEFT JOIN given USING (request_id, name)),
    judged AS (
        SELECT request_id, list(x ORDER BY place) AS xs,
               if(object IS NULL, 'body', string_agg(name, ',' ORDER BY place) FILTER (
                   (isfinite(x) AND CASE name WHEN 'rolling_std_7' THEN x >= 0
                                              WHEN 'dow' THEN x IN range(1, 8)
                                              WHEN 'weekofyear' THEN x IN range(1, 54)
                                              WHEN 'month' THEN x IN range(1, 13)
                                              ELSE true END) IS NOT TRUE)) AS errors
        FROM fields GROUP BY request_id, object)
    SELECT request_id, errors IS NULL AS is_accepted, errors, x[1] AS lag_1, x[2] AS lag_7,
           x[3] AS rolling_mean_7, x[4] AS rolling_std_7, x[5]::INT AS dow,
           x[6]::INT AS weekofyear, x[7]::INT AS month
    FROM (SELECT *, if(errors IS NULL, xs, NULL) AS x FROM judged)"""

ACCEPTED_REQUESTS_SQL = f"FROM ({VALIDATE_REQUESTS_SQL}) WHERE is_accepted"


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests with the serving model and write invalid ones to a rejects table."""
    inputs = QueryInputs(spark, data_dir)
    model = inputs.serving_model()
    warehouse = inputs.warehouse()
    process_requests(warehouse, inputs.read("predict_requests"), model)
    return (
        warehouse.table(specs.RESPONSES).read().select("request_id", *RESPONSE_COLUMNS)
    )


SCORE_REQUESTS_SQL = f"""
    SELECT request_id, y_hat, {shock_columns_sql("y_hat", "rolling_mean_7")},
           model_name, model_version
    FROM ({forecast_sql(ACCEPTED_REQUESTS_SQL)})"""


def realised_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past requests with actual demand, falling back to the forecast if it is missing."""
    inputs = QueryInputs(spark, data_dir)
    return requests.compute_realised_scores(
        inputs.validated_requests(),
        inputs.read("request_actuals"),
        inputs.serving_model(),
    )


USABLE_REPORTS_SQL = "FROM request_actuals WHERE isfinite(actual) AND actual >= 0"

REALISED_REQUEST_SCORES_SQL = f"""
    SELECT request_id, y_hat, actual,
           {shock_columns_sql("coalesce(actual, y_hat)", "rolling_mean_7")}
    FROM ({forecast_sql(ACCEPTED_REQUESTS_SQL)})
    LEFT JOIN (SELECT request_id, last(actual ORDER BY observed_at, actual) AS actual
               FROM ({USABLE_REPORTS_SQL}) GROUP BY request_id) USING (request_id)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from training data to live requests (population stability index)."""
    inputs = QueryInputs(spark, data_dir)
    live_df = requests.filter_accepted_requests(inputs.validated_requests())
    return model_checks.feature_drift(
        select_train_rows(train_valid_split(inputs.gold())), live_df
    )


FEATURE_DRIFT_SQL = f"""
    WITH sides AS (
        SELECT split AS side, COLUMNS({DEMAND_FEATURES}) FROM ({TRAIN_VALID_SPLIT_SQL})
        UNION ALL SELECT 'live', COLUMNS({DEMAND_FEATURES}) FROM ({ACCEPTED_REQUESTS_SQL})),
    binned AS (
        SELECT side, feature,
               len([e FOR e IN [1, 2, 4, 8, 16, 32, 64, 128] IF e <= round(x, 6)]) AS bin_no
        FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE x)),
    counts AS (
        SELECT feature, bin_no::INT AS bin_no, count(*) FILTER (side = 'train') AS n_train,
               count(*) FILTER (side = 'live') AS n_requests
        FROM (SELECT unnest({DEMAND_FEATURES}) AS feature, range AS bin_no FROM range(9))
        LEFT JOIN binned USING (feature, bin_no) GROUP BY ALL),
    shares AS (
        SELECT *, (n_train + 0.5) / (sum(n_train) OVER whole + 4.5) AS train_share,
               (n_requests + 0.5) / (sum(n_requests) OVER whole + 4.5) AS request_share
        FROM counts WINDOW whole AS (PARTITION BY feature))
    SELECT *, sum((request_share - train_share) * ln(request_share / train_share))
                  OVER (PARTITION BY feature) AS psi
    FROM shares"""
