"""Column name groups shared across the library."""

# A series is one item in one store. Its rows are sorted by date and then by demand, because a
# correction is stored as an additional row for the same date.
SERIES_KEYS = ["store_id", "item_id"]
SERIES_SORT_COLUMNS = ["date", "demand"]
SERIES_DAY_KEYS = ["date", *SERIES_KEYS]

# A reading is one demand value for a series and date. Clean tables are unique on READING_COLUMNS.
READING_COLUMNS = [*SERIES_DAY_KEYS, "demand"]
LINEAGE_COLUMNS = ["ingested_at", "source_file"]

# Model features, in input order, and the target column.
DEMAND_FEATURES = ["lag_1", "lag_7", "rolling_mean_7", "rolling_std_7"]
CALENDAR_FEATURES = ["dow", "weekofyear", "month"]
FEATURES = [*DEMAND_FEATURES, *CALENDAR_FEATURES]
TARGET = "target_next_day"

MODEL_COLUMNS = ["model_name", "model_version"]
RESPONSE_COLUMNS = ["y_hat", "shock_score", "is_shock_pred", *MODEL_COLUMNS]
PREDICTION_COLUMNS = [*SERIES_DAY_KEYS, *RESPONSE_COLUMNS]

# Columns of a persisted forest, which has one row per tree node.
NODE_COLUMNS = ["tree_no", "node_no", "feature", "threshold", "node_value"]
