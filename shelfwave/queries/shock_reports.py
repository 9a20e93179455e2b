"""Queries that detect and summarize shocks in observed demand."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.operators import incidents, recovery, reports, shocks
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import GOLD_FEATURES_SQL, READINGS_SQL


def top_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 rows with the highest absolute z-score against their rolling mean."""
    return reports.top_shocks(QueryInputs(spark, data_dir).gold())


TOP_SHOCKS_SQL = f"""
    SELECT date, store_id, item_id, demand, rolling_mean_7, rolling_std_7,
           abs(demand - rolling_mean_7) / (rolling_std_7 + 1e-6) AS abs_z_score
    FROM ({GOLD_FEATURES_SQL}) WHERE rolling_std_7 IS NOT NULL
    ORDER BY round(abs_z_score, 9) DESC, store_id, item_id, date, demand LIMIT 50"""


def baseline_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row against its own rolling window and label shocks where ``|z| >= 2``."""
    return shocks.compute_baseline_z_scores(
        QueryInputs(spark, data_dir).gold(), shocks.OWN_WINDOW_THRESHOLD
    )


BASELINE_Z_SCORES_SQL = f"""
    SELECT date, store_id, item_id, demand, demand - rolling_mean_7 AS residual_baseline,
           abs(residual_baseline) / (rolling_std_7 + 1e-6) AS abs_z_score,
           coalesce(abs_z_score >= 2, false)::INT AS is_shock_label
    FROM ({GOLD_FEATURES_SQL})"""


def prior_window_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label spikes and drops against the seven preceding rows."""
    return QueryInputs(spark, data_dir).labelled()


PRIOR_WINDOW_SHOCKS_SQL = f"""
    SELECT *, abs(demand - prior_mean) / (prior_std + 1e-6) AS abs_z_score,
           coalesce(abs_z_score >= 3, false)::INT AS is_shock_label,
           CASE WHEN is_shock_label = 0 THEN NULL WHEN demand > prior_mean THEN 'spike'
                ELSE 'drop' END AS direction
    FROM (
        SELECT *, if(count(*) OVER prior = 7, avg(demand) OVER prior, NULL) AS prior_mean,
               if(count(*) OVER prior = 7, stddev_samp(demand) OVER prior, NULL) AS prior_std
        FROM ({READINGS_SQL})
        WINDOW prior AS (PARTITION BY store_id, item_id ORDER BY date, demand
                         ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

SHOCKS_SQL = f"FROM ({PRIOR_WINDOW_SHOCKS_SQL}) WHERE is_shock_label = 1"


def robust_shock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows against a rolling median and MAD, so that one spike does not mask the next."""
    return shocks.robust_shock_scores(QueryInputs(spark, data_dir).silver())


ROBUST_SHOCK_SCORES_SQL = f"""
    WITH windows AS (
        SELECT *, list(demand) OVER prior AS earlier, median(demand) OVER prior AS prior_median
        FROM ({READINGS_SQL})
        WINDOW prior AS (PARTITION BY store_id, item_id ORDER BY date, demand
                         ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT * EXCLUDE (earlier), list_median([abs(x - prior_median) FOR x IN earlier]) AS prior_mad,
           (demand - prior_median) / (1.4826 * prior_mad + 1e-6) AS robust_score,
           (abs(robust_score) >= 3)::INT AS is_shock
    FROM windows WHERE len(earlier) = 28"""


def weekday_adjusted_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shocks against the same weekday in prior weeks, so weekend peaks are not flagged."""
    return shocks.weekday_adjusted_shocks(QueryInputs(spark, data_dir).silver())


WEEKDAY_ADJUSTED_SHOCKS_SQL = f"""
    SELECT *, (dayofweek(date) + 1)::INT AS dow,
           avg(demand) OVER prior AS weekday_mean, stddev_samp(demand) OVER prior AS weekday_std,
           (demand - weekday_mean) / (weekday_std + 1e-6) AS z_score
    FROM ({READINGS_SQL})
    WINDOW prior AS (PARTITION BY store_id, item_id, dayofweek(date) ORDER BY date, demand
                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER prior = 7 AND abs(z_score) >= 3"""


def top_shocks_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest shocks per store, ranked by absolute deviation in demand units."""
    return incidents.top_shocks_per_store(QueryInputs(spark, data_dir).labelled())


TOP_SHOCKS_PER_STORE_SQL = f"""
    SELECT store_id,
           row_number() OVER (PARTITION BY store_id ORDER BY round(abs(demand - prior_mean), 6)
                              DESC, item_id, date, demand)::INT AS shock_rank,
           item_id, date, demand, prior_mean, demand - prior_mean AS excess, direction
    FROM ({SHOCKS_SQL}) QUALIFY shock_rank <= 10"""


def store_wide_shock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which many of a store's items spike or drop together."""
    return incidents.store_wide_shock_days(
        QueryInputs(spark, data_dir).labelled(by_series=True)
    )


STORE_WIDE_SHOCK_DAYS_SQL = f"""
    SELECT store_id, date, count(DISTINCT item_id) AS n_items,
           count(DISTINCT item_id) FILTER (direction = 'spike') AS n_spike_items,
           count(DISTINCT item_id) FILTER (direction = 'drop') AS n_drop_items,
           greatest(n_spike_items, n_drop_items) / n_items AS shock_share,
           greatest(n_spike_items, n_drop_items) >= greatest(3, n_items / 2) AS is_store_wide
    FROM ({PRIOR_WINDOW_SHOCKS_SQL}) WHERE abs_z_score IS NOT NULL
    GROUP BY store_id, date HAVING max(is_shock_label) = 1"""


def item_shock_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each item's shocks across stores and nearby days into incidents."""
    return incidents.item_shock_waves(QueryInputs(spark, data_dir).labelled())


ITEM_SHOCK_WAVES_SQL = f"""
    WITH gaps AS (
        SELECT *, date - lag(date) OVER (PARTITION BY item_id, direction ORDER BY date) AS gap
        FROM ({SHOCKS_SQL})),
    waves AS (
        SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY item_id, direction ORDER BY date)
                  AS wave
        FROM gaps)
    SELECT item_id, direction, min(date) AS start_date, max(date) AS end_date,
           count(*) AS n_shocks, count(DISTINCT store_id) AS n_stores,
           first(store_id ORDER BY date, store_id) AS first_store,
           sum(demand - prior_mean) AS excess
    FROM waves GROUP BY item_id, direction, wave"""


def shock_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days until demand returns to its baseline range after each shock."""
    return recovery.shock_recovery_time(QueryInputs(spark, data_dir).silver())


SHOCK_RECOVERY_TIME_SQL = f"""
    SELECT *, (recovered_on - date)::INT AS recovery_days FROM (
        SELECT shock.date, shock.store_id, shock.item_id, shock.demand, direction,
               min(later.date) AS recovered_on
        FROM ({SHOCKS_SQL}) shock LEFT JOIN ({READINGS_SQL}) later
          ON later.store_id = shock.store_id AND later.item_id = shock.item_id
         AND later.date > shock.date AND abs(later.demand - prior_mean) / (prior_std + 1e-6) < 3
        GROUP BY ALL)"""


def zero_demand_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive zero-demand days (likely stock-outs) and estimate lost demand."""
    return incidents.zero_demand_runs(QueryInputs(spark, data_dir).silver())


DAILY_DEMAND_SQL = f"""
    SELECT date, store_id, item_id, avg(demand) AS demand FROM ({READINGS_SQL}) GROUP BY ALL"""

ZERO_DEMAND_RUNS_SQL = f"""
    WITH days AS ({DAILY_DEMAND_SQL}),
    zeros AS (
        SELECT *, date - row_number() OVER (PARTITION BY store_id, item_id ORDER BY date)::INT
                  AS run
        FROM days WHERE demand = 0),
    runs AS (
        SELECT store_id, item_id, min(date) AS start_date, max(date) AS end_date,
               count(*)::INT AS n_days
        FROM zeros GROUP BY store_id, item_id, run HAVING n_days >= 3)
    SELECT runs.*, avg(demand) AS usual_demand, avg(n_days * demand) AS lost_demand
    FROM runs LEFT JOIN days ON days.store_id = runs.store_id AND days.item_id = runs.item_id
                            AND date BETWEEN start_date - 28 AND start_date - 1
    GROUP BY ALL"""


def shock_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, shocks and units gained or lost by store and month, with subtotals."""
    return incidents.shock_impact_rollup(QueryInputs(spark, data_dir).labelled())


SHOCK_IMPACT_ROLLUP_SQL = f"""
    SELECT ['store_month', 'store', 'month', 'total'][grouping(store_id, month_start) + 1] AS grain,
           store_id, month_start, count(*) AS n_rows, sum(demand) AS total_demand,
           count(*) FILTER (direction = 'spike') AS n_spikes,
           count(*) FILTER (direction = 'drop') AS n_drops,
           count(DISTINCT item_id) FILTER (is_shock_label = 1) AS n_shocked_items,
           sum(if(direction = 'spike', demand - prior_mean, 0)) AS gained_demand,
           sum(if(direction = 'drop', prior_mean - demand, 0)) AS lost_demand
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM ({PRIOR_WINDOW_SHOCKS_SQL}))
    GROUP BY CUBE (store_id, month_start) HAVING n_rows > 0"""
