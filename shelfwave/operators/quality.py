"""Data quality audits for rejected, duplicate, conflicting, missing and late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfwave.columns import (
    LINEAGE_COLUMNS,
    READING_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfwave.frames import quoted
from shelfwave.functions.dates import explode_date_range, utc_day
from shelfwave.operators.cleaning import (
    rejection_reason,
    cast_readings,
    filter_valid_rows,
)
from shelfwave.operators.slicing import repartition_by_series


def count_column_nulls(df: DataFrame) -> DataFrame:
    """Count the non-null and null values of each column in one pass."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count(quoted(name)).alias("n_filled"),
            count_if(isnull(quoted(name))).alias("n_null"),
        )
        for name in df.columns
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def source_file_audit(bronze: DataFrame) -> DataFrame:
    """Count the rejected, new and duplicate rows per source file.

    A reading is new only in the first file it was ingested from, so ``n_new`` sums to the silver
    row count.
    """
    valid_date = when(rejection_reason().isNull(), col("date"))
    file_stats_df = (
        cast_readings(bronze, *LINEAGE_COLUMNS)
        .groupBy("source_file")
        .agg(
            count_distinct("ingested_at").alias("n_loads"),
            count("*").alias("n_rows"),
            count(valid_date).alias("n_valid"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
    new_counts_df = (
        filter_valid_rows(bronze, *LINEAGE_COLUMNS)
        .groupBy(*READING_COLUMNS)
        .agg(F.min(struct(*LINEAGE_COLUMNS))["source_file"].alias("source_file"))
        .groupBy("source_file")
        .count()
    )
    n_new = zeroifnull("count")
    return file_stats_df.join(new_counts_df, "source_file", "left").select(
        "source_file",
        "n_loads",
        "n_rows",
        (col("n_rows") - col("n_valid")).alias("n_rejected"),
        n_new.alias("n_new"),
        (col("n_valid") - n_new).alias("n_repeated"),
        "first_date",
        "last_date",
    )


def conflicting_day_values(bronze: DataFrame) -> DataFrame:
    """Find series-days with multiple distinct demand values, which distort lag features."""
    readings_df = (
        filter_valid_rows(bronze, "ingested_at")
        .groupBy(*READING_COLUMNS)
        .agg(
            count("*").alias("n_deliveries"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    daily_df = readings_df.groupBy(*SERIES_DAY_KEYS).agg(
        count("*").alias("n_values"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )
    return daily_df.where(col("n_values") > 1)


def store_feed_coverage(silver: DataFrame) -> DataFrame:
    """Compute the fraction of active items that reported, per store and day.

    A series is active from its first date to its last. Active series are counted as a running
    sum of starts minus ends, so missing dates are filled per store rather than per series.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    store_days_df = (
        repartition_by_series(silver)
        .select(*SERIES_DAY_KEYS)
        .distinct()
        .withColumns(
            {
                "starts": lag("date").over(series_window).isNull(),
                "ends": lead("date").over(series_window).isNull(),
            }
        )
        .groupBy("store_id", "date")
        .agg(
            count("*").alias("n_series"),
            count_if("starts").alias("n_starts"),
            count_if("ends").alias("n_ends"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("date")
    n_ongoing = F.sum(col("n_starts") - col("n_ends")).over(store_window)
    day_before_next_report = date_sub(lead("date").over(store_window), 1)
    fill_end_date = when(n_ongoing > 0, day_before_next_report).otherwise(col("date"))
    has_reports = col("day") == col("date")
    n_active = col("n_going_on") + when(has_reports, col("n_ends")).otherwise(0)
    n_reported = when(has_reports, col("n_series")).otherwise(0)
    return (
        store_days_df.withColumns({"n_going_on": n_ongoing, "until": fill_end_date})
        .withColumn("day", explode_date_range(col("date"), col("until")))
        .select(
            "store_id",
            col("day").alias("date"),
            n_active.alias("n_active"),
            n_reported.alias("n_reported"),
            (n_reported / n_active).alias("coverage"),
        )
    )


def late_arrival_profile(bronze: DataFrame, usual_delay: int = 1) -> DataFrame:
    """Summarise ingestion delay per store, in days from each series-day's date to its first load.

    The exact 99th percentile is computed from a histogram of whole-day delays.
    """
    delay, n_days = col("delay"), col("count")
    histogram_df = (
        filter_valid_rows(bronze, "ingested_at")
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.min("ingested_at").alias("first_load"))
        .groupBy("store_id", datediff(utc_day("first_load"), "date").alias("delay"))
        .count()
    )
    running_window = Window.partitionBy("store_id").orderBy("delay")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_p99 = 100 * F.sum(n_days).over(running_window) >= 99 * F.sum(n_days).over(
        full_window
    )
    return (
        histogram_df.withColumn("covers_most", reaches_p99)
        .groupBy("store_id")
        .agg(
            F.sum(n_days).alias("n_days"),
            F.sum(when(delay > usual_delay, n_days).otherwise(0)).alias("n_late"),
            (F.sum(delay * n_days) / F.sum(n_days)).alias("avg_delay"),
            F.min(when(col("covers_most"), delay)).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
