"""Detect upstream feed problems: resent rows, desk outages and distribution drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    unix_date,
    when,
)

from claimdesk.functions.clock import local_date, local_month
from claimdesk.functions.numbers import sum_if
from claimdesk.operators.frames import global_aggregate
from claimdesk.plans.stations import is_real_station, with_resolved_station_id
from claimdesk.scratch import checkpoint
from claimdesk.session import task_count
from claimdesk.sources.feeds import LOSS_FEED
from claimdesk.sources.landing import Landing

OUTAGE_BASELINE_DAYS = 90
OUTAGE_P_VALUE = 0.001

# Declaration rows are wide, and a task that aggregates and sorts them keeps several copies of each in memory.
DECLARATIONS_PER_TASK = 250_000


def count_resent_rows(losses: DataFrame) -> DataFrame:
    """Count each export's new declarations, duplicates of those, and rows resent from earlier exports.

    Duplicates are aggregated first, so the window sees a declaration at most once per export. Nearly all rows are
    distinct, so they are repartitioned before aggregation, with the partition count based on the row count. The first
    aggregation is salted with the input partition ID, which also prevents skew from large groups of duplicates.
    """
    key = LOSS_FEED.columns
    num_partitions = task_count(
        losses.sparkSession, losses.count(), DECLARATIONS_PER_TASK
    )
    salted = losses.withColumn("split", spark_partition_id()).repartition(
        num_partitions, *key, "split"
    )
    partial_counts = (
        salted.groupBy(*key, "export_date", "split")
        .count()
        .repartition(num_partitions, *key)
    )
    export_counts = partial_counts.groupBy(*key, "export_date").agg(
        F.sum("count").alias("count")
    )
    first_export = F.min("export_date").over(Window.partitionBy(*key))
    is_new = col("days_since_first") == 0
    return (
        export_counts.withColumn(
            "days_since_first", datediff("export_date", first_export)
        )
        .groupBy("export_date")
        .agg(
            F.sum("count").alias("n_rows"),
            count_if(is_new).alias("n_new"),
            sum_if(is_new, col("count") - 1).alias("n_doubled"),
            sum_if(~is_new, "count").alias("n_resent"),
            F.max("days_since_first").alias("oldest_resent_days"),
        )
    )


def detect_outages(
    found: DataFrame, stations: DataFrame, significance_level: float = OUTAGE_P_VALUE
) -> DataFrame:
    """Find improbably long gaps in the daily activity of each known station's desk.

    A desk's rate of active days is estimated from the 90 days before the gap, or from all days since it opened if
    fewer; a shorter baseline means more uncertainty. ``chance`` is the probability of the whole gap, marginalized over
    that rate (a beta-geometric tail). Days are counted rather than objects because objects arrive in batches. A gap
    is ``ongoing`` if it extends to the last day on which any desk was active.
    """
    activity = found.filter(isnotnull("date_and_time")).select(
        "station_id", local_date("date_and_time").alias("day")
    )
    active_days = checkpoint(
        with_resolved_station_id(activity.distinct(), stations)
        .filter(is_real_station())
        .distinct()
    )
    window = Window.partitionBy("station_id").orderBy(unix_date("day"))
    next_active = lead("day").over(window)
    days_open = datediff("day", F.min("day").over(window)) + 1
    intervals = active_days.withColumn(
        "end_of_data", global_aggregate(active_days, F.max("day"))
    ).select(
        "station_id",
        date_add("day", 1).alias("first_day"),
        coalesce(date_sub(next_active, 1), "end_of_data").alias("last_day"),
        next_active.isNull().alias("ongoing"),
        count("*")
        .over(window.rangeBetween(1 - OUTAGE_BASELINE_DAYS, 0))
        .alias("active_days_before"),
        least(days_open, lit(OUTAGE_BASELINE_DAYS)).alias("days_before"),
    )

    def update_p_value(acc: Column, index: Column) -> Column:
        remaining_days = col("days_before") - index
        # Skip one active day: every gap follows one by definition, so it provides no evidence about the rate.
        return when(index == 0, acc).otherwise(
            acc * remaining_days / (remaining_days + col("n_days"))
        )

    p_value = aggregate(
        sequence(lit(0), col("active_days_before") - 1), lit(1.0), update_p_value
    )
    gaps = intervals.withColumn("n_days", datediff("last_day", "first_day") + 1).filter(
        "n_days > 0"
    )
    return gaps.withColumn("chance", p_value).filter(col("chance") < significance_level)


def type_distribution_drift(records: DataFrame) -> DataFrame:
    """Measure year-over-year drift in the distribution of object types, per ``source`` and month.

    ``drift`` is the total variation distance between the two distributions. ``top_mover`` is the type with the
    largest absolute ``share_change``. All three are null if the same month of the prior year has no rows.
    """
    month_key = ["source", "month_start"]
    dated = records.filter(isnotnull("date_and_time"))
    counts = dated.groupBy(
        "source", local_month("date_and_time").alias("month"), "property_type"
    ).count()
    stacked = counts.selectExpr(
        "source",
        "property_type",
        "stack(2, month, count, 0L, add_months(month, 12), 0L, count) AS (month_start, present, past)",
    )
    type_counts = stacked.groupBy(*month_key, "property_type").agg(
        *(F.sum(n).alias(n) for n in ("present", "past"))
    )
    share, prior_share = (
        try_divide(n, F.sum(n).over(Window.partitionBy(*month_key)))
        for n in ("present", "past")
    )

    sort_key = struct(
        -F.abs("change"), isnull("property_type"), "property_type", "change"
    )
    top_mover = F.min(when(isnotnull("change"), sort_key))
    return (
        type_counts.withColumn("change", share - prior_share)
        .groupBy(*month_key)
        .agg(
            F.sum("present").alias("n_rows"),
            F.sum("past").alias("n_rows_year_before"),
            (F.sum(F.abs("change")) / 2).alias("drift"),
            top_mover["property_type"].alias("top_mover"),
            top_mover["change"].alias("share_change"),
        )
        .filter("n_rows > 0")
    )


def audit_resent_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each daily export are new and how many are duplicates that inflate the fact table."""
    return count_resent_rows(Landing(spark, data_dir)["loss_reports"])


def desk_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a desk appears to have stopped recording found objects."""
    landing = Landing(spark, data_dir)
    return detect_outages(landing["found_objects"], landing.stations())


def property_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's drift in object types, which can reveal a renamed or reassigned category."""
    return type_distribution_drift(Landing(spark, data_dir).losses_and_finds())
