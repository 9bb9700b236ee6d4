"""The daily management report and the recent-rides dashboard.

A ride is "recent" if it started strictly after the start of the lookback window. There is no upper bound,
so rides with future timestamps caused by clock skew are included.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_format,
    date_sub,
    desc,
    explode,
    format_string,
    grouping_id,
    inline,
    lit,
    rint,
    row_number,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from crankline.functions import clock, energy, rider
from crankline.operators.joins import semi_join, skew_aware_join
from crankline.plans.riders import get_max_per_rider
from crankline.sources.table import DAY_COLUMN, with_day

REPORT_HOURS = 24
DASHBOARD_HOURS = 72
SUMMARY_TEMPLATE = "Summary: %d rides completed by %d riders today"


def filter_recent_rides(rides: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Filter to recent rides, with partition pruning if `rides` was read with `DAY_COLUMN`."""
    cutoff = clock.timestamp_lit(as_of - timedelta(hours=hours))
    pruned_rides = (
        with_day(rides, "start_time")
        .filter(col(DAY_COLUMN) >= clock.to_date(cutoff))
        .drop(DAY_COLUMN)
    )
    return pruned_rides.filter(col("start_time") > cutoff)


def _report_entry(section: str, label: Column | str, *extra_fields: Column) -> Column:
    return struct(
        lit(section).alias("section"), lit(label).alias("label"), *extra_fields
    )


def _with_default_entries(
    entry_rows: DataFrame, spark: SparkSession, section: str, *labels: str
) -> DataFrame:
    """Drop age entries with no bin and add placeholders for entries that must appear even without data."""
    default_entries = [
        _report_entry("age", label) for label, _, _ in rider.AGE_BINS
    ] + [_report_entry(section, label) for label in labels]
    valid_rows = entry_rows.filter((col("section") != "age") | col("label").isNotNull())
    return valid_rows.unionByName(
        spark.range(1).select(inline(array(*default_entries))), allowMissingColumns=True
    )


def build_daily_report(
    rides: DataFrame, riders: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute ride and rider counts, the gender breakdown and ranked age bins for the last 24 hours."""
    recent_rides = filter_recent_rides(rides, as_of, REPORT_HOURS)
    name, age = col("name"), col("age")
    null_name = lit(None).cast("string").alias("name")
    null_age = lit(None).cast("int").alias("age")
    # Each section deduplicates on different columns. Nulling the unused ones lets all three share one pass.
    entries = array(
        _report_entry("summary", "riders", name, null_age),
        _report_entry("gender", col("gender"), name, age),
        _report_entry("age", rider.age_bin(age), null_name, age),
    )
    rider_entries = (
        semi_join(riders, recent_rides, "user_id")
        .select("user_id", inline(entries))
        .distinct()
    )
    entry_rows = rider_entries.select(
        "section", "label", lit(1).alias("total")
    ).unionByName(
        recent_rides.select(
            lit("summary").alias("section"),
            lit("rides").alias("label"),
            lit(1).alias("total"),
        )
    )
    totals = (
        _with_default_entries(
            entry_rows, rides.sparkSession, "summary", "rides", "riders"
        )
        .groupBy("section", "label")
        .agg(count("total").alias("total"))
    )
    age_bin_position = array_position(rider.age_bin_labels_array(), col("label"))
    is_age = col("section") == "age"
    rank_window = Window.partitionBy("section", when(~is_age, col("label"))).orderBy(
        desc("total"), age_bin_position
    )
    return totals.withColumn("age_rank", when(is_age, row_number().over(rank_window)))


def format_summary(report: DataFrame) -> DataFrame:
    """Format the one-line summary `sentence` from the output of `build_daily_report`."""
    counts = [
        F.max(when(col("label") == label, col("total")))
        for label in ("rides", "riders")
    ]
    summary = report.filter(col("section") == "summary")
    return summary.agg(format_string(SUMMARY_TEMPLATE, *counts).alias("sentence"))


def get_rider_ages(rides: DataFrame, riders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the stored ages of riders active in the last 24 hours, youngest first."""
    active_riders = semi_join(
        riders, filter_recent_rides(rides, as_of, REPORT_HOURS), "user_id"
    )
    return (
        active_riders.select("user_id", "age")
        .distinct()
        .orderBy(asc_nulls_last("age"), "user_id")
    )


def compute_rider_averages(
    rides: DataFrame, riders: DataFrame, as_of: datetime
) -> DataFrame:
    """Average each rider's heart rate (rounded half-up) and energy (half-even) over the last 24 hours."""
    averages = (
        filter_recent_rides(rides, as_of, REPORT_HOURS)
        .groupBy("user_id")
        .agg(
            F.round(avg("avg_heart_rate_bpm"))
            .cast("int")
            .alias("average_heart_rate_bpm"),
            rint(F.sum(energy.to_hundredths()) / (count("*") * 100)).alias(
                "average_power_kj"
            ),
        )
    )
    return semi_join(averages, riders, "user_id")


def list_recent_rides(
    rides: DataFrame, riders: DataFrame, as_of: datetime, hours: int = DASHBOARD_HOURS
) -> DataFrame:
    """List recent rides for the dashboard with each matching rider row's gender and age, ordered by `ride_id`."""
    columns = [
        "ride_id",
        "start_time",
        "total_duration",
        "gender",
        "age",
        "total_power_kilojoules",
    ]
    # Sort on every column so that rows with a skewed `ride_id` can be split across tasks.
    return (
        filter_recent_rides(rides, as_of, hours)
        .join(riders, "user_id")
        .select(*columns)
        .orderBy(*columns)
    )


def build_dashboard(
    rides: DataFrame, riders: DataFrame, as_of: datetime, hours: int = DASHBOARD_HOURS
) -> DataFrame:
    """Compute counts by gender and age bin, plus total and average energy, for the rows in `list_recent_rides`."""
    per_rider = (
        filter_recent_rides(rides, as_of, hours)
        .groupBy("user_id")
        .agg(
            count("*").alias("rides"), F.sum(energy.to_hundredths()).alias("hundredths")
        )
    )
    entries = array(
        _report_entry("gender", col("gender")),
        _report_entry("age", rider.age_bin(col("age"))),
        _report_entry("power", "total"),
        _report_entry("power", "average"),
    )
    entry_rows = skew_aware_join(riders, per_rider, "user_id").select(
        inline(entries), "rides", "hundredths"
    )
    ride_count = F.sum("rides")
    energy_hundredths = F.sum("hundredths")
    amount = (
        when(col("section") != "power", zeroifnull(ride_count))
        .when(col("label") == "total", zeroifnull(energy_hundredths) / 100)
        .otherwise(rint(energy_hundredths / ride_count) / 100)
    )
    labelled_rows = entry_rows.filter(col("label").isNotNull())
    return (
        _with_default_entries(
            labelled_rows, rides.sparkSession, "power", "total", "average"
        )
        .groupBy("section", "label")
        .agg(amount.alias("amount"))
    )


def backfill_reports(runs: DataFrame, rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Recompute summary metrics for each past report run over the 24 hours ending at its `fired_at`."""
    fired_at = col("fired_at")
    start_time = col("start_time")
    # A run's window spans two dates. Exploding them turns the range join into an equi-join.
    run_days = runs.withColumn(
        "day",
        explode(array(date_sub(clock.to_date(fired_at), 1), clock.to_date(fired_at))),
    )
    window_start = fired_at - lit(timedelta(hours=REPORT_HOURS))
    per_rider = (
        rides.withColumn("day", clock.to_date(start_time))
        .join(run_days, "day")
        .filter((start_time > window_start) & (start_time <= fired_at))
        .groupBy("run_id", "user_id")
        .agg(
            count("*").alias("rides"),
            F.sum("avg_heart_rate_bpm").alias("beats"),
            F.sum(energy.to_hundredths()).alias("hundredths"),
        )
    )
    name_counts = (
        riders.select("user_id", "name")
        .distinct()
        .groupBy("user_id")
        .agg(count("*").alias("names"))
    )
    totals = (
        per_rider.join(name_counts, "user_id", "left")
        .groupBy("run_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("rides", "names", "beats", "hundredths")
            ]
        )
    )
    return runs.join(totals, "run_id", "left").select(
        "run_id",
        "fired_at",
        zeroifnull("rides").alias("number_of_rides"),
        zeroifnull("names").alias("number_of_riders"),
        (col("beats") / col("rides")).alias("mean_heart_rate"),
        (zeroifnull("hundredths") / 100).alias("total_kilojoules"),
    )


def build_ride_cube(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Aggregate all rides by month, gender and age bin, with subtotals for every combination of dimensions."""
    month = date_format(col("month_start").cast("timestamp"), "yyyy-MM")
    per_rider = (
        rides.groupBy(
            "user_id",
            trunc(clock.to_date(col("start_time")), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("rides"),
            F.sum("avg_heart_rate_bpm").alias("beats"),
            F.sum(energy.to_hundredths()).alias("hundredths"),
        )
        .join(get_max_per_rider(riders, "gender", "age"), "user_id", "left")
        .withColumns({"ride_month": month, "age_bin": rider.age_bin(col("age"))})
    )
    dimensions = ["ride_month", "gender", "age_bin"]
    measures = {
        "ride_rows": F.sum("rides"),
        "riders": count_distinct("user_id"),
        "total_kilojoules": F.sum("hundredths") / 100,
        "mean_heart_rate": F.sum("beats") / F.sum("rides"),
    }
    cube = per_rider.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return cube.select("rolled_up", *dimensions, *measures)


def fit_power_heart_rate_trend(rides: DataFrame) -> DataFrame:
    """Fit a least-squares regression of riders' mean heart rate on their mean energy for each day."""
    points = rides.groupBy(
        clock.to_date(col("start_time")).alias("ride_date"), "user_id"
    ).agg(
        (F.sum(energy.to_hundredths()) / (count("*") * 100)).alias("x"),
        avg("avg_heart_rate_bpm").alias("y"),
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    slope = when(x_varies, try_divide(covar_pop("x", "y"), var_pop("x")))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return points.groupBy("ride_date").agg(
        count("*").alias("riders"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
