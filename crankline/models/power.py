"""Impute missing power readings and estimate each bike's power meter bias."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    min_by,
    when,
    zeroifnull,
)

from crankline.functions import clock, line, rider
from crankline.models import fitting
from crankline.operators.joins import skew_aware_join
from crankline.operators.ordered import (
    Nearest,
    window_by_offset,
    with_window_aggregates,
)
from crankline.plans import parsing
from crankline.session import materialize, materialize_to_parquet

# Ridge penalty that shrinks rider and bike effects towards 0, as if each had this many extra average rides.
EFFECT_PENALTY = 2
# Convergence tolerance, relative to the solver's initial residual.
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


def predicted_power(staged: DataFrame, train_before: datetime) -> DataFrame:
    """Regress power on cadence and resistance using samples before `train_before`, and predict all other samples."""
    rpm = col("rpm").cast("double")
    resistance = col("resistance").cast("double")
    is_before_cutoff = line.line_time() < clock.timestamp_lit(train_before)
    lines = parsing.extract_staged_fields(
        staged,
        line.is_telemetry(),
        is_before_cutoff.alias("is_early"),
        line.rpm(),
        when(line.is_ride(), line.resistance()).alias("resistance"),
        line.power(),
    )
    is_training = (col("is_early") & col("power").isNotNull()).eqNullSafe(True)
    samples = materialize_to_parquet(
        with_window_aggregates(
            lines, window_by_offset("ride_id"), resistance=Nearest(col("resistance"))
        )
        .filter("is_telemetry")
        .dropna(subset=["rpm", "resistance"])
        .select(
            "ride_id",
            "msg_offset",
            "rpm",
            "resistance",
            "power",
            is_training.alias("trains"),
        )
    )
    # Fitting the mean per (rpm, resistance), weighted by sample count, is equivalent to fitting the raw samples.
    by_setting = samples.filter("trains").groupBy("rpm", "resistance")
    train_df = by_setting.agg(avg("power").alias("mean"), count("*").alias("n"))
    prediction = fitting.fit_least_squares(
        train_df, [rpm, resistance, rpm * resistance], col("mean"), col("n")
    )
    scoring_df = samples.filter(~col("trains")).drop("trains")
    return scoring_df.withColumn(
        "predicted_power", when(prediction < 0, 0.0).otherwise(prediction)
    )


def calibrate_power_meters(staged: DataFrame) -> DataFrame:
    """Estimate each bike's `power_factor`: its meter's multiplicative bias, controlling for rider strength.

    A ride's log mean power is modelled as the overall mean plus a rider effect plus a bike effect, with a
    ridge penalty. Effects stay in DataFrames throughout, since their number grows with the fleet.
    """
    by_pair = _aggregate_ride_power(staged).groupBy("bike_id", "user_id")
    pairs = materialize(by_pair.agg(count("*").alias("rides"), F.sum("y").alias("y")))
    (global_mean,) = pairs.agg(zeroifnull(F.sum("y") / F.sum("rides"))).first()
    pairs = pairs.withColumn("excess", col("y") - col("rides") * global_mean)

    # Rider effects have a closed form given the bike effects, so eliminate them and solve for the bikes only.
    riders = pairs.groupBy("user_id").agg(
        (F.sum("rides") + EFFECT_PENALTY).alias("weight"),
        F.sum("excess").alias("rider_excess"),
    )
    edges = materialize_to_parquet(
        skew_aware_join(pairs, riders, "user_id").withColumn(
            "share", col("rides") / col("weight")
        )
    )
    bikes = edges.groupBy("bike_id").agg(
        F.sum("rides").alias("ride_count"),
        (F.sum(col("rides") * (1 - col("share"))) + EFFECT_PENALTY).alias("diagonal"),
        F.sum(col("excess") - col("share") * col("rider_excess")).alias("residual"),
    )
    bike_effects = _solve_conjugate_gradient(
        bikes, edges.select("bike_id", "user_id", "rides", "share")
    )
    return bike_effects.select(
        "bike_id", "ride_count", exp("effect").alias("power_factor")
    )


def _aggregate_ride_power(staged: DataFrame) -> DataFrame:
    power = col("power")
    return (
        parsing.extract_staged_fields(staged, "bike_id", rider.user_id(), line.power())
        .groupBy("ride_id")
        .agg(
            F.min("bike_id").alias("bike_id"),
            min_by(
                "user_id", when(col("user_id").isNotNull(), col("msg_offset"))
            ).alias("user_id"),
            log(avg(when(power > 0, power))).alias("y"),
        )
        .dropna()
    )


def _with_matvec_product(bikes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `image`, the product of the system matrix and `direction`, by aggregating per rider and then per bike."""
    edge_directions = edges.join(bikes.select("bike_id", "direction"), "bike_id")
    rider_sums = edge_directions.groupBy("user_id").agg(
        F.sum(col("share") * col("direction")).alias("absorbed")
    )
    bike_sums = (
        skew_aware_join(edges, rider_sums, "user_id")
        .groupBy("bike_id")
        .agg(F.sum(col("rides") * col("absorbed")).alias("returned"))
    )
    matvec = (col("ride_count") + EFFECT_PENALTY) * col("direction") - col("returned")
    return bikes.join(bike_sums, "bike_id").withColumn("image", matvec).drop("returned")


def _solve_conjugate_gradient(bikes: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve for each bike's `effect` with a Jacobi preconditioner, computing one set of inner products per iteration."""
    residual, direction, matvec, diagonal = (
        col(name) for name in ("residual", "direction", "image", "diagonal")
    )
    bikes = bikes.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    products = {
        "error": residual**2 / diagonal,
        "mixed": residual * matvec / diagonal,
        "image_size": matvec**2 / diagonal,
        "curvature": direction * matvec,
    }
    inner_products = [
        zeroifnull(F.sum(product)).alias(name) for name, product in products.items()
    ]
    threshold = None
    for _ in range(_MAX_ITERATIONS):
        observation = Observation()
        bikes = materialize_to_parquet(
            _with_matvec_product(bikes, edges).observe(observation, *inner_products)
        )
        error, cross_term, matvec_norm_sq, curvature = (
            observation.get[name] for name in products
        )
        threshold = error * _TOLERANCE**2 if threshold is None else threshold
        if error <= threshold:
            return bikes
        step = error / curvature
        next_error = max(
            error - 2 * step * cross_term + step * step * matvec_norm_sq, 0.0
        )
        bikes = bikes.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        bikes = bikes.withColumn(
            "direction", residual / diagonal + next_error / error * direction
        )
    raise RuntimeError(
        f"The bike effects did not converge in {_MAX_ITERATIONS} passes."
    )
