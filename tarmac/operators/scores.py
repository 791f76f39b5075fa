"""Alternatives to the Gold z-score for scoring a route's daily delays.

All methods operate on route-days, so each route has one row per date regardless of flight volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    inline,
    isnotnull,
    lit,
    median,
    regr_r2,
    regr_slope,
    sequence,
    size,
    stddev_samp,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tarmac.config import DEFAULT_THRESHOLDS
from tarmac.functions.stats import to_fixed_point, window_moments, exact_square, z_score
from tarmac.operators import gold
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY

Z_SCORE_THRESHOLD = DEFAULT_THRESHOLDS.z_score_threshold
# In smaller samples, no value can be three sample standard deviations from the mean.
MIN_SAMPLE_SIZE = 11
# The median absolute deviation of a standard normal distribution (Iglewicz and Hoaglin, 1993).
MAD_SCALE_FACTOR = 0.6745


def compute_unrounded_z_scores(
    route_days: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Compute z-scores from the unrounded means of ``gold.route_days`` and compare with Gold."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    mean_delay = gold.mean_delay()
    has_variance = F.min(mean_delay).over(route_window) < F.max(mean_delay).over(
        route_window
    )
    z = try_divide(
        mean_delay - avg(mean_delay).over(route_window),
        stddev_samp(mean_delay).over(route_window),
    )
    scored = route_days.withColumn("score", coalesce(when(has_variance, z), lit(0.0)))
    # Round off floating-point error so a score exactly at the threshold is still flagged.
    is_anomalous = F.abs(F.round("score", 11)) >= z_threshold
    return scored.select(
        *ROUTE_DAY_KEY,
        mean_delay.alias("avg_delay_min"),
        F.round("score", 6).alias("delay_z_score"),
        is_anomalous.alias("delay_anomaly_flag"),
        (is_anomalous != col("delay_anomaly_flag")).alias("differs_from_gold"),
    )


def compute_trailing_z_scores(
    daily: DataFrame,
    lookback_days: int = 28,
    min_days: int = 7,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each route-day against the preceding calendar days, so later dates never affect it."""
    date_window = Window.partitionBy(*ROUTE_KEY).orderBy(unix_date("flight_date"))
    delay = col("hundredths")
    # Subtract two running sums to avoid re-aggregating a sliding window for every row.
    cumulative_moments, expired_moments = (
        window_moments(
            delay, date_window.rangeBetween(Window.unboundedPreceding, -days_back)
        )
        for days_back in (1, lookback_days + 1)
    )
    baseline_cols = ("baseline_days", "plain_sum", "square_sum")
    with_baseline = _get_delay_series(daily).withColumns(
        {
            name: cumulative - expired
            for name, cumulative, expired in zip(
                baseline_cols, cumulative_moments, expired_moments
            )
        }
    )
    z = F.round(z_score(delay, *map(col, baseline_cols)), 6)
    score = when(col("baseline_days") >= min_days, z).alias("trailing_z_score")
    is_anomalous = (F.abs("trailing_z_score") >= z_threshold).eqNullSafe(True)
    scored = with_baseline.select(
        *ROUTE_DAY_KEY, "avg_delay_min", "baseline_days", score
    )
    return scored.withColumn("anomaly_flag", is_anomalous)


def detect_mad_anomalies(daily: DataFrame, score_threshold: float = 3.5) -> DataFrame:
    """Return outlier route-days, based on each route's median absolute deviation (MAD)."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    scale = 10**gold.DELAY_DECIMALS
    delay = col("hundredths")
    residual = delay - col("median")
    with_mad = (
        _get_delay_series(daily)
        .withColumns(
            {
                "median": median(delay).over(route_window),
                "days": count("*").over(route_window),
            }
        )
        .filter(col("days") >= MIN_SAMPLE_SIZE)
        .withColumn("deviation", median(F.abs(residual)).over(route_window))
    )
    scored = with_mad.select(
        *ROUTE_DAY_KEY,
        "avg_delay_min",
        (col("median") / scale).alias("median_delay_min"),
        (col("deviation") / scale).alias("mad"),
        try_divide(MAD_SCALE_FACTOR * residual, "deviation").alias("robust_score"),
    )
    return scored.filter(F.abs("robust_score") >= score_threshold)


def detect_sigma_clipped_anomalies(
    daily: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Detect anomalies by sigma clipping: remove outlier days and rescore until none remain.

    Routes are independent, so each iterates to convergence within a single array expression,
    avoiding one Spark job per iteration. Every iteration but the last removes at least one day,
    so a route's day count bounds its number of iterations.
    """
    day_struct = struct(
        "flight_date",
        "avg_delay_min",
        _delay_in_hundredths(),
        lit(0).alias("round_no"),
        lit(0.0).alias("z_score"),
    )
    with_delay = daily.filter(isnotnull("avg_delay_min"))
    routes = with_delay.groupBy(*ROUTE_KEY).agg(collect_list(day_struct).alias("rest"))
    empty_array = array_repeat(col("rest")[0], 0)

    def is_outlier(day: Column) -> Column:
        return F.abs(day["z_score"]) >= z_threshold

    def run_iteration(state: Column, iteration: Column) -> Column:
        """Move outlier days to ``removed``. If there are none, empty ``rest`` to stop iterating."""

        def clip_outliers(days: Column) -> Column:
            inliers = F.filter(days, lambda day: ~is_outlier(day))
            remaining = when(exists(days, is_outlier), inliers).otherwise(empty_array)
            removed = concat(state["removed"], F.filter(days, is_outlier))
            return struct(remaining.alias("rest"), removed.alias("removed"))

        # Wrap the scored days in a single-element array so they are evaluated only once.
        clipped = transform(
            array(_recompute_z_scores(state["rest"], iteration)), clip_outliers
        )[0]
        return when(size(state["rest"]) > 0, clipped).otherwise(state)

    initial_state = struct("rest", empty_array.alias("removed"))
    final_state = aggregate(
        sequence(lit(1), size("rest")), initial_state, run_iteration
    )
    anomalies = routes.select(*ROUTE_KEY, inline(final_state["removed"]))
    return anomalies.select(*ROUTE_DAY_KEY, "avg_delay_min", "round_no", "z_score")


def fit_delay_trends(daily: DataFrame) -> DataFrame:
    """Fit a least-squares line to each route's daily delays, with the intercept at its first date."""
    delay = col("avg_delay_min")
    epoch_day = unix_date("flight_date")
    has_variance = F.min(delay) < F.max(delay)
    slope = when(has_variance, regr_slope(delay, epoch_day)).otherwise(0.0)
    intercept = avg(delay) - slope * (
        F.sum(epoch_day) - count("*") * F.min(epoch_day)
    ) / count("*")
    routes = _get_delay_series(daily).groupBy(*ROUTE_KEY)
    fits = routes.agg(
        count("*").alias("route_days"),
        F.min("flight_date").alias("first_date"),
        F.round(intercept, 8).alias("intercept_min"),
        F.round(slope, 8).alias("slope_min_per_day"),
        F.round(when(has_variance, regr_r2(delay, epoch_day)), 8).alias("r_squared"),
    )
    return fits.filter(col("route_days") >= MIN_SAMPLE_SIZE)


def _get_delay_series(daily: DataFrame) -> DataFrame:
    """Return the route-days that have a date and at least one operated flight."""
    with_delay = gold.drop_undated(daily).filter(isnotnull("avg_delay_min"))
    return with_delay.select(*ROUTE_DAY_KEY, "avg_delay_min", _delay_in_hundredths())


def _delay_in_hundredths() -> Column:
    return to_fixed_point(col("avg_delay_min"), gold.DELAY_DECIMALS).alias("hundredths")


def _recompute_z_scores(days: Column, iteration: Column) -> Column:
    """Recompute each day's z-score within the array and tag it with the iteration number."""

    def accumulate_sums(acc: Column, day: Column) -> Column:
        return array(
            acc[0] + day["hundredths"], acc[1] + exact_square(day["hundredths"])
        )

    def rescore(day: Column, sums: Column) -> Column:
        z = z_score(day["hundredths"], size(days), sums[0], sums[1])
        score = coalesce(F.round(z, gold.SCORE_DECIMALS), lit(0.0))
        return day.withField("round_no", iteration).withField("z_score", score)

    zeros = array_repeat(lit(0).cast("decimal(38,0)"), 2)
    return aggregate(
        days,
        zeros,
        accumulate_sums,
        lambda sums: transform(days, lambda day: rescore(day, sums)),
    )
