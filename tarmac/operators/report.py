"""The BI report's five measures and the datasets for its visuals.

Delay, on-time rate and cancellation rate are unweighted means over the daily Gold table: each
route-day has equal weight regardless of its flight count. For flight-weighted metrics, see
``summaries``. Facts are aggregated to a visual's grain before being joined to saved selections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    grouping_id,
    isnotnull,
    lead,
    lit,
    sequence,
    weekday,
    when,
)

from tarmac.functions.flights import route_label
from tarmac.functions.stats import to_fixed_point, safe_divide, sum_columns
from tarmac.operators import gold
from tarmac.operators.joins import join_null_safe
from tarmac.operators.ordering import top_n
from tarmac.operators.selections import (
    SCOPE,
    explode_scopes,
    in_date_range,
    route_scope,
)
from tarmac.operators.summaries import delay_rank_order
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY

# The Gold columns that the report averages, with their decimal places.
MEAN_DECIMALS = {
    "avg_delay_min": gold.DELAY_DECIMALS,
    "on_time_pct": gold.SHARE_DECIMALS,
    "cancellation_rate": gold.SHARE_DECIMALS,
}
PARTIAL_AGG_COLUMNS = (
    "route_days",
    "anomalous_route_days",
    "passenger_throughput",
    *(f"{name}_{suffix}" for name in MEAN_DECIMALS for suffix in ("units", "values")),
)
VOLUME_COLUMNS = ("scheduled_flights", "delayed_flights", "passenger_throughput")

CUBE_LEVELS = {
    "total": (),
    "date": ("flight_date",),
    "origin": ("origin",),
    "route": ROUTE_KEY,
    "date_origin": ("flight_date", "origin"),
}


def measures(daily: DataFrame, *group_cols: str) -> DataFrame:
    """Compute all five measures and the ``route_days`` count, grouped by any daily Gold columns."""
    return _finalize_measures(
        _sum_measure_components(_add_measure_components(daily), *group_cols),
        *group_cols,
    )


def kpi_cards(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the four KPI cards for each selection's route and dates, even if no data matches."""
    selections = filters.select(
        "filter_id", route_scope().alias(SCOPE), "date_from", "date_to"
    )
    facts = _aggregate_by_scope_and_date(daily)
    selected = join_null_safe(facts, selections, [SCOPE]).filter(in_date_range())
    with_empty_selections = selected.unionByName(
        filters.select("filter_id"), allowMissingColumns=True
    )
    cards = _finalize_measures(
        _sum_measure_components(with_empty_selections, "filter_id"), "filter_id"
    )
    return cards.drop("passenger_throughput")


def on_time_trend(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the mean on-time rate per date for each selection's route."""
    selections = filters.select("filter_id", route_scope().alias(SCOPE))
    trend_points = _finalize_measures(
        _aggregate_by_scope_and_date(daily), SCOPE, "flight_date"
    )
    return join_null_safe(trend_points, selections, [SCOPE]).select(
        "filter_id", "flight_date", "route_days", "on_time_pct"
    )


def rank_routes_by_delay(daily: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top routes ranked by the mean of their daily average delays."""
    routes = measures(daily.filter(isnotnull("avg_delay_min")), *ROUTE_KEY)
    route_delays = routes.select(
        *ROUTE_KEY, route_label().alias("route"), "route_days", "avg_delay_min"
    )
    return top_n(route_delays, delay_rank_order(), limit, "delay_rank")


def aggregate_passengers_by_hour(hourly: DataFrame, filters: DataFrame) -> DataFrame:
    """Sum flights and passengers by hour of day for each selection's origin and date range."""
    aggregates = sum_columns("scheduled_flights", "passenger_throughput")
    time_cols = ("flight_date", "scheduled_dep_hour")
    per_origin = hourly.groupBy("origin", *time_cols).agg(*aggregates)
    per_scope = (
        explode_scopes(per_origin, "origin").groupBy(SCOPE, *time_cols).agg(*aggregates)
    )
    selections = filters.select(
        "filter_id", col("origin").alias(SCOPE), "date_from", "date_to"
    )
    selected = join_null_safe(per_scope, selections, [SCOPE]).filter(in_date_range())
    return selected.groupBy("filter_id", "scheduled_dep_hour").agg(*aggregates)


def build_measure_cube(daily: DataFrame) -> DataFrame:
    """Compute all five measures at every level in ``CUBE_LEVELS`` in a single aggregation."""
    level = lit(None)
    for name, columns in CUBE_LEVELS.items():
        grouping_bits = "".join(
            "0" if column in columns else "1" for column in ROUTE_DAY_KEY
        )
        level = when(grouping_id() == int(grouping_bits, 2), name).otherwise(level)
    grouped = _add_measure_components(daily).groupingSets(
        list(CUBE_LEVELS.values()), *ROUTE_DAY_KEY
    )
    return _finalize_measures(
        grouped.agg(level.alias("level"), *sum_columns(*PARTIAL_AGG_COLUMNS)),
        "level",
        *ROUTE_DAY_KEY,
    )


def build_calendar_model(route_days: DataFrame) -> DataFrame:
    """Build a gap-filled calendar with the measures of both Gold tables from ``gold.route_days``.

    Hourly rows sum to the route-day totals, so route-days provide every metric. Gaps are filled by
    exploding each date up to the next date with data; the window only processes one row per date.
    """
    flight_count_cols = ["scheduled_flights", "delayed_flights"]
    daily_totals = (
        _add_measure_components(gold.drop_undated(route_days))
        .groupBy("flight_date")
        .agg(*sum_columns(*PARTIAL_AGG_COLUMNS, *flight_count_cols))
    )
    fill_end_date = date_sub(lead("flight_date").over(Window.orderBy("flight_date")), 1)
    calendar = daily_totals.withColumn(
        "until", coalesce(fill_end_date, "flight_date")
    ).withColumn("calendar_date", explode(sequence("flight_date", "until")))
    has_flights = col("calendar_date") == col("flight_date")
    calendar_totals = calendar.withColumns(
        {
            name: when(has_flights, col(name))
            for name in (*PARTIAL_AGG_COLUMNS, *flight_count_cols)
        }
    )
    return _finalize_measures(
        calendar_totals.fillna(0, flight_count_cols),
        "calendar_date",
        *flight_count_cols,
    ).select(
        "calendar_date",
        (weekday("calendar_date") + 1).alias("iso_weekday"),
        "route_days",
        "anomalous_route_days",
        *MEAN_DECIMALS,
        *VOLUME_COLUMNS,
    )


def _add_measure_components(daily: DataFrame) -> DataFrame:
    """Add the integer components of each measure, so sums are exact and order-independent.

    A route-day's ``passenger_count`` equals the sum of its hourly throughput, so all five measures
    can be computed from the daily table.
    """
    components = {
        "route_days": lit(1),
        "anomalous_route_days": col("delay_anomaly_flag").cast("int"),
        "passenger_throughput": col("passenger_count"),
    }
    for name, decimals in MEAN_DECIMALS.items():
        components[f"{name}_units"] = to_fixed_point(col(name), decimals)
        components[f"{name}_values"] = isnotnull(name).cast("int")
    return daily.withColumns(components)


def _sum_measure_components(components: DataFrame, *group_cols: str) -> DataFrame:
    return components.groupBy(*group_cols).agg(*sum_columns(*PARTIAL_AGG_COLUMNS))


def _aggregate_by_scope_and_date(daily: DataFrame) -> DataFrame:
    return _sum_measure_components(
        explode_scopes(_add_measure_components(daily), "route"), SCOPE, "flight_date"
    )


def _finalize_measures(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute measures from summed components. Empty groups get 0 for counts and null otherwise."""
    means = [
        safe_divide(f"{name}_units", col(f"{name}_values") * 10**decimals).alias(name)
        for name, decimals in MEAN_DECIMALS.items()
    ]
    return totals.select(
        *passthrough_cols,
        coalesce("route_days", lit(0)).alias("route_days"),
        *means,
        coalesce("anomalous_route_days", lit(0)).alias("anomalous_route_days"),
        "passenger_throughput",
    )
