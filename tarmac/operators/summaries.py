"""Flight-weighted dashboard summaries.

Each function takes rows with the Gold counters: individual flights from ``gold.with_counters``, or
stored route-days. In contrast, the measures in ``report`` give equal weight to every
route-day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
)

from tarmac.functions.flights import route_label
from tarmac.functions.stats import safe_divide, total
from tarmac.operators import gold
from tarmac.operators.ordering import top_n, with_rank
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY

FLIGHT_COUNT_COLUMNS = (
    "scheduled_flights",
    "operated_flights",
    "cancelled_flights",
    "on_time_flights",
)


def kpi_columns() -> list[Column]:
    """Return the eight dashboard KPIs derived from a row's counters, with nulls replaced by 0."""
    zero = lit(0)
    return [
        *(coalesce(name, zero).alias(name) for name in FLIGHT_COUNT_COLUMNS),
        coalesce("passengers", zero).alias("passenger_count"),
        coalesce(gold.mean_delay(), zero).alias("avg_delay_min"),
        coalesce(gold.on_time_rate(), zero).alias("on_time_pct"),
        coalesce(gold.cancellation_rate(), zero).alias("cancellation_rate"),
    ]


def network_kpis(counted: DataFrame) -> DataFrame:
    """Return a single row of network-wide KPIs with date and route coverage."""
    coverage = {
        "first_date": F.min("flight_date"),
        "last_date": F.max("flight_date"),
        "days": count_distinct("flight_date"),
        "routes": count_distinct(*ROUTE_KEY),
    }
    network_totals = gold.roll_up(counted, *ROUTE_DAY_KEY).agg(
        *(total(name).alias(name) for name in gold.COUNTERS),
        *(expr.alias(name) for name, expr in coverage.items()),
    )
    return network_totals.select(*kpi_columns(), *coverage)


def on_time_trend(counted: DataFrame) -> DataFrame:
    """Compute the network-wide on-time rate for each date with flights; 0 if none operated."""
    return gold.roll_up(gold.drop_undated(counted), "flight_date").select(
        "flight_date",
        "operated_flights",
        "on_time_flights",
        coalesce(gold.on_time_rate(), lit(0.0)).alias("on_time_pct"),
    )


def route_summary(counted: DataFrame) -> DataFrame:
    """Return the KPIs and ``delay_rank`` for every route."""
    return with_rank(_compute_route_kpis(counted), delay_rank_order(), "delay_rank")


def top_delay_routes(counted: DataFrame, limit: int = 10) -> DataFrame:
    """Return the routes with the highest mean delay per operated flight."""
    routes = _compute_route_kpis(counted).select(
        *ROUTE_KEY, "route", "operated_flights", "avg_delay_min"
    )
    return top_n(routes, delay_rank_order(), limit, "delay_rank")


def delay_rank_order() -> list[Column]:
    """Return the deterministic sort order for ranking routes by delay."""
    return [desc("avg_delay_min"), asc("route"), asc("origin")]


def is_trend_point() -> Column:
    """True for route-days shown in a route's trend chart: dated, with an operated flight."""
    return isnotnull("flight_date") & (col("operated_flights") > 0)


def route_trends(counted: DataFrame) -> DataFrame:
    """Collect each route's daily on-time rate into a time series with at most one point per date."""
    on_time_rate = F.round(gold.on_time_rate(), gold.SHARE_DECIMALS)
    point = struct("flight_date", on_time_rate.alias("on_time_pct"))
    route_days = gold.roll_up(counted, *ROUTE_DAY_KEY).filter(is_trend_point())
    series = route_days.groupBy(*ROUTE_KEY).agg(
        sort_array(collect_list(point)).alias("trend")
    )
    return series.select(
        *ROUTE_KEY, route_label().alias("route"), size("trend").alias("points"), "trend"
    )


def compute_rolling_on_time(counted: DataFrame) -> DataFrame:
    """Compute each route-day's on-time rate over the last 7 calendar days and the prior 7."""
    date_window = Window.partitionBy(*ROUTE_KEY).orderBy(unix_date("flight_date"))
    metrics = []
    for suffix, days_back in (("7d", 0), ("prior_7d", 7)):
        week_window = date_window.rangeBetween(-days_back - 6, -days_back)
        operated = F.sum("operated_flights").over(week_window)
        metrics += [
            coalesce(operated, lit(0)).alias(f"operated_{suffix}"),
            safe_divide(F.sum("on_time_flights").over(week_window), operated).alias(
                f"on_time_pct_{suffix}"
            ),
        ]
    return gold.roll_up(gold.drop_undated(counted), *ROUTE_DAY_KEY).select(
        *ROUTE_KEY, "flight_date", *metrics
    )


def find_service_gaps(counted: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days without flights between a route's service dates."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    previous_date = lag("flight_date").over(route_window.orderBy("flight_date"))
    service_dates = gold.drop_undated(counted).select(*ROUTE_DAY_KEY).distinct()
    gaps = service_dates.select(
        *ROUTE_KEY,
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("flight_date", 1).alias("gap_end"),
        (datediff("flight_date", previous_date) - 1).cast("bigint").alias("gap_days"),
        count("*").over(route_window).alias("served_days"),
    )
    return gaps.filter(col("gap_days") >= min_days)


def _compute_route_kpis(counted: DataFrame) -> DataFrame:
    routes = gold.roll_up(counted, *ROUTE_KEY)
    return routes.select(*ROUTE_KEY, route_label().alias("route"), *kpi_columns())
