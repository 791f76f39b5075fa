"""Low-cost approximations with known error, using mergeable sketches and deterministic sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    to_json,
    trim,
    xxhash64,
)

from tarmac.functions.flights import ON_TIME_MINUTES, has_route, is_delayed, is_operated
from tarmac.functions.parsing import empty_as_null
from tarmac.functions.stats import safe_divide
from tarmac.schemas import ROUTE_KEY

PERCENTILES = {"p50_delay_min": 0.5, "p90_delay_min": 0.9, "p99_delay_min": 0.99}


def delay_percentiles(flights_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 delay per route, with relative rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx("delay_min", list(PERCENTILES.values()), accuracy)
    by_route = flights_df.filter(is_operated()).groupBy(*ROUTE_KEY)
    return by_route.agg(
        count("*").alias("operated_flights"),
        *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def estimate_distinct_flights(feed_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the daily and cumulative number of distinct flight IDs by delivery date.

    Each day is reduced to one HyperLogLog sketch, with a standard error of 0.8% by default. The
    cumulative union then needs only one sketch per calendar day, and no IDs are shuffled.
    """
    daily_df = feed_df.groupBy(
        col("delivered_at").cast("date").alias("delivery_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(empty_as_null(trim("flight_id")), sketch_bits).alias("ids"),
    )
    window = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_df.select(
        "delivery_date",
        "row_count",
        F.sum("row_count").over(window).alias("row_count_to_date"),
        hll_sketch_estimate("ids").alias("approx_flights"),
        hll_sketch_estimate(hll_union_agg("ids").over(window)).alias(
            "approx_flights_to_date"
        ),
    )


def busiest_routes(
    typed_df: DataFrame,
    min_share: float = 0.01,
    max_items_tracked: int = 4096,
    shards: int = 64,
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of reports, before deduplication.

    Routes are hashed into ``shards`` frequent-item sketches, so memory stays bounded regardless of
    how many malformed codes the feed contains, and partial sketches are merged in parallel. The
    count error is at most ``3.5 / max_items_tracked`` of all reports; routes within that margin of
    ``min_share`` are included.
    """
    valid_df = typed_df.filter(has_route())
    route = to_json(array(*ROUTE_KEY))
    candidates = call_function(
        "approx_top_k", route, lit(int(2 / min_share)), lit(max_items_tracked)
    )
    sketches_df = valid_df.groupBy(pmod(F.hash(*ROUTE_KEY), lit(shards))).agg(
        candidates.alias("candidates"), count("*").alias("reports")
    )
    merged_df = sketches_df.agg(
        flatten(collect_list("candidates")).alias("candidates"),
        F.sum("reports").alias("total_reports"),
    )
    counts_df = merged_df.select(inline("candidates"), "total_reports")
    airports = from_json("item", "array<string>")
    return counts_df.filter(
        safe_divide("count", "total_reports") >= min_share - 3.5 / max_items_tracked
    ).select(
        airports[0].alias("origin"),
        airports[1].alias("dest"),
        col("count").alias("approx_reports"),
        "total_reports",
    )


def sampled_punctuality(
    flights_df: DataFrame,
    sample_modulus: int = 10,
    on_time_minutes: int = ON_TIME_MINUTES,
) -> DataFrame:
    """Estimate the on-time rate per origin from about 1 in ``sample_modulus`` operated flights.

    Flights are sampled by a hash of their ID, so the sample is independent of the table's
    partitioning and of each flight's route, time and delay.
    """
    is_sampled = pmod(xxhash64("flight_id"), lit(sample_modulus)) == 0
    by_origin = flights_df.filter(is_operated() & is_sampled).groupBy("origin")
    return by_origin.agg(
        count("*").alias("sampled_flights"),
        (count("*") * sample_modulus).alias("approx_operated_flights"),
        avg((~is_delayed(on_time_minutes)).cast("int")).alias("approx_on_time_pct"),
    )
