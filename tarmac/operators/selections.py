"""Saved selections: rows of ``filter_id``, route, search text, origin and date range.

A selection matches either one route or origin, or all of them. Each fact row is exploded into two
*scopes*, its own value and null for "all", so every selection can be applied with an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    when,
)

from tarmac.functions.stats import sum_columns
from tarmac.operators import alerts, gold, summaries
from tarmac.operators.joins import join_null_safe
from tarmac.operators.ordering import top_n_per_group
from tarmac.session import SHUFFLE_PARTITIONS
from tarmac.sources.scratch import materialize

SCOPE, SALT = "scope", "_salt"
ALL_ROUTES = "all"
TRIM_PATTERN = r"(?U)^\s+|\s+\z"


def explode_scopes(facts: DataFrame, scope_col: str) -> DataFrame:
    """Emit each row twice: scoped to ``scope_col``, which must be non-null, and to null ("all")."""
    return facts.withColumn(SCOPE, explode(array(scope_col, lit(None))))


def join_by_scope(facts: DataFrame, scope_col: str, selections: DataFrame) -> DataFrame:
    """Join each fact row to the selections scoped to its ``scope_col`` value or to "all".

    The "all" scope contains every fact row, so it is salted to avoid skew: its facts are hashed
    across one salt per shuffle partition, and its selections are replicated for every salt.
    """
    num_partitions = int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_salts = when(isnull(SCOPE), num_partitions).otherwise(1)
    salted_facts = explode_scopes(facts, scope_col).withColumn(
        SALT, pmod(F.hash(*facts.columns), num_salts)
    )
    replicated_selections = selections.withColumn(
        SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_facts, replicated_selections, [SCOPE, SALT]).drop(SALT)


def route_scope() -> Column:
    """Return the scope for a selection's ``route``, mapping "all" to null."""
    return nullif("route", lit(ALL_ROUTES))


def in_date_range() -> Column:
    """True if ``flight_date`` is in the inclusive range; null dates match only unbounded ranges."""
    date = col("flight_date")
    meets_lower_bound = isnull("date_from") | (date >= col("date_from"))
    meets_upper_bound = isnull("date_to") | (date <= col("date_to"))
    return meets_lower_bound & meets_upper_bound


def compute_selected_route_kpis(route_days: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for each selection's route from the output of ``gold.route_days``.

    A route with no flights falls back to the network-wide KPIs, with no alerts.
    """
    per_date = (
        explode_scopes(route_days, "route")
        .groupBy(SCOPE, "flight_date")
        .agg(
            *sum_columns(*gold.COUNTERS),
            count_if("delay_anomaly_flag").alias("flagged_days"),
        )
    )
    is_trend_day = summaries.is_trend_point() | (
        isnull(SCOPE) & isnotnull("flight_date")
    )
    scope_totals = per_date.groupBy(SCOPE).agg(
        *sum_columns(*gold.COUNTERS, "flagged_days"),
        count_if(is_trend_day).alias("trend_days"),
    )

    selection_scopes = explode_scopes(
        filters.select("filter_id", route_scope().alias("chosen")), "chosen"
    )
    joined = join_null_safe(selection_scopes, scope_totals, [SCOPE], "left")
    candidates = joined.filter(isnull(SCOPE) | isnotnull("scheduled_flights"))
    resolved = top_n_per_group(candidates, ["filter_id"], [asc_nulls_last(SCOPE)], 1)
    flagged_days = when(col(SCOPE).eqNullSafe(col("chosen")), col("flagged_days"))
    return resolved.select(
        "filter_id",
        coalesce(SCOPE, lit(ALL_ROUTES)).alias("shown_route"),
        *summaries.kpi_columns(),
        coalesce("trend_days", lit(0)).alias("trend_days"),
        coalesce(flagged_days, lit(0)).alias("flagged_days"),
    )


def search_alerts(daily: DataFrame, filters: DataFrame, limit: int = 18) -> DataFrame:
    """Return each selection's top alerts whose date and route contain the search text.

    Matching is literal (no wildcards) and ignores case and surrounding whitespace. ``matches``
    counts all of a selection's matching alerts, before ``limit`` is applied.
    """
    output_cols = ("flight_date", *alerts.ALERT_COLUMNS)
    materialized_alerts = materialize(
        alerts.filter_anomalies(daily).select("origin", *output_cols), "alerts"
    )
    search_term = lower(
        regexp_replace(coalesce("search_text", lit("")), TRIM_PATTERN, "")
    )
    searches = filters.select(
        "filter_id", route_scope().alias(SCOPE), search_term.alias("needle")
    )
    searchable_text = lower(concat_ws(" ", col("flight_date").cast("string"), "route"))
    matched = join_by_scope(materialized_alerts, "route", searches).filter(
        contains(searchable_text, "needle")
    )

    match_counts = matched.groupBy("filter_id").agg(count("*").alias("matches"))
    top_alerts = top_n_per_group(
        matched, ["filter_id"], alerts.alert_sort_order(), limit
    )
    return top_alerts.join(match_counts, "filter_id").select(
        "filter_id", "position", "matches", *output_cols
    )
