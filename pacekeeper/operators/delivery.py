"""Count delivery in the engagement log, always as distinct sessions rather than hits.

Counts use two-stage aggregation to avoid skew: grouping by campaign and session first spreads even
the largest campaign across all tasks, and the results are then summed per campaign. Each task holds
all of its sessions in memory, so session counts for a large log are materialized eagerly in small
tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_many_to_many, join_dimension
from pacekeeper.cluster.tasks import materialize_in_small_tasks
from pacekeeper.functions.dates import (
    Period,
    datekey_to_date,
    is_valid_datekey,
    month_key,
)
from pacekeeper.functions.numbers import report_percent
from pacekeeper.operators.campaigns import get_campaign_names, count_rows_per_campaign


def filter_hits_in_period(hits: DataFrame, period: Period) -> DataFrame:
    """Return the hits whose date key falls within the period."""
    return hits.filter(period.holds())


def filter_dated_hits(hits: DataFrame) -> DataFrame:
    """Return the hits whose date key is a valid date, adding a ``month_key`` column."""
    return hits.filter(is_valid_datekey()).withColumn("month_key", month_key())


def filter_countable_hits(hits: DataFrame) -> DataFrame:
    """Return the hits with a non-null campaign and session key."""
    return hits.filter(F.col("campaign").isNotNull() & F.col("session_key").isNotNull())


def filter_monitored_hits(hits: DataFrame, monitor_output: DataFrame) -> DataFrame:
    """Return the hits whose campaign appears in the monitor output."""
    return join_dimension(
        hits, get_campaign_names(monitor_output), "campaign", "left_semi"
    )


def get_campaign_sessions(hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct combinations of campaign, session key and ``extra_cols``."""
    return (
        filter_countable_hits(hits)
        .select("campaign", "session_key", *extra_cols)
        .distinct()
    )


def collect_session_periods(hits: DataFrame, period: Column, name: str) -> DataFrame:
    """Collect the sorted days or months with hits per campaign and session key (including null).

    The array size is bounded by the number of calendar periods, regardless of the hit count.
    """
    return (
        filter_dated_hits(hits.filter(F.col("campaign").isNotNull()))
        .withColumn(name, period)
        # Spark sorts to run collect_set, which is fastest with the high-cardinality key first.
        .groupBy("session_key", "campaign")
        .agg(F.sort_array(F.collect_set(name)).alias(name))
    )


def count_sessions(
    hits: DataFrame, *group_cols: str, name: str = "sessions"
) -> DataFrame:
    """Count distinct sessions per campaign and ``group_cols``; 0 if all session keys are null."""
    campaign_hits = hits.filter(F.col("campaign").isNotNull())
    counts = campaign_hits.groupBy("campaign", *group_cols).agg(
        F.count_distinct("session_key").alias(name)
    )
    return materialize_in_small_tasks(counts)


def count_daily_sessions(hits: DataFrame) -> DataFrame:
    """Count ``sessions`` per campaign and ``hit_date``, on every day a session has a hit."""
    daily_counts = count_sessions(hits, "datekey")
    return daily_counts.select(
        "campaign", datekey_to_date().alias("hit_date"), "sessions"
    ).dropna()


def count_new_sessions_by_day(hits: DataFrame) -> DataFrame:
    """Count ``new_sessions`` per campaign and ``hit_date``, on each session's first day only."""
    return (
        filter_countable_hits(filter_dated_hits(hits))
        .groupBy("campaign", "session_key")
        .agg(F.min("datekey").alias("datekey"))
        .groupBy("campaign", "datekey")
        .agg(F.count("*").alias("new_sessions"))
        .select("campaign", datekey_to_date().alias("hit_date"), "new_sessions")
    )


def session_counts(hits: DataFrame, month: Period, *group_cols: str) -> DataFrame:
    """Count ``lifetime_sessions`` and ``monthly_sessions`` in one pass for each campaign with hits.

    The monthly count is null if the month has no hits, and 0 if none of them has a session key.
    """
    has_session_key = F.col("session_key").isNotNull().cast("bigint")
    return materialize_in_small_tasks(
        hits.filter(F.col("campaign").isNotNull())
        .groupBy("campaign", *group_cols, "session_key")
        .agg(F.bool_or(month.holds()).alias("in_month"))
        .groupBy("campaign", *group_cols)
        .agg(
            F.count("session_key").alias("lifetime_sessions"),
            F.sum(F.when(F.col("in_month"), has_session_key)).alias("monthly_sessions"),
        )
    )


def get_contract_terms(
    forecasts: DataFrame, counts: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Return every combination of ``contracted_total`` and ``monthly_target`` per campaign.

    Monitors normally agree, giving one row. When they don't, the report shows every combination
    rather than picking one, and the join is spread across tasks. The optional ``counts`` (one row
    per campaign) are joined before the rows fan out.
    """
    contracts = forecasts.select("campaign", "contracted_total").distinct()
    targets = forecasts.select("campaign", "monthly_target").distinct()
    enriched_contracts = contracts
    key_counts = count_rows_per_campaign(contracts)
    if counts is not None:
        enriched_contracts = join_dimension(
            contracts, counts, "campaign", how, key_counts=key_counts
        )
    terms = join_many_to_many(
        enriched_contracts, targets, "campaign", key_counts=key_counts
    )
    return terms.select(
        *contracts.columns, "monthly_target", *enriched_contracts.columns[2:]
    )


def estimate_term_counts(forecasts: DataFrame) -> DataFrame:
    """Count ``forecasts`` per campaign; ``count`` is an upper bound on contract/target pairs."""
    contract_count, target_count = map(
        F.count_distinct, ("contracted_total", "monthly_target")
    )
    max_pairs = (contract_count + 1.0) * (target_count + 1.0)
    return forecasts.groupBy("campaign").agg(
        F.count("*").alias("forecasts"), max_pairs.alias("count")
    )


def with_contract_pct(df: DataFrame) -> DataFrame:
    """Add ``contract_pct``: lifetime sessions as a percentage of the contract, or 0 if no hits."""
    return _with_progress_pct(
        df, "contract_pct", "lifetime_sessions", "contracted_total"
    )


def with_mtd_pct(df: DataFrame) -> DataFrame:
    """Add ``mtd_pct``: monthly sessions as a percentage of target, or 0 if no hits that month."""
    return _with_progress_pct(df, "mtd_pct", "monthly_sessions", "monthly_target")


def _with_progress_pct(
    df: DataFrame, name: str, sessions_col: str, goal_col: str
) -> DataFrame:
    percent = F.when(F.col(sessions_col).isNull(), 0.0).otherwise(
        report_percent(sessions_col, goal_col)
    )
    return df.withColumn(name, percent)


def campaign_totals(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return contract and monthly target progress for each campaign in ``session_counts``."""
    progress = with_mtd_pct(with_contract_pct(get_contract_terms(forecasts, counts)))
    return progress.select(
        "campaign",
        "contracted_total",
        "contract_pct",
        "monthly_sessions",
        "monthly_target",
        "mtd_pct",
    )
