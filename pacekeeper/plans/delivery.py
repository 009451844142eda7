"""Delivery metrics jobs: per campaign, over time and across the portfolio."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.functions.dates import Period
from pacekeeper.operators import (
    campaigns,
    delivery,
    flights,
    message_streams,
    portfolio,
    trends,
)
from pacekeeper.operators.projections import BASELINE_WEEKS
from pacekeeper.plans.defaults import LOG_PERIOD, REPORT_DATE
from pacekeeper.sources.warehouse import Source, Warehouse


def campaign_session_counts(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count exact lifetime and monthly sessions per monitored campaign, before report filters."""
    tables = Warehouse.at(spark, source)
    counts = delivery.session_counts(tables.campaign_hits, Period.month_of(report_date))
    return campaigns.semi_join_campaigns(counts, tables.monitor_output)


def daily_pacing_curve(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each campaign's cumulative delivery with linear pacing for each day of the month."""
    tables = Warehouse.at(spark, source)
    targets = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    return trends.compute_pacing_curve(
        tables.campaign_hits, targets, Period.month_of(report_date)
    )


def contract_completion_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's contract completion date and the surplus sessions delivered since."""
    tables = Warehouse.at(spark, source)
    contracts = campaigns.get_campaign_contracts(tables.monitor_output)
    return trends.compute_contract_completion(tables.campaign_hits, contracts)


def rolling_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Count each campaign's exact distinct sessions over rolling 1-, 7- and 35-day windows."""
    hits = Warehouse.at(spark, source).campaign_hits
    with small_tasks(hits):
        return materialized(trends.count_rolling_sessions(hits, spans=(1, 7, 35)))


def delivery_gaps(
    spark: SparkSession, source: Source, period: Period = LOG_PERIOD, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with no delivery after a campaign has started."""
    tables = Warehouse.at(spark, source)
    gaps = trends.find_delivery_gaps(tables.campaign_hits, period, min_days)
    return campaigns.semi_join_campaigns(gaps, tables.monitor_output)


def delivery_anomalies(
    spark: SparkSession, source: Source, period: Period = LOG_PERIOD, sigmas: int = 4
) -> DataFrame:
    """Detect daily spikes and drops in each campaign's delivery against its weekday baseline.

    The first five weeks of the period only serve as a baseline.
    """
    evaluation_period = Period(
        period.first + timedelta(weeks=BASELINE_WEEKS), period.last
    )
    hits = Warehouse.at(spark, source).campaign_hits
    return trends.detect_delivery_anomalies(
        hits, evaluation_period, BASELINE_WEEKS, sigmas
    )


def shortfall_rollover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's session shortfall, carrying unmet targets into the next month."""
    tables = Warehouse.at(spark, source)
    targets = campaigns.get_recorded_targets(tables.monitor_history)
    return trends.compute_shortfall_rollover(targets, tables.campaign_hits)


def category_month_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up delivery by therapeutic category and month, deduplicating sessions in the totals."""
    tables = Warehouse.at(spark, source)
    categories = campaigns.get_campaign_categories(tables.monitor_output)
    with small_tasks(tables.campaign_hits):
        return materialized(
            portfolio.roll_up_by_category_month(tables.campaign_hits, categories)
        )


def manufacturer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize contract fulfilment and distinct sessions across each manufacturer's campaigns."""
    tables = Warehouse.at(spark, source)
    return portfolio.build_manufacturer_scorecard(
        tables.campaign_hits,
        campaigns.get_campaign_contracts(tables.monitor_output),
        campaigns.get_campaign_manufacturers(tables.campaign_labels),
    )


def top_shortfalls(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    places: int = 10,
) -> DataFrame:
    """The campaigns furthest below their monthly target in each category."""
    tables = Warehouse.at(spark, source)
    targets = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    return portfolio.top_shortfalls(
        tables.campaign_hits,
        campaigns.anti_join_campaigns(targets, tables.excluded_campaigns),
        campaigns.get_campaign_categories(tables.monitor_output),
        Period.month_of(report_date),
        places,
    )


def message_stream_delivery(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each monitored campaign's lifetime and monthly delivery by message stream."""
    tables = Warehouse.at(spark, source)
    streams = message_streams.compute_stream_delivery(
        tables.campaign_hits, Period.month_of(report_date)
    )
    return campaigns.semi_join_campaigns(streams, tables.monitor_output)


def message_stream_pacing(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute a target, projection and throttle proposal per campaign and message stream."""
    tables = Warehouse.at(spark, source)
    targets = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    return message_streams.compute_stream_pacing(
        tables.campaign_hits,
        targets,
        tables.monitor_output,
        tables.maxed_out,
        report_date,
    )


def campaign_flights(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    quiet_days: int = 7,
) -> DataFrame:
    """Return each campaign's assignment periods, to distinguish ended from stalled campaigns."""
    tables = Warehouse.at(spark, source)
    inactivity_threshold = timedelta(quiet_days)
    return flights.build_campaign_flights(
        tables.campaign_changes, tables.campaign_hits, report_date, inactivity_threshold
    )
