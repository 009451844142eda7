"""Table maintenance jobs. Each is idempotent and safe to rerun after an interruption."""

import hashlib
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import estimated_bytes
from pacekeeper.cluster.scratch import materialized, resolve_output_dir
from pacekeeper.cluster.tasks import materialize_in_small_tasks, small_tasks
from pacekeeper.functions.dates import Period
from pacekeeper.operators import (
    campaigns,
    changes,
    delivery,
    hindsight,
    repairs,
    trends,
)
from pacekeeper.plans.defaults import REPORT_DATE
from pacekeeper.sources.growth import fingerprint, compute_fingerprints
from pacekeeper.sources.tables import PeriodTable, SnapshotTable
from pacekeeper.sources.warehouse import Source, Warehouse
from pacekeeper.stores.hit_store import HitStore
from pacekeeper.stores.repaired_log import RepairedLog
from pacekeeper.stores.rule_history import RuleHistory
from pacekeeper.stores.session_ledger import SessionLedger


def hit_log_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Ingest the raw log into a cleaned, day-partitioned table and count accepted and rejected rows.

    By default the source is the full log, and only rows not yet stored are ingested. If it holds a
    single batch of new rows, pass the batch ID as ``load`` to skip the comparison.
    """
    hits = Warehouse.at(spark, source).campaign_hits
    store = HitStore(resolve_output_dir(spark, output, "hits"))
    if load:
        store.ingest(load, hits)
    else:
        store.catch_up(hits)
    return store.summary()


def hit_log_repair(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    min_campaigns: int = 10,
    max_hours: int = 24,
) -> DataFrame:
    """Store the log with names and dates corrected and bots excluded, then recount the month."""
    tables = Warehouse.at(spark, source)
    repaired_log = RepairedLog(resolve_output_dir(spark, output, "repaired-log"))
    repaired_log.refresh(
        tables.campaign_hits, tables.monitor_output, min_campaigns, max_hours
    )
    targets = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    return repairs.measure_repair_effects(
        repaired_log.rows(), targets, Period.month_of(report_date)
    )


def session_ledger_upsert(
    spark: SparkSession, source: Source, output: str | None = None, recount: bool = True
) -> DataFrame:
    """Upsert the log into the ledger of delivered sessions, one load month at a time."""
    ledger = SessionLedger(resolve_output_dir(spark, output, "session-ledger"))
    ledger.apply(Warehouse.at(spark, source).campaign_hits, recount)
    return materialize_in_small_tasks(ledger.read())


def custom_targets_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: date = REPORT_DATE,
) -> DataFrame:
    """Upsert edits from ``since`` onward into the custom targets and quarantine invalid edits."""
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "custom-targets")
    valid_edits, invalid_edits = changes.split_target_edits(
        tables.campaign_changes, since
    )
    SnapshotTable(output_dir / "quarantine").replace(invalid_edits)
    merged_targets = changes.upsert_targets(tables.custom_targets, valid_edits)
    return SnapshotTable(output_dir / "targets").replace(merged_targets)


def throttle_rule_history(
    spark: SparkSession, source: Source, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge the audit log into an SCD Type 2 history of rule texts and thresholds."""
    history = RuleHistory(resolve_output_dir(spark, output, "rule-history"))
    history.merge(Warehouse.at(spark, source).campaign_changes, loads)
    return history.read()


def monthly_delivery_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rebuild: Collection[int] = (),
) -> DataFrame:
    """Backfill session counts of the monitored campaigns for every month in the log.

    A stored month is rebuilt if the log up to that month's end or the set of monitored campaigns
    has changed. If ``rebuild`` lists months (yyyyMM), only those are overwritten.
    """
    tables = Warehouse.at(spark, source)
    hits = tables.campaign_hits
    monitored_campaigns = campaigns.get_campaign_names(tables.monitor_output)
    sessions = delivery.filter_dated_hits(hits).select(
        "month_key", "campaign", "session_key"
    )
    hasher = hashlib.blake2b(fingerprint(monitored_campaigns).encode(), digest_size=8)
    cumulative_fingerprints = {}
    for month, month_fingerprint in sorted(
        compute_fingerprints(sessions, F.col("month_key")).items()
    ):
        hasher.update(f"{month}:{month_fingerprint}".encode())
        cumulative_fingerprints[month] = hasher.hexdigest()

    def compute_monthly_counts(months: list[int]) -> DataFrame:
        hits_to_date = hits.filter(F.col("datekey") < (months[-1] + 1) * 100)
        return campaigns.semi_join_campaigns(
            trends.monthly_delivery(hits_to_date), monitored_campaigns
        )

    schema = trends.monthly_delivery(hits).schema.toDDL()
    output_table = PeriodTable(
        resolve_output_dir(spark, output, "monthly-delivery"), schema, "month_key"
    )
    with small_tasks(hits):
        output_table.refresh(cumulative_fingerprints, compute_monthly_counts, rebuild)
    return output_table.read()


def proposal_history_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rebuild_days: Collection[date] = (),
) -> DataFrame:
    """Backfill proposals for every past snapshot date, using only data available before that date.

    A stored day is overwritten if its rows have changed. If ``rebuild_days`` is given, only those
    days are overwritten.
    """
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "proposal-history")
    inputs = tables.monitor_history, tables.campaign_hits, tables.campaign_changes
    with output_dir.draft() as staging_dir, small_tasks(
        max(inputs, key=estimated_bytes)
    ):
        proposals = materialized(
            hindsight.backfill_proposals(*inputs), staging_dir / "proposals"
        )
        output_table = PeriodTable(output_dir, proposals.schema.toDDL(), "run_date")
        output_table.refresh(
            compute_fingerprints(proposals, F.col("run_date")),
            lambda days: proposals,
            rebuild_days,
        )
    return output_table.read()
