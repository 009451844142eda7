"""Incrementally update delivery counts, and the reports derived from them, as hits arrive."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.scratch import IterationCheckpointer, materialized
from pacekeeper.functions.dates import Period
from pacekeeper.functions.numbers import add_known, percent_of_goal
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators.campaigns import get_campaign_contracts, get_monthly_targets
from pacekeeper.report import PacingReport
from pacekeeper.sources.tables import GroupUpsertTable, UpsertTable
from pacekeeper.sources.warehouse import Warehouse
from pacekeeper.streaming.job import StreamJob, emit_first_occurrences

_COUNTS_SCHEMA = "campaign string, lifetime_sessions bigint, monthly_sessions bigint"
_GUIDE_SCHEMA = (
    "campaign string, manufacturer string, category string, subscription_program string,"
    " contract_pct double, datediff string, status string, mtd_pct double, projected_pct double,"
    " proposed_datediff double, note string, notes string"
)


class _SessionCountJob(StreamJob):
    """Counts sessions per campaign and upserts the result rows of campaigns whose counts increased."""

    def __init__(
        self, folder: HadoopDirectory, month: Period, result_table: UpsertTable
    ) -> None:
        super().__init__(folder, month=str(month))
        self._month = month
        self._counts = UpsertTable(folder / "counts", _COUNTS_SCHEMA, ["campaign"])
        self._gains = IterationCheckpointer(folder.spark)
        self._result = result_table

    @abstractmethod
    def _result_rows(self, counts_df: DataFrame) -> DataFrame:
        """Build the result rows for the campaigns in ``counts_df``."""

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        new_sessions_df = emit_first_occurrences(
            stream_df.filter(F.col("campaign").isNotNull()),
            ["campaign", "session_key"],
            new_ever=F.lit(True),
            new_in_month=self._month.holds(),
        )
        return [
            self._to_table(new_sessions_df, self._counts, self._add_up, self._refresh)
        ]

    def read(self) -> DataFrame:
        return self._result.read()

    def _add_up(self, new_sessions_df: DataFrame) -> DataFrame:
        has_key = F.col("session_key").isNotNull().cast("bigint")
        deltas_df = new_sessions_df.groupBy("campaign").agg(
            F.sum(F.when(F.col("new_ever"), has_key)).alias("lifetime_sessions"),
            F.sum(F.when(F.col("new_in_month"), has_key)).alias("monthly_sessions"),
        )
        deltas_df, merge_funcs = self._gains.save(deltas_df), dict.fromkeys(
            deltas_df.columns[1:], add_known
        )
        return self._counts.merged_with(
            deltas_df, merge_funcs, among=deltas_df.select("campaign")
        )

    def _refresh(self, load_name: str) -> None:
        self._result.write(
            load_name, self._result_rows(self._counts.read_load(load_name))
        )


class PacingProgress(_SessionCountJob):
    """Tracks each monitored campaign's sessions as counts and as percentages of contract and target."""

    def __init__(
        self, folder: HadoopDirectory, tables: Warehouse, month: Period
    ) -> None:
        schema = f"{_COUNTS_SCHEMA}, contract_pct double, mtd_pct double"
        super().__init__(
            folder, month, UpsertTable(folder / "progress", schema, ["campaign"])
        )
        targets_df = get_monthly_targets(tables.monitor_output, tables.custom_targets)
        contracts_df = get_campaign_contracts(tables.monitor_output)
        self._goals = materialized(targets_df.join(contracts_df, "campaign", "left"))

    def _result_rows(self, counts_df: DataFrame) -> DataFrame:
        delivering_df = counts_df.filter(F.col("lifetime_sessions") > 0).fillna(0)
        return delivering_df.join(self._goals, "campaign").select(
            *counts_df.columns,
            percent_of_goal("lifetime_sessions", "contracted_total").alias(
                "contract_pct"
            ),
            percent_of_goal("monthly_sessions", "target").alias("mtd_pct"),
        )


class LiveQuickGuide(_SessionCountJob):
    """Maintains the quick guide for the hits seen so far. A campaign appears after its first hit."""

    def __init__(
        self,
        folder: HadoopDirectory,
        tables: Warehouse,
        month: Period,
        policy: PacingPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(
            folder,
            month,
            GroupUpsertTable(folder / "guide", _GUIDE_SCHEMA, ["campaign"]),
        )
        self._tables = tables
        self._forecasts = materialized(PacingReport.forecasts_of(tables))
        self._policy = policy

    def _result_rows(self, counts_df: DataFrame) -> DataFrame:
        return PacingReport(
            self._tables, self._forecasts, counts_df, self._policy
        ).quick_guide()
